"""The whole pipeline on a small corpus of made-up texts in two made-up languages."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(3)
    sounds = {"aa": ["ka", "lo", "mi", "tu", "re"], "bb": ["str", "ech", "ung", "ver", "oll"]}

    def made(lang, words=40):
        return " ".join("".join(rng.choice(sounds[lang]) for _ in range(rng.randrange(2, 5))) for _ in range(words))

    rows = [(i, made(lang), lang, i / 2) for i in range(200) for lang in [sorted(sounds)[i % 2]]]
    item = made("aa", 12)
    rows += [(300, rows[0][1], "aa", 1.0), (301, f"{made('aa')} {item} {made('aa')}", "aa", 2.0)]
    rows += [(302, f"{made('bb')} a.person@mail.example {made('bb')}", "bb", 3.0), (303, None, None, 4.0), (304, "12 !?", "aa", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("x", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == {*range(200), 302}
    assert all(found[i].score == i / 2 and found[i].lang == rows[i][2] for i in range(200))
    plain = {i: r.text.replace("</w>", "").replace(" ", "") for i, r in found.items()}  # decoded tokens show where words end
    assert plain[7] == rows[7][1].replace(" ", "") and "[email]" in plain[302]
    assert all(len(r.ids) > 0 for r in found.values())
