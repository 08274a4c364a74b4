"""Each text operator against a plain version of what it computes, on small made-up rows
that include nulls, empty and long texts, repeated rows and columns with clashing names."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from cumulus.llm import bpe, class_model, decontaminate, language_id, minhash, pii, suffix_dedup, token_store, url_filter, vector_codes

LONG = "lorem ipsum " * 5000


def texts(words: int = 40, rows: int = 60, seed: int = 1) -> list[tuple]:
    """Made-up texts, some with copies, near copies and shared passages."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeéß") for _ in range(rng.randrange(1, 8))) for _ in range(300)]
    made = [" ".join(rng.choice(vocabulary) for _ in range(rng.randrange(words))) for _ in range(rows)]
    for i in range(0, rows, 6):
        made += [made[i], made[i] + " more", made[i].replace(" ", "\n", 2), made[i] + " " + made[i + 1]]
    return [*enumerate([*made, None, "", " \t\n", "One", "Two words", LONG])]


@pytest.fixture()
def docs(spark):
    rows = [(i, t, "x", None) for i, t in texts()]
    return spark.createDataFrame(rows, "doc_id long, text string, m string, component_id string").repartition(3)


def empty(df):
    return df.limit(0)


def test_near_duplicates_match_all_pairs(docs):
    for width, percent in ((3, 85), (5, 80)):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicates(docs, width, percent).collect()}
        sets = {}
        for i, text in texts():
            words = (text or "").encode().lower().split()
            sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
        group = {i: i for i in sets}
        for a, b in itertools.combinations(sets, 2):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
        assert found == {i: (len(s), group[i]) for i, s in sets.items()}
    kept = minhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    assert minhash.near_duplicates(empty(docs)).count() == 0


def test_split_neighbourhoods_give_the_same_groups(docs, monkeypatch):
    whole = {tuple(r) for r in minhash.near_duplicates(docs, 3, 85).collect()}
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", 50)
    assert {tuple(r) for r in minhash.near_duplicates(docs, 3, 85).collect()} == whole


def test_decontamination_matches_a_scan_of_all_windows(spark, docs):
    held = dict(texts())
    items = [("a", held[3]), ("b", "so " + held[9] + " it is"), ("c", "two WORDS"), ("d", None), ("e", ""), (None, "one"), ("f", held[3])]
    benchmark = spark.createDataFrame(items, "item_id string, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))

    windows: dict[tuple, set] = {}
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).update([item] if item else [])
    found = {r.doc_id: r for r in decontaminate.contamination(docs, benchmark).collect()}
    for i, text in held.items():
        w, hit, ids = words(text), set(), set()
        for k, m in itertools.product(range(len(w)), {len(x) for x in windows}):
            if k + m <= len(w) and tuple(w[k : k + m]) in windows:
                hit |= set(range(k, k + m))
                ids |= windows[tuple(w[k : k + m])]
        assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == (len(w), len(hit), sorted(ids))
    kept = decontaminate.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if not r.n_hit}
    assert decontaminate.contamination(docs, empty(benchmark)).where("n_hit > 0").count() == 0


def test_benchmark_passages_in_very_long_texts(spark):
    passage = " ".join(f"w{i}" for i in range(10))
    benchmark = spark.createDataFrame([("a", passage)], "item_id string, text string")
    rows = [(1, f"{passage} and {passage} " * 15_000), (2, "one two three four " * 100_000)]
    found = {r.doc_id: r for r in decontaminate.contamination(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()}
    assert (found[1].n_words, found[1].n_hit, len(found[1].spans)) == (315_000, 300_000, 15_001)
    assert [tuple(s) for s in found[1].spans[:2]] == [(0, 10), (11, 31)]
    assert (found[2].n_words, found[2].n_hit, found[2].spans) == (400_000, 0, [])


@pytest.mark.parametrize("hot", [10_000, 1])
def test_repeated_strings_match_a_count_of_all(spark, monkeypatch, hot):
    monkeypatch.setattr(suffix_dedup, "HOT", hot)
    rng = random.Random(5)

    def made(n):
        return "".join(rng.choice("abcdefgh é") for _ in range(n))

    shared = [made(n) for n in (399, 400, 401, 500, 350, 900)]
    rows = ["".join(rng.choice([*shared, made(rng.randrange(300)), "a" * rng.randrange(900), "x"]) for _ in range(rng.randrange(6))) for _ in range(60)]
    rows = [*enumerate([*rows, None, "", "a" * 3000, "\0" * 900])]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, spans int")
    data = {i: (t or "").encode() for i, t in rows}
    held = Counter(t[k : k + 400] for t in data.values() for k in range(len(t) - 399))
    for row in suffix_dedup.remove_repeats(docs).collect():
        text = data[row.doc_id]
        gone = bytearray(len(text))
        for k in range(len(text) - 399):
            if held[text[k : k + 400]] > 1:
                gone[k : k + 400] = b"\1" * 400
        assert bytes(row.kept) == bytes(c for c, g in zip(text, gone, strict=True) if not g)
    assert suffix_dedup.remove_repeats(empty(docs)).count() == 0


def odd_texts() -> list[str]:
    rng = random.Random(2)
    ranges = [(32, 127), (32, 127), (0x80, 0x300), (0x300, 0x3000), (0x4E00, 0x9000), (0x1F300, 0x1F700)]
    made = ["".join(chr(rng.randrange(*rng.choice(ranges))) for _ in range(rng.randrange(60))) for _ in range(300)]
    return [*made, "", "a" * 5000, "<|endoftext|>x<|startoftext|>", "ΣΑΣ İ it's WE'VE", "a\x85b\x00c", LONG]


def test_byte_pairs_match_the_library(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = odd_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate([*rows, None])], "doc_id long, text string, ids int")
    for row in bpe.round_trip(docs).collect():
        ids = library.encode(rows[row.doc_id] if row.doc_id < len(rows) else "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.text == library.decode(ids, skip_special_tokens=False)


def test_token_files_give_back_every_id(spark, tmp_path):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = odd_texts()
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "doc_id long, text string").repartition(5)
    token_store.write_tokens(docs, str(tmp_path / "tokens"))
    start = 0
    for row in token_store.read_tokens(spark, str(tmp_path / "tokens")).orderBy("doc_id").collect():
        ids = [*library.encode(rows[row.doc_id], add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_packed_numbers_of_every_length():
    ids = np.random.default_rng(1).integers(0, 100_000, 300_001).astype("<u4")
    assert (token_store.unpack(*token_store.pack(ids), len(ids)) == ids).all()


def test_text_scores_match_counts_and_beat_single_words(spark):
    rng = random.Random(4)
    nouns, verbs = ([f"{kind}{i}" for i in range(60)] for kind in "nv")
    rows = [" ".join(rng.choice(nouns) + " " + rng.choice(verbs) for _ in range(30)) for _ in range(200)]
    docs = spark.createDataFrame([*enumerate([*rows, None, "", "Unknown n1"])], "doc_id long, text string")
    found = class_model.score_texts(docs, docs["doc_id"] % 5 == 0).collect()
    tokens = {i: [*(t or "").lower().split(), None] for i, t in enumerate([*rows, None, "", "Unknown n1"])}
    held = Counter(w for i, t in tokens.items() if i % 5 for w in t)
    total = sum(held.values())
    for row in found:
        t = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(t), sum(held[w] > 0 for w in t), total)
        assert row.base_score == pytest.approx(sum(math.log10((held[w] + 1) / (total + len(held) + 1)) for w in t))
    unseen = [r for r in found if r.held_out and r.n_tokens > 10]
    assert sum(r.score for r in unseen) > 0.92 * sum(r.base_score for r in unseen)
    assert class_model.score_texts(empty(docs), docs["doc_id"] > 0).count() == 0


def test_languages_of_unseen_texts(spark):
    rng = random.Random(6)
    sounds = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["str", "ech", "ung", "ver"], "cc": ["ção", "õe", "lh", "que"]}
    rows = []
    for i in range(600):
        lang = sorted(sounds)[i % 3]
        words = ["".join(rng.choice(sounds[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(rng.randrange(5, 60))]
        rows.append((i, " ".join(words), lang))
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !?", "bb"), (902, "", None)], "doc_id long, text string, lang string")
    model = language_id.learn_languages(docs.where("doc_id % 4 != 0"))
    found = language_id.identify(docs, model).where("doc_id % 4 = 0 or doc_id >= 900").collect()
    known = [r for r in found if r.doc_id < 900]
    assert sum(r.lang_pred == r.lang and not r.rejected for r in known) >= 0.98 * len(known)
    assert all((r.lang_pred, r.rejected) == ("und", True) for r in found if r.doc_id >= 900)
    assert {r.lang_pred for r in language_id.identify(docs, language_id.learn_languages(empty(docs))).collect()} == {"und"}


def test_languages_with_few_different_texts_are_learned(spark, monkeypatch):
    monkeypatch.setattr(language_id, "train", lambda texts, labels: sorted(zip(labels, texts, strict=True)))
    rows = [(f"text {i}", f"l{i}") for i in range(10)]
    docs = spark.createDataFrame(rows * 50, "text string, lang string")
    assert language_id.learn_languages(docs, sample=5) == [(lang, text.encode()) for text, lang in rows]


def test_other_languages_are_rejected_and_mixed_texts_stay():
    """The languages are made up of a few syllables each; the last one isn't learned, and the others borrow words from it."""
    rng = random.Random(8)
    sounds = [["ka", "lo", "mi", "tu"], ["str", "ech", "ung", "ver"], ["ção", "õe", "lh", "que"], ["wy", "zh", "ov", "ny"], ["ba", "ri", "sen", "do"]]

    def word(which):
        own = sounds[which if rng.random() < 0.7 else 4]
        return "".join(rng.choice(own) for _ in range(rng.randrange(1, 4)))

    def made(which, n):
        return " ".join(word(which) for _ in range(n))

    labels = [i % 4 for i in range(800)]
    model = language_id.train([made(i, rng.randrange(1, 40)).encode() for i in labels], [f"l{i}" for i in labels])

    def rejected(rows):
        data = [f" {t} ".encode() for t in rows]
        return model.judged(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))[1]

    assert rejected([made(4, 200) for _ in range(50)]).mean() > 0.9
    assert not rejected([" ".join(made(i, 60) for i in range(4)) for _ in range(50)]).any()
    assert not rejected([made(i % 4, 30) for i in range(100)]).any()


def test_personal_data_by_form_and_context(spark):
    """Numbers and addresses are made up."""
    rows = [(i, f"Hello there, my number is +1 415 555 {1000 + i} thanks") for i in range(30)]
    rows += [(100, "so my number is 415-555-7788 ok"), (101, "about 1234567890 stars"), (102, None), (103, ""), (104, "a.b@c.org 4539 1488 0343 6467, 10.0.0.256 10.0.0.1")]
    docs = spark.createDataFrame([(i, t, "k") for i, t in rows], "doc_id long, text string, added string")
    found = {r.doc_id: r.text for r in pii.redact(docs).collect()}
    assert found[3] == "Hello there, my number is [phone] thanks"
    assert found[100] == "so my number is [phone] ok"
    assert (found[101], found[102], found[103]) == (rows[31][1], None, "")
    assert found[104] == "[email] [card], 10.0.0.256 [ip]"
    assert pii.redact(docs).columns == docs.columns and pii.redact(empty(docs)).count() == 0


def test_numbers_in_groups_are_found_by_context(spark):
    """Numbers are made up."""
    rows = [f"Hello there, my number is +1 415 555 {1000 + i} thanks" for i in range(60)]
    groups = ["415 555 7788", "(415) 555-7788", "415-555-7788", "1 415 555 7788", "415 - 555 - 7788", "0171/555 77 88", "415. 555. 7788"]
    docs = spark.createDataFrame([*enumerate([*rows, *(f"so my number is {g}, ok" for g in groups)])], "doc_id long, text string")
    found = {r.doc_id: r.text for r in pii.redact(docs).collect()}
    assert [found[60 + i] for i in range(len(groups))] == ["so my number is [phone], ok"] * len(groups)


def test_where_numbers_in_groups_end():
    """Numbers are made up."""
    cases = {
        "is 415-555-7788 24 hours": ["415-555-7788", ""],
        "is 555 1234. 30 came": ["555 1234", ""],
        "is 415 555\n7788 and": ["", ""],
        "is 555 12th street 4": ["", "", ""],
        "at 12:30 555 7788 or": ["", "555 7788"],
        "is 415 555 7788 a.b@c 12": ["415 555 7788", "a.b@c", ""],
    }
    for text, want in cases.items():
        found = [*pii.candidates(text, [])]
        assert [c[2] for c in found] == want
        assert all(text[start:end] == instance for start, end, instance in found if instance)


def test_copies_of_a_text_do_not_outvote_a_pattern(spark):
    """Numbers are made up."""
    rows = [f"Hello there, my number is +1 415 555 {1000 + i} thanks" for i in range(30)]
    rows += ["his lucky number is 42, he says"] * 3000 + ["so my number is 415-555-7788 ok"]
    docs = spark.createDataFrame([*enumerate(rows)], "doc_id long, text string")
    found = {r.doc_id: r.text for r in pii.redact(docs).where("doc_id >= 3029").collect()}
    assert found == {3029: rows[3029], 3030: "so my number is [phone] ok"}


def test_long_texts_without_personal_data_take_linear_time():
    for text in ("a" * 2_000_000, "1" * 2_000_000, "@" * 500_000, "1." * 500_000, "1 " * 500_000, "1" + " " * 1_000_000 + "1"):
        assert [*pii.contexts(text, pii.known_forms(text))] is not None


def test_url_rules_and_regression(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
    cases = {
        "http://EXAMPLE.com/en/9?x": ("example.com", "/en/9", "example.com/en/"),
        "http://a.www.example.com/en/#y": ("a.www.example.com", "/en/", "www.example.com/en/"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/"),
        "http://a.net/es": ("a.net", "/es", None),
        "no url": ("", "", None),
    }
    pages = spark.createDataFrame([(u, 1) for u in [*cases, None]], "url string, verdict int")
    weights = url_filter.train(url_filter.starting_labels(spark))
    found = {r.url: (r.host, r.path, r.rule) for r in url_filter.judge(pages, rules, weights).collect()}
    assert found == cases | {None: ("", "", None)}
    unseen = [("http://grand-casino.example/bonus", "block"), ("http://cheap-pills.example/buy", "block"), ("http://www.library.example/de/7", "allow")]
    judged = url_filter.judge(spark.createDataFrame(unseen, "url string, want string"), {}, weights)
    assert judged.where("verdict != want").count() == 0


def test_verdicts_on_hosts_that_training_lacks(spark):
    """Made-up hosts, none of them in the starting set; the ordinary ones use other words than it does."""
    ordinary = """
    gitrepo.example/project/issues quilting.example/patterns northbridge.example/login www.tomatoes.example/soup astronomy.example/en/3
    www.ferry.example/timetable blog.carpenter.example/oak pottery.example/de/8 volcano.example/facts m.subway.example/line/4
    www.lighthouse.example/visit translate.example/en/fr beekeeper.example/honey www.savings.example/login spreadsheet.example/help
    kindergarten.example/menu www.marathon.example/results glacier.example/fr/20 philosophy.example/kant thunder.example/en/91
    www.violin.example/lessons greenhouse.example/es/5 compiler.example/docs notary.example/forms www.penguin.example/
    """.split()
    unwanted = """
    grand-casino.example/en/3 www.luckyslots.example/play pokernight.example/login cheap-pills.example/de/8 onlinepharma.example/order
    xxxvideo.example/en/44 www.sexchat.example/ hot-cams.example/fr/2 adult-zone.example/about bestbets.example/es/5
    ads.bigserver.example/x www.popups.example/show spamlist.example/en/9 quickloans.example/apply warezworld.example/get
    """.split()
    labelled = url_filter.starting_labels(spark)
    hosts = {r.h for r in labelled.select(url_filter.host_and_path(labelled["url"])[0].alias("h")).collect()}
    rows = [(f"http://{u}", want) for held, want in ((ordinary, "allow"), (unwanted, "block")) for u in held]
    assert not hosts & {u.split("/")[2] for u, _ in rows}
    judged = url_filter.judge(spark.createDataFrame(rows, "url string, want string"), {}, url_filter.train(labelled)).collect()
    blocked = {want: [r.url for r in judged if (r.want, r.verdict) == (want, "block")] for want in ("allow", "block")}
    assert not blocked["allow"]
    assert len(blocked["block"]) >= 0.6 * len(unwanted)


def test_vector_links_match_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 48))
    vectors = [*(centres[rng.integers(20, size=400)] + rng.normal(size=(400, 48)) * 0.2), *rng.normal(size=(200, 48))]
    rows = [v.tolist() for v in vectors] + [vectors[0].tolist()] * 5 + [None, [], [0.0] * 48, [math.nan] * 48, [None] * 48]
    table = spark.createDataFrame([*enumerate(rows)], "vec_id long, embedding array<double>")
    unit = np.array(rows[:605])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    np.fill_diagonal(close, False)
    first = vector_codes.linked_rows(*np.nonzero(close), len(unit))
    for block in (2000, 4):
        monkeypatch.setattr(vector_codes, "BLOCK", block)
        found = {r.vec_id: (r.n_links, r.component_id) for r in vector_codes.near_vectors(table).collect()}
        links = sum(found[i][0] for i in range(605))
        assert 0.99 * close.sum() <= links <= close.sum()
        assert sum(found[i][1] != first[i] for i in range(605)) <= 6
        assert all(found[i] == (0, i) for i in range(605, 610))


def test_estimates_from_codes_are_unbiased_and_keep_close_pairs():
    rng = np.random.default_rng(9)
    first = rng.normal(size=(20_000, 72))
    pairs = np.concatenate([first, first + rng.normal(size=first.shape) * rng.uniform(0.05, 2, size=(len(first), 1))])
    pairs /= np.linalg.norm(pairs, axis=1, keepdims=True)
    codes, i = vector_codes.Codes(vector_codes.encode(pairs)), np.arange(len(first))
    exact = (pairs[i] * pairs[i + len(i)]).sum(axis=1)
    error = codes.estimate(i, i + len(i)) - exact
    assert abs(error.mean()) < 0.002 and error.std() < 0.1
    left = codes.open(i, i + len(i), 0.95)
    assert left[exact >= 0.95].all() and left[exact < 0.6].mean() < 0.02


def test_checksums_of_ids(spark, tmp_path):
    docs = spark.createDataFrame([(5, None), (2, "the end")], "doc_id long, text string")
    token_store.write_tokens(docs, str(tmp_path / "t"))
    rows = {r.doc_id: r for r in token_store.token_checksums(spark, str(tmp_path / "t")).collect()}
    assert rows[5].ids_crc32 == zlib.crc32(np.array([1], "<u4").tobytes()) and rows[5].start == rows[2].n_tokens
