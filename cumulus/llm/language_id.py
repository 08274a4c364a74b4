"""Language identification with averaged embeddings of hashed subwords.

The subwords of a text (three and four bytes within a word or at its edge) are hashed to
buckets, each with an embedding; the average embedding goes through a linear softmax.
Both are trained in numpy by stochastic gradient descent on a bounded sample of labelled
documents. A held-back part of the sample sets the temperature of the scores and the
score below which a text is rejected, unless its parts are clearly in known languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.hashing import gram_buckets, joined_bytes
from cumulus.llm.tables import slices

BUCKETS = 1 << 16
DIMENSIONS = 16
GRAMS = (3, 4)
#: Different texts of each language in the training sample, on average.
SAMPLE = 400
#: Share of rightly labelled texts that the rejection score may turn away.
REJECTED = 0.0005
#: Bytes of the parts that a text without a clear winner is judged by, and the mean score of
#: its parts from which it counts as a mix of known languages. Parts of other languages score low too.
PART, MIXED = 100, 0.75
UNKNOWN = "und"
#: Lower-case letters and all bytes beyond ASCII; everything else reads as a space.
_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def subwords(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of subword, where they start and their buckets. Texts need a space at either end."""
    data = _LETTERS[data]
    letter = data != 32
    for n in GRAMS:
        inner = np.ones(max(0, len(data) - n + 1), bool)
        for i in range(1, n - 1):
            inner &= letter[i : i + len(inner)]
        at = np.flatnonzero(inner)
        yield at, gram_buckets(data, n, BUCKETS)[at]


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # a row of class scores for each bucket: embedding times softmax layer
    bias: np.ndarray
    temperature: float = 1.0
    reject_below: float = 0.0

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of each language for each text."""
        total = np.zeros((len(offsets) - 1, len(self.languages)))
        held = np.zeros(len(offsets) - 1)
        for at, bucket in subwords(data):
            first = np.searchsorted(at, offsets)
            n = np.diff(first)
            if n.any():
                total[n > 0] += np.add.reduceat(self.weights[bucket], first[:-1][n > 0], axis=0)
            held += n
        return softmax((total / np.maximum(held, 1)[:, None] + self.bias) / self.temperature)

    def judged(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores of each text, and whether it is rejected: no language wins clearly, neither in the whole nor in its parts."""
        scores = self.scores(data, offsets)
        rejected = scores.max(axis=1) < self.reject_below
        for i in np.flatnonzero(rejected):
            start, end = int(offsets[i]), int(offsets[i + 1])
            cuts = np.linspace(0, end - start, max(1, round((end - start) / PART)) + 1).astype(np.int64)
            rejected[i] = self.scores(data[start:end], cuts).max(axis=1).mean() < MIXED
        return scores, rejected


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(texts: list[bytes], labels: list[str], epochs: int = 4, rate: float = 2.0, piece: int = 256) -> LanguageModel:
    """Fit a model to labelled texts; one text in five is held back for calibration.

    Texts are cut into pieces of ``piece`` subwords, so that short texts count as much.
    """
    languages = sorted(set(labels))
    target = np.array([languages.index(x) for x in labels], np.int64)
    rng = np.random.default_rng(11)
    embedding = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    texts = [b" " + t + b" " for t in texts]
    pieces = []
    for i, text in enumerate(texts):
        if i % 5 or len(texts) < 10:
            found = np.concatenate([b for _, b in subwords(np.frombuffer(text, np.uint8))])
            found = rng.permutation(found)
            pieces += [(found[k : k + piece], target[i]) for k in range(0, len(found), piece)]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        order = rng.permutation(len(pieces))
        for k in range(0, len(order), 64):
            batch = [pieces[j] for j in order[k : k + 64]]
            size = np.array([len(p) for p, _ in batch])
            bucket = np.concatenate([p for p, _ in batch])
            mean = np.add.reduceat(embedding[bucket], np.cumsum(size) - size, axis=0) / size[:, None]
            error = softmax(mean @ layer + bias)
            error[np.arange(len(batch)), [t for _, t in batch]] -= 1
            back = (error @ layer.T / size[:, None]).astype(np.float32)
            layer -= step / len(batch) * (mean.T @ error).astype(np.float32)
            bias -= step / len(batch) * error.sum(axis=0).astype(np.float32)
            np.subtract.at(embedding, bucket, step * np.repeat(back, size, axis=0))
    model = LanguageModel(languages, embedding @ layer, bias)
    held = [i for i in range(len(texts)) if i % 5 == 0 or len(texts) < 10]
    data = np.frombuffer(b"".join(texts[i] for i in held), np.uint8)
    offsets = np.cumsum([0, *(len(texts[i]) for i in held)])
    raw = np.log(np.maximum(model.scores(data, offsets), 1e-30))
    true = (np.arange(len(held)), target[held])
    fits = {t: -np.log(np.maximum(softmax(raw / t)[true], 1e-12)).mean() for t in (0.1, 0.2, 0.4, 0.7, 1.0, 1.5, 2.5)}
    model.temperature = min(fits, key=fits.get)
    right = softmax(raw / model.temperature)[true][raw.argmax(axis=1) == true[1]]
    model.reject_below = min(0.5, float(np.quantile(right, REJECTED))) if len(right) else 0.0
    return model


def learn_languages(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel | None:
    """Fit a model to about ``sample`` different texts of each value of lang, chosen by a hash of the text.

    Rows without text or lang are left out; None if no row is left.
    """
    rows = labelled.where("text is not null and lang is not null")
    held = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.approx_count_distinct("text").alias("n")).collect()}
    if not held:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in held.items() for x in (lang, min(1.0, sample / n))])
    chosen = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)
    picked = rows.where(chosen).select(F.col("text").cast("binary").alias("text"), "lang").distinct().collect()
    picked.sort(key=lambda r: hash_order(r["text"]))
    return train([bytes(r["text"]) for r in picked], [r["lang"] for r in picked]) if picked else None


def hash_order(text: bytes) -> tuple[int, bytes]:
    """An order of texts that depends on nothing but the texts."""
    return int(np.frombuffer(text, np.uint8).astype(np.int64).sum() * 2654435761 % 2**32), bytes(text)


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add lang_pred, score (probability of lang_pred) and rejected to ``docs``.

    A text that is null or has no letter, or any text without a model, is ``und`` with
    score 0 and rejected. Other columns stay, but for earlier ones of these three names.
    """
    new = {"lang_pred": "string", "score": "double", "rejected": "boolean"}
    columns = [c for c in docs.columns if c not in new]
    schema = docs.select(*columns, *[F.lit(None).cast(k).alias(c) for c, k in new.items()]).schema
    if model is None:
        return docs.select(*columns, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    padded = F.when(F.col("text").rlike(r"\p{L}"), F.concat(F.lit(" "), "text", F.lit(" ")).cast("binary"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in (part for whole in batches for part in slices(whole, "_padded", 1 << 20)):
            text = batch.column("_padded")
            scores, rejected = model.judged(*joined_bytes(text))
            known = text.is_valid().to_numpy(zero_copy_only=False)
            best = np.where(known, scores.argmax(axis=1), len(model.languages))
            score = np.where(known, scores.max(axis=1), 0.0)
            out = batch.drop_columns(["_padded"]).append_column("lang_pred", pa.array(names[best], pa.string()))
            out = out.append_column("score", pa.array(score))
            yield out.append_column("rejected", pa.array(~known | rejected))

    return docs.select(*columns, padded.alias("_padded")).mapInArrow(predict, schema)
