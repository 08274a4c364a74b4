"""Vector codes against plain rounds of nearest entries and means."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from cumulus.llm import ball_codes, jobs


def plain(vectors: np.ndarray, parts: int, entries: int, rounds: int):
    """Codes, errors and codebooks when every part is compared with every entry."""
    cut = np.stack(np.split(vectors, parts, axis=1))
    books = cut[:, :entries].copy()
    for again in range(rounds, -1, -1):
        squares = ((cut[:, :, None] - books[:, None]) ** 2).sum(axis=3)
        codes = squares.argmin(axis=2)
        for i in range(parts if again else 0):
            for entry in np.unique(codes[i]):
                books[i, entry] = cut[i, codes[i] == entry].sum(axis=0) // (codes[i] == entry).sum()
    return codes.T, squares.min(axis=2).sum(axis=0), books


@pytest.mark.parametrize("size", [1, 15_000])
def test_codes_match_plain_rounds(spark, size):
    rng = np.random.default_rng(4)
    rows = rng.normal(size=(500, 8)).clip(-1, 1) * size
    rows[100:150] = rows[3]
    rows[20] = rows[3]
    odd = [None, [], [math.nan] * 8, [math.inf] * 8, [None] * 8, [1.0] * 7, [1.0] * 4, [1e30] * 8]
    table = [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(i, v.tolist(), i % 3 or None) for i, v in enumerate(rows)]
    vectors = spark.createDataFrame(table, "vec_id long, embedding array<double>, label int").repartition(5)
    found, books = ball_codes.compress(vectors, entries=32)
    codes, errors, entries = plain(np.floor(rows * 1024).astype(np.int64), 4, 32, 4)
    assert (np.stack([b.entries for b in books]) == entries).all()
    assert {r.vec_id: (list(r.code), r.error) for r in found.collect()} == {i: (codes[i].tolist(), errors[i]) for i in range(500)}


def test_far_entries_are_left_out():
    """Parts in the stable core of their ball keep it without a look at any other entry."""
    entries = np.arange(0, 2000, 10)[:, None] * np.ones((1, 4), np.int64)
    parts = entries.repeat(5, axis=0) + 1
    compared = []
    squares, ball_codes._squares = ball_codes._squares, lambda a, b: compared.append(len(a) * len(b)) or squares(a, b)
    try:
        own = np.arange(200).repeat(5)
        assert (ball_codes.Codebook(entries).nearest(parts, own)[0] == own).all()
        assert compared == [200 * 200]  # only the entries among themselves
        assert (ball_codes.Codebook(entries).nearest(parts, np.maximum(own - 1, 0))[0] == own).all()
        assert sum(compared[2:]) < 10 * len(parts)
    finally:
        ball_codes._squares = squares


def test_fewer_vectors_than_entries_and_none(spark, tmp_path):
    vectors = spark.createDataFrame([(1, [0.5, 1.0, -0.0001, 2.0], 7), (1, [0.5, 1.0, -0.0001, 2.0], None)], "vec_id long, embedding array<float>, label int")
    vectors.write.parquet(str(tmp_path / "embeddings.parquet"))
    books = hashlib.sha256(b"512,512,1024,1024,-1,-1,2048,2048").hexdigest()
    assert [tuple(r) for r in jobs.compressed_vectors(spark, str(tmp_path)).collect()] == [(1, "00000000", 0, 0, books)] * 2
    assert ball_codes.compress(vectors.limit(0))[0].count() == 0
