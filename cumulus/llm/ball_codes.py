"""Compress vectors to short codes with codebooks found by ball k-means.

A vector is cut into equal parts, and each part is replaced by the number of the nearest of
256 codebook entries. An entry and its parts form a ball. By the triangle inequality, another
entry can only be as near to a part as its own when it lies within twice the part's distance
from its own entry. So the ball's radius names the neighbours that matter, parts nearer than
half the way to the closest neighbour (the stable core) skip all work, and the rings between
the half-ways to further neighbours say how many of them each other part is compared with.

Components are whole numbers and all distances exact, so that results don't depend on the
order of rows or sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.tables import deleted, written

PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Vectors are turned into whole numbers as floor(SCALE * x).
SCALE = 1024
#: Greatest size of a scaled component: squared distances of parts of up to 2,048 components then fit in 64 bits.
LARGEST = 1 << 24
#: Components that one step works on.
AT_ONCE = 1 << 20


@dataclass(frozen=True)
class Codebook:
    """Entries for one part of all vectors: a row of whole numbers each."""

    entries: np.ndarray

    def nearest(self, parts: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part (of equally near ones the first) and its squared
        distance. ``own`` is any entry for each part; the nearer it is, the less is compared."""
        entries = self.entries
        size = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0))
        kind = np.float64 if entries.shape[1] * (2 * int(size)) ** 2 < 1 << 53 else np.int64  # the former is faster, and exact up to there
        between = _squares(entries.astype(kind), entries.astype(kind))
        held = _from_own(parts, entries, own)
        found, least = own.copy(), held.copy()
        by_ball = np.argsort(own, kind="stable")
        balls, first = np.unique(own[by_ball], return_index=True)
        for ball, members in zip(balls, np.split(by_ball, first[1:]), strict=True):
            near = np.argsort(between[ball], kind="stable")
            # An entry at distance d matters from d / 2 on, where it may also tie; the ball itself is the first.
            ring = np.searchsorted(between[ball][near], 4 * held[members], side="right")
            for low, high in _rings(ring.max(initial=0)):
                which = members[(ring > low) & (ring <= high)]
                if len(which):
                    candidates = np.sort(near[:high])
                    squares = _squares(parts[which].astype(kind), entries[candidates].astype(kind))
                    at = squares.argmin(axis=1)
                    found[which], least[which] = candidates[at], squares[np.arange(len(which)), at]
        return found, least

    def moved(self, counts: np.ndarray, sums: np.ndarray) -> Codebook:
        """Entries at the means of their parts, rounded down; those without parts stay."""
        return Codebook(np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], self.entries))


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of ``a`` and ``b``."""
    return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)


def _from_own(parts: np.ndarray, entries: np.ndarray, own: np.ndarray) -> np.ndarray:
    away = parts - entries[own]
    return (away * away).sum(axis=1)


def _rings(most: int) -> Iterator[tuple[int, int]]:
    """Bounds of rings by the number of entries that matter; one is the ball's own (the stable core)."""
    low = 1
    while low < most:
        yield low, 2 * low
        low *= 2


def whole_numbers(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """The rows with usable vectors: vec_id, label and the vector as whole numbers."""
    x = F.transform("embedding", lambda v: F.floor(v.cast("double") * scale))
    usable = F.forall("embedding", lambda v: v.isNotNull() & (F.abs(v.cast("double")) * scale < LARGEST))
    return vectors.where(F.col("embedding").isNotNull() & usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), x.alias("vector")
    )


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _assign(rows: DataFrame, books: list[Codebook], width: int) -> DataFrame:
    """Move every part to its nearest entry, beginning at the one it had. Each batch also
    leaves, in one of its rows, how many parts came to each entry and their sums."""
    step = width // len(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at_once = max(1, AT_ONCE // width)
        for batch in (b.slice(i, at_once) for b in batches for i in range(0, b.num_rows, at_once)):
            vectors = _matrix(batch.column("vector"), width)
            codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(-1, len(books)).astype(np.int64)
            error, totals = np.zeros(len(vectors), np.int64), []
            for i, book in enumerate(books):
                parts = vectors[:, i * step : (i + 1) * step]
                codes[:, i], away = book.nearest(parts, codes[:, i])
                error += away
                order = np.argsort(codes[:, i], kind="stable")
                entry, first = np.unique(codes[order, i], return_index=True)
                sums = np.add.reduceat(parts[order], first, axis=0).tolist()
                counts = np.diff([*first, len(order)]).tolist()
                totals += [{"part": i, "entry": e, "n": n, "sums": s} for e, n, s in zip(entry.tolist(), counts, sums, strict=True)]
            held = [totals] + [None] * (batch.num_rows - 1)
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in ("vec_id", "label", "vector")),
                    pa.array([bytes(c) for c in codes.astype(np.uint8)], pa.binary()),
                    pa.array(error),
                    pa.array(held, pa.list_(kinds)),
                ],
                ["vec_id", "label", "vector", "code", "error", "totals"],
            )

    kinds = pa.struct([("part", pa.int32()), ("entry", pa.int32()), ("n", pa.int64()), ("sums", pa.list_(pa.int64()))])
    schema = "vec_id long, label string, vector array<long>, code binary, error long, totals array<struct<part:int,entry:int,n:long,sums:array<long>>>"
    return rows.select("vec_id", "label", "vector", "code").mapInArrow(run, schema)


def _moved(rows: DataFrame, books: list[Codebook]) -> list[Codebook]:
    """Codebooks at the means of their parts. One row for each entry reaches the driver."""
    t = rows.where("totals is not null").select(F.explode("totals").alias("t")).select("t.*")
    width = books[0].entries.shape[1]
    sums = [F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(width)]
    counts = np.zeros((len(books), len(books[0].entries)), np.int64)
    total = np.zeros((*counts.shape, width), np.int64)
    for part, entry, n, *held in t.groupBy("part", "entry").agg(F.sum("n"), *sums).collect():
        counts[part, entry], total[part, entry] = n, held
    return [book.moved(n, s) for book, n, s in zip(books, counts, total, strict=True)]


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, list[Codebook]]:
    """Codes for all vectors of a table (vec_id, embedding, label; other columns are ignored).

    Returns the rows (vec_id, label, code with a byte for each part, error: the squared
    distances between parts and their entries) and the codebooks. The codebooks start as
    the vectors with the least ids, of equal ids the least vectors.

    Left out are rows whose vector is null or empty or holds null, NaN, infinite or huge
    components (16,384 and more), whose length is no multiple of ``parts``, or differs from
    that of the first vector left. Repeated rows each keep their place; an empty table gives
    no rows.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte for each part, so at most 256 entries")
    rows = whole_numbers(vectors).where((F.size("vector") > 0) & (F.size("vector") % parts == 0))
    rows = written(rows.withColumn("code", F.lit(bytes(parts))), "whole-vectors")
    lead = rows.orderBy("vec_id", "vector").select(F.size("vector").alias("n")).first()
    width = lead.n if lead else parts
    same = F.size("vector") == width
    first = [r.vector for r in rows.where(same).orderBy("vec_id", "vector").select("vector").limit(entries).collect()]
    start = np.array(first, np.int64).reshape(len(first), parts, width // parts)
    books = [Codebook(start[:, i]) for i in range(parts)]
    for again in range(rounds, -1, -1):
        done = written(_assign(rows.where(same), books, width), "vector-codes")
        deleted(rows)
        rows = done
        if again and first:
            books = _moved(rows, books)
    return rows.select("vec_id", "label", "code", "error"), books


def digest(books: list[Codebook]) -> str:
    """SHA-256 of all entries' components in decimal, joined by commas."""
    return hashlib.sha256(",".join(str(x) for b in books for x in b.entries.ravel().tolist()).encode()).hexdigest()
