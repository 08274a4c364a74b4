"""Near-duplicate vectors by randomised-rotation binary codes.

A vector is turned by a random rotation and stored as a packed code: the signs of its
components, four bits for each component, and the factor that makes the inner product with
another vector's code an unbiased estimate of the true one. Estimates are sums of bit counts.
An estimate and its confidence bound rule a pair out or leave it open, and only vectors with
an open pair are sent on in full, for the exact cosine.

Signs of several rotations are also the keys that bring candidates together. Equal vectors
are folded into one first; large groups are split into pairs of blocks, and a pair that shares
several keys is compared under the first of them only.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.components import components
from cumulus.llm.tables import written

#: Chance at most that a pair just at the threshold shares no key.
MISS = 1e-3
#: Width of the confidence bound, in standard deviations of the estimate.
DEVIATIONS = 6.0
#: Vectors in a block; a task compares two blocks.
BLOCK = 2000
#: Bits for each component of the other vector of an estimate.
DEPTH = 4


def rotation(size: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]


def keys_needed(bits: int, cosine: float) -> int:
    """Keys of ``bits`` signs that a pair at the threshold shares one of, but for ``MISS``."""
    return math.ceil(math.log(MISS) / math.log(1 - (1 - math.acos(cosine) / math.pi) ** bits))


def unit(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Usable rows of a list column and their unit vectors; all must have one length."""
    rows = column.to_pylist()
    usable = [i for i, v in enumerate(rows) if v and None not in v]
    vectors = np.array([rows[i] for i in usable], np.float64).reshape(len(usable), -1)
    with np.errstate(all="ignore"):
        largest = np.abs(vectors).max(axis=1, keepdims=True, initial=0)
        vectors = vectors / largest
        vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    good = np.isfinite(vectors).all(axis=1) if len(usable) else np.zeros(0, bool)
    return np.array(usable, np.int64)[good], vectors[good]


def key_signs(vectors: np.ndarray, count: int) -> np.ndarray:
    """``count`` signs of each vector after random rotations, eight to a byte."""
    size = vectors.shape[1]
    turned = [vectors @ rotation(size, 100 + i) > 0 for i in range(-(-count // size))]
    return np.packbits(np.concatenate(turned, axis=1)[:, :count], axis=1)


def sign_keys(signs: np.ndarray, bits: int, number: int) -> np.ndarray:
    """The ``number`` keys of ``bits`` signs each that a row of packed signs holds."""
    each = np.unpackbits(signs, axis=1, count=bits * number).reshape(len(signs), number, bits)
    return each @ (1 << np.arange(bits, dtype=np.int64))


def encode(vectors: np.ndarray) -> np.ndarray:
    """Codes of unit vectors as rows of 64-bit words: signs, bit planes of the levels, and
    four numbers (factor, lowest component, step between levels, components)."""
    n, size = vectors.shape
    turned = vectors @ rotation(size, 1)
    low = turned.min(axis=1, keepdims=True)
    step = np.maximum((turned.max(axis=1, keepdims=True) - low) / (2**DEPTH - 1), 1e-12)
    # Levels are rounded up or down at random, so that they are right on average.
    level = np.floor((turned - low) / step + np.random.default_rng(2).random(size)).astype(np.uint8)
    bits = np.zeros((n, 1 + DEPTH, -(-size // 64) * 64), bool)
    bits[:, 0, :size] = turned > 0
    for k in range(DEPTH):
        bits[:, 1 + k, :size] = level >> k & 1
    factor = np.abs(turned).sum(axis=1, keepdims=True) / math.sqrt(size)  # inner product of a vector and its signs
    numbers = np.concatenate([factor, low, step, np.full((n, 1), float(size))], axis=1)
    return np.concatenate([np.packbits(bits, axis=2).reshape(n, -1).view(np.uint64), numbers.view(np.uint64)], axis=1)


class Codes:
    """Stored codes and what estimates need."""

    def __init__(self, words: np.ndarray):
        planes = words[:, :-4].reshape(len(words), 1 + DEPTH, -1)
        self.signs, self.levels = planes[:, :1], planes[:, 1:]
        self.factor, self.low, self.step, size = np.ascontiguousarray(words[:, -4:]).view(np.float64).T
        self.size = size[0]
        self.positive = np.bitwise_count(self.signs).sum(axis=(1, 2))
        self.total = self.low * self.size + self.step * self._weighed(self.levels)

    def _weighed(self, planes: np.ndarray) -> np.ndarray:
        return np.bitwise_count(planes).sum(axis=2) @ (2.0 ** np.arange(DEPTH))

    def estimate(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Unbiased estimates of the cosines of the pairs (i, j)."""
        above = self.low[j] * self.positive[i] + self.step[j] * self._weighed(self.signs[i] & self.levels[j])
        return (2 * above - self.total[j]) / math.sqrt(self.size) / self.factor[i]

    def open(self, i: np.ndarray, j: np.ndarray, cosine: float) -> np.ndarray:
        """Which of the pairs (i, j) may have at least this cosine."""
        # Only the part of j at right angles to i disturbs the estimate.
        across = math.sqrt(1 - max(0.0, cosine) ** 2) / math.sqrt(max(1, self.size - 1))
        spread = np.hypot(np.sqrt(np.maximum(0, 1 - self.factor[i] ** 2)) * across, self.step[j] / 2)
        return self.estimate(i, j) + DEVIATIONS * spread / self.factor[i] >= cosine


def linked_rows(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` rows the first row it reaches by the links (i, j)."""
    label = np.arange(n)
    while True:
        old = label.copy()
        np.minimum.at(label, i, old[j])
        np.minimum.at(label, j, old[i])
        label = label[label]
        if (label == old).all():
            return label


def _matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def open_pairs(rows: pa.Table, cosine: float, bits: int, number: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows that the codes leave open, within groups of equal (place, key, low, high),
    which stand together in ``rows``. A pair comes under the first key that it shares."""
    place, key, block, low, high = (rows.column(c).to_numpy() for c in ("place", "key", "block", "low", "high"))
    group = np.cumsum(np.any([np.diff(x, prepend=x[:1]) != 0 for x in (place, key, low, high)], axis=0))
    left = np.searchsorted(group, group, side="right") - np.arange(len(group)) - 1  # rows of the group that follow
    if not left.any():
        return
    codes = Codes(_matrix(rows.column("code"), np.uint64))
    keys = sign_keys(_matrix(rows.column("signs"), np.uint8), bits, number)
    earlier = np.arange(number)
    for step in range(1, left.max() + 1):
        i = np.flatnonzero(left >= step)
        i = i[(low[i] == high[i]) | (block[i] != block[i + step])]
        for k in range(0, len(i), 1 << 15):
            a = i[k : k + (1 << 15)]
            a = a[codes.open(a, a + step, cosine)]
            a = a[~((keys[a] == keys[a + step]) & (earlier < place[a][:, None])).any(axis=1)]
            if len(a):
                yield a, a + step


def exact_links(rows: pa.Table, pairs: Iterator[tuple[np.ndarray, np.ndarray]], cosine: float) -> pa.RecordBatch | None:
    """Links among the open pairs: for each row with any, their number and the first row it reaches."""
    vectors = _matrix(rows.column("vector"), np.float64)
    ids, copies = (rows.column(c).to_numpy() for c in ("id", "copies"))
    close = []
    for i, j in pairs:
        linked = np.einsum("ij,ij->i", vectors[i], vectors[j]) >= cosine
        close.append((i[linked], j[linked]))
    if not close:
        return None
    i, j = (np.concatenate([p[k] for p in close]) for k in (0, 1))
    links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
    some = np.flatnonzero(links)
    root = ids[linked_rows(i, j, len(ids))[some]]
    return pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(links[some].astype(np.int64)), pa.array(root)], ["id", "links", "root"])


def whole_groups(batches: Iterator[pa.RecordBatch], group: list[str]) -> Iterator[pa.Table]:
    """Join and cut sorted batches so that no group is divided."""
    held: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        held = pa.concat_tables([held, pa.Table.from_batches([batch])]) if held else pa.Table.from_batches([batch])
        same = np.all([held.column(c).to_numpy() == held.column(c)[-1].as_py() for c in group], axis=0)
        whole = held.num_rows - int(np.argmin(same[::-1])) if not same.all() else 0
        if whole:
            yield held.slice(0, whole)
        held = held.slice(whole)
    if held:
        yield held


def near_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``.

    ``vectors`` needs vec_id (whole number) and embedding (a list of numbers, of one length
    for all); other columns are ignored. Returns a row for each input row: vec_id, n_links
    (other vectors linked directly) and component_id, the smallest vec_id it can reach.
    Vectors that are null, empty or zero or hold a null or non-finite component, and rows
    without a vec_id, link with nothing. A pair just at the threshold is missed with a chance
    of ``MISS``; one below it is never linked.
    """
    def normal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, found = unit(batch.column("embedding"))
            held = [None] * batch.num_rows
            for i, v in zip(usable.tolist(), found, strict=True):
                held[i] = v.tobytes()
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(held, pa.binary())], ["vec_id", "vector"])

    kind = dict(vectors.dtypes)["vec_id"]
    given = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    rows = written(given.mapInArrow(normal, f"vec_id {kind}, vector binary"), "unit-vectors")
    usable = rows.where("vector is not null and vec_id is not null")
    distinct = usable.groupBy("vector").agg(F.min("vec_id").cast("long").alias("id"), F.count("*").alias("copies"))
    distinct = written(distinct, "distinct-vectors")
    bits = min(30, max(8, math.ceil(math.log2(distinct.count() + 1))))
    number = keys_needed(bits, cosine)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = _matrix(batch.column("vector"), np.float64)
                signs = key_signs(found, bits * number)
                new = [pa.array([x.tobytes() for x in rows], pa.binary()) for rows in (encode(found), signs)]
                each = pa.array(sign_keys(signs, bits, number).tolist(), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("copies"), *new, each], ["id", "copies", "code", "signs", "each"])

    signs = distinct.mapInArrow(coded, "id long, copies long, code binary, signs binary, each array<long>")
    signs = written(signs, "vector-codes")
    spots = signs.select("id", F.posexplode("each").alias("place", "key"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    shared = spots.groupBy("place", "key").agg(F.count("*").alias("n")).where("n > 1").select("place", "key", blocks.alias("blocks"))
    spots = spots.join(shared, ["place", "key"]).withColumn("block", F.pmod(F.hash("id"), "blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    spots = spots.select("id", "place", "key", "block", other)
    spots = spots.select("id", "place", "key", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    group = ["place", "key", "low", "high"]
    members = spots.join(signs.drop("each"), "id").repartition(*group).sortWithinPartitions(*group)

    def undecided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, group):
            some = np.zeros(rows.num_rows, bool)
            for i, j in open_pairs(rows, cosine, bits, number):
                some[i] = some[j] = True
            yield from rows.filter(pa.array(some)).to_batches()

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, group):
            if found := exact_links(rows, open_pairs(rows, cosine, bits, number), cosine):
                yield found

    left = written(members.mapInArrow(undecided, members.schema), "undecided-vectors")
    full = left.join(distinct.select("id", "vector"), "id").repartition(*group).sortWithinPartitions(*group)
    found = written(full.mapInArrow(links, "id long, links long, root long"), "vector-links")
    groups = components(found.where("id != root").select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = distinct.join(counts, "id", "left").join(groups, "id", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")
    )
    linkable = F.col("vec_id").isNotNull() & F.col("component").isNotNull()
    return rows.join(known, "vector", "left").select(
        "vec_id",
        F.when(linkable, F.col("n_links")).otherwise(0).alias("n_links"),
        F.when(linkable, F.col("component")).otherwise(F.col("vec_id")).alias("component_id"),
    )
