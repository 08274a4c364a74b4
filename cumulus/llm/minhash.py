"""Near-duplicate documents by min-max hashing of word shingles.

Each random permutation of a document's shingles keeps both its smallest and its
largest value: two estimates of the similarity for one evaluation. Values are joined
into bands, and documents that agree in a band are candidates.

Documents with equal shingle sets are folded into one first. Candidates are gathered
into neighbourhoods, and within these the full shingle sets decide. Documents already
linked through others aren't compared again, and shingles that no other document of the
neighbourhood holds bound what a comparison could give, so a large group of near copies
costs about one comparison a member. Large neighbourhoods are split into pairs of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.components import components
from cumulus.llm.hashing import joined_bytes, mixed, word_hashes
from cumulus.llm.tables import slices, small_side, written

#: Signature values in a band.
BAND_ROWS = 6
#: Chance at most that a pair just at the threshold agrees in no band.
MISS = 1e-5
#: Shingles in a block of a neighbourhood; a task holds two blocks.
BLOCK_SHINGLES = 1_000_000


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text. A text with fewer than ``width``
    words has one shingle of them all; a text without words has none."""
    words, at = word_hashes(*joined_bytes(texts))
    odd = [np.uint64(2 * i * 0x9E3779B97F4A7C15 % 2**64 + 1) for i in range(1, width + 1)]

    def joined(n: int, words: np.ndarray) -> np.ndarray:
        h = np.full(max(0, len(words) - n + 1), n, np.uint64)
        for i in range(n):
            h += words[i : len(words) - n + 1 + i] * odd[i]
        return mixed(h)

    runs = joined(width, words)
    return [
        np.unique(runs[i : j - width + 1]) if j - i >= width else joined(j - i, words[i:j]) if j > i else runs[:0]
        for i, j in zip(at[:-1], at[1:], strict=True)
    ]


def band_count(percent: int) -> int:
    return math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** BAND_ROWS))


def band_keys(sets: list[np.ndarray], bands: int) -> np.ndarray:
    """A row of band keys for each non-empty set."""
    rng = np.random.default_rng(7)
    hashes = (bands * BAND_ROWS + 1) // 2
    salts = rng.integers(1, 2**63, hashes, dtype=np.uint64)
    factors = rng.integers(1, 2**63, hashes, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    whole = np.concatenate(sets)
    values = np.empty((2 * hashes, len(sets)), np.uint64)
    for i in range(hashes):
        permuted = (whole ^ salts[i]) * factors[i]
        values[i] = np.minimum.reduceat(permuted, starts)
        values[hashes + i] = np.maximum.reduceat(permuted, starts)
    keys = np.empty((len(sets), bands), np.uint64)
    for b in range(bands):
        key = np.full(len(sets), b + 1, np.uint64)
        for v in values[b :: bands][:BAND_ROWS]:
            key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + v)
        keys[:, b] = key
    return keys


def signatures(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit fingerprint of the shingle set, and its band keys."""
    bands = band_count(percent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            sets = shingle_sets(batch.column("text"), width)
            full = [i for i, s in enumerate(sets) if len(s)]
            rows = np.zeros((len(sets), bands), np.uint64)
            if full:
                rows[full] = band_keys([sets[i] for i in full], bands)
            prints = np.array([[s.sum(), (s * s).sum()] for s in sets], np.uint64).view(np.int64)
            keys = pa.FixedSizeListArray.from_arrays(pa.array(rows.view(np.int64).ravel()), bands)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(prints[:, 0]), pa.array(prints[:, 1]), keys.cast(pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "print_a", "print_b", "bands"],
            )

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    kind = dict(texts.dtypes)["doc_id"]
    return texts.mapInArrow(sign, f"doc_id {kind}, n_shingles long, print_a long, print_b long, bands array<long>")


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the index of the first set it reaches by links of at least
    ``percent`` similarity (intersection over union)."""
    size = np.array([len(s) for s in sets])
    ends = np.cumsum(size)
    distinct, where, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.add.reduceat((held > 1)[where].astype(np.int64), ends - size)
    own = np.split(where, ends[:-1])
    group = np.arange(len(sets))
    mark = np.zeros(len(distinct), bool)
    for i in np.argsort(size - shared, kind="stable"):
        most = np.minimum(shared[i], shared)
        open_ = 100 * most >= percent * (size[i] + size - most)
        mark[own[i]] = True
        while len(rest := np.flatnonzero(open_ & (group != group[i]))):
            j = rest[0]
            open_[j] = False
            both = int(np.count_nonzero(mark[own[j]]))
            if 100 * both >= percent * (size[i] + size[j] - both):
                low, high = sorted((group[i], group[j]))
                group[group == high] = low
        mark[own[i]] = False
    return group


def _confirm(percent: int):
    def confirm(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("id")
        ids = table.column("id").to_numpy()
        group = linked([np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles")], percent)
        moved = group != np.arange(len(ids))
        return pa.table({"a": pa.array(ids[moved], pa.int64()), "b": pa.array(ids[group[moved]], pa.int64())})

    return confirm


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are at least ``percent``
    similar, directly or through others.

    ``docs`` needs doc_id (whole number) and text; other columns are ignored. Returns a
    row for each input row: doc_id, n_shingles and component_id, the smallest doc_id of
    its group. Texts that are null or have no words, and rows without a doc_id, link with
    nothing. Rows that repeat a doc_id are one document.
    """
    signed = written(signatures(docs, width, percent), "signatures")
    linkable = signed.where("n_shingles > 0 and doc_id is not null")
    sets = written(
        linkable.groupBy("print_a", "print_b").agg(
            F.min("doc_id").cast("long").alias("id"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands")
        ),
        "distinct-sets",
    )
    banded = sets.select("id", F.explode("bands").alias("key"))
    buckets = banded.groupBy("key").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1")
    candidates = banded.join(buckets, "key").where("id != b").select(F.col("id").alias("a"), "b").distinct()
    near = components(candidates)

    near = near.join(sets.select("id", "size"), "id")
    blocks = near.groupBy("component").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    near = written(
        near.join(blocks, "component").select("id", "component", "blocks", F.pmod(F.hash("id"), "blocks").alias("block")),
        "neighbourhoods",
    )

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            held = pa.array([s.tobytes() for s in shingle_sets(batch.column("text"), width)], pa.binary())
            yield batch.drop_columns(["text"]).append_column("shingles", held)

    members = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("binary").alias("text"))
    members = members.join(small_side(near), "id").select("id", "component", "blocks", "block", "text")
    members = members.mapInArrow(shingles, "id long, component long, blocks int, block int, shingles binary")
    # A member of a split neighbourhood goes to each pair of blocks that its own block is in.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    pairs = members.select("id", "component", "block", "shingles", other).select(
        "id", "component", "shingles", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    links = pairs.groupBy("component", "low", "high").applyInArrow(_confirm(percent), "a long, b long")
    groups = components(links)

    found = sets.join(groups, "id").select("print_a", "print_b", F.col("component"))
    found = sets.select("print_a", "print_b", "id").join(found, ["print_a", "print_b"], "left")
    found = found.select("print_a", "print_b", F.coalesce("component", "id").alias("component"))
    own = F.col("n_shingles").eqNullSafe(0) | F.col("doc_id").isNull()
    return signed.join(found, ["print_a", "print_b"], "left").select(
        "doc_id", "n_shingles", F.when(own, F.col("doc_id")).otherwise(F.col("component")).alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates.

    All columns stay as they are; documents that link with nothing stay.
    """
    groups = near_duplicates(docs, width, percent)
    gone = written(groups.where("component_id != doc_id").select(F.col("doc_id").alias("gone")).distinct(), "near-copies")
    return docs.join(small_side(gone), docs["doc_id"] == F.col("gone"), "left_anti")
