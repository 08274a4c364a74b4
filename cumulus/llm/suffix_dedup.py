"""Remove byte strings that repeat anywhere in a corpus, with a sampled suffix array.

A string of ``LENGTH`` bytes picks as its anchor the least hashed spot among its first
``SPREAD``, so that equal strings pick the same spot. Only suffixes that start at anchors are kept,
with the bytes before them that their strings need. Anchors whose next bytes occur once are
dropped, and anchors in equal surroundings are counted together and repeat as a whole.

The suffixes left, each in surroundings of its own, are range-partitioned by their leading
bytes with sampled splitters. Suffixes with equal leading bytes stay together, so no match
crosses a boundary. Each bucket is sorted by multikey quicksort, forwards from the anchor and
backwards before it, and two strings are equal where both orders agree for long enough.

An anchor with very many surroundings would fill a bucket of its own. Each of its strings
becomes a key instead, and keys are counted, which combines within each task first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.hashing import RangeHashes, joined_bytes, mixed
from cumulus.llm.tables import deleted, light_side, merged_spans, slices, written

LENGTH = 400
SPREAD = 128
#: Strings worked on at a time; positions within them fit in the low bits of a key.
BLOCK = 1 << 22
#: Different surroundings of one anchor beyond which its strings are counted as keys.
HOT = 10_000


def anchors(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Columns (text, at, first, last): anchors and the runs of string starts that pick them.

    All positions count from the start of ``data``, which holds texts one after another.
    """
    found = []
    starts_end = np.maximum(offsets[:-1], offsets[1:] - LENGTH + 1)
    for begin in range(0, len(data), BLOCK):
        piece = data[begin : begin + BLOCK + SPREAD + 8]
        valid = np.zeros(min(BLOCK, len(data) - begin) + 1, np.int8)
        low = np.clip(offsets[:-1] - begin, 0, len(valid) - 1)
        high = np.clip(starts_end - begin, 0, len(valid) - 1)
        np.add.at(valid, low, 1)
        np.subtract.at(valid, high, 1)
        valid = np.cumsum(valid[:-1]).astype(bool)
        if not valid.any():
            continue
        size = -(-(len(valid) + SPREAD) // SPREAD) * SPREAD
        key = np.full(size, 2**63, np.uint64)
        code = np.zeros(max(0, min(size, len(piece) - 7)), np.uint64)
        for i in range(8):
            code = code << np.uint64(8) | piece[i : i + len(code)]
        key[: len(code)] = (mixed(code) >> np.uint64(24)) << np.uint64(23) | np.arange(len(code), dtype=np.uint64)
        rows = key.reshape(-1, SPREAD)
        ahead = np.minimum.accumulate(rows, axis=1).ravel()
        back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        least = np.minimum(back[: len(valid)], ahead[SPREAD - 1 : SPREAD - 1 + len(valid)])
        at = (least & np.uint64(2**23 - 1)).astype(np.int64)
        new = np.diff(at, prepend=-1) != 0
        new[1:] |= ~valid[:-1]
        new[np.clip(offsets[:-1] - begin, 0, len(new) - 1)] = True
        first = np.flatnonzero(new & valid)
        end = np.flatnonzero(np.append(new[1:] | ~valid[1:], True) & valid)
        found.append(np.stack([at[first], first, end]) + begin)
    found = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    return np.vstack([np.searchsorted(offsets, found[1], side="right") - 1, found])


def scan(docs: DataFrame) -> DataFrame:
    """Anchors of all texts: doc_id, at, low and high (least and greatest offset of the anchor in
    a string), core and around (hashes of the bytes that all its strings share, and of all their bytes)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            data, offsets = joined_bytes(batch.column("text"))
            text, at, first, last = anchors(data, offsets)
            if not len(at):
                continue
            hashes = RangeHashes(data)
            core = hashes.of(at, at + LENGTH - SPREAD + 1)
            around = mixed(hashes.of(first, last + LENGTH) + (at - first).astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(text)),
                    *(pa.array(x.astype(np.int32)) for x in (at - offsets[text], at - last, at - first)),
                    *(pa.array(x.view(np.int64)) for x in (core, around)),
                ],
                ["doc_id", "at", "low", "high", "core", "around"],
            )

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, at int, low int, high int, core long, around long"
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(find, schema)


def multikey_sort(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows of bytes by multikey quicksort, eight bytes at a time.

    Only rows that tie so far are sorted by the next eight bytes. Returns the order and the
    number of leading bytes that each row has in common with the one before it.
    """
    words = np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8))).view(">u8").astype(np.uint64)
    order = np.arange(len(rows))
    group = np.zeros(len(rows), np.int64)  # rows that tie so far have the same number
    open_ = order.copy()  # places in the order that still tie with a neighbour
    for word in words.T:
        if not len(open_):
            break
        value = word[order[open_]]
        by = np.lexsort((value, group[open_]))
        order[open_], value = order[open_[by]], value[by]
        same = np.zeros(len(open_), bool)
        same[1:] = (value[1:] == value[:-1]) & (group[open_[1:]] == group[open_[:-1]])
        group[open_] = open_[np.maximum.accumulate(np.where(same, 0, np.arange(len(open_))))]
        open_ = open_[same | np.append(same[1:], False)]
    common = np.zeros(len(rows), np.int64)
    if len(rows) > 1:
        differ = rows[order[1:]] != rows[order[:-1]]
        common[1:] = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])
    return order, common


def repeated(after: np.ndarray, before: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Which strings occur in more than one row: a row for each suffix, a column for each offset.

    ``after`` holds the bytes from the anchor on, ``before`` those before it, last first.
    """
    (order_a, common_a), (order_b, common_b) = multikey_sort(after), multikey_sort(before)
    found = np.zeros((len(after), before.shape[1] + 1), bool)
    class_a, class_b = np.empty(len(after), np.int64), np.empty(len(after), np.int64)
    for back in range(found.shape[1]):
        which = np.flatnonzero((low <= back) & (back <= high))
        if len(which) > 1:
            class_a[order_a] = np.cumsum(common_a < LENGTH - back)
            class_b[order_b] = np.cumsum(common_b < back)
            _, same, held = np.unique(class_a[which] * (len(after) + 1) + class_b[which], return_inverse=True, return_counts=True)
            found[which, back] = held[same] > 1
    return found


def _with_spots(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.join(light_side(wanted), "doc_id")


def _suffixes(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Cut the wanted suffixes from texts. ``shared`` holds the bytes that all strings of a row share."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            out = []
            for doc, text, spots in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "spots")), strict=True):
                for s in spots:
                    at, low, high = s["at"], s["low"], s["high"]
                    after, before = text[at : at - low + LENGTH], text[at - high : at][::-1]
                    out.append((doc, at, low, high, s["whole"], after[: LENGTH - SPREAD + 1], after, before))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(zip(*out), kinds, strict=True)], schema=kinds)

    rest = [(n, pa.int32()) for n in ("at", "low", "high")] + [("whole", pa.bool_())] + [(n, pa.binary()) for n in ("shared", "after", "before")]
    kinds = pa.schema([("doc_id", pa.int64()), *rest])
    schema = "doc_id long, at int, low int, high int, whole boolean, shared binary, after binary, before binary"
    return _with_spots(docs, wanted).mapInArrow(cut, schema)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(x.ljust(width, b"\0") for x in column.to_pylist()), np.uint8).reshape(-1, width)


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated stretches (doc_id, start, end) among the suffixes of one bucket."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    bucket = pa.Table.from_batches(held)
    at, low, high = (np.array(bucket.column(c)) for c in ("at", "low", "high"))
    found = repeated(_matrix(bucket.column("after"), LENGTH), _matrix(bucket.column("before"), SPREAD - 1), low, high)
    found[np.array(bucket.column("whole"))] = False
    edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    (row, first), (_, end) = np.nonzero(edge == 1), np.nonzero(edge == -1)
    start, stop = at[row] - end + 1, at[row] - first + LENGTH
    yield pa.RecordBatch.from_arrays(
        [bucket.column("doc_id").combine_chunks().take(pa.array(row)), pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32))],
        ["doc_id", "start", "end"],
    )


def _strings(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """A row (doc_id, core, key, start) for every string of the wanted anchors; equal strings have equal keys."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            data, offsets = joined_bytes(batch.column("text"))
            hashes = RangeHashes(data)
            for doc, begin, spots in zip(batch.column("doc_id").to_pylist(), offsets.tolist(), batch.column("spots").to_pylist(), strict=False):
                starts = [np.arange(s["at"] - s["high"], s["at"] - s["low"] + 1) for s in spots]
                cores = np.repeat([s["core"] for s in spots], [len(x) for x in starts])
                start = np.concatenate(starts)
                key = hashes.of(begin + start, begin + start + LENGTH).view(np.int64)
                columns = np.full(len(start), doc), cores, key, start.astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "core", "key", "start"])

    return _with_spots(docs, wanted).mapInArrow(hashed, "doc_id long, core long, key long, start int")


def repeats(docs: DataFrame) -> DataFrame:
    """Spans of UTF-8 bytes covered by a string of ``LENGTH`` bytes that also starts elsewhere.

    ``docs`` needs doc_id (a whole number, unique) and text; other columns are ignored.
    Returns doc_id and spans (start, end; in order, apart) for documents that have any.
    Null and short texts have none; rows without a doc_id are left out.
    """
    docs = docs.where("doc_id is not null")
    every = written(scan(docs), "anchors")
    again = written(every.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core"), "repeated-cores")
    spots = written(every.join(again, "core"), "repeated-anchors")
    deleted(every)
    deleted(again)
    surroundings = spots.groupBy("core", "around").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "at", "low", "high")).alias("spot")
    )
    surroundings = written(surroundings, "surroundings")

    whole = spots.join(surroundings.where("n > 1").select("core", "around"), ["core", "around"])
    whole = whole.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.col("at") - F.col("high")).alias("start"), (F.col("at") - F.col("low") + LENGTH).alias("end")
    )
    several = surroundings.groupBy("core").agg(F.count("*").alias("different")).where("different > 1")
    several = surroundings.join(written(several, "cores-in-several"), "core")
    spot = F.struct("spot.at", "spot.low", "spot.high", (F.col("n") > 1).alias("whole"), "core")

    def wanted(rows: DataFrame, name: str) -> DataFrame:
        return written(rows.groupBy(F.col("spot.doc_id").cast("long").alias("doc_id")).agg(F.collect_list(spot).alias("spots")), name)

    few = wanted(several.where(F.col("different") <= HOT), "wanted-suffixes")
    partly = _suffixes(docs, few).repartitionByRange("shared").mapInArrow(_match, "doc_id long, start int, end int")
    found = whole.unionByName(partly)
    many = wanted(several.where(F.col("different") > HOT), "wanted-strings")
    if not many.isEmpty():
        strings = written(_strings(docs, many), "strings")
        keys = written(strings.groupBy("core", "key").agg(F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-strings")
        keyed = strings.join(light_side(keys), ["core", "key"])
        found = found.unionByName(keyed.select("doc_id", "start", (F.col("start") + LENGTH).alias("end")))
    found = found.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return found.select("doc_id", merged_spans(F.col("spans")).alias("spans"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Add spans and kept, the bytes of text outside them, to ``docs``, in place of earlier
    columns of these names. Null texts count as empty."""
    columns = [c for c in docs.columns if c not in ("spans", "kept")]
    found = light_side(written(repeats(docs), "repeats")).withColumnRenamed("doc_id", "_doc_id")
    rows = docs.select(*columns).join(found, F.col("doc_id") == F.col("_doc_id"), "left").drop("_doc_id")
    rows = rows.withColumn("spans", F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")))
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    ends = F.concat(F.transform("spans", lambda s: s["start"]), F.array(F.octet_length(data)))
    starts = F.concat(F.array(F.lit(0)), F.transform("spans", lambda s: s["end"]))
    kept = F.transform(
        F.arrays_zip(starts.alias("a"), ends.alias("b")), lambda s: F.hex(F.substring(data, s["a"] + 1, s["b"] - s["a"]))
    )
    return rows.withColumn("kept", F.when(F.size("spans") == 0, data).otherwise(F.unhex(F.array_join(kept, ""))))
