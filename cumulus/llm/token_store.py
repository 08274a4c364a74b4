"""Token ids in compact binary segments, in ascending doc_id order.

A segment numbers its ids by frequency, so that common ids are small, and stores each
number in one to four bytes. The lengths stand apart from the data: a control byte holds
the lengths of four numbers, and reading is a table lookup for whole arrays at once.

Segments are rows of a Parquet table, which Spark writes to and reads from any store:

- part, seq: place of the segment in the whole order
- doc_ids, counts: for each document its id and its number of tokens
- ranked: the segment's ids, the most frequent first
- control, data: lengths and bytes of the numbers
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulus.llm.bpe import BytePairs, definition
from cumulus.llm.chunks import ChunkEncoder
from cumulus.llm.tables import slices

#: Bytes of text in a segment.
SEGMENT_BYTES = 4 << 20
SEGMENT = "part int, seq int, doc_ids array<long>, counts array<long>, ranked binary, control binary, data binary"
#: Lengths less one of the four numbers that a control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3


class LibraryWords(BytePairs):
    """Merges words with the tokenizers library itself."""

    def __init__(self, rules: str):
        super().__init__(rules)
        self.ends = np.zeros(max(self.tokens) + 1, bool)
        self.ends[self.letter[1]] = True
        for i, token in self.tokens.items():
            self.ends[i] |= token.endswith("</w>")

    def words(self, words: list[bytes]) -> list[bytes]:
        ids = np.array(self.tokenizer.encode(b" ".join(words).decode(), add_special_tokens=False).ids, "<u4")
        ends = (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()
        held = ids.tobytes()
        return [held[i:j] for i, j in zip([0, *ends], ends)]


@lru_cache(maxsize=1)
def encoder(rules: str) -> ChunkEncoder:
    """One encoder for all tasks of a Python process, which remembers what it has encoded."""
    return ChunkEncoder(LibraryWords(rules).chunks)


def pack(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Ranked ids, control bytes and data of an array of token ids."""
    held = np.bincount(ids)
    ranked = np.argsort(-held, kind="stable")[: np.count_nonzero(held)].astype("<u4")
    rank = np.zeros(len(held), "<u4")
    rank[ranked] = np.arange(len(ranked))
    numbers = rank[ids]
    extra = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    control = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    control[: len(ids)] = extra
    control = (control.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    bytes_ = numbers.view(np.uint8).reshape(-1, 4)
    return ranked.tobytes(), control.tobytes(), bytes_[np.arange(4) <= extra[:, None]].tobytes()


def unpack(ranked: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` token ids that ``pack`` stored."""
    extra = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    numbers = np.zeros((n, 4), np.uint8)
    numbers[np.arange(4) <= extra[:, None]] = np.frombuffer(data, np.uint8)
    return np.frombuffer(ranked, "<u4")[numbers.view("<u4").ravel()]


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None, end: int = 1) -> None:
    """Encode whole texts, add the id ``end`` to each, and write segments to the new folder ``path``.

    ``docs`` needs doc_id (whole number) and text; other columns are ignored. A null or
    empty text holds the end id alone. Null ids come first; rows that repeat an id are
    ordered by text.
    """
    rules, last = definition(tokenizer), end.to_bytes(4, "little")

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seq = encoder(rules), TaskContext.get().partitionId(), 0
        for batch in (piece for whole in batches for piece in slices(whole, "text", SEGMENT_BYTES)):
            texts = [ids + last for ids in encode(batch.column("text").to_pylist())]
            packed = pack(np.frombuffer(b"".join(texts), "<u4"))
            row = (part, seq, batch.column("doc_id").to_pylist(), [len(t) // 4 for t in texts], *packed)
            seq += 1
            kinds = (pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), *3 * (pa.binary(),))
            names = ["part", "seq", "doc_ids", "counts", "ranked", "control", "data"]
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(segments, SEGMENT).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read segments back: a row per document with doc_id, start (tokens of all documents
    before it), n_tokens and ids (little-endian unsigned 32-bit integers)."""
    table = spark.read.schema(SEGMENT).parquet(path)
    return _placed(table).mapInArrow(_documents(lambda ids: ids), "doc_id long, start long, n_tokens long, ids binary")


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """As ``read_tokens``, with ids_crc32 (unsigned crc32 of the ids' bytes) in place of ids."""
    table = spark.read.schema(SEGMENT).parquet(path)
    return _placed(table).mapInArrow(_documents(zlib.crc32), "doc_id long, start long, n_tokens long, ids_crc32 long")


def _placed(table: DataFrame) -> DataFrame:
    """Segments with the number of tokens before each. Only one row a part meets in one task."""
    size = F.aggregate("counts", F.lit(0).cast("long"), lambda n, x: n + x)
    sizes = table.select("part", "seq", size.alias("size"))
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("part", before.alias("part_start"))
    within = Window.partitionBy("part").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", "seq", F.coalesce(F.sum("size").over(within), F.lit(0)).alias("seq_start"))
    starts = starts.join(parts, "part").select("part", "seq", (F.col("part_start") + F.col("seq_start")).alias("start"))
    return table.join(starts, ["part", "seq"]).select("start", "doc_ids", "counts", "ranked", "control", "data")


def _documents(value):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                start, doc_ids, counts, *packed = (c[i].as_py() for c in batch.columns)
                ends = np.cumsum(counts)
                ids = unpack(*packed, int(ends[-1]))
                texts = [value(ids[e - n : e].tobytes()) for n, e in zip(counts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(start + ends - counts), pa.array(counts, pa.int64()), pa.array(texts)],
                    ["doc_id", "start", "n_tokens", "ids_crc32" if value is zlib.crc32 else "ids"],
                )

    return read
