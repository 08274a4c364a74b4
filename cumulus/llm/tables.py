"""Helpers shared by the text operators: written intermediate tables, ASCII folding,
bounded slices of Arrow batches and size-checked broadcasts."""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of text that one Python step works on at a time; a longer text is worked on alone.
SLICE_BYTES = 1 << 20
#: Rows up to which the side of a join is sent to every executor; a larger side is shuffled.
BROADCAST_ROWS = 1_000_000
#: Bytes, counted as JSON, up to which ``light_side`` does so.
BROADCAST_BYTES = 64 << 20
#: Folders of the tables that this process has written.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``, which the driver and all executors share."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return root.rstrip("/")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back: later steps neither recompute
    it nor depend on the executors that made it."""
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/text/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def deleted(table: DataFrame) -> None:
    """Delete a table made by ``written`` that no later step reads."""
    path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
    path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a written table for broadcast when it holds at most ``max_rows`` rows."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def light_side(df: DataFrame) -> DataFrame:
    """Mark a written table for broadcast when neither its rows nor their bytes are many."""
    if df.count() > BROADCAST_ROWS:
        return df
    size = df.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def merged_spans(spans: Column) -> Column:
    """Join the spans (start, end) of an array that overlap or touch."""
    none = F.array().cast("array<struct<start:int,end:int>>")

    def add(done: Column, span: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        joined = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))
        return F.when(last["end"] >= span["start"], joined).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), none, add)


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``column`` (string or binary) holds at most
    ``max_bytes``; a longer value comes alone."""
    start, held = 0, 0
    for i, value in enumerate(batch.column(column)):
        n = value.as_buffer().size if value.is_valid else 0
        if i > start and held + n > max_bytes:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += n
    if batch.num_rows > start:
        yield batch.slice(start)
