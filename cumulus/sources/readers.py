"""Scans of the raw tables: Parquet or header CSV, with a declared schema
(``cumulus.sources.inference`` finds one for CSV files that have none).

Column pruning and filter pushdown reach the Parquet scan because every
reader returns a plain ``DataFrame`` and no operator ships rows to Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cumulus.sources.schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet dataset per table)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_parquet_files(spark: SparkSession, paths: Sequence[str], schema: StructType) -> DataFrame:
    """Read Parquet files with a declared schema; Parquet columns bind by name."""
    return spark.read.schema(schema).parquet(*paths)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a header CSV file, or a folder of its parts, with every value as text.

    Text may hold quoted separators, doubled quotes and line breaks, so one task reads a
    whole file; large deliveries come in parts. Empty fields are NULL.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .option("multiLine", True)
        .option("escape", '"')
        .csv(path)
    )


def read_csv_file(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read one header CSV file and bind its columns to ``schema`` by header name.

    Spark binds a user schema to CSV columns by position, so files whose
    columns come in another order would silently misalign. Instead the file is
    read as text columns named by its header, and each declared column is
    picked by name and cast. A value that does not parse becomes NULL and is
    flagged in ``_unparsed`` (a list of column names) for the validator.
    Columns missing from the file are NULL.
    """
    raw = read_csv_text(spark, path)
    present = set(raw.columns)
    cols, bad = [], []
    for field in schema.fields:
        if field.name in present:
            text = F.col(f"`{field.name}`")
            typed = text.try_cast(field.dataType) if field.dataType.typeName() != "string" else text
            cols.append(typed.alias(field.name))
            if field.dataType.typeName() != "string":
                bad.append(F.when(text.isNotNull() & (F.trim(text) != "") & typed.isNull(), F.lit(field.name)))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    unparsed = F.filter(F.array(*bad), lambda x: x.isNotNull()) if bad else F.array().cast("array<string>")
    return raw.select(*cols, unparsed.alias("_unparsed"))


def read_csv_shards(spark: SparkSession, paths: Iterable[str], schema: StructType) -> DataFrame:
    """Read several header CSV shards, aligning columns by name, and union them.

    Duplicates are kept: a row delivered twice stays twice.
    """
    frames = [read_csv_file(spark, p, schema) for p in paths]
    return union_shards(frames)


def union_shards(frames: Sequence[DataFrame], by_name: bool = True) -> DataFrame:
    """Append shards, keeping repeats; by column name unless ``by_name`` is False."""
    if not frames:
        raise ValueError("union_shards needs at least one DataFrame")
    if by_name:
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return reduce(DataFrame.union, frames)


def read_delivery(spark: SparkSession, paths: Sequence[str], schema: StructType) -> DataFrame:
    """Read delivered files of one table, Parquet or CSV by extension, aligned by name.

    The result always carries an ``_unparsed`` array column (empty for Parquet,
    whose values are typed at the source).
    """
    frames = []
    parquet = [p for p in paths if not p.lower().endswith(".csv")]
    csvs = [p for p in paths if p.lower().endswith(".csv")]
    if parquet:
        frames.append(
            read_parquet_files(spark, parquet, schema).withColumn(
                "_unparsed", F.array().cast("array<string>")
            )
        )
    frames.extend(read_csv_file(spark, p, schema) for p in csvs)
    return union_shards(frames)
