"""Model rows: a feature array and a 0/1 label per entity, and the seeded hash split."""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.functions.columns import hash_split_is_test


def assemble(df: DataFrame, feature_cols: list[str], key: str = "state", label: str = "label") -> DataFrame:
    """Rows with the label and every feature non-NULL: ``key, features array<double>, label``.

    The key is kept as the row identity and is never a feature; nor is the label.
    """
    complete = df.dropna(how="any", subset=[label, *feature_cols])
    return complete.select(
        key,
        F.array(*[F.col(c).cast("double") for c in feature_cols]).alias("features"),
        F.col(label).cast("int").alias("label"),
    )


def with_split(rows: DataFrame, key: str = "state", seed: int = 42) -> DataFrame:
    """Adds ``is_test``: a seeded hash of the key, so the split is the same for every run and label."""
    return rows.withColumn("is_test", hash_split_is_test(F.col(key), seed))


def split(rows: DataFrame, key: str = "state", seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """(train, test) halves of the model rows."""
    s = with_split(rows, key, seed)
    return s.where(~F.col("is_test")).drop("is_test"), s.where(F.col("is_test")).drop("is_test")


def as_vectors(rows: DataFrame, col: str = "features", out: str = "fv") -> DataFrame:
    """MLlib needs a vector column; convert the array column alongside it."""
    return rows.withColumn(out, array_to_vector(F.col(col)))


def in_order(rows: DataFrame, key: str, n: int, rows_per_partition: int = 50000) -> DataFrame:
    """The ``n`` rows sorted by ``key``, in no more partitions than they fill.

    Each partition is sorted as a whole. If the sorted parts of a wide shuffle were put together
    afterwards, one task would hold the memory of a sort, and of each later step, for every part.
    """
    parts, by = math.ceil(n / rows_per_partition), key if key in rows.columns else "features"
    placed = rows.repartitionByRange(parts, by) if parts > 1 else rows.repartition(1)
    return placed.sortWithinPartitions(by)
