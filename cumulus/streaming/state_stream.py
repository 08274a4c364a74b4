"""Structured Streaming over delivered state totals: daily changes kept correct
when earlier dates arrive late.

The changes table is partitioned by a hash bucket of the state name. Each
micro-batch reads only the buckets of the states it carries, merges its rows
(exact repeats once), recomputes those states' changes with a window
partitioned by state, and overwrites just those buckets. A late date thus
also updates the change of the state's next reported date. Reruns of a batch
give the same buckets, so restarts neither lose nor double rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators.panel import series_changes
from cumulus.plans.storage import checkpoint_root, exists, read_written
from cumulus.sources.schemas import STATE_REPORTS
from cumulus.streaming.county_stream import _run, file_stream

BUCKETS = 16
CHANGES = "state string, date date, cases bigint, deaths bigint, new_cases bigint, new_deaths bigint, bucket int"


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("state"), F.lit(buckets)).cast("int")


def merge_state_batch(spark: SparkSession, batch: DataFrame, path: str, buckets: int = BUCKETS) -> None:
    """Merge one batch of state rows into the changes table at ``path``."""
    rows = batch.select("state", "date", "cases", "deaths").withColumn("bucket", _bucket(buckets))
    touched = [r[0] for r in rows.select("bucket").distinct().collect()]
    if not touched:
        return
    if exists(spark, path):
        old = spark.read.parquet(path).where(F.col("bucket").isin(touched)).select(
            "state", "date", "cases", "deaths", "bucket"
        )
        rows = old.unionByName(rows)
    merged = series_changes(rows.dropDuplicates(), ["state"], "date", ["cases", "deaths"])
    merged = merged.checkpoint(eager=True)
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(path)
    )


def run_state_daily_changes(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, files_per_batch: int | None = 1
) -> DataFrame:
    """Maintain state daily changes from a stream of state files; returns the table."""
    checkpoint_root(spark)
    path = f"{out_dir}/changes"

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_state_batch(batch.sparkSession, batch, path)

    _run(file_stream(spark, STATE_REPORTS, source, files_per_batch), handle, checkpoint)
    return read_written(spark, path, CHANGES).drop("bucket")
