"""Structured Streaming over delivered county reports.

Every stream reads new files of a folder (or glob) with the declared schema
and processes each micro-batch in ``foreachBatch``. Progress lives in the
stream's checkpoint; a batch that was running when the job stopped is run
again on restart, so every batch step here is idempotent: it rewrites the
partitions or the batch slot it owns instead of appending blindly. Rows may
arrive late and in any order; results depend only on the set of rows seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cumulus.functions.columns import KEY_COLS, county_key
from cumulus.operators.panel import PANEL_COLUMNS
from cumulus.plans import panel_store
from cumulus.plans.storage import checkpoint_root, exists, read_written
from cumulus.sources.schemas import COUNTY_REPORTS


def file_stream(spark: SparkSession, schema: StructType, source: str, files_per_batch: int | None) -> DataFrame:
    """New files under ``source`` as a stream, ``files_per_batch`` files per batch.

    Each batch rewrites what it touches of the stored tables, which can be all of them. With None,
    a batch takes every file that waits, so catching up costs one rewrite, however many they are.
    """
    limit = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    return spark.readStream.schema(schema).options(**limit).parquet(source)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ------------------------------------------------------------------ upsert


def run_county_upsert(spark: SparkSession, source: str, panel_path: str, checkpoint: str, files_per_batch: int | None = 1) -> DataFrame:
    """Upsert each batch into the stored current panel; returns the panel when caught up."""
    checkpoint_root(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        panel_store.upsert_panel(batch.sparkSession, batch, panel_path)

    _run(file_stream(spark, COUNTY_REPORTS, source, files_per_batch), handle, checkpoint)
    return panel_store.read_panel(spark, panel_path)


# ------------------------------------------------------------------ state sums


SUMS = "state string, date date, counties bigint, county_cases bigint, county_deaths bigint"


def state_sums(panel_rows: DataFrame) -> DataFrame:
    """Per (state, date): panel rows, sum of cases, sum of non-NULL deaths."""
    return panel_rows.groupBy("state", "date").agg(
        F.count(F.lit(1)).alias("counties"),
        F.sum("cases").alias("county_cases"),
        F.sum("deaths").alias("county_deaths"),
    )


def run_state_county_sums(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, files_per_batch: int | None = 1
) -> DataFrame:
    """Keep per-state daily sums of the current county panel.

    Each batch upserts the panel, then recomputes the sums of every state on
    the dates it touched, from the current panel rows of those dates (date
    filters skip row groups, as panel files are sorted by date), and writes
    them over the old sums of those dates; the month partitions of the small
    sums table are rewritten whole. A revision therefore replaces the value it
    revises, also when it moves a county to another state, and a replayed
    batch recomputes the same sums.
    """
    checkpoint_root(spark)
    panel_path, sums_path = f"{out_dir}/panel", f"{out_dir}/sums"
    month = panel_store.PARTITION_COLUMN

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        dates = [r[0] for r in batch.select("date").distinct().collect()]
        if not dates:
            return
        months = sorted({d.replace(day=1) for d in dates})
        panel_store.upsert_panel(s, batch, panel_path)
        current = panel_store.read_panel(s, panel_path, months).where(F.col("date").isin(dates))
        fresh = state_sums(current)
        if exists(s, sums_path):
            kept = s.read.parquet(sums_path).where(F.col(month).isin(months) & ~F.col("date").isin(dates)).drop(month)
            fresh = kept.unionByName(fresh).checkpoint(eager=True)
        (
            fresh.withColumn(month, F.trunc("date", "month"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(month)
            .parquet(sums_path)
        )

    _run(file_stream(spark, COUNTY_REPORTS, source, files_per_batch), handle, checkpoint)
    return read_written(spark, sums_path, f"{SUMS}, {month} date").drop(month)


# ------------------------------------------------------------------ revision log


def revision_entries(rows: DataFrame) -> DataFrame:
    """For each row, the current report among strictly earlier-arrived rows of its county and date.

    The current report among earlier rows is the best one at the latest
    earlier ``loaded_at`` (ties: larger cases, then larger deaths). Rows with
    no earlier row get no entry; exact repeats each get their own entry. All
    rows of a county and date meet once, in one window over their arrival times.
    Other columns of ``rows`` are kept.
    """
    arrival = Window.partitionBy(*KEY_COLS, "date").orderBy(F.unix_micros("loaded_at"))
    earlier = arrival.rangeBetween(Window.unboundedPreceding, -1)
    more = [c for c in rows.columns if c not in PANEL_COLUMNS]
    found = rows.where(F.col("loaded_at").isNotNull()).select(*county_key(), *PANEL_COLUMNS, *more)
    return (
        found.withColumn("prev", F.max(F.struct("loaded_at", "cases", "deaths")).over(earlier))
        .where(F.col("prev").isNotNull())
        .select(
            "fips",
            "state",
            "county",
            "date",
            "loaded_at",
            "cases",
            F.col("prev.cases").alias("prev_cases"),
            F.col("prev.loaded_at").alias("prev_loaded_at"),
            (F.col("cases") - F.col("prev.cases")).alias("delta_cases"),
            *more,
        )
    )


def run_revision_log(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, files_per_batch: int | None = 1, buckets: int = 4
) -> DataFrame:
    """Log every row that revises or repeats an earlier-arrived report.

    Arrivals are kept in a table partitioned by (month, county bucket, batch),
    so a batch reads back only the partitions of the county-dates it carries
    (``buckets`` is fixed for the life of the log). Each batch
    recomputes the entries of the county-dates it touched over all their
    arrivals so far and writes them to its own slot of the log; a late row
    therefore also corrects the entries of rows that arrived before it. The
    log's current content is, per county-date, the last slot that has entries of it:
    a county-date that has entries keeps having some, whatever arrives later. A
    replayed batch rewrites only its own slots.
    """
    checkpoint_root(spark)
    arrivals_path, log_path = f"{out_dir}/arrivals", f"{out_dir}/log"
    touched = F.max("batch_id").over(Window.partitionBy(*county_key(), "date"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        rows = batch.select(*PANEL_COLUMNS).withColumn("month", F.trunc("date", "month"))
        rows = rows.withColumn("bucket", F.pmod(F.xxhash64(*county_key()), F.lit(buckets)).cast("int"))
        rows = rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
        part = F.concat_ws("/", F.col("month").cast("string"), F.col("bucket").cast("string"))
        parts = [r[0] for r in rows.select(part).distinct().collect()]
        if not parts:
            return
        (
            rows.hint("rebalance", "month", "bucket")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("month", "bucket", "batch_id")
            .parquet(arrivals_path)
        )
        history = s.read.parquet(arrivals_path).where(part.isin(parts) & (F.col("batch_id") <= batch_id))
        history = history.select(*PANEL_COLUMNS, touched.alias("batch_id")).where(F.col("batch_id") == batch_id)
        (
            revision_entries(history)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(f"{log_path}/entries")
        )

    _run(file_stream(spark, COUNTY_REPORTS, source, files_per_batch), handle, checkpoint)
    return current_log(spark, log_path)


def current_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Per county-date, the entries written by the last batch that touched it."""
    schema = (
        "fips bigint, state string, county string, date date, loaded_at timestamp, cases bigint, "
        "prev_cases bigint, prev_loaded_at timestamp, delta_cases bigint"
    )
    written = read_written(spark, f"{log_path}/entries", f"{schema}, batch_id bigint")
    last = F.max("batch_id").over(Window.partitionBy(*county_key(), "date"))
    return written.withColumn("last", last).where(F.col("batch_id") == F.col("last")).drop("batch_id", "last")
