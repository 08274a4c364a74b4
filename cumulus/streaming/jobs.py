"""Stream jobs over a data set folder: each takes ``(spark, base_dir)``.

The delivered table file is the stream's source (matched by a glob, so the
folder holding it may gain further files); each job runs until it has caught
up (``availableNow``), with all waiting files in one batch, and returns its maintained table. Outputs and stream
checkpoints live under the session's checkpoint folder, so a rerun resumes
from the recorded progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cumulus.plans.reference_sql import CURRENT_PANEL_CTE, with_ctes
from cumulus.plans.storage import job_dir
from cumulus.streaming import county_stream as cs
from cumulus.streaming import state_stream as ss


def _source(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}*.parquet"


def stream_county_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current county panel kept up to date from the county reports stream."""
    out = job_dir(spark, "stream_county_upsert", base_dir)
    return cs.run_county_upsert(spark, _source(base_dir, "county_reports"), f"{out}/panel", f"{out}/_checkpoint", None)


def stream_state_daily_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """State daily changes, corrected when an earlier date arrives late."""
    out = job_dir(spark, "stream_state_daily_changes", base_dir)
    return ss.run_state_daily_changes(spark, _source(base_dir, "state_reports"), out, f"{out}/_checkpoint", None)


def stream_county_revision_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log of rows that revise or repeat an earlier-arrived county report."""
    out = job_dir(spark, "stream_county_revision_log", base_dir)
    return cs.run_revision_log(spark, _source(base_dir, "county_reports"), out, f"{out}/_checkpoint", None)


def stream_state_county_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state and date, sums of current county cases and deaths."""
    out = job_dir(spark, "stream_state_county_sums", base_dir)
    return cs.run_state_county_sums(spark, _source(base_dir, "county_reports"), out, f"{out}/_checkpoint", None)


# Reference SQL (DuckDB) of the final results once every row has arrived.

REVISION_LOG_SQL = """
WITH r AS (SELECT *, CASE WHEN fips IS NULL THEN state END AS ks,
                     CASE WHEN fips IS NULL THEN county END AS kc FROM county_reports),
g AS (SELECT fips, ks, kc, date, loaded_at, cases AS bc FROM (
        SELECT *, row_number() OVER (PARTITION BY fips, ks, kc, date, loaded_at
                                     ORDER BY cases DESC NULLS LAST, deaths DESC NULLS LAST) AS rn FROM r) t
      WHERE rn = 1),
p AS (SELECT *, lag(bc) OVER w AS prev_cases, lag(loaded_at) OVER w AS prev_loaded_at
      FROM g WINDOW w AS (PARTITION BY fips, ks, kc, date ORDER BY loaded_at))
SELECT r.fips, r.state, r.county, r.date, r.loaded_at, r.cases, p.prev_cases, p.prev_loaded_at,
       r.cases - p.prev_cases AS delta_cases
FROM r JOIN p ON r.fips IS NOT DISTINCT FROM p.fips AND r.ks IS NOT DISTINCT FROM p.ks
             AND r.kc IS NOT DISTINCT FROM p.kc AND r.date = p.date AND r.loaded_at = p.loaded_at
WHERE p.prev_loaded_at IS NOT NULL
"""

STATE_COUNTY_SUMS_SQL = with_ctes(CURRENT_PANEL_CTE) + """
SELECT state, date, count(*) AS counties, CAST(sum(cases) AS BIGINT) AS county_cases,
       CAST(sum(deaths) AS BIGINT) AS county_deaths
FROM panel GROUP BY state, date
"""
