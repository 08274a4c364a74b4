"""Summary reports: one grouped aggregate per report instead of one action per figure.

Each report is a single ``agg`` (optionally grouped), so a report over every
state costs one job, and the per-group figures combine partially before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.functions.columns import percent, value_range
from cumulus.operators.joins import state_college_join


def _college_figures(exact: bool = True, rsd: float = 0.05) -> list[Column]:
    distinct = F.count_distinct("college") if exact else F.approx_count_distinct("college", rsd)
    return [
        F.sum("college_cases").alias("total_college_cases"),
        F.max("state_cases").alias("_max_state_cases"),
        distinct.alias("colleges"),
        F.avg("college_cases").cast("double").alias("avg_college_cases"),
        value_range("college_cases").alias("college_cases_range"),
    ]


def _college_report(agg: DataFrame, keys: list[str]) -> DataFrame:
    return agg.select(
        *keys,
        "total_college_cases",
        percent("total_college_cases", "_max_state_cases").alias("percent_of_state_cases"),
        "colleges",
        "avg_college_cases",
        "college_cases_range",
    )


def college_report(college_reports: DataFrame, state_reports: DataFrame, exact: bool = True) -> DataFrame:
    """Five national college figures in one row.

    The percent divides the national sum by the largest single state count
    among the joined rows, by design: it compares the national total with
    the biggest single state.
    """
    rows = state_college_join(college_reports, state_reports)
    return _college_report(rows.agg(*_college_figures(exact)), [])


def college_report_by_state(college_reports: DataFrame, state_reports: DataFrame, exact: bool = True) -> DataFrame:
    """The five college figures for every state at once (one grouped aggregate)."""
    rows = state_college_join(college_reports, state_reports)
    return _college_report(rows.groupBy("state").agg(*_college_figures(exact)), ["state"])


def county_report(county_state_rows: DataFrame, keys: list[str] = ("state", "county")) -> DataFrame:
    """Seven figures per group of county rows joined to their state totals.

    Groups by (state, county) by default; ``keys=['county']`` pools
    same-named counties of different states into one group. The
    figures describe cumulative levels, not daily changes.
    """
    keys = list(keys)
    agg = county_state_rows.groupBy(*keys).agg(
        F.max("cases").alias("max_county_cases"),
        F.max("state_cases").alias("max_state_cases"),
        F.avg("cases").cast("double").alias("avg_county_cases"),
        F.avg("state_cases").cast("double").alias("avg_state_cases"),
        F.stddev_samp("cases").cast("double").alias("stddev_county_cases"),
        F.stddev_samp("state_cases").cast("double").alias("stddev_state_cases"),
    )
    return agg.select(
        *keys,
        "max_county_cases",
        "max_state_cases",
        percent("max_county_cases", "max_state_cases").alias("percent_of_state_cases"),
        "avg_county_cases",
        "avg_state_cases",
        "stddev_county_cases",
        "stddev_state_cases",
    )


def global_aggregates(df: DataFrame, measures: list[str]) -> DataFrame:
    """Whole-table row count and sum, min, max, mean and sample stddev of each measure."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for m in measures:
        aggs += [
            F.sum(m).alias(f"sum_{m}"),
            F.min(m).alias(f"min_{m}"),
            F.max(m).alias(f"max_{m}"),
            F.avg(m).cast("double").alias(f"avg_{m}"),
            F.stddev_samp(m).cast("double").alias(f"stddev_{m}"),
        ]
    return df.agg(*aggs)


def ranked(df: DataFrame, value: str, key: str, k: int = 10, descending: bool = False) -> DataFrame:
    """Top or bottom ``k`` rows by ``value`` (NULL last), ties by ``key``, with rank 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k and a merge of k rows
    per partition; the rank window then runs over at most k rows.
    """
    v = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    order = [v, F.col(key).asc()]
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, value)


def preview(df: DataFrame, order: list[str], n: int = 10) -> DataFrame:
    """First ``n`` rows in ``order``: a bounded top-n, not a full sort and collect."""
    return df.orderBy(*order).limit(n)
