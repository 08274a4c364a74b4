"""Panel operators: the current county panel, daily changes and the study target.

A county's identity is its fips code, or ``(state, county)`` where fips is
NULL (the per-state "Unknown" rows). Raw rows are first reduced to one per
county and date by a partial aggregate; windows then run on that panel,
partitioned by an entity key (county or state), never global, so one task
holds at most one entity's series: a bounded number of report dates,
however large the table, the hottest state or a flood of copies grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulus.functions.columns import KEY_COLS, county_key

PANEL_COLUMNS = ["date", "county", "state", "fips", "cases", "deaths", "loaded_at"]


def state_rows(state_reports: DataFrame) -> DataFrame:
    """State totals with exact repeats counted once."""
    return state_reports.select("date", "state", "fips", "cases", "deaths").dropDuplicates()


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows identical in every column counted once."""
    return df.dropDuplicates()


def _with_key(df: DataFrame) -> DataFrame:
    return df.select(*county_key(), *[c for c in df.columns])


def keyed_current_panel(county_reports: DataFrame) -> DataFrame:
    """The current panel with its key columns ``k_fips, k_state, k_county`` kept.

    The winner of a (county, date) is the latest ``loaded_at``; ties go to the
    larger cases, then the larger deaths (NULL lowest), then the larger names,
    so the choice never depends on row order. It is the ``max`` of that
    ordered struct per (county key, date): a partial aggregate, so repeats
    and revisions of a group collapse inside each map task before the
    shuffle, and no (county, date), however many copies it has, can load one
    task with them. ``fips`` is emitted from the grouping key (it equals the
    key's fips), so filters on it, such as a join's non-NULL condition, are
    pushed below the aggregate into the scan.
    """
    best = F.max(
        F.struct(
            F.col("loaded_at").alias("a"),
            F.col("cases").alias("b"),
            F.col("deaths").alias("c"),
            F.col("state").alias("d"),
            F.col("county").alias("e"),
        )
    ).alias("w")
    return (
        _with_key(county_reports.select(*PANEL_COLUMNS))
        .groupBy(*KEY_COLS, "date")
        .agg(best)
        .select(
            *KEY_COLS,
            "date",
            F.col("w.e").alias("county"),
            F.col("w.d").alias("state"),
            F.col("k_fips").alias("fips"),
            F.col("w.b").alias("cases"),
            F.col("w.c").alias("deaths"),
            F.col("w.a").alias("loaded_at"),
        )
    )


def current_panel(county_reports: DataFrame) -> DataFrame:
    """Upsert semantics over delivered rows: one row per county key and date.

    The latest-arriving report of each county and date wins (see
    ``keyed_current_panel``); repeats and year-file overlaps collapse to one
    row. The result is independent of row order and batching, and merging the
    same rows again changes nothing.
    """
    return keyed_current_panel(county_reports).select(*PANEL_COLUMNS)


def coded_panel(county_reports: DataFrame, *names: str) -> DataFrame:
    """The current panel of counties with a fips code: ``fips, date, cases, deaths`` and the ``names`` asked for.

    The code alone identifies these counties. Without the other key columns and names that
    nobody reads, less is sorted, spilled and shuffled. Reports win as in ``keyed_current_panel``
    if ``names`` come in its order, state and county.
    """
    best = F.max(F.struct("loaded_at", "cases", "deaths", *names)).alias("w")
    coded = county_reports.where(F.col("fips").isNotNull())
    return coded.groupBy("fips", "date").agg(best).select("fips", "date", *[f"w.{c}" for c in ("cases", "deaths", *names)])


def county_daily_changes(county_reports: DataFrame) -> DataFrame:
    """Per panel row, the change of cases and deaths since the county's previous report.

    NULL on the county's first row or when either value is NULL; negative
    (corrections) and zero changes stay.
    """
    return keyed_daily_changes(county_reports).drop(*KEY_COLS)


def keyed_daily_changes(county_reports: DataFrame) -> DataFrame:
    """The daily changes with the panel's key columns kept, each county's rows together and in order of date."""
    panel = keyed_current_panel(county_reports)
    w = Window.partitionBy(*KEY_COLS).orderBy("date")
    return panel.select(
        *KEY_COLS,
        "fips",
        "state",
        "county",
        "date",
        "cases",
        "deaths",
        (F.col("cases") - F.lag("cases").over(w)).alias("new_cases"),
        (F.col("deaths") - F.lag("deaths").over(w)).alias("new_deaths"),
    )


def county_rolling_changes(county_reports: DataFrame, days: int = 7) -> DataFrame:
    """Per panel row, the mean of daily new cases over the ``days`` calendar days ending with it.

    A day without a report adds nothing, as its cases arrive with the next report.
    NULL until the county has a report from before those days. The windows have the order of
    the daily changes, so rows are sorted once for all of them.
    """
    series = f"PARTITION BY {', '.join(KEY_COLS)} ORDER BY date RANGE BETWEEN"
    first = F.expr(f"min(date) OVER ({series} UNBOUNDED PRECEDING AND CURRENT ROW)")
    total = F.expr(f"sum(new_cases) OVER ({series} {days - 1} PRECEDING AND CURRENT ROW)")
    return keyed_daily_changes(county_reports).select(
        "fips",
        "state",
        "county",
        "date",
        "new_cases",
        F.when(first <= F.date_sub("date", days), total / days).alias("mean_new_cases"),
    )


def state_cases_as_known(county_reports: DataFrame) -> DataFrame:
    """Per calendar month (UTC) and state, county cases as known at the month's end, and as known now.

    A county counts with its latest report date among the rows that had arrived by then;
    ``final_cases`` is what the current panel holds for the same county and date. Each
    county is carried on through months in which nothing arrived. The latest date and its
    winning report are one running maximum per county, over one row for each arrival month.
    """
    arrived = F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int")), "month")
    best = F.max(F.struct("date", "loaded_at", "cases", "deaths", "state", "county"))
    monthly = (
        _with_key(county_reports.select(*PANEL_COLUMNS))
        .groupBy(*KEY_COLS, arrived.alias("month"))
        .agg(best.alias("best"))
    )
    series = Window.partitionBy(*KEY_COLS).orderBy("month")
    known = monthly.select(
        *KEY_COLS, "month", F.lead("month").over(series).alias("until"), F.max("best").over(series).alias("best")
    ).select(*KEY_COLS, "month", "until", "best.date", "best.state", "best.cases")
    now = keyed_current_panel(county_reports).select(*KEY_COLS, "date", F.col("cases").alias("final_cases"))
    same = [known[c].eqNullSafe(now[c]) for c in KEY_COLS] + [known["date"] == now["date"]]
    both = known.join(now, same).select("month", "until", "state", "cases", "final_cases")
    last = county_reports.agg(F.max(arrived).alias("last_month"))
    end = F.coalesce(F.add_months("until", -1), "last_month")
    months = F.explode(F.sequence("month", end, F.expr("interval 1 month")))
    return (
        both.crossJoin(F.broadcast(last))
        .select(months.alias("month"), "state", "cases", "final_cases")
        .groupBy("month", "state")
        .agg(
            F.count(F.lit(1)).alias("counties"),
            F.sum("cases").alias("known_cases"),
            F.sum("final_cases").alias("final_cases"),
        )
        .withColumn("revision", F.col("final_cases") - F.col("known_cases"))
    )


def series_changes(df: DataFrame, entity: list[str], order: str, measures: list[str], prefix: str = "new_") -> DataFrame:
    """Generic first difference of cumulative ``measures`` per entity, ordered by ``order``.

    The first row of each entity gets NULL; gaps between dates are ignored.
    """
    w = Window.partitionBy(*entity).orderBy(order)
    return df.select(
        *df.columns,
        *[(F.col(m) - F.lag(m).over(w)).alias(f"{prefix}{m}") for m in measures],
    )


def state_daily_changes(state_reports: DataFrame) -> DataFrame:
    """Per state row, the change of cases and deaths since the state's previous report."""
    rows = state_rows(state_reports).select("state", "date", "cases", "deaths")
    return series_changes(rows, ["state"], "date", ["cases", "deaths"])


def mean_daily_deaths(state_reports: DataFrame) -> DataFrame:
    """The study target: per state, the mean day-to-day change of cumulative deaths.

    NULL for a state with a single row. The window and the aggregate share
    the partitioning by state, so this is one shuffle.
    """
    return (
        state_daily_changes(state_reports)
        .groupBy("state")
        .agg(F.avg("new_deaths").cast("double").alias("deaths"))
    )


def death_case_change_ratio(state_reports: DataFrame) -> DataFrame:
    """Per state: mean change of deaths, mean change of cases and their ratio."""
    agg = state_daily_changes(state_reports).groupBy("state").agg(
        F.avg("new_deaths").cast("double").alias("mean_new_deaths"),
        F.avg("new_cases").cast("double").alias("mean_new_cases"),
    )
    return agg.select(
        "state",
        "mean_new_deaths",
        "mean_new_cases",
        F.try_divide(F.col("mean_new_deaths"), F.col("mean_new_cases")).alias("ratio"),
    )


def latest_county_totals(county_reports: DataFrame) -> DataFrame:
    """Per county key: reporting span, report days and largest cumulative counts.

    Names are those of the key's latest report date.
    """
    panel = keyed_current_panel(county_reports)
    agg = panel.groupBy(*KEY_COLS).agg(
        F.max_by(F.struct("state", "county"), "date").alias("n"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("days"),
        F.max("cases").alias("max_cases"),
        F.max("deaths").alias("max_deaths"),
    )
    return agg.select(
        F.col("k_fips").alias("fips"),
        F.col("n.state").alias("state"),
        F.col("n.county").alias("county"),
        "first_date",
        "last_date",
        "days",
        "max_cases",
        "max_deaths",
    )
