"""Data-quality audits of the raw deliveries and of the current panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulus.functions.columns import KEY_COLS, county_key
from cumulus.operators.panel import distinct_rows, state_rows


def repeated_county_reports(county_reports: DataFrame) -> DataFrame:
    """County keys and dates delivered more than once.

    ``distinct_cases = 1`` marks pure repeats, above 1 revisions. Names are
    those of the latest-arriving row of the group.

    Repeated groups are a small share of all (county, date) groups, so a
    cheap partial count finds them first, and the exact distinct counts run
    only over the rows of those groups (a semi-join that adaptive execution
    can broadcast once it has measured the repeated keys).
    """
    keyed = county_reports.select(*county_key(), *county_reports.columns)
    grp = [*KEY_COLS, "date"]
    repeated = keyed.groupBy(*grp).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).drop("_n")
    rows = keyed.join(repeated, [keyed[c].eqNullSafe(repeated[c]) for c in grp], "left_semi")
    agg = rows.groupBy(*grp).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("cases").alias("distinct_cases"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
        F.count_distinct("source_file").alias("files"),
        F.max_by(F.struct("state", "county"), "loaded_at").alias("n"),
    )
    return agg.select(
        F.col("k_fips").alias("fips"),
        F.col("n.state").alias("state"),
        F.col("n.county").alias("county"),
        "date",
        "rows",
        "distinct_cases",
        "first_loaded",
        "last_loaded",
        "files",
    )


def negative_changes(daily_changes: DataFrame) -> DataFrame:
    """Rows where a cumulative count fell below the previous report (corrections)."""
    return daily_changes.where((F.col("new_cases") < 0) | (F.col("new_deaths") < 0))


def distinct_codes(county_reports: DataFrame) -> DataFrame:
    """Each non-NULL county code once."""
    return county_reports.select("fips").where(F.col("fips").isNotNull()).distinct()


def survey_coverage_gaps(county_reports: DataFrame, mask_survey: DataFrame) -> DataFrame:
    """Codes with reports but no survey (``no_survey``) and survey codes without reports.

    Two anti-joins over the distinct code sets; no code appears twice.
    """
    reported = distinct_codes(county_reports)
    surveyed = mask_survey.select(F.col("COUNTYFP").alias("fips")).where(F.col("fips").isNotNull()).distinct()
    no_survey = reported.join(surveyed, "fips", "left_anti").withColumn("gap", F.lit("no_survey"))
    no_reports = surveyed.join(reported, "fips", "left_anti").withColumn("gap", F.lit("no_reports"))
    return no_survey.unionByName(no_reports)


def _normalised(c) -> F.Column:
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def college_state_mismatches(college_reports: DataFrame, state_reports: DataFrame) -> DataFrame:
    """College rows whose state name matches no state exactly, flagged if a trimmed,
    case-folded form would match.
    """
    names = state_reports.select("state").where(F.col("state").isNotNull()).distinct()
    folded = names.select(_normalised(F.col("state")).alias("_norm")).distinct().withColumn("_hit", F.lit(True))
    colleges = distinct_rows(college_reports)
    unmatched = colleges.join(names, "state", "left_anti")
    return (
        unmatched.withColumn("_norm", _normalised(F.col("state")))
        .join(folded, "_norm", "left")
        .select(
            "date",
            "state",
            "college",
            "ipeds_id",
            F.coalesce(F.col("_hit"), F.lit(False)).alias("near_match"),
        )
    )


def state_county_reconciliation(panel: DataFrame, state_reports: DataFrame) -> DataFrame:
    """Per (state, date) on either side: panel row count and case sum vs. the state's cases."""
    sums = panel.groupBy("state", "date").agg(
        F.count(F.lit(1)).alias("counties"), F.sum("cases").alias("county_cases")
    )
    states = state_rows(state_reports).select("state", "date", F.col("cases").alias("state_cases"))
    return sums.join(states, ["state", "date"], "full_outer").select(
        "state",
        "date",
        "counties",
        "county_cases",
        "state_cases",
        (F.col("state_cases") - F.col("county_cases")).alias("difference"),
    )


def state_reporting_gaps(state_reports: DataFrame) -> DataFrame:
    """Each date without a report between a state's first and last one, with the reports around the gap."""
    series = Window.partitionBy("state").orderBy("date")
    dates = state_reports.select("state", "date").dropDuplicates()
    pairs = dates.select("state", F.col("date").alias("previous_report"), F.lead("date").over(series).alias("next_report"))
    missing = F.explode(F.sequence(F.date_add("previous_report", 1), F.date_sub("next_report", 1)))
    return pairs.where(F.datediff("next_report", "previous_report") > 1).select(
        "state", missing.alias("date"), "previous_report", "next_report"
    )
