"""Batch jobs over a data set folder: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` holds one Parquet dataset per raw table (``county_reports``,
``state_reports``, ``mask_survey``, ``college_reports``, ``facility_reports``).
Jobs that the study persists (the current panel, the feature table, the
labelled tables) write under the session's checkpoint folder and return the
written table, so downstream work reads a short lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.functions.columns import threshold_flag
from cumulus.operators import audits, joins, panel, reports, shares, stats
from cumulus.operators import features as feats
from cumulus.operators.features import FEATURE_COLUMNS
from cumulus.plans import panel_store, study
from cumulus.plans.storage import delivery_dir, run_dir, write_table
from cumulus.sources.readers import read_table

LABELLED_COLUMNS = [*FEATURE_COLUMNS, "label"]


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def _panel(spark: SparkSession, base_dir: str) -> DataFrame:
    return panel.current_panel(_t(spark, base_dir, "county_reports"))


def _feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return study.study_feature_table(study.RawTables.read(spark, base_dir))


# ---------------------------------------------------------------- panel


def merge_county_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert every delivered county row into the stored current panel and return it."""
    path = delivery_dir(spark, "current_panel", f"{base_dir}/county_reports.parquet")
    panel_store.upsert_panel(spark, _t(spark, base_dir, "county_reports"), path)
    return panel_store.read_panel(spark, path)


def county_daily_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per county and report date: change of cases and deaths since the previous report."""
    return panel.county_daily_changes(_t(spark, base_dir, "county_reports"))


def county_rolling_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven-day mean of daily new cases per county and report date."""
    return panel.county_rolling_changes(_t(spark, base_dir, "county_reports"))


def state_cases_as_known(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month and state, county cases as known at the month's end against today's figures."""
    return panel.state_cases_as_known(_t(spark, base_dir, "county_reports"))


def negative_change_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """County-days where a cumulative count fell (corrections)."""
    return audits.negative_changes(panel.county_daily_changes(_t(spark, base_dir, "county_reports")))


def latest_county_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per county: reporting span, report days and largest cumulative counts."""
    return panel.latest_county_totals(_t(spark, base_dir, "county_reports"))


def global_case_aggregates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-panel sum, min, max, mean and sample stddev of cases and deaths."""
    return reports.global_aggregates(_panel(spark, base_dir), ["cases", "deaths"])


def state_daily_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state and report date: change of cumulative cases and deaths."""
    return panel.state_daily_changes(_t(spark, base_dir, "state_reports")).select(
        "state", "date", "cases", "deaths", "new_cases", "new_deaths"
    )


def mean_daily_deaths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state, the mean daily change of cumulative deaths (the study target)."""
    return panel.mean_daily_deaths(_t(spark, base_dir, "state_reports"))


def death_case_change_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state, mean daily change of deaths over mean daily change of cases."""
    return panel.death_case_change_ratio(_t(spark, base_dir, "state_reports"))


# ---------------------------------------------------------------- audits


def state_county_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state and date: state cases against the sum of its panel counties."""
    return audits.state_county_reconciliation(_panel(spark, base_dir), _t(spark, base_dir, "state_reports"))


def survey_coverage_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """County codes with reports but no survey, and survey codes without reports."""
    return audits.survey_coverage_gaps(_t(spark, base_dir, "county_reports"), _t(spark, base_dir, "mask_survey"))


def repeated_county_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """County keys and dates delivered more than once."""
    return audits.repeated_county_reports(_t(spark, base_dir, "county_reports"))


def state_reporting_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report dates missing between each state's first and last report."""
    return audits.state_reporting_gaps(_t(spark, base_dir, "state_reports"))


def college_state_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """College rows whose state matches no state report exactly."""
    return audits.college_state_mismatches(_t(spark, base_dir, "college_reports"), _t(spark, base_dir, "state_reports"))


def distinct_county_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each county code that appears in the county reports, once."""
    return audits.distinct_codes(_t(spark, base_dir, "county_reports"))


def table_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """First ten state rows in state and date order."""
    rows = panel.state_rows(_t(spark, base_dir, "state_reports"))
    return reports.preview(rows, ["state", "date"], 10)


# ---------------------------------------------------------------- joins


def survey_semi_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survey rows of county codes that have reports, keyed as fips."""
    return joins.survey_semi_join(_t(spark, base_dir, "mask_survey"), _t(spark, base_dir, "county_reports"))


def county_survey_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each current-panel row with its county's survey shares."""
    return joins.county_survey_join(_panel(spark, base_dir), _t(spark, base_dir, "mask_survey"))


def state_county_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each current-panel row with the same-day state totals."""
    return joins.state_county_join(_panel(spark, base_dir), _t(spark, base_dir, "state_reports"))


def state_college_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each college row with its state's totals of the same date."""
    return joins.state_college_join(_t(spark, base_dir, "college_reports"), _t(spark, base_dir, "state_reports"))


# ---------------------------------------------------------------- shares and features


def county_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per surveyed county-day: shares of state cases and deaths, with survey shares."""
    return shares.county_shares(
        panel.coded_panel(_t(spark, base_dir, "county_reports"), "state", "county"),
        _t(spark, base_dir, "state_reports"),
        _t(spark, base_dir, "mask_survey"),
    )


def college_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per college row: cases as a fraction of the state's cases that day."""
    return shares.college_shares(_t(spark, base_dir, "college_reports"), _t(spark, base_dir, "state_reports"))


def facility_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per facility: rounded cases and deaths per inmate and deaths per case."""
    return shares.facility_rates(_t(spark, base_dir, "facility_reports"))


def county_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state: moments of county shares and survey shares over all county-days."""
    return feats.county_features(county_shares(spark, base_dir))


def college_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state: moments of the colleges' case shares."""
    return feats.college_features(college_shares(spark, base_dir))


def facility_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state: moments of the three rounded facility rates."""
    return feats.facility_features(facility_rates(spark, base_dir))


def state_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and return the per-state table of sixteen features and the target.

    Later steps (labels, moments, statistics, models) read this written table:
    the chain over the county panel runs once, and their lineage starts at a
    table of one row per state.
    """
    path = run_dir(spark, "state_feature_table")
    write_table(_feature_table(spark, base_dir), path)
    return spark.read.parquet(path)


def state_features_with_facilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature table extended with the six facility features."""
    return study.features_with_facilities(_feature_table(spark, base_dir), _t(spark, base_dir, "facility_reports"))


def target_moments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean and sample stddev of the target over the feature table."""
    return study.target_moments(state_feature_table(spark, base_dir))


def label_states_above_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and return the feature table labelled 1 above the mean target. Flagship."""
    path = run_dir(spark, "labelled_above_mean")
    write_table(study.label_above_mean(state_feature_table(spark, base_dir)), path)
    return spark.read.parquet(path)


def county_study_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The study by county: survey shares, prison cases, mean daily deaths and their above-mean label.

    The unlabelled table is written first, as the mean needs all of it.
    """
    path = run_dir(spark, "county_study_table")
    changes = panel.keyed_daily_changes(_t(spark, base_dir, "county_reports"))
    found = feats.county_study(changes, _t(spark, base_dir, "mask_survey"), _t(spark, base_dir, "facility_reports"))
    write_table(found, path)
    found = spark.read.parquet(path)
    mean = study.target_moments(found).select("mean_deaths")
    label = threshold_flag("deaths", "mean_deaths").alias("label")
    return found.crossJoin(F.broadcast(mean)).select(*found.columns, label)


def labelled_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The above-mean labelled table over the written feature table (labels not written)."""
    return study.label_above_mean(state_feature_table(spark, base_dir))


def label_threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write one labelled table per k in (-0.5, 0, 0.5) and return their union."""
    path = run_dir(spark, "label_sweep")
    swept = study.label_sweep(state_feature_table(spark, base_dir))
    write_table(swept, path, partition_by=["k"])
    written = spark.read.schema(swept.schema).parquet(path)
    return written.select("k", *[c for c in written.columns if c != "k"]).withColumn("k", F.col("k").cast("double"))


# ---------------------------------------------------------------- reports and rankings


def college_report_national(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five national college figures in one row."""
    return reports.college_report(_t(spark, base_dir, "college_reports"), _t(spark, base_dir, "state_reports"))


def college_report_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five college figures for every state."""
    return reports.college_report_by_state(_t(spark, base_dir, "college_reports"), _t(spark, base_dir, "state_reports"))


def _county_state_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return joins.county_state_survey(
        panel.coded_panel(_t(spark, base_dir, "county_reports"), "state", "county"),
        _t(spark, base_dir, "state_reports"),
        _t(spark, base_dir, "mask_survey"),
    )


def county_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven figures per county of each state."""
    return reports.county_report(_county_state_rows(spark, base_dir), ["state", "county"])


def county_report_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven figures per county name across states (same-named counties of different states pooled)."""
    return reports.county_report(_county_state_rows(spark, base_dir), ["county"])


def lowest_death_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten states with the lowest mean daily change of deaths."""
    return reports.ranked(mean_daily_deaths(spark, base_dir), "deaths", "state", 10, descending=False)


def highest_death_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten states with the highest mean daily change of deaths."""
    return reports.ranked(mean_daily_deaths(spark, base_dir), "deaths", "state", 10, descending=True)


def positive_state_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten positively labelled states with the five plotted features."""
    lab = labelled_table(spark, base_dir).where(F.col("label") == 1)
    return reports.preview(lab, ["state"], 10).select(
        "state", "never_avg", "rarely_avg", "sometimes_avg", "always_avg", "avg_cases_college"
    )


# ---------------------------------------------------------------- statistics


def feature_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, stddev, min, quartiles and max of each feature and the label."""
    return stats.describe(labelled_table(spark, base_dir), LABELLED_COLUMNS)


def feature_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of the features and the label."""
    return stats.correlations(labelled_table(spark, base_dir), LABELLED_COLUMNS)


def approx_feature_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles of each feature and the label."""
    return stats.approx_column_quartiles(labelled_table(spark, base_dir), LABELLED_COLUMNS)


def approx_new_case_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state: approximate median, 90th and 99th percentile of county daily new cases."""
    ch = panel.county_daily_changes(_t(spark, base_dir, "county_reports")).where(F.col("new_cases").isNotNull())
    return stats.approx_quantiles(ch, "new_cases", [0.5, 0.9, 0.99], ["p50", "p90", "p99"], ["state"])


def approx_college_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state: estimated number of distinct college names."""
    return stats.approx_distinct(_t(spark, base_dir, "college_reports"), ["state"], "college", "colleges_estimate")


def approx_counties_per_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state: estimated number of distinct county codes reported."""
    return stats.approx_distinct(_t(spark, base_dir, "county_reports"), ["state"], "fips", "counties_estimate")
