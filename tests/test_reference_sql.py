"""Each fully determined batch job equals its reference SQL, run in DuckDB."""

from __future__ import annotations

import pytest

from cumulus.plans import jobs, reference_sql as sql
from tests.compare import assert_same

CASES = [
    ("merge_county_revisions", jobs.merge_county_revisions, sql.MERGE_COUNTY_REVISIONS),
    ("county_daily_changes", jobs.county_daily_changes, sql.COUNTY_DAILY_CHANGES),
    ("negative_change_audit", jobs.negative_change_audit, sql.NEGATIVE_CHANGE_AUDIT),
    ("latest_county_totals", jobs.latest_county_totals, sql.LATEST_COUNTY_TOTALS),
    ("global_case_aggregates", jobs.global_case_aggregates, sql.GLOBAL_CASE_AGGREGATES),
    ("state_daily_changes", jobs.state_daily_changes, sql.STATE_DAILY_CHANGES),
    ("mean_daily_deaths", jobs.mean_daily_deaths, sql.MEAN_DAILY_DEATHS),
    ("death_case_change_ratio", jobs.death_case_change_ratio, sql.DEATH_CASE_CHANGE_RATIO),
    ("state_county_reconciliation", jobs.state_county_reconciliation, sql.STATE_COUNTY_RECONCILIATION),
    ("survey_coverage_gaps", jobs.survey_coverage_gaps, sql.SURVEY_COVERAGE_GAPS),
    ("repeated_county_reports", jobs.repeated_county_reports, sql.REPEATED_COUNTY_REPORTS),
    ("college_state_mismatches", jobs.college_state_mismatches, sql.COLLEGE_STATE_MISMATCHES),
    ("distinct_county_codes", jobs.distinct_county_codes, sql.DISTINCT_COUNTY_CODES),
    ("table_preview", jobs.table_preview, sql.TABLE_PREVIEW),
    ("survey_semi_join", jobs.survey_semi_join, sql.SURVEY_SEMI_JOIN),
    ("county_survey_join", jobs.county_survey_join, sql.COUNTY_SURVEY_JOIN),
    ("state_county_join", jobs.state_county_join, sql.STATE_COUNTY_JOIN),
    ("state_college_join", jobs.state_college_join, sql.STATE_COLLEGE_JOIN),
    ("county_shares", jobs.county_shares, sql.COUNTY_SHARES),
    ("college_shares", jobs.college_shares, sql.COLLEGE_SHARES),
    ("facility_rates", jobs.facility_rates, sql.FACILITY_RATES),
    ("county_features", jobs.county_features, sql.COUNTY_FEATURES),
    ("college_features", jobs.college_features, sql.COLLEGE_FEATURES),
    ("facility_features", jobs.facility_features, sql.FACILITY_FEATURES),
    ("state_feature_table", jobs.state_feature_table, sql.STATE_FEATURE_TABLE),
    ("state_features_with_facilities", jobs.state_features_with_facilities, sql.STATE_FEATURES_WITH_FACILITIES),
    ("target_moments", jobs.target_moments, sql.TARGET_MOMENTS),
    ("label_states_above_mean", jobs.label_states_above_mean, sql.LABEL_STATES_ABOVE_MEAN),
    ("label_threshold_sweep", jobs.label_threshold_sweep, sql.LABEL_THRESHOLD_SWEEP),
    ("college_report_national", jobs.college_report_national, sql.COLLEGE_REPORT_NATIONAL),
    ("college_report_by_state", jobs.college_report_by_state, sql.COLLEGE_REPORT_BY_STATE),
    ("county_report", jobs.county_report, sql.COUNTY_REPORT),
    ("county_report_by_name", jobs.county_report_by_name, sql.COUNTY_REPORT_BY_NAME),
    ("lowest_death_states", jobs.lowest_death_states, sql.LOWEST_DEATH_STATES),
    ("highest_death_states", jobs.highest_death_states, sql.HIGHEST_DEATH_STATES),
    ("positive_state_sample", jobs.positive_state_sample, sql.POSITIVE_STATE_SAMPLE),
    ("feature_summary", jobs.feature_summary, sql.FEATURE_SUMMARY),
    ("county_rolling_changes", jobs.county_rolling_changes, sql.COUNTY_ROLLING_CHANGES),
    ("state_reporting_gaps", jobs.state_reporting_gaps, sql.STATE_REPORTING_GAPS),
    ("state_cases_as_known", jobs.state_cases_as_known, sql.STATE_CASES_AS_KNOWN),
    ("county_study_table", jobs.county_study_table, sql.COUNTY_STUDY_TABLE),
    ("feature_correlations", jobs.feature_correlations, sql.FEATURE_CORRELATIONS),
]


@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, job, statement, scale):
    import os

    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, base), base, statement)
