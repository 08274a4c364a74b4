"""Equi-joins of units to their survey and to their parent (state) totals.

All joins are inner equi-joins. The survey has one short row per county, so it
is counted and, up to ``BROADCAST_ROWS`` of them, sent to every task, which saves
a shuffle of the whole panel. The state totals grow with the report dates, so
their joins carry no strategy hint: adaptive query execution picks a broadcast
hash join only when a side's measured runtime size is below the broadcast
threshold, and a sort-merge join otherwise. The (state, date) key is
fine-grained, so even a state holding a third of the county rows spreads over
all its report dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.operators.panel import distinct_rows, state_rows
from cumulus.sources.schemas import SURVEY_SHARES

#: Survey rows, of six numbers each, that are broadcast: about 64 MB.
BROADCAST_ROWS = 1_000_000


def survey_semi_join(mask_survey: DataFrame, county_reports: DataFrame) -> DataFrame:
    """Survey rows whose county code appears in the county reports, keyed as ``fips``.

    Codes are made distinct first, so that one row for each code and task is shuffled.
    """
    codes = county_reports.select("fips").where(F.col("fips").isNotNull()).distinct()
    return (
        mask_survey.withColumnRenamed("COUNTYFP", "fips")
        .join(codes, "fips", "left_semi")
        .select("fips", *SURVEY_SHARES)
    )


def _survey(mask_survey: DataFrame) -> DataFrame:
    """The survey shares by ``fips``, broadcast if they are counted to be few."""
    survey = mask_survey.select(F.col("COUNTYFP").alias("fips"), *SURVEY_SHARES)
    return F.broadcast(survey) if survey.count() <= BROADCAST_ROWS else survey


def county_survey_join(panel: DataFrame, mask_survey: DataFrame) -> DataFrame:
    """Each panel row with its county's five survey shares; unsurveyed counties drop."""
    return panel.join(_survey(mask_survey), "fips", "inner").select(
        "fips", "date", "state", "county", "cases", "deaths", *SURVEY_SHARES
    )


def state_county_join(panel: DataFrame, state_reports: DataFrame) -> DataFrame:
    """Each panel row with the same-day state totals; unmatched rows drop.

    Only keys and measures come from the parent, so no other column doubles.
    """
    parent = state_rows(state_reports).select(
        "state", "date", F.col("cases").alias("state_cases"), F.col("deaths").alias("state_deaths")
    )
    return panel.join(parent, ["state", "date"], "inner").select(
        "fips",
        "state",
        "county",
        "date",
        F.col("cases").alias("county_cases"),
        F.col("deaths").alias("county_deaths"),
        "state_cases",
        "state_deaths",
    )


def state_college_join(college_reports: DataFrame, state_reports: DataFrame) -> DataFrame:
    """Each distinct college row with its state's totals of the exact report date."""
    parent = state_rows(state_reports).select(
        "state", "date", F.col("cases").alias("state_cases"), F.col("deaths").alias("state_deaths")
    )
    return distinct_rows(college_reports).join(parent, ["state", "date"], "inner").select(
        "date",
        "state",
        "ipeds_id",
        "college",
        F.col("cases").alias("college_cases"),
        "state_cases",
        "state_deaths",
    )


def county_state_survey(panel: DataFrame, state_reports: DataFrame, mask_survey: DataFrame) -> DataFrame:
    """Panel rows that have a survey and a same-day state row, with both attached.

    The survey joins last, so that its shares aren't shuffled with every county-day.
    """
    parent = state_rows(state_reports).select(
        "state", "date", F.col("cases").alias("state_cases"), F.col("deaths").alias("state_deaths")
    )
    days = panel.where(F.col("fips").isNotNull()).select("fips", "date", "state", "county", "cases", "deaths")
    return days.join(parent, ["state", "date"], "inner").join(_survey(mask_survey), "fips", "inner")
