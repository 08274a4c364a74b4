"""Row-level shares and rates: unit counts relative to their parent or population.

All outputs are DOUBLE, zeros included, and every expression is a built-in
column function, so these stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.functions.columns import ratio, ratio_or_zero, round_half_up
from cumulus.operators.joins import county_state_survey, state_college_join


def county_shares(panel: DataFrame, state_reports: DataFrame, mask_survey: DataFrame) -> DataFrame:
    """Per surveyed county-day: share of the state's cases and deaths, plus survey shares.

    ``percent_of_cases`` is NULL when the state has 0 cases; ``percent_of_death``
    is 0.0 when the state has 0 deaths. A share can exceed 1 when a county
    outgrows its state's own report.
    """
    rows = county_state_survey(panel, state_reports, mask_survey)
    return rows.select(
        "fips",
        "date",
        "state",
        "county",
        ratio("cases", "state_cases").alias("percent_of_cases"),
        ratio_or_zero("deaths", "state_deaths").alias("percent_of_death"),
        F.col("NEVER").alias("never"),
        F.col("RARELY").alias("rarely"),
        F.col("SOMETIMES").alias("sometimes"),
        F.col("FREQUENTLY").alias("frequently"),
        F.col("ALWAYS").alias("always"),
    )


def college_shares(college_reports: DataFrame, state_reports: DataFrame) -> DataFrame:
    """Per distinct college row: its cases as a fraction of the state's cases that day."""
    return state_college_join(college_reports, state_reports).select(
        "date", "state", "college", ratio("college_cases", "state_cases").alias("percent_of_cases")
    )


def facility_rates(facility_reports: DataFrame) -> DataFrame:
    """Per facility: cases and deaths per inmate, and deaths per case, rounded to 4 places.

    A zero denominator gives 0.0; otherwise a NULL input gives NULL.
    """
    pop = F.col("latest_inmate_population")
    cases = F.col("total_inmate_cases")
    deaths = F.col("total_inmate_deaths")
    return facility_reports.select(
        "facility_id",
        F.col("facility_state").alias("state"),
        round_half_up(ratio_or_zero(cases, pop)).alias("percent_of_population_cases"),
        round_half_up(ratio_or_zero(deaths, pop)).alias("percent_of_population_death"),
        round_half_up(ratio_or_zero(deaths, cases)).alias("percent_death_covid_inmate"),
    )
