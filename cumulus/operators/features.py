"""Per-state features: means and sample standard deviations of unit-level shares.

Each is one grouped aggregate by state. ``avg`` and ``stddev_samp`` combine
partially on the map side, so a hot state costs one small buffer per task
before the shuffle, not a third of the rows in one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.functions.columns import KEY_COLS


def group_moments(df: DataFrame, keys: list[str], columns: dict[str, tuple[str, str]]) -> DataFrame:
    """Mean and sample standard deviation of each column per group.

    ``columns`` maps a source column to the (mean name, stddev name) pair.
    NULLs are skipped; a standard deviation over fewer than two values is NULL.
    """
    aggs = []
    for src, (avg_name, std_name) in columns.items():
        aggs.append(F.avg(src).cast("double").alias(avg_name))
        aggs.append(F.stddev_samp(src).cast("double").alias(std_name))
    return df.groupBy(*keys).agg(*aggs)


COUNTY_FEATURES = {
    "percent_of_cases": ("county_avg_cases", "county_stddev_cases"),
    "percent_of_death": ("county_avg_death", "county_stddev_death"),
    "never": ("never_avg", "never_stddev"),
    "rarely": ("rarely_avg", "rarely_stddev"),
    "sometimes": ("sometimes_avg", "sometimes_stddev"),
    "frequently": ("freq_avg", "freq_stddev"),
    "always": ("always_avg", "always_stddev"),
}

COLLEGE_FEATURES = {"percent_of_cases": ("avg_cases_college", "stddev_cases_college")}

FACILITY_FEATURES = {
    "percent_of_population_cases": ("avg_perc_pop_cases", "stddev_perc_pop_cases"),
    "percent_of_population_death": ("avg_perc_pop_deaths", "stddev_perc_pop_deaths"),
    "percent_death_covid_inmate": ("avg_perc_covid_deaths", "stddev_perc_covid_deaths"),
}


def county_features(county_shares: DataFrame) -> DataFrame:
    """Per state, 14 features over all county-days; a county weighs by its report days."""
    return group_moments(county_shares, ["state"], COUNTY_FEATURES)


def college_features(college_shares: DataFrame) -> DataFrame:
    """Per state, mean and sample standard deviation of the colleges' case shares."""
    return group_moments(college_shares, ["state"], COLLEGE_FEATURES)


def facility_features(facility_rates: DataFrame) -> DataFrame:
    """Per state (NULL state is a group), moments of the three rounded facility rates.

    Rows whose state and three rates are all NULL are dropped first.
    """
    kept = facility_rates.dropna(how="all", subset=["state", *FACILITY_FEATURES])
    return group_moments(kept, ["state"], FACILITY_FEATURES)


FEATURE_COLUMNS = [
    "avg_cases_college",
    "stddev_cases_college",
    "county_avg_cases",
    "county_stddev_cases",
    "county_avg_death",
    "county_stddev_death",
    "never_avg",
    "never_stddev",
    "rarely_avg",
    "rarely_stddev",
    "sometimes_avg",
    "sometimes_stddev",
    "freq_avg",
    "freq_stddev",
    "always_avg",
    "always_stddev",
]

FACILITY_FEATURE_COLUMNS = [n for pair in FACILITY_FEATURES.values() for n in pair]


def county_study(changes: DataFrame, mask_survey: DataFrame, facility_reports: DataFrame) -> DataFrame:
    """Per surveyed county with reports: survey shares, facilities and their cases, and the
    mean daily change of deaths. ``changes`` are the keyed county daily changes: grouped by the same
    keys, their rows are neither sorted nor shuffled again."""
    found = changes.where(F.col("fips").isNotNull()).groupBy(*KEY_COLS).agg(
        F.max_by(F.struct("state", "county"), "date").alias("names"),
        F.avg("new_deaths").alias("deaths"),
    )
    counties = found.select(F.col("k_fips").alias("fips"), "names", "deaths")
    shares = ("never", "rarely", "sometimes", "frequently", "always")
    survey = mask_survey.select(F.col("COUNTYFP").alias("fips"), *[F.col(c.upper()).alias(c) for c in shares])
    counts = {
        "facilities": F.count(F.lit(1)),
        "inmate_cases": F.sum("total_inmate_cases"),
        "inmate_deaths": F.sum("total_inmate_deaths"),
    }
    held = facility_reports.groupBy(F.col("facility_county_fips").alias("fips")).agg(
        *[total.alias(name) for name, total in counts.items()]
    )
    return counties.join(survey, "fips").join(held, "fips", "left").select(
        "fips",
        "names.state",
        "names.county",
        *shares,
        *[F.coalesce(name, F.lit(0)).alias(name) for name in counts],
        "deaths",
    )
