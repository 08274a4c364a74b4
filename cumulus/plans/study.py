"""The study's wrangling chain: raw tables to a labelled per-state feature table.

One lazy Catalyst plan from the scans to the labels: no Python worker, no
driver round trip. Scalars such as the label threshold are one-row aggregates
joined back with a broadcast of that single row, never collected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.functions.columns import threshold_flag
from cumulus.operators.features import (
    FACILITY_FEATURE_COLUMNS,
    FEATURE_COLUMNS,
    college_features,
    county_features,
    facility_features,
)
from cumulus.operators.panel import coded_panel, mean_daily_deaths
from cumulus.operators.shares import college_shares, county_shares, facility_rates
from cumulus.sources.readers import read_table

SWEEP_KS = (-0.5, 0.0, 0.5)


@dataclass(frozen=True)
class RawTables:
    """The five raw tables of one data set."""

    county_reports: DataFrame
    state_reports: DataFrame
    mask_survey: DataFrame
    college_reports: DataFrame
    facility_reports: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, base_dir: str) -> "RawTables":
        return cls(
            *(
                read_table(spark, base_dir, n)
                for n in ("county_reports", "state_reports", "mask_survey", "college_reports", "facility_reports")
            )
        )


def state_feature_table(
    panel: DataFrame,
    state_reports: DataFrame,
    mask_survey: DataFrame,
    college_reports: DataFrame,
) -> DataFrame:
    """Per state: 2 college features, 14 county features and the target ``deaths``.

    States missing from any of the three inputs drop (inner joins); a state
    with one report keeps a NULL target.
    """
    cf = county_features(county_shares(panel, state_reports, mask_survey))
    colf = college_features(college_shares(college_reports, state_reports))
    target = mean_daily_deaths(state_reports)
    return colf.join(cf, "state", "inner").join(target, "state", "inner").select(
        "state", *FEATURE_COLUMNS, "deaths"
    )


def features_with_facilities(feature_table: DataFrame, facility_reports: DataFrame) -> DataFrame:
    """The feature table extended with the six facility features (states with facilities)."""
    fac = facility_features(facility_rates(facility_reports)).where(F.col("state").isNotNull())
    return feature_table.join(fac, "state", "inner").select(
        *feature_table.columns, *FACILITY_FEATURE_COLUMNS
    )


def target_moments(feature_table: DataFrame, target: str = "deaths") -> DataFrame:
    """One row: count, mean and sample standard deviation of the non-NULL target."""
    return feature_table.agg(
        F.count(target).alias("n"),
        F.avg(target).cast("double").alias("mean_deaths"),
        F.stddev_samp(target).cast("double").alias("stddev_deaths"),
    )


def label_above_mean(feature_table: DataFrame, target: str = "deaths") -> DataFrame:
    """Label 1 when the target is above its mean over the table, else 0; NULL stays NULL.

    The mean is a one-row aggregate: its broadcast has a proven size of one row.
    """
    m = target_moments(feature_table, target).select("mean_deaths")
    features = [c for c in feature_table.columns if c != target]
    return feature_table.crossJoin(F.broadcast(m)).select(
        *features, threshold_flag(F.col(target), F.col("mean_deaths")).alias("label")
    )


def label_sweep(feature_table: DataFrame, ks=SWEEP_KS, target: str = "deaths") -> DataFrame:
    """Label at thresholds ``mean + k * stddev`` for each ``k``: one row per (k, state).

    At k = 0 the threshold is the mean itself, even when the standard deviation
    is NULL; other thresholds are then NULL, and so are their labels.
    """
    mom = target_moments(feature_table, target).select("mean_deaths", "stddev_deaths")
    kcol = F.explode(F.array(*[F.lit(float(k)) for k in ks])).alias("k")
    features = [c for c in feature_table.columns if c not in ("state", target)]
    threshold = (
        F.when(F.col("k") == 0.0, F.col("mean_deaths"))
        .otherwise(F.col("mean_deaths") + F.col("k") * F.col("stddev_deaths"))
        .alias("threshold")
    )
    return (
        feature_table.crossJoin(F.broadcast(mom))
        .select(kcol, "state", *features, target, "mean_deaths", "stddev_deaths")
        .select("k", "state", *features, target, threshold)
        .select("k", "state", *features, "threshold", threshold_flag(F.col(target), F.col("threshold")).alias("label"))
    )


def study_feature_table(tables: RawTables) -> DataFrame:
    """Feature table straight from the raw tables, through the current county panel.

    Only counties with a code have a survey, and no feature needs their names.
    """
    return state_feature_table(
        coded_panel(tables.county_reports, "state").withColumn("county", F.lit(None).cast("string")),
        tables.state_reports,
        tables.mask_survey,
        tables.college_reports,
    )
