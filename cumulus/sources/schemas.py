"""Declared schemas of the five raw tables.

Reading with these schemas avoids an inference pass over the data and fixes
every type, whatever format or file the rows arrive in.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


COUNTY_REPORTS = _schema(
    ("date", DateType()),
    ("county", StringType()),
    ("state", StringType()),
    ("fips", LongType()),
    ("cases", LongType()),
    ("deaths", LongType()),
    ("source_file", StringType()),
    ("loaded_at", TimestampType()),
)

STATE_REPORTS = _schema(
    ("date", DateType()),
    ("state", StringType()),
    ("fips", LongType()),
    ("cases", LongType()),
    ("deaths", LongType()),
)

MASK_SURVEY = _schema(
    ("COUNTYFP", LongType()),
    ("NEVER", DoubleType()),
    ("RARELY", DoubleType()),
    ("SOMETIMES", DoubleType()),
    ("FREQUENTLY", DoubleType()),
    ("ALWAYS", DoubleType()),
)

COLLEGE_REPORTS = _schema(
    ("date", DateType()),
    ("state", StringType()),
    ("county", StringType()),
    ("city", StringType()),
    ("ipeds_id", LongType()),
    ("college", StringType()),
    ("cases", LongType()),
    ("cases_2021", LongType()),
    ("notes", StringType()),
)

FACILITY_REPORTS = _schema(
    ("facility_id", LongType()),
    ("facility_name", StringType()),
    ("facility_type", StringType()),
    ("facility_city", StringType()),
    ("facility_county_fips", LongType()),
    ("facility_state", StringType()),
    ("max_inmate_population_2020", LongType()),
    ("latest_inmate_population", LongType()),
    ("total_inmate_cases", LongType()),
    ("total_inmate_deaths", LongType()),
    ("total_officer_cases", LongType()),
    ("total_officer_deaths", LongType()),
    ("note", StringType()),
)

SCHEMAS: dict[str, StructType] = {
    "county_reports": COUNTY_REPORTS,
    "state_reports": STATE_REPORTS,
    "mask_survey": MASK_SURVEY,
    "college_reports": COLLEGE_REPORTS,
    "facility_reports": FACILITY_REPORTS,
}

SURVEY_SHARES = ["NEVER", "RARELY", "SOMETIMES", "FREQUENTLY", "ALWAYS"]
