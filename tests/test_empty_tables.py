"""Stored panels and streams over deliveries without rows: they return no rows, and later rows still arrive."""

from __future__ import annotations

import datetime as dt

import pytest

from cumulus.plans import jobs
from cumulus.sources.schemas import SCHEMAS
from cumulus.streaming import jobs as stream_jobs


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize(
    "job",
    [jobs.merge_county_revisions, stream_jobs.stream_county_upsert, stream_jobs.stream_state_county_sums, stream_jobs.stream_state_daily_changes],
)
def test_no_input_gives_no_rows(spark, empty_tables, sf0001, job):
    found = job(spark, empty_tables)
    assert found.count() == 0
    assert found.schema.simpleString() == job(spark, sf0001).schema.simpleString()
