"""Streams: the final maintained tables equal the batch definitions, however the
rows are cut into batches, in whatever order they arrive, across a restart."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cumulus.plans import reference_sql as R
from cumulus.plans.storage import job_dir
from cumulus.sources.readers import read_table
from cumulus.sources.schemas import COUNTY_REPORTS, SCHEMAS
from cumulus.streaming import county_stream as cs
from cumulus.streaming import jobs as SJ
from cumulus.streaming import state_stream as ss
from tests.compare import assert_same


@pytest.fixture(scope="module")
def base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize(
    "job,statement",
    [
        (SJ.stream_county_upsert, R.MERGE_COUNTY_REVISIONS),
        (SJ.stream_state_daily_changes, R.STATE_DAILY_CHANGES),
        (SJ.stream_county_revision_log, SJ.REVISION_LOG_SQL),
        (SJ.stream_state_county_sums, SJ.STATE_COUNTY_SUMS_SQL),
    ],
    ids=["upsert", "state_changes", "revision_log", "state_sums"],
)
def test_stream_jobs_match_batch_definition(spark, base, job, statement):
    assert_same(job(spark, base), base, statement)


def _land(df, folder, parts, order_col, shuffled):
    """Write ``df`` as ``parts`` files in ``order_col`` order (or reversed) and return their paths."""
    ranged = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    ids = list(range(1, parts + 1))
    if shuffled:
        ids = ids[::-1]
    for seq, i in enumerate(ids):
        ranged.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/staged/{seq:03d}")
    return [f"{folder}/staged/{seq:03d}" for seq in range(parts)]


def _release(spark, staged, landing, upto):
    for p in staged[:upto]:
        name = os.path.basename(p)
        target = f"{landing}/{name}.parquet"
        if not os.path.exists(target):
            files = [f for f in os.listdir(p) if f.endswith(".parquet")]
            os.link(os.path.join(p, files[0]), target)


@pytest.mark.parametrize("shuffled", [False, True], ids=["in_order", "reversed"])
def test_county_streams_over_batches_with_restart(spark, base, shuffled):
    work = tempfile.mkdtemp(prefix="cumulus-stream-", dir="/tmp")
    rows = read_table(spark, base, "county_reports")
    staged = _land(rows, work, 5, "loaded_at", shuffled)
    landing = f"{work}/landing"
    os.makedirs(landing)
    _release(spark, staged, landing, 2)
    cs.run_county_upsert(spark, landing, f"{work}/up/panel", f"{work}/up/ck")
    cs.run_revision_log(spark, landing, f"{work}/log", f"{work}/log/ck")
    cs.run_state_county_sums(spark, landing, f"{work}/sums", f"{work}/sums/ck")
    _release(spark, staged, landing, 5)
    panel = cs.run_county_upsert(spark, landing, f"{work}/up/panel", f"{work}/up/ck")
    log = cs.run_revision_log(spark, landing, f"{work}/log", f"{work}/log/ck")
    sums = cs.run_state_county_sums(spark, landing, f"{work}/sums", f"{work}/sums/ck")
    assert_same(panel, base, R.MERGE_COUNTY_REVISIONS)
    assert_same(log, base, SJ.REVISION_LOG_SQL)
    assert_same(sums, base, SJ.STATE_COUNTY_SUMS_SQL)


def test_state_stream_late_dates(spark, base):
    work = tempfile.mkdtemp(prefix="cumulus-stream-", dir="/tmp")
    rows = read_table(spark, base, "state_reports")
    staged = _land(rows, work, 4, "date", shuffled=True)
    landing = f"{work}/landing"
    os.makedirs(landing)
    _release(spark, staged, landing, 2)
    ss.run_state_daily_changes(spark, landing, f"{work}/out", f"{work}/out/ck")
    _release(spark, staged, landing, 4)
    out = ss.run_state_daily_changes(spark, landing, f"{work}/out", f"{work}/out/ck")
    assert_same(out, base, R.STATE_DAILY_CHANGES)


# Made-up reports: the later one moves county 1 from North to South.
MOVED = [
    (datetime.date(2021, 1, 1), "Ash", "North", 1, 10, 1, "y.csv", datetime.datetime(2021, 1, 2)),
    (datetime.date(2021, 1, 1), "Elm", "North", 2, 5, 0, "y.csv", datetime.datetime(2021, 1, 2)),
    (datetime.date(2021, 1, 1), "Ash", "South", 1, 11, 1, "y.csv", datetime.datetime(2021, 2, 2)),
]


def test_sums_follow_a_county_to_another_state_and_the_log_may_be_empty(spark, tmp_path):
    landing = tmp_path / "landing"
    spark.createDataFrame(MOVED[:2], COUNTY_REPORTS).coalesce(1).write.parquet(str(landing))
    log = cs.run_revision_log(spark, str(landing), f"{tmp_path}/log", f"{tmp_path}/log/ck")
    assert log.collect() == []
    cs.run_state_county_sums(spark, str(landing), f"{tmp_path}/sums", f"{tmp_path}/sums/ck")
    spark.createDataFrame(MOVED[2:], COUNTY_REPORTS).coalesce(1).write.mode("append").parquet(str(landing))
    sums = cs.run_state_county_sums(spark, str(landing), f"{tmp_path}/sums", f"{tmp_path}/sums/ck")
    assert {(r.state, r.counties, r.county_cases) for r in sums.collect()} == {("North", 1, 5), ("South", 1, 11)}


@pytest.mark.parametrize("job,table", [
    (SJ.stream_county_upsert, "county_reports"),
    (SJ.stream_county_revision_log, "county_reports"),
    (SJ.stream_state_county_sums, "county_reports"),
    (SJ.stream_state_daily_changes, "state_reports"),
])
def test_stream_jobs_catch_up_with_many_files_in_one_batch(spark, tmp_path, job, table):
    rows = {"county_reports": MOVED, "state_reports": [(datetime.date(2021, 1, i), "Ash", 1, i, i) for i in (1, 2, 3)]}[table]
    for row in rows:
        spark.createDataFrame([row], SCHEMAS[table]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{table}.parquet")
    job(spark, str(tmp_path))
    commits = os.listdir(f"{job_dir(spark, job.__name__, str(tmp_path))}/_checkpoint/commits")
    assert [name for name in commits if name.isdigit()] == ["0"]
