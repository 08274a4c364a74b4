"""Physical plans: the feature chain stays in the JVM, prunes columns at the scan
and partitions every window by an entity."""

from __future__ import annotations

import os

from cumulus.plans import study


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_has_no_python_and_prunes_columns(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    labelled = study.label_above_mean(study.study_feature_table(study.RawTables.read(spark, base)))
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = _plan(labelled)
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF", "ExternalRDD"):
        assert node not in plan
    schemas = [ln.split("ReadSchema: ", 1)[1] for ln in plan.splitlines() if "ReadSchema: " in ln]
    assert schemas
    county_scans = [r for r in schemas if "loaded_at" in r]
    assert county_scans
    for read in county_scans:
        assert "source_file" not in read


def test_windows_are_partitioned(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    from cumulus.plans import jobs

    for df in (jobs.county_daily_changes(spark, base), jobs.state_daily_changes(spark, base)):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        for line in plan.splitlines():
            if "Window [" in line:
                assert "windowspecdefinition(" in line
                spec = line.split("windowspecdefinition(", 1)[1]
                assert not spec.startswith("specifiedwindowframe") and not spec.startswith(" ")


def test_panel_pre_aggregates_before_its_shuffle(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    from cumulus.operators.panel import current_panel
    from cumulus.sources.readers import read_table

    plan = current_panel(read_table(spark, base, "county_reports"))._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    partial = [i for i, ln in enumerate(lines) if "partial_max" in ln]
    exchanges = [i for i, ln in enumerate(lines) if "Exchange hashpartitioning" in ln]
    assert partial and exchanges
    assert max(partial) > min(exchanges)


def test_flood_of_copies_collapses(spark):
    from cumulus.operators.panel import current_panel
    from cumulus.sources.schemas import COUNTY_REPORTS
    import datetime as dt

    # Made-up rows for the test: one county-date delivered 5,000 times, plus a later revision.
    t0 = dt.datetime(2021, 1, 2, 6, 0, 0)
    rows = [(dt.date(2021, 1, 1), "Alder", "Tamarack", 7, 10, 1, "f.csv", t0)] * 5000
    rows.append((dt.date(2021, 1, 1), "Alder", "Tamarack", 7, 12, None, "f.csv", t0 + dt.timedelta(days=3)))
    df = spark.createDataFrame(rows, COUNTY_REPORTS).repartition(8)
    got = current_panel(df).collect()
    assert len(got) == 1 and got[0].cases == 12 and got[0].deaths is None


def test_rolling_changes_sort_no_more_often_than_daily_changes(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    from cumulus.plans import jobs

    rolling, daily = (_plan(job(spark, base)).count("Sort [") for job in (jobs.county_rolling_changes, jobs.county_daily_changes))
    assert rolling == daily > 0


def test_county_study_sorts_no_more_often_than_daily_changes(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    from cumulus.operators import features, panel

    tables = study.RawTables.read(spark, base)
    changes = panel.keyed_daily_changes(tables.county_reports)
    counties = features.county_study(changes, tables.mask_survey, tables.facility_reports)
    assert _plan(counties).count("Sort [") == _plan(changes).count("Sort [") > 0


def test_county_shares_sort_by_code_and_date_alone(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    from cumulus.plans import jobs

    plan = _plan(jobs.county_shares(spark, base))
    assert "partial_max(struct(loaded_at" in plan and "k_state" not in plan and "k_county" not in plan


def test_coded_panel_is_the_current_panel_of_counties_with_a_code(spark):
    import datetime as dt

    from cumulus.operators.panel import coded_panel, current_panel
    from cumulus.sources.schemas import COUNTY_REPORTS

    # Made-up rows for the test: a revision under another state, ties, a copy, and a county without a code.
    day, early, late = dt.date(2021, 1, 1), dt.datetime(2021, 1, 2), dt.datetime(2021, 1, 3)
    rows = [
        (day, "Alder", "Tamarack", 7, 10, 1, "f.csv", early),
        (day, "Alder", "Umber", 7, 9, None, "f.csv", late),
        (day, "Birch", "Umber", 8, 5, 1, "f.csv", early),
        (day, "Cedar", "Umber", 8, 5, 1, "f.csv", early),
        (day, "Cedar", "Umber", 8, 5, 1, "f.csv", early),
        (day, "Unknown", "Umber", None, 3, 0, "f.csv", early),
    ]
    df = spark.createDataFrame(rows, COUNTY_REPORTS)
    coded = coded_panel(df, "state", "county")
    expected = current_panel(df).where("fips IS NOT NULL").select(*coded.columns)
    assert sorted(map(tuple, coded.collect())) == sorted(map(tuple, expected.collect()))
    assert coded.count() == 2


def test_feature_table_sorts_by_code_and_date_alone(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = _plan(study.study_feature_table(study.RawTables.read(spark, base)))
    assert "partial_max(struct(loaded_at" in plan and "k_state" not in plan and "k_county" not in plan
