"""Small hand-made cases for the semantics that are easy to get wrong.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from cumulus.functions.columns import percent, ratio, ratio_or_zero, round_half_up
from cumulus.operators import features, panel, reports, shares, stats
from cumulus.plans import study
from cumulus.sources.readers import read_csv_shards
from cumulus.sources.schemas import COUNTY_REPORTS, FACILITY_REPORTS, STATE_REPORTS

D = dt.date


def test_guarded_ratios(spark):
    df = spark.createDataFrame([(0, 0), (1, 4), (None, 4), (3, None), (5, 0)], "n long, d long")
    got = [tuple(r) for r in df.select(ratio_or_zero("n", "d"), ratio("n", "d")).collect()]
    assert got == [(0.0, None), (0.25, 0.25), (None, None), (None, None), (0.0, None)]


def test_half_up_rounding_and_percent(spark):
    df = spark.createDataFrame([(1, 32), (1, 3), (40, 200)], "n long, d long")
    got = [tuple(r) for r in df.select(round_half_up(ratio("n", "d")), percent("n", "d")).collect()]
    assert got[0][0] == 0.0313
    assert got[1] == (0.3333, 33.33)
    assert got[2] == (0.2, 20.0)


def _facilities(spark, rows):
    full = [(i, "n", "t", "c", None, "S", None, pop, cases, deaths, None, None, None) for i, (pop, cases, deaths) in enumerate(rows)]
    return spark.createDataFrame(full, FACILITY_REPORTS)


def test_facility_rates(spark):
    df = _facilities(spark, [(300, 100, 1), (0, 10, 1), (50, 0, 0), (None, 10, 1)])
    got = {r.facility_id: tuple(r)[2:] for r in shares.facility_rates(df).collect()}
    assert got[0] == (0.3333, 0.0033, 0.01)
    assert got[1] == (0.0, 0.0, 0.1)
    assert got[2] == (0.0, 0.0, 0.0)
    assert got[3] == (None, None, 0.1)


def test_state_target_order_nulls_and_single_row(spark):
    rows = [
        (D(2020, 3, 4), "A", 1, 9, 9), (D(2020, 3, 1), "A", 1, 0, 0),
        (D(2020, 3, 3), "A", 1, 1, 1), (D(2020, 3, 2), "A", 1, 2, 2),
        (D(2020, 3, 1), "B", 2, 1, 1), (D(2020, 3, 2), "B", 2, 1, None),
        (D(2020, 3, 3), "B", 2, 4, 4), (D(2020, 3, 4), "B", 2, 10, 10),
        (D(2020, 3, 1), "C", 3, 5, 5), (D(2020, 3, 1), "C", 3, 5, 5),
    ]
    df = spark.createDataFrame(rows, STATE_REPORTS).repartition(3)
    got = {r.state: r.deaths for r in panel.mean_daily_deaths(df).collect()}
    assert got == {"A": 3.0, "B": 6.0, "C": None}
    changes = {(r.state, r.date): r.new_deaths for r in panel.state_daily_changes(df).collect()}
    assert [changes[("A", D(2020, 3, d))] for d in range(1, 5)] == [None, 2, -1, 8]


def test_labels_and_sweep(spark):
    ft = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 3.0), ("d", None)], "state string, deaths double")
    lab = {r.state: r.label for r in study.label_above_mean(ft).collect()}
    assert lab == {"a": 0, "b": 0, "c": 1, "d": None}
    sw = {(r.k, r.state): r.label for r in study.label_sweep(ft).collect()}
    assert [sw[(-0.5, s)] for s in "abc"] == [0, 1, 1]
    assert [sw[(0.0, s)] for s in "abc"] == [0, 0, 1]
    assert [sw[(0.5, s)] for s in "abc"] == [0, 0, 1]
    one = spark.createDataFrame([("a", 1.0)], "state string, deaths double")
    sw1 = {r.k: (r.threshold, r.label) for r in study.label_sweep(one).collect()}
    assert sw1[0.0] == (1.0, 0) and sw1[0.5] == (None, None) and sw1[-0.5] == (None, None)


def test_county_features_weight_by_days_and_single_college(spark):
    rows = [("S", 0.1), ("S", 0.1), ("S", 0.1), ("S", 0.5)]
    cs = spark.createDataFrame(
        [(s, 0.0, 0.0, v, 0.0, 0.0, 0.0, 0.0) for s, v in rows],
        "state string, percent_of_cases double, percent_of_death double, never double, rarely double, "
        "sometimes double, frequently double, always double",
    )
    assert abs(features.county_features(cs).collect()[0].never_avg - 0.2) < 1e-12
    col = spark.createDataFrame([("S", 0.3)], "state string, percent_of_cases double")
    r = features.college_features(col).collect()[0]
    assert r.avg_cases_college == 0.3 and r.stddev_cases_college is None


def test_college_report_figures(spark):
    colleges = spark.createDataFrame(
        [(D(2022, 5, 26), "S", "c", "x", 1, "U1", 10, None, ""), (D(2022, 5, 26), "T", "c", "x", 2, "U2", 30, None, "")],
        "date date, state string, county string, city string, ipeds_id long, college string, cases long, "
        "cases_2021 long, notes string",
    )
    states = spark.createDataFrame([(D(2022, 5, 26), "S", 1, 100, 1), (D(2022, 5, 26), "T", 2, 200, 2)], STATE_REPORTS)
    r = reports.college_report(colleges, states).collect()[0]
    assert tuple(r) == (40, 20.0, 2, 20.0, 20)


def test_county_report_same_name_two_states(spark):
    rows = spark.createDataFrame(
        [("S", "Alder", 5, 10), ("T", "Alder", 6, 12)], "state string, county string, cases long, state_cases long"
    )
    assert reports.county_report(rows).count() == 2
    assert reports.county_report(rows, ["county"]).count() == 1


def test_drop_rows_only_when_all_missing(spark):
    df = spark.createDataFrame(
        [(None, None, None, None), ("a", None, None, None)],
        "state string, percent_of_population_cases double, percent_of_population_death double, "
        "percent_death_covid_inmate double",
    )
    got = features.facility_features(df).collect()
    assert [r.state for r in got] == ["a"]


def test_quartiles_interpolate_and_constant_correlation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (4.0, 5.0)], "a double, b double")
    d = {r.column: r for r in stats.describe(df, ["a", "b"]).collect()}
    assert (d["a"].q25, d["a"].q50, d["a"].q75) == (1.75, 2.5, 3.25)
    r = {(x.col_a, x.col_b): x.r for x in stats.correlations(df, ["a", "b"]).collect()}
    assert r[("a", "a")] == 1.0 and r[("a", "b")] is None and r[("b", "b")] is None


def test_csv_shards_align_by_name_and_keep_repeats(spark):
    folder = tempfile.mkdtemp(prefix="cumulus-csv-", dir="/tmp")
    a = os.path.join(folder, "counties-2020.csv")
    b = os.path.join(folder, "counties-2021.csv")
    with open(a, "w") as f:
        f.write("date,county,state,fips,cases,deaths,source_file,loaded_at\n")
        f.write("2020-12-31,Alder,S,7,10,1,counties-2020.csv,2021-01-01 06:00:00.123456\n")
    with open(b, "w") as f:
        f.write("state,county,date,cases,deaths,fips,loaded_at,source_file\n")
        f.write("S,Alder,2021-01-01,12,,7,2021-01-02 06:00:00,counties-2021.csv\n")
        f.write("S,Alder,2021-01-01,12,,7,2021-01-02 06:00:00,counties-2021.csv\n")
        f.write("S,Birch,2021-01-01,x3,0,,2021-01-02 06:00:00,counties-2021.csv\n")
    df = read_csv_shards(spark, [a, b], COUNTY_REPORTS)
    rows = sorted(df.collect(), key=lambda r: (r.date, r.county))
    assert len(rows) == 4
    assert rows[0].cases == 10 and rows[0].loaded_at.microsecond == 123456
    assert rows[1].cases == 12 and rows[1].deaths is None and rows[1].fips == 7
    assert rows[1] == rows[2]
    birch = [r for r in rows if r.county == "Birch"][0]
    assert birch.cases is None and birch._unparsed == ["cases"]


@pytest.mark.parametrize("parts", [1, 4])
def test_panel_does_not_depend_on_partitioning(spark, parts):
    t = dt.datetime(2021, 1, 2, 6)
    rows = [
        (D(2021, 1, 1), "Alder", "S", 7, 10, 1, "a", t),
        (D(2021, 1, 1), "Alder", "S", 7, 11, None, "a", t),
        (D(2021, 1, 1), "Alder", "S", 7, 11, 0, "a", t),
        (D(2021, 1, 1), "Unknown", "S", None, 3, 0, "a", t),
        (D(2021, 1, 1), "Unknown", "T", None, 4, 0, "a", t),
    ]
    df = spark.createDataFrame(rows, COUNTY_REPORTS).repartition(parts)
    got = sorted((r.state, r.county, r.cases, r.deaths) for r in panel.current_panel(df).collect())
    assert got == [("S", "Alder", 11, 0), ("S", "Unknown", 3, 0), ("T", "Unknown", 4, 0)]


def test_quoted_csv_text_survives(spark, tmp_path):
    from pyspark.sql import types as T

    from cumulus.sources.readers import read_csv_file

    note = 'He said "well, yes"\nand left, twice'
    (tmp_path / "notes.csv").write_text('note,cases\n"' + note.replace('"', '""') + '",7\n')
    schema = T.StructType([T.StructField("cases", T.LongType()), T.StructField("note", T.StringType())])
    row = read_csv_file(spark, str(tmp_path / "notes.csv"), schema).first()
    assert (row.cases, row.note) == (7, note)


def test_sketch_counts_the_empty_name(spark):
    from cumulus.operators.stats import approx_distinct

    rows = spark.createDataFrame([("a", ""), ("a", ""), ("b", "x"), ("b", ""), ("b", None)], "state string, college string")
    assert {tuple(r) for r in approx_distinct(rows, ["state"], "college", "n").collect()} == {("a", 1), ("b", 2)}


def test_an_earlier_result_outlives_a_later_run(spark, sf0001):
    from cumulus.plans import jobs

    first = jobs.label_states_above_mean(spark, sf0001)
    jobs.label_states_above_mean(spark, sf0001)
    assert first.count() > 0


def test_support_vectors_with_one_class_predict_it(spark):
    from cumulus.ml import classifiers as C

    for label in (0, 1):
        rows = [(f"s{i}", [float(i), 1.0], label) for i in range(6)]
        train = spark.createDataFrame(rows, "state string, features array<double>, label int")
        for made in (C.linear_svm(), C.rbf_svm()):
            assert {r["prediction"] for r in made.fit(train).predict(train).collect()} == {label}
