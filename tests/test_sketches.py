"""Sketch jobs stay within their error bounds against exact answers."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from cumulus.operators import stats
from cumulus.plans import jobs
from cumulus.plans import reference_sql as R
from tests.compare import duck_rows


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def base(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _check_counts(approx: dict, exact: dict):
    assert approx.keys() == exact.keys()
    for k, e in exact.items():
        a = approx[k]
        if e <= 20:
            assert a == e, (k, a, e)
        else:
            assert abs(a - e) <= 0.15 * e, (k, a, e)


def test_distinct_estimates(spark, base):
    _, ex = duck_rows(base, R.DISTINCT_PER_STATE_COLLEGES)
    got = {r.state: r.colleges_estimate for r in jobs.approx_college_count(spark, base).collect()}
    _check_counts(got, dict(ex))
    _, ex = duck_rows(base, R.DISTINCT_PER_STATE_COUNTIES)
    got = {r.state: r.counties_estimate for r in jobs.approx_counties_per_state(spark, base).collect()}
    _check_counts(got, dict(ex))


def _within_rank(values: list, v, p: float) -> bool:
    n = len(values)
    target = math.ceil(p * n)
    ranks = [i + 1 for i, x in enumerate(values) if math.isclose(x, v, rel_tol=1e-9, abs_tol=1e-15)]
    return any(abs(r - target) <= 0.01 * n + 1 for r in ranks)


def test_new_case_quantiles_rank_error(spark, base):
    _, rows = duck_rows(
        base,
        R.with_ctes(R.CURRENT_PANEL_CTE, R.COUNTY_CHANGES_CTE)
        + "SELECT state, list(new_cases ORDER BY new_cases) FROM county_changes WHERE new_cases IS NOT NULL GROUP BY state",
    )
    exact = dict(rows)
    got = {r.state: r for r in jobs.approx_new_case_quantiles(spark, base).collect()}
    assert got.keys() == exact.keys()
    for state, values in exact.items():
        r = got[state]
        assert r.n == len(values)
        assert r.p50 <= r.p90 <= r.p99
        for v, p in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            assert _within_rank(values, v, p), (state, v, p)


def test_feature_quartiles_rank_error(spark, base):
    _, rows = duck_rows(
        base,
        R.with_ctes(*R.FEATURE_CHAIN, R.LABELLED_CTE)
        + "SELECT * FROM labelled",
    )
    cols = jobs.LABELLED_COLUMNS
    got = {r.column: r for r in jobs.approx_feature_quartiles(spark, base).collect()}
    assert set(got) == set(cols)
    names = ["state", *cols]
    for c in cols:
        values = sorted(float(row[names.index(c)]) for row in rows if row[names.index(c)] is not None)
        r = got[c]
        assert r.q25 <= r.q50 <= r.q75
        for v, p in ((r.q25, 0.25), (r.q50, 0.5), (r.q75, 0.75)):
            assert _within_rank(values, v, p), (c, v, p)


def test_empty_table_still_describes_every_column(spark):
    empty = spark.createDataFrame([], "a double, b int")
    assert {tuple(r)[:3] for r in stats.describe(empty, ["a", "b"]).collect()} == {("a", 0, None), ("b", 0, None)}
    assert {tuple(r) for r in stats.approx_column_quartiles(empty, ["a", "b"]).collect()} == {
        (c, None, None, None) for c in "ab"
    }


def test_quartiles_of_any_values_are_exact(spark):
    rng = np.random.default_rng(5)
    columns = {
        "a": [*rng.normal(size=2000) * 1e-3, *rng.normal(size=1000) * 1e6],
        "b": [0.25] * 2990 + [-1e300, 1e300, 0.0, -0.0, 1e-15, -1e-15, 5e-324, 1.0, 2.0, 3.0],
        "c": [*range(2999), None],
        "d": [7.5] + [None] * 2999,
    }
    df = spark.createDataFrame([*zip(*([None if v is None else float(v) for v in c] for c in columns.values()), strict=True)], "a double, b double, c double, d double")
    found = stats.describe(df.repartition(7), list(columns))
    assert "percentile" not in found._jdf.queryExecution().executedPlan().toString()
    for row in found.collect():
        held = [v for v in columns[row.column] if v is not None]
        assert [row.q25, row.q50, row.q75] == pytest.approx(list(np.quantile(held, [0.25, 0.5, 0.75])), rel=1e-12)
