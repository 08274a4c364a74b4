"""Types and fill of CSV columns, found from made-up files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cumulus.sources.inference import TYPES, delivery_profile, fitting_types, infer_schema, read_inferred

#: Quoted separators, doubled quotes, line breaks, white space that counts, and an empty column.
FIRST = '''date,county,cases,share,seen,open,note,empty
2020-01-02,"Saint ""Jo"", upper",12,0.5,2020-01-02T10:00:00Z,true,"two
lines",
2020-01-03,"",-3,1,2020-01-03,FALSE,  spaced  ,""
'''
SECOND = '''cases,date,county
1.5,2021-01-01,7
,2021-02-30x,
'''


def _write(folder, name: str, text: str) -> str:
    (folder / name).write_text(text, newline="")
    return str(folder / name)


def test_profile_of_a_delivery(spark, tmp_path):
    files = {"a.csv": _write(tmp_path, "a.csv", FIRST), "b.csv": _write(tmp_path, "b.csv", SECOND), "c.csv": _write(tmp_path, "c.csv", "x,y\n")}
    assert {tuple(r) for r in delivery_profile(spark, files).collect()} == {
        ("a.csv", "date", "date", 2, 2, None),
        ("a.csv", "county", "string", 2, 1, 17),
        ("a.csv", "cases", "bigint", 2, 2, None),
        ("a.csv", "share", "double", 2, 2, None),
        ("a.csv", "seen", "timestamp", 2, 2, None),
        ("a.csv", "open", "boolean", 2, 2, None),
        ("a.csv", "note", "string", 2, 2, 10),
        ("a.csv", "empty", "string", 2, 0, None),
        ("b.csv", "cases", "double", 2, 1, None),
        ("b.csv", "date", "string", 2, 2, 11),
        ("b.csv", "county", "bigint", 2, 1, None),
        ("c.csv", "x", "string", 0, 0, None),
        ("c.csv", "y", "string", 0, 0, None),
    }
    assert delivery_profile(spark, {}).count() == 0


@pytest.mark.parametrize(
    ("value", "types"),
    [
        ("007", "bigint double"), ("+5", "bigint double"), ("9223372036854775808", "double"), ("1e3", "double"), (".5", "double"),
        ("NaN", "double"), ("1d", ""), ("1,5", ""), (" 1", ""), ("-", ""), ("2020-02-29", "date timestamp"), ("2021-02-29", ""),
        ("2020-02-29 10:11", "timestamp"), ("2020-02-29T10:11:12.123456+01:00", "timestamp"), ("2020-02-29T25:00", ""),
        ("2020", "bigint double"), ("True", "boolean"), ("yes", ""), ("1\n", ""),
        ("-Infinity", "double"), ("Infinity", "double"), ("1.5e-3", "double"), ("1234-5", ""), ("2020-02-29\n", ""), ("2020-02-29Z", ""),
    ],
)
def test_types_that_a_value_fits(spark, value, types):
    fits = spark.createDataFrame([(value,)], "v string").select(fitting_types(F.col("v"))).first()[0]
    assert [t for i, t in enumerate(TYPES) if fits >> i & 1] == types.split()


def test_files_of_one_table_share_their_types(spark, tmp_path):
    first = _write(tmp_path, "2020.csv", "fips,cases,date\n1,5,2020-01-01\n2,,2020-01-02\n")
    second = _write(tmp_path, "2021.csv", "date,cases,fips\n2021-01-01,6.5,3\n")
    assert infer_schema(spark, first, second).simpleString() == "struct<fips:bigint,cases:double,date:date>"
    rows = read_inferred(spark, first, second).orderBy("fips").collect()
    assert [tuple(r) for r in rows] == [(1, 5.0, dt.date(2020, 1, 1)), (2, None, dt.date(2020, 1, 2)), (3, 6.5, dt.date(2021, 1, 1))]


def test_one_pass_over_each_file(spark, tmp_path):
    """Types combine within tasks: one partial aggregate for each file, without a sort or a second scan."""
    plan = delivery_profile(spark, {"a": _write(tmp_path, "a.csv", FIRST)})._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan csv") == 1 and "partial_bit_and" in plan and "Sort" not in plan


def test_types_of_a_value_are_found_once(spark, tmp_path):
    """The aggregate reads a finished column, as it would work out an expression twice for each value."""
    plan = delivery_profile(spark, {"a": _write(tmp_path, "a.csv", FIRST)})._jdf.queryExecution().executedPlan().toString()
    assert "partial_bit_and(fits" in plan
