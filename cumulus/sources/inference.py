"""Types of CSV columns, found from their values.

Every value fits a set of types, and a column has the first type that all its values share.
The sets are bit masks, so they combine within each task before anything is shuffled, and one
pass over a file finds the types and the fill of all its columns.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DoubleType, LongType, StringType, StructType, TimestampType

from cumulus.sources.readers import read_csv_file, read_csv_text

#: Types in the order in which they are tried; text that fits none is a string.
TYPES = {"bigint": LongType(), "double": DoubleType(), "date": DateType(), "timestamp": TimestampType(), "boolean": BooleanType()}

WHOLE = r"^[+-]?[0-9]+\z"
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MOMENT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?\z"


def _set(*types: str) -> Column:
    return F.lit(sum(1 << list(TYPES).index(t) for t in types))


def fitting_types(text: Column) -> Column:
    """The types that a value fits, as a bit for each of ``TYPES``; NULL for an empty value.

    A whole number fits double too, unless it is beyond bigint, when it fits only double. A
    date fits timestamp too. White space around a value makes it a string. The first character,
    the length and the place of the first dash leave at most two patterns to try on a value.
    """
    numeral = (text >= "+") & (text < ":")  # it begins with a sign, a point or a digit
    dated, day = F.substring(text, 5, 1) == "-", F.length(text) == 10
    word = (
        F.when(text.isin("NaN", "Infinity"), _set("double"))
        .when(F.lower(text).isin("true", "false"), _set("boolean"))
        .otherwise(F.lit(0))
    )
    return (
        F.when(text == "", None)
        .when(~numeral, word)
        .when(dated & day & text.rlike(DAY) & text.try_cast("date").isNotNull(), _set("date", "timestamp"))
        .when(dated & ~day & text.rlike(MOMENT) & text.try_cast("timestamp").isNotNull(), _set("timestamp"))
        .when(text.rlike(WHOLE) & text.try_cast("bigint").isNotNull(), _set("bigint", "double"))
        .when(text.rlike(DECIMAL) | (text == "-Infinity"), _set("double"))
        .when(text.isNotNull(), F.lit(0))
    )


def delivery_profile(spark: SparkSession, files: Mapping[str, str]) -> DataFrame:
    """What CSV files hold, by name and path: file, column_name, type, row_count, filled, longest.

    ``filled`` counts values that are neither NULL nor empty. ``longest`` is the number of
    characters of a string column's longest value, and NULL for other types. A column without
    filled values is a string. Compare the profile with that of an earlier delivery to notice
    columns that were renamed, lost, emptied or changed their type.
    """
    names = "file string, place int, column_name string"
    tables = {file: read_csv_text(spark, path) for file, path in files.items()}
    columns = spark.createDataFrame([(f, i, c) for f, t in tables.items() for i, c in enumerate(t.columns)], names)
    found = _measured([_values(table, file) for file, table in tables.items()] or [columns.selectExpr("file", "place", "'' AS value")])
    rows = columns.join(F.broadcast(found), ["file", "place"], "left")  # one row for each column
    filled = F.coalesce("filled", F.lit(0).cast("bigint"))
    return rows.select(
        "file",
        "column_name",
        _first("fits").alias("type"),
        F.coalesce("row_count", F.lit(0).cast("bigint")).alias("row_count"),
        filled.alias("filled"),
        F.when((_first("fits") == "string") & (filled > 0), F.col("longest")).cast("bigint").alias("longest"),
    )


def _values(table: DataFrame, file: str) -> DataFrame:
    values = F.array(*[F.col(f"`{name.replace('`', '``')}`") for name in table.columns])
    return table.select(F.lit(file).alias("file"), F.posexplode(values).alias("place", "value"))


def _measured(values: list[DataFrame]) -> DataFrame:
    """Types and fill of each file's columns. Only one row a column leaves each task.

    The types of a value are found before the aggregate, which would find them twice.
    """
    typed = [v.withColumn("fits", fitting_types(F.col("value"))) for v in values]
    return reduce(DataFrame.union, typed).groupBy("file", "place").agg(
        F.count("*").alias("row_count"),
        F.bit_and("fits").alias("fits"),
        F.count(F.nullif("value", F.lit(""))).alias("filled"),
        F.max(F.length("value")).alias("longest"),
    )


def _first(fits: str) -> Column:
    """The first type of a set; string for an empty or missing one."""
    return F.coalesce(*[F.when(F.col(fits).bitwiseAND(1 << bit) > 0, t) for bit, t in enumerate(TYPES)], F.lit("string"))


def infer_schema(spark: SparkSession, *paths: str) -> StructType:
    """A schema for header CSV files of one table, with the columns of all in order of appearance.

    A type fits a column when it fits in all files, so a column that holds whole numbers in one
    year and decimals in the next is a double.
    """
    tables = [read_csv_text(spark, path) for path in paths]
    names = list(dict.fromkeys(name for table in tables for name in table.columns))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables).select(*[f"`{n}`" for n in names])
    types = {r.place: r.type for r in _measured([_values(rows, "")]).select("place", _first("fits").alias("type")).collect()}
    schema = StructType()
    for i, name in enumerate(names):
        schema.add(name, TYPES.get(types.get(i), StringType()))
    return schema


def read_inferred(spark: SparkSession, *paths: str) -> DataFrame:
    """Read header CSV files of one table with the types that all their values fit, aligned by name."""
    schema = infer_schema(spark, *paths)
    return reduce(DataFrame.unionByName, [read_csv_file(spark, path, schema).drop("_unparsed") for path in paths])
