"""Descriptive statistics, correlations and sketches.

Wide tables are unpivoted to (column, value) so that one grouped aggregate
describes every column at once. Approximate operators use mergeable sketches
(HLL for distinct counts, Greenwald-Khanna summaries for quantiles), which
combine per partition before the shuffle and so stay cheap for a hot group.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def long_form(df: DataFrame, columns: list[str], name: str = "column", value: str = "value") -> DataFrame:
    """Unpivot ``columns`` (cast to DOUBLE) to rows of (name, value)."""
    casted = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    return casted.unpivot([], columns, name, value)


def with_every_column(long: DataFrame, columns: list[str]) -> DataFrame:
    """Add a NULL value for each of ``columns``, so that an empty table has its rows too."""
    return long.unionByName(long.sparkSession.createDataFrame([(c, None) for c in columns], long.schema))


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample stddev, min, interpolated quartiles and max per column.

    Quartiles interpolate linearly between order statistics (position
    p * (n - 1)), so 1, 2, 3, 4 gives 1.75, 2.5, 3.25. They are exact at any
    size (see ``quantiles``).
    """
    longf = long_form(df, columns)
    agg = with_every_column(longf, columns).groupBy("column").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    names = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
    found = F.broadcast(quantiles(longf, names))  # one row a column
    return agg.join(found, "column", "left").select("column", "count", "mean", "std", "min", *names, "max")


def quantiles(longf: DataFrame, names: dict[str, float]) -> DataFrame:
    """Exact interpolated quantiles of each column of (column, value) rows, as columns ``names``.

    Values are counted by bins that grow with their size, a few thousand for each
    power of e, so the bins of one column, however many values it has, are few enough to
    be summed up in order. Only values in the bins that hold a wanted rank are then
    counted one by one. NULLs don't count, and NaN is the greatest value.
    """
    size = F.log1p(F.abs("value") * 1e12) * 4096
    values = longf.where(F.col("value").isNotNull()).withColumn("bin", F.rint(F.signum("value") * size))
    before = Window.partitionBy("column").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = values.groupBy("column", "bin").agg(F.count("*").alias("n")).select(
        "column",
        "bin",
        "n",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"),
        F.sum("n").over(Window.partitionBy("column")).alias("total"),
    )
    places = F.array(*[F.lit(p) * (F.col("total") - 1) for p in names.values()])
    ranks = F.array_distinct(F.concat(F.transform(places, lambda x: F.floor(x)), F.transform(places, lambda x: F.ceil(x))))

    def held(first: str, n: str):
        return F.filter("ranks", lambda r: (r >= F.col(first)) & (r < F.col(first) + F.col(n)))

    wanted = bins.withColumn("ranks", ranks).withColumn("ranks", held("start", "n")).where(F.size("ranks") > 0).drop("n")
    smaller = Window.partitionBy("column", "bin").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (
        values.join(F.broadcast(wanted), ["column", "bin"])  # two rows for each quantile of a column at most
        .groupBy("column", "bin", "start", "total", "ranks", "value")
        .agg(F.count("*").alias("m"))
        .withColumn("at", F.col("start") + F.coalesce(F.sum("m").over(smaller), F.lit(0)))
        .select("column", "total", "value", F.explode(held("at", "m")).alias("rank"))
        .groupBy("column", "total")
        .agg(F.map_from_entries(F.collect_set(F.struct("rank", "value"))).alias("by_rank"))
    )

    def between(p: float):
        place = F.lit(p) * (F.col("total") - 1)
        low, high = F.col("by_rank")[F.floor(place)], F.col("by_rank")[F.ceil(place)]
        return F.when(low == high, low).otherwise(low + (high - low) * (place - F.floor(place)))

    return ranked.select("column", *[between(p).alias(name) for name, p in names.items()])


def approx_quantiles(
    df: DataFrame,
    value: str,
    probs: list[float],
    names: list[str],
    keys: list[str] | None = None,
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles per group with rank error about 1/accuracy of the group size.

    Each returned value is one of the group's own values.
    """
    q = F.percentile_approx(value, [float(p) for p in probs], accuracy).alias("_q")
    grouped = df.groupBy(*keys) if keys else df.groupBy()
    agg = grouped.agg(F.count(value).alias("n"), q)
    return agg.select(*(keys or []), "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_column_quartiles(df: DataFrame, columns: list[str], accuracy: int = 10000) -> DataFrame:
    """Approximate q25, q50, q75 of each column, one row per column."""
    longf = with_every_column(long_form(df, columns), columns)
    return approx_quantiles(longf, "value", [0.25, 0.5, 0.75], ["q25", "q50", "q75"], ["column"], accuracy).drop("n")


def approx_distinct(df: DataFrame, keys: list[str], value: str, name: str, lg_k: int = 12) -> DataFrame:
    """Approximate distinct non-NULL values per group with an HLL sketch.

    The sketch counts small sets exactly (it keeps the hashes themselves until
    the set grows), and its relative standard error is about 1.04 / sqrt(2^lg_k)
    for large sets: 1.6% at the default. Values are hashed first, as the sketch
    leaves out empty strings.
    """
    agg = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(value), lg_k)).alias(name)
    )
    return agg


def correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``columns`` (diagonal included).

    Each row is fanned out into one (pair, x, y) record per unordered column
    pair, a fixed k(k+1)/2 records set by the column list, and one grouped
    aggregate per pair computes ``regr_sxy``, ``regr_sxx`` and ``regr_syy``.
    Those skip records with either value NULL, so each pair uses its
    pairwise-complete rows, and they accumulate centred moments, so a
    constant column gives exactly 0 and r is NULL, as it is with fewer than
    two complete rows. The plan stays three aggregates wide whatever k is.
    """
    k = len(columns)
    pairs = list(itertools.combinations_with_replacement(range(k), 2))
    records = F.array(
        *[
            F.struct(
                F.lit(p).alias("pair"),
                F.col(columns[i]).cast("double").alias("x"),
                F.col(columns[j]).cast("double").alias("y"),
            )
            for p, (i, j) in enumerate(pairs)
        ]
    )
    moments = (
        df.select(F.inline(records))
        .groupBy("pair")
        .agg(
            F.regr_sxy("y", "x").alias("sxy"),
            F.regr_sxx("y", "x").alias("sxx"),
            F.regr_syy("y", "x").alias("syy"),
        )
    )
    names = df.sparkSession.createDataFrame(
        [(p, columns[i], columns[j]) for p, (i, j) in enumerate(pairs)]
        + [(p, columns[j], columns[i]) for p, (i, j) in enumerate(pairs) if i != j],
        "pair int, col_a string, col_b string",
    )
    raw = F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy")))
    r = (
        F.when(F.col("col_a") == F.col("col_b"), F.when(F.col("sxx") > 0, F.lit(1.0)))
        .when((F.col("sxx") > 0) & (F.col("syy") > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw)))
    )
    return names.join(F.broadcast(moments), "pair", "left").select("col_a", "col_b", r.alias("r"))
