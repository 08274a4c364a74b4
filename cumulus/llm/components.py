"""Connected components of a graph of links, by label passing between Spark tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """Give every id in ``links`` (a, b) the smallest id it can reach: (id, component).

    Each step takes the smallest label among the neighbours, then the label of that
    label, so the number of steps grows with the logarithm of the longest path. Labels
    are written after each step. Links with a null end are ignored.
    """
    a, b = F.col("a"), F.col("b")
    links = links.where(a.isNotNull() & b.isNotNull())
    ends = F.array(F.struct(a, b), F.struct(b.alias("a"), a.alias("b")), F.struct(a, a.alias("b")), F.struct(b.alias("a"), b))
    both = written(links.select(F.explode(ends).alias("e")).select("e.a", "e.b").distinct(), "links")
    labels = written(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component")), "labels")
    while True:
        near = (
            both.join(labels, F.col("b") == F.col("id"))
            .groupBy("a")
            .agg(F.min("component").alias("near"), F.max(F.when(F.col("a") == F.col("b"), F.col("component"))).alias("old"))
        )
        step = near.join(labels, F.col("near") == F.col("id")).select(F.col("a").alias("id"), "component", "old")
        step = written(step, "labels")
        labels = step.select("id", "component")
        if step.where("component < old").isEmpty():
            return labels
