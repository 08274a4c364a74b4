"""Benchmark decontamination with DataFrame functions only.

Every run of ``WINDOW`` consecutive words of a benchmark item is a window (an item
with fewer words is one window of all its words). A document is contaminated when a
window occurs in it.

A window of m words covers at least one of the document's aligned blocks of
(m + 1) // 2 words, so only one block in that many words is hashed and looked up in
the broadcast set of blocks that the windows contain. The windows around a matching
block are then compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm.tables import ascii_lower, light_side, small_side, written

WINDOW = 10
#: ASCII characters other than letters and digits; all other characters belong to words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words of a text with A-Z lower-cased; a null text has none."""
    words = F.array_remove(F.split(ascii_lower(text), SEPARATORS), "")
    return F.coalesce(words, F.array().cast("array<string>"))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per distinct window text: ``m`` (its words), ``gram``, ``items`` (ids that hold it)."""
    words = benchmark.select(F.col("item_id").cast("string").alias("item"), words_of(F.col("text")).alias("w"))
    m = F.least(F.size("w"), F.lit(window))
    starts = F.sequence(F.lit(1), F.size("w") - F.col("m") + 1)
    return (
        words.where(F.size("w") > 0)
        .withColumn("m", m)
        .select("item", "m", "w", F.explode(starts).alias("at"))
        .select("item", "m", F.array_join(F.slice("w", F.col("at"), F.col("m")), " ").alias("gram"))
        .groupBy("m", "gram")
        .agg(F.collect_set("item").alias("items"))
    )


def _block(m: int) -> int:
    return (m + 1) // 2


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Find benchmark windows in whole documents.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other columns are
    ignored. Returns one row per distinct (doc_id, text): doc_id, text_hash, n_words,
    spans (merged runs of hit words as start and end, counted from 0, end exclusive),
    n_hit (words in spans) and items (sorted ids of the items found).
    Null and empty texts have no words and no hits; an empty benchmark hits nothing;
    an item with a null id counts under no id, but its windows still hit.
    """
    grams = written(benchmark_windows(benchmark, window), "benchmark-windows")
    lengths = sorted(r.m for r in grams.select("m").distinct().collect())  # at most ``window`` values

    block = F.array(*[F.lit(_block(m)) for m in range(1, window + 1)])[F.col("m") - 1]
    word = F.split("gram", " ")
    blocks = (
        grams.withColumn("b", block)
        .select("m", "b", word.alias("w"), F.explode(F.sequence(F.lit(1), F.col("m") - F.col("b") + 1)).alias("at"))
        .select("m", F.xxhash64(F.slice("w", F.col("at"), F.col("b"))).alias("h"))
        .distinct()
    )
    # The row with m = 0 matches once in every document and so keeps documents without hits.
    marker = docs.sparkSession.range(1).select(F.lit(0).alias("m"), F.lit(0).cast("long").alias("h"))
    blocks = written(blocks.unionByName(marker), "benchmark-blocks")

    # Each block takes along only the words that its windows can hold, never the whole text.
    def aligned(m: int) -> Column:
        b = _block(m)
        starts = F.when(
            F.size("w") >= m, F.sequence(F.lit(0), F.size("w") - b, F.lit(b))
        ).otherwise(F.array().cast("array<int>"))

        def looked_at(at: Column) -> Column:
            first = F.greatest(F.lit(0), at + b - m)
            near = F.array_join(F.slice("w", first + 1, F.least(at + m, F.size("w")) - first), " ")
            return F.struct(F.lit(m).alias("m"), first.alias("first"), F.xxhash64(F.slice("w", at + 1, b)).alias("h"), near.alias("near"))

        return F.transform(starts, looked_at)

    nothing = F.struct(F.lit(0).alias("m"), F.lit(0).alias("first"), F.lit(0).cast("long").alias("h"), F.lit("").alias("near"))
    looked_up = (
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("w"))
        .withColumn("n_words", F.size("w"))
        .select("doc_id", "text_hash", "n_words", F.explode(F.concat(F.array(nothing), *map(aligned, lengths))).alias("x"))
        .select("doc_id", "text_hash", "n_words", "x.*")
        .join(light_side(blocks), ["m", "h"])
        .withColumn("near", F.split("near", " "))
    )
    around = F.when(F.col("m") == 0, F.array(F.struct(F.lit(0).alias("s"), F.lit("").alias("gram")))).otherwise(
        F.transform(
            F.sequence(F.lit(0), F.size("near") - F.col("m")),
            lambda k: F.struct((F.col("first") + k).alias("s"), F.array_join(F.slice("near", k + 1, F.col("m")), " ").alias("gram")),
        )
    )
    found = (
        looked_up.select("doc_id", "text_hash", "m", "n_words", F.explode(around).alias("y"))
        .select("doc_id", "text_hash", "m", "n_words", "y.s", "y.gram")
        .join(light_side(grams), ["m", "gram"], "left")
    )
    hit = F.when(F.col("items").isNotNull(), F.struct("s", "m"))
    grouped = found.groupBy("doc_id", "text_hash").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.collect_set(hit).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    covered = F.flatten(F.transform("hits", lambda x: F.sequence(x["s"], x["s"] + x["m"] - 1)))
    grouped = grouped.withColumn("covered", F.array_sort(F.array_distinct(covered)))
    after = F.transform("covered", lambda x: x + 1)
    spans = F.arrays_zip(F.array_except("covered", after).alias("start"), F.array_except(after, "covered").alias("end"))
    return grouped.select(
        "doc_id", "text_hash", "n_words", spans.alias("spans"), F.size("covered").cast("long").alias("n_hit"), "items"
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Documents without any benchmark window, with their columns unchanged.

    Repeated rows share one decision; null and empty texts stay.
    """
    found = contamination(docs, benchmark, window).where(F.col("n_hit") > 0)
    hits = written(found.select("doc_id", "text_hash"), "contaminated").alias("hits")
    rows = docs.alias("rows")
    same = F.col("rows.doc_id").eqNullSafe(F.col("hits.doc_id")) & (
        F.xxhash64("rows.text") == F.col("hits.text_hash")
    )
    return rows.join(small_side(hits), same, "left_anti")
