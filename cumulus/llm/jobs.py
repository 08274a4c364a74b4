"""Ready-made runs of the text operators over the raw tables of a data folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm import (
    ball_codes,
    bpe,
    class_model,
    decontaminate,
    language_id,
    minhash,
    pii,
    prefix_bpe,
    suffix_dedup,
    token_store,
    url_filter,
    vector_codes,
)
from cumulus.llm.tables import light_side, shared_folder, written


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


#: Hosts, with their subdomains, and beginnings of paths whose verdict is settled.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def _bucket(n: int) -> Column:
    """A fixed part (0 to n - 1) for each document, from the crc32 of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % n, F.lit(0))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    weights = url_filter.train(url_filter.starting_labels(spark))
    pages = _table(spark, base_dir, "pages").select("page_id", "url")
    judged = url_filter.judge(pages, URL_RULES, weights)
    return judged.select("page_id", "host", "path", "rule", "verdict", "block_score")


def text_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them."""
    return class_model.score_texts(_table(spark, base_dir, "documents"), _bucket(7) == 2)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from the four fifths that aren't held out."""
    docs = _table(spark, base_dir, "documents")
    model = language_id.learn_languages(docs.where(_bucket(5) != 0))
    held_out = docs.select("doc_id", (_bucket(5) == 0).alias("held_out"), "text")
    return language_id.identify(held_out, model).drop("text")


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document holds emails, addresses, card and phone numbers."""
    found = pii.personal_data(_table(spark, base_dir, "documents"))

    def listed(spans: str) -> Column:
        names = F.array(*map(F.lit, pii.KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    def number(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[number(i).alias(f"n_{kind}") for i, kind in enumerate(pii.KINDS)],
        F.sha2(listed("base"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 85 percent similar."""
    groups = minhash.near_duplicates(_table(spark, base_dir, "documents"), width=3, percent=85)
    return groups.withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id")))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the words covered by ten-word windows of benchmark items."""
    found = decontaminate.contamination(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the documents' token ids to binary segments and check them from there."""
    path = f"{shared_folder(spark)}/text/tokens-{uuid.uuid4().hex}"
    token_store.write_tokens(_table(spark, base_dir, "documents"), path)
    return token_store.token_checksums(spark, path)


def byte_pair_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of the documents' token ids and of the text decoded from them."""
    return _token_digests(bpe.round_trip(_table(spark, base_dir, "documents").select("doc_id", "text")))


def _token_digests(encoded: DataFrame) -> DataFrame:
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without byte strings of 400 that occur elsewhere."""
    found = suffix_dedup.remove_repeats(_table(spark, base_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of at least 0.95."""
    groups = vector_codes.near_vectors(_table(spark, base_dir, "embeddings"), cosine=0.95)
    return groups.withColumn("kept", F.col("component_id").eqNullSafe(F.col("vec_id")))


def compressed_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four-byte codes of all vectors, with their errors by vector and by label."""
    codes, books = ball_codes.compress(_table(spark, base_dir, "embeddings"))
    labels = written(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return codes.join(light_side(labels), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(ball_codes.digest(books)).alias("codebooks_sha256"),
    )


def byte_token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of the documents' byte-level token ids and of the bytes decoded from them."""
    return _token_digests(prefix_bpe.round_trip(_table(spark, base_dir, "documents").select("doc_id", "text")))
