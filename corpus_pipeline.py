"""Prepare a text corpus for training: keep documents in a known language, one of each
group of near duplicates and none that holds benchmark passages, redact personal data,
and encode what is left."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm import bpe, decontaminate, language_id, minhash, pii
from cumulus.llm.tables import shared_folder


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is recognised, learning from the labelled ones."""
    # All other columns go along as one, so that none is taken for a result of the same name.
    row = F.struct(*[c for c in docs.columns if c != "text"]).alias("row")
    found = language_id.identify(docs.select("text", row), language_id.learn_languages(docs)).where("not rejected")
    return found.select(*["text" if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return minhash.drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a ten-word passage of a benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace emails, addresses, card and phone numbers by their kind."""
    return pii.redact(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids and replace the text by what they decode to."""
    return bpe.round_trip(docs)


STAGES = [
    ("language", known_language),
    ("near-duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("personal-data", without_personal_data),
    ("tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents table; each writes what it keeps for the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
