"""Allow or block urls: rules for hosts and paths first, then a logistic regression on
hashed character n-grams of host and path, trained from a small labelled url table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.hashing import gram_buckets, joined_bytes
from cumulus.llm.tables import ascii_lower

BUCKETS = 1 << 15
GRAMS = (3, 4, 5)
#: Most rows of the labelled table that a fit takes.
MOST_LABELLED = 100_000

#: Words in the hosts of a starting set of labelled urls: gambling, medicine spam, adult content,
#: advertising, link farms, fraud and cracked software on one side, everyday subjects on the other.
BLOCKED = """
casino poker slots jackpot roulette blackjack betting bets lotto bingo gambling spins bonus wager
viagra cialis pills pharma steroids slimming
porn xxx adult sex cams nude escort hookup singles webcam erotic
adserver ads adclick popup banner tracker tracking affiliate clicks doubleclick
spam backlinks linkfarm seolinks contentfarm clickbait
payday loans freemoney fastcash getrich prize winner replica forex cryptodouble giveaway
phishing malware keygen warez cracked serials torrent nulled
"""
ALLOWED = """
news weather garden recipes kitchen cooking bakery restaurant coffee farm forest river mountain ocean island
university school college library museum gallery theatre music orchestra guitar piano dance film photo
science physics chemistry biology history geography language grammar dictionary poetry books author journal research
code software developer python linux database network computer hardware robot engineer design
bank insurance account office company market shop store fashion shoes furniture
hospital doctor health dental nursing fitness yoga running cycling football tennis hockey swimming climbing
city council government police court law parliament embassy tax post
travel hotel railway airport flights bus maps camping sailing
family children baby wedding church charity volunteer community forum club
car motor bicycle house building architect plumbing energy solar electric
animal horse birds fishing puzzle chess radio magazine
"""
#: Beginnings of hosts, and paths, which both sides share so that neither tells them apart.
PREFIXES = ["", "www.", "blog.", "m."]
PATHS = ["", "/", "/en/12", "/index.html", "/de/7", "/about", "/2024/05/story", "/login", "/fr/305", "/item?id=9", "/es/48.html"]


def starting_labels(spark: SparkSession) -> DataFrame:
    """The starting set as a table (url, blocked): each word alone and with others of its side."""
    rows = []
    for text, blocked in ((BLOCKED, True), (ALLOWED, False)):
        words = text.split()
        for i, word in enumerate(words):
            for k, mark in enumerate(("", "-", "", "-")):
                other = words[(i + 7 * k) % len(words)] if k else ""
                at = 4 * i + k
                rows.append((f"http://{PREFIXES[(i + k) % 4]}{word}{mark}{other}.example{PATHS[at % len(PATHS)]}", blocked))
    return spark.createDataFrame(rows, "url string, blocked boolean")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (host, then path) that fits a host or a domain above it
    and begins the path; the earlier of two as long; else null."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=len, reverse=True)[::-1]:
        domain, slash, start = rule.partition("/")
        own = (host == domain) | host.endswith(f".{domain}")
        fits = F.when(own & path.startswith(slash + start), rule).otherwise(fits)
    return fits


def _features(hosts: pa.Array, paths: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and bucket of every n-gram of hosts and paths, which have separate buckets."""
    for part, column in enumerate((hosts, paths)):
        data, offsets = joined_bytes(column)
        for n in GRAMS:
            bucket = gram_buckets(data, n, BUCKETS) + part * BUCKETS
            at = np.arange(len(bucket))
            row = np.searchsorted(offsets, at, side="right") - 1
            inside = at + n <= offsets[row + 1]
            yield row[inside], bucket[inside]


def score(weights: np.ndarray, hosts: pa.Array, paths: pa.Array) -> np.ndarray:
    """Probability that each url is to be blocked."""
    total, held = np.zeros(len(hosts)), np.ones(len(hosts))
    for row, bucket in _features(hosts, paths):
        total += np.bincount(row, weights[bucket], len(hosts))
        held += np.bincount(row, minlength=len(hosts))
    return 1 / (1 + np.exp(-(total / np.sqrt(held) + weights[-1])))


def train(labelled: DataFrame, steps: int = 1500, rate: float = 4.0, penalty: float = 1e-5) -> np.ndarray:
    """Fit the regression to a table of url and blocked, of which at most ``MOST_LABELLED``
    rows in url order are taken. Rows with a null are left out. The last weight is the bias."""
    host, path = host_and_path(F.col("url"))
    rows = labelled.where("url is not null and blocked is not null").select("url", host.alias("h"), path.alias("p"), "blocked")
    rows = rows.orderBy("url", "blocked").limit(MOST_LABELLED).collect()
    weights = np.zeros(2 * BUCKETS + 1)
    if not rows:
        return weights
    hosts, paths = (pa.array([f" {r[c]} ".encode() for r in rows], pa.binary()) for c in ("h", "p"))
    target = np.array([r["blocked"] for r in rows], float)
    found = [*_features(hosts, paths)]
    row, bucket = (np.concatenate([f[i] for f in found]) for i in (0, 1))
    size = np.sqrt(1 + np.bincount(row, minlength=len(rows)))
    for _ in range(steps):
        error = score(weights, hosts, paths) - target
        slope = np.bincount(bucket, (error / size)[row], len(weights))
        slope[-1] = error.sum()
        weights -= rate * (slope / len(rows) + penalty * weights)
    return weights


def judge(pages: DataFrame, rules: dict[str, str], weights: np.ndarray, threshold: float = 0.5) -> DataFrame:
    """Add host, path, rule, verdict (the rule's, else ``block`` from ``threshold`` on, else
    ``allow``) and block_score to ``pages``, in place of earlier columns of these names.

    Without a url, host and path are empty and the regression judges by its bias alone.
    """
    new = {"host": "string", "path": "string", "rule": "string", "verdict": "string", "block_score": "double"}
    host, path = host_and_path(F.col("url"))
    columns = [c for c in pages.columns if c not in new]
    parts = pages.select(*columns, host.alias("host"), path.alias("path"))
    parts = parts.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    schema = parts.withColumn("block_score", F.lit(None).cast("double")).schema

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, paths = (pa.array([f" {x} ".encode() for x in batch.column(c).to_pylist()], pa.binary()) for c in ("host", "path"))
            yield batch.append_column("block_score", pa.array(score(weights, hosts, paths)))

    judged = F.when(F.col("block_score") >= threshold, "block").otherwise("allow")
    for rule, verdict in rules.items():
        judged = F.when(F.col("rule") == rule, verdict).otherwise(judged)
    return parts.mapInArrow(scored, schema).withColumn("verdict", judged).select(*columns, *new)
