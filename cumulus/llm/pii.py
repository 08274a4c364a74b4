"""Personal data in texts: fixed forms first, then identifiers found by their context.

Emails, IP addresses, card and phone numbers are found by their form. They are the seeds
of a bootstrap: the words before a seed induce patterns, a pattern gains confidence from
the share of known identifiers among what follows it, and a chunk that follows confident
patterns becomes an identifier itself. Spark scores patterns and instances in turn.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.tables import slices, small_side, written

KINDS = ("email", "ip", "card", "phone")
#: Different known identifiers that a pattern must have been seen with.
SUPPORT = 5
#: Confidence that patterns need to make an instance an identifier.
CONFIDENCE = 0.9
ROUNDS = 3
#: Characters of the longest chunk that can be an identifier found by context.
LONGEST = 80

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match can't begin within a run of digits, as it would have begun at the run's start.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_FILLER = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")
_FORM = re.compile(r"[0-9+(][0-9()./+-]*[0-9]|[^\s@]+@[^\s@]+")
_BEFORE = re.compile(r"(\S+)\s+(\S+)\s+\Z")
#: A number that reaches the end of a chunk, one that a later chunk carries on, and what can stand between the two.
_BEGUN = re.compile(r"(?<!\w)(?<![0-9].)[+(]*[0-9][0-9()./+-]*\Z")
_GOES_ON = re.compile(r"[(./-]*[0-9][0-9()./-]*(?=\W*\Z)")
_GAP = re.compile(r"[^\S\r\n]{1,3}(?:[()./-][^\S\r\n]{1,3})?")
#: Punctuation around a chunk that doesn't make it another one.
_AROUND = ".,;:!?()[]\"'"
#: Digits of the shortest identifier found by context, and of a chunk that no later one carries on.
LEAST_DIGITS, WHOLE_DIGITS = 7, 10

SPAN = "struct<kind:int,start:int,end:int>"


def _luhn(digits: list[int]) -> bool:
    doubled = (d * 2 - 9 * (d > 4) for d in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of emails, addresses and numbers in code points, in order."""
    found, last = [], 0
    if "@" in text:
        for m in _DOMAIN.finditer(text):
            start = m.start()
            while start > last and text[start - 1] in _LOCAL:
                start -= 1
            if start < m.start():
                found.append((start, 0, m.end()))
                last = m.end()
    if _DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = [int(c) for c in m[0] if c.isdigit()] if m.end() - m.start() < 40 else ()
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_DIGIT.findall(m[0])) <= 15]
    return sorted(found)


def _hashed(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "big", signed=True)


def _digits(text: str) -> int:
    return len(_DIGIT.findall(text))


def candidates(text: str, seeds: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, str]]:
    """(start, end, instance) of what has a digit or @ outside of seeds; without the form of an identifier, the instance is empty.

    Numbers can be written in groups, as in (415) 555-7788: groups with only spaces, brackets,
    dots, dashes or slashes between them are one number, up to ``LONGEST`` characters. A dot
    before a space ends a number that is long enough.
    """
    i, begun, parts = 0, 0, []  # parts: spans of the chunks that make up one number, which starts at begun

    def closed() -> tuple[int, int, str]:
        (start, end), last = parts[0], parts[-1]
        chunk = text[start:end] if end - start <= LONGEST else ""
        if len(parts) > 1:
            end = last[0] + _GOES_ON.match(text[slice(*last)]).end()
            number = text[begun:end].rstrip("()./-")
            return (begun, begun + len(number), number) if _digits(number) >= LEAST_DIGITS else (start, end, "")
        core = _FORM.search(chunk)
        if core and ("@" in core[0] or _digits(core[0]) >= LEAST_DIGITS):
            return start + core.start(), start + core.end(), core[0]
        return start, end, ""

    for m in _FILLER.finditer(text) if seeds or "@" in text or _DIGIT.search(text) else ():
        while i < len(seeds) and seeds[i][2] <= m.start():
            i += 1
        if i < len(seeds) and seeds[i][0] < m.end():
            continue
        if parts:
            start, end = parts[-1]
            if m.end() - begun <= LONGEST and _GAP.fullmatch(text, end, m.start()) and _GOES_ON.match(m[0]):
                before = text[max(start, begun) : end]
                number = _BEGUN.search(before)
                ended = before.endswith(".") and _digits(text[begun:end]) >= LEAST_DIGITS
                if number and not ended and _digits(number[0]) < WHOLE_DIGITS:
                    parts.append(m.span())
                    continue
            yield closed()
        number = _BEGUN.search(m[0]) if m.end() - m.start() <= LONGEST else None
        begun, parts = m.start() + number.start() if number else m.start(), [m.span()]
    if parts:
        yield closed()


def contexts(text: str, seeds: list[tuple[int, int, int]]) -> Iterator[tuple[int | None, int, int, str, str | None, int | None]]:
    """(kind, start, end, pattern, instance, filler) of seeds and of other chunks with a digit or @.

    The pattern is the two words before. Other chunks have no kind; those without the form
    of an identifier have a hash of their text, filler, in place of an instance, and only
    count against their pattern.
    """
    found = [(kind, start, end, text[start:end]) for start, kind, end in seeds]
    found += [(None, *c) for c in candidates(text, seeds)]
    for kind, start, end, instance in found:
        if before := _BEFORE.search(text, max(0, start - LONGEST), start):
            filler = None if instance else _hashed(text[start:end].strip(_AROUND))
            yield kind, start, end, f"{before[1]} {before[2]}".lower(), instance or None, filler


def scan(docs: DataFrame) -> DataFrame:
    """Known forms and contexts of whole texts: doc_id, text_hash, base, contexts."""
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    schema = f"doc_id {dict(rows.dtypes)['doc_id']}, text_hash long, base array<{SPAN}>, contexts array<struct<kind:int,start:int,end:int,pattern:string,instance:string,filler:long>>"
    spans = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
    around = pa.list_(pa.struct([*spans.value_type, ("pattern", pa.string()), ("instance", pa.string()), ("filler", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            base, seen = [], []
            for text in batch.column("text").to_pylist():
                seeds = known_forms(text or "")
                base.append([{"kind": k, "start": s, "end": e} for s, k, e in seeds])
                seen.append([dict(zip(around.value_type.names, c)) for c in contexts(text or "", seeds)])
            out = batch.drop_columns(["text"]).append_column("base", pa.array(base, spans))
            yield out.append_column("contexts", pa.array(seen, around))

    return rows.mapInArrow(find, schema)


def bootstrap(found: DataFrame) -> DataFrame:
    """Instances that confident patterns make identifiers: instance, kind.

    ``found`` has the contexts of all documents. A pattern's confidence in a kind is the
    sum of its instances' scores over the number of different chunks that follow it, plus one;
    copies of a text count once. An instance's score is the chance that not all of its patterns
    are wrong.
    """
    seen = found.select(F.explode("contexts").alias("c")).groupBy("c.pattern", "c.instance", "c.filler")
    edges = written(seen.agg(F.max("c.kind").alias("kind")), "contexts")
    seeds = edges.where("kind is not null").select("instance", "kind").distinct().withColumn("score", F.lit(1.0))
    open_ = edges.where("kind is null and instance is not null").select("pattern", "instance")
    follows = edges.groupBy("pattern").agg(F.count("*").alias("total"))
    known = seeds
    for _ in range(ROUNDS):
        strength = edges.select("pattern", "instance").join(known, "instance").groupBy("pattern", "kind").agg(F.sum("score").alias("held"))
        sure = strength.where(F.col("held") >= SUPPORT).join(follows, "pattern")
        sure = sure.select("pattern", "kind", (F.col("held") / (F.col("total") + 1)).alias("confidence"))
        scored = open_.join(sure, "pattern").groupBy("instance", "kind")
        score = 1 - F.exp(F.sum(F.log(1 - F.col("confidence"))))
        found_now = written(scored.agg(score.alias("score")), "identifiers")
        known = seeds.unionByName(found_now)
    best = found_now.where(F.col("score") >= CONFIDENCE).groupBy("instance")
    return best.agg(F.max_by("kind", F.struct("score", -F.col("kind"))).alias("kind"))


def _added(found: DataFrame) -> DataFrame:
    """Spans found by context: doc_id, text_hash, added. Only documents that have some."""
    chosen = written(bootstrap(found), "chosen-identifiers")
    open_ = found.select("doc_id", "text_hash", F.explode("contexts").alias("c")).where("c.kind is null and c.instance is not null")
    open_ = open_.select("doc_id", "text_hash", "c.start", "c.end", F.col("c.instance").alias("instance"))
    span = F.struct("kind", "start", "end").cast(SPAN)
    return open_.join(small_side(chosen), "instance").groupBy("doc_id", "text_hash").agg(F.collect_set(span).alias("added"))


def personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in whole texts: a row for each document with doc_id, base (spans
    of known forms) and spans (with those found by context), both in order of start and kind.

    Spans hold kind (place in ``KINDS``), start and end in code points. Other columns of
    ``docs`` are ignored; null and empty texts have no spans.
    """
    found = written(scan(docs), "personal-data")
    added = small_side(written(_added(found), "added-spans")).alias("found")
    rows = found.select("doc_id", "text_hash", "base").alias("rows")
    same = F.col("rows.doc_id").eqNullSafe(F.col("found.doc_id")) & (F.col("rows.text_hash") == F.col("found.text_hash"))
    rows = rows.join(added, same, "left").select("rows.*", "found.added")
    order = F.concat("base", F.coalesce("added", F.array().cast(f"array<{SPAN}>")))
    order = F.array_sort(F.transform(order, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))))
    return rows.select("doc_id", "base", F.transform(order, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """Replace personal data in text by its kind, as in ``[email]``; all else stays.

    Spans that overlap become one, named for the first.
    """
    found = written(scan(docs), "personal-data")
    added = small_side(written(_added(found), "added-spans")).alias("found")
    rows = docs.alias("rows")
    same = F.col("rows.doc_id").eqNullSafe(F.col("found.doc_id")) & (F.xxhash64("rows.text") == F.col("found.text_hash"))
    rows = rows.join(added, same, "left").select("rows.*", F.col("found.added").alias("_added"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            texts = [
                text and blanked(text, sorted([*known_forms(text), *((s["start"], s["kind"], s["end"]) for s in added or ())]))
                for text, added in zip(batch.column("text").to_pylist(), batch.column("_added").to_pylist(), strict=True)
            ]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(texts, pa.string())).drop_columns(["_added"])

    return rows.mapInArrow(clean, docs.schema)


def blanked(text: str, spans: list[tuple[int, int, int]]) -> str:
    out, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            out += text[at:start], f"[{KINDS[kind]}]"
        at = max(at, end)
    return "".join([*out, text[at:]])
