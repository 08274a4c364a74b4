"""Score texts with a class-based bigram model.

Exchange clustering assigns every word of the training texts to a class: in each round,
words leave their class for the one that best explains what stands before them. A word's
probability is that of its class after the class before, times the word's share of its class.
Words that training texts lack count as one more word, with the chance that the words seen
once suggest.

Texts are kept as blocks of numbered words, so that each block looks up every word once.
Counts, classes and look-ups are joins on a 64-bit hash of the word; only sums over classes
reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm.hashing import joined_bytes, mixed, word_hashes
from cumulus.llm.tables import slices, written
from cumulus.llm.token_store import pack, unpack

CLASSES = 64
#: Classes in addition to those of words: a text's end, and words not seen in training.
END, UNSEEN = CLASSES, CLASSES + 1
#: Groups of previous words, by hash, that tell classes apart.
HISTORIES = 16
ROUNDS = 6
#: Weight of the overall share of a class against its share after another class.
SMOOTHING = 5.0
#: The hash that stands for a text's end.
END_WORD = np.uint64(0x5851F42D4C957F2D)
#: Rows of word counts that a task gathers before it sends them on.
GATHERED = 500_000

#: Bytes of text in a block, for which each different word is looked up once.
BLOCK_BYTES = 4 << 20

_CONTEXT = [f"h{i}" for i in range(HISTORIES)]


def blocks(docs: DataFrame, held_out: Column) -> DataFrame:
    """Texts in blocks: words numbered within the block, an end after each text."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in (part for whole in batches for part in slices(whole, "text", BLOCK_BYTES)):
            hashed = [word_hashes(*joined_bytes(part.column("text"))) for part in slices(batch, "text")]
            words = np.concatenate([np.insert(w, first[1:], END_WORD) for w, first in hashed])
            sizes = np.concatenate([np.diff(first) + 1 for _, first in hashed])
            distinct, numbers = np.unique(words, return_inverse=True)
            row = (block, batch.column("doc_id"), batch.column("held_out"), sizes, distinct.tobytes(), *pack(numbers))
            block += 1
            yield pa.RecordBatch.from_arrays([pa.array([v], k.type) for v, k in zip(row, kinds, strict=True)], schema=kinds)

    rows = docs.select("doc_id", held_out.alias("held_out"), F.col("text").cast("binary").alias("text"))
    kind = dict(rows.dtypes)["doc_id"]
    lists = [("doc_ids", pa.list_(pa.string() if kind == "string" else pa.int64())), ("held_out", pa.list_(pa.bool_())), ("sizes", pa.list_(pa.int64()))]
    kinds = pa.schema([("block", pa.int64()), *lists, *((n, pa.binary()) for n in ("words", "ranked", "control", "data"))])
    schema = f"block long, doc_ids array<{'string' if kind == 'string' else 'long'}>, held_out array<boolean>, sizes array<long>, words binary, ranked binary, control binary, data binary"
    return rows.mapInArrow(number, schema)


def _open(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sizes of a block's texts, whether each word is held out, and the words' numbers."""
    sizes = np.array(row["sizes"], np.int64)
    numbers = unpack(row["ranked"], row["control"], row["data"], int(sizes.sum())).astype(np.int64)
    return sizes, np.repeat(np.array(row["held_out"], bool), sizes), numbers


def word_contexts(texts: DataFrame) -> DataFrame:
    """For each word of the training texts, how often it follows words of each group: word, h0, h1, ..."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def summed() -> pa.RecordBatch:
            word, where = np.unique(np.concatenate([w for w, _ in held]), return_inverse=True)
            total = np.zeros((len(word), HISTORIES), np.int64)
            np.add.at(total, where, np.concatenate([n for _, n in held]))
            return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), *map(pa.array, total.T.copy())], ["word", *_CONTEXT])

        for row in (r for batch in batches for r in batch.to_pylist()):
            words = np.frombuffer(row["words"], np.uint64)
            _, held_out, numbers = _open(row)
            group = (mixed(words) % np.uint64(HISTORIES)).astype(np.int64)[np.roll(numbers, 1)]
            group[0] = int(mixed(np.array([END_WORD]))[0] % np.uint64(HISTORIES))
            seen = np.bincount((numbers * HISTORIES + group)[~held_out], minlength=len(words) * HISTORIES).reshape(-1, HISTORIES)
            some = seen.any(axis=1)
            held.append((words[some], seen[some].astype(np.int32)))
            if sum(len(w) for w, _ in held) > GATHERED:
                yield summed()
                held.clear()
        if held:
            yield summed()

    columns = texts.select("held_out", "sizes", "words", "ranked", "control", "data")
    rows = columns.mapInArrow(count, f"word long, {', '.join(f'{h} long' for h in _CONTEXT)}")
    return rows.groupBy("word").agg(*[F.sum(h).alias(h) for h in _CONTEXT])


def best_class(context: np.ndarray, table: np.ndarray, own: np.ndarray | None = None) -> np.ndarray:
    """The class under which each row of context counts is likeliest, by a table of class and
    history counts. Counts of a row are first taken out of its ``own`` class."""
    fit = context @ np.log((table + 0.1) / (table.sum(axis=1, keepdims=True) + 0.1 * HISTORIES)).T
    if own is not None:
        rest = np.maximum(table[own] - context, 0) + 0.1
        fit[np.arange(len(own)), own] = (context * np.log(rest / rest.sum(axis=1, keepdims=True))).sum(axis=1)
    return fit.argmax(axis=1)


def exchange(contexts: DataFrame) -> np.ndarray:
    """Cluster words by their contexts; returns the counts of histories in each class.

    Words with equal contexts move together. Only half of them move in a round, as all see
    the counts of the round before.
    """
    alike = contexts.groupBy(*_CONTEXT).agg(F.count("*").alias("words"))
    state = written(alike.withColumn("class", F.pmod(F.hash(*_CONTEXT), F.lit(CLASSES))), "classes")

    def counted(state: DataFrame) -> np.ndarray:
        table = np.zeros((CLASSES, HISTORIES))
        for row in state.groupBy("class").agg(*[F.sum(F.col(h) * F.col("words")) for h in _CONTEXT]).collect():
            table[row[0]] = row[1:]
        return table

    table = counted(state)
    for step in range(ROUNDS):

        def move(batches: Iterator[pa.RecordBatch], table=table, step=step) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                context = np.stack([batch.column(h).to_numpy() for h in _CONTEXT], axis=1).astype(float)
                own = batch.column("class").to_numpy()
                turn = (context @ np.arange(1, HISTORIES + 1)).astype(np.int64) % 2 == step % 2
                new = np.where(turn, best_class(context * batch.column("words").to_numpy()[:, None], table, own), own)
                yield batch.set_column(batch.schema.get_field_index("class"), "class", pa.array(new.astype(np.int32)))

        state = written(state.mapInArrow(move, state.schema), "classes")
        table = counted(state)
    return table


def classes(contexts: DataFrame, table: np.ndarray) -> DataFrame:
    """Every training word with its count and class: word, n, class."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word = batch.column("word").to_numpy()
            context = np.stack([batch.column(h).to_numpy() for h in _CONTEXT], axis=1)
            found = np.where(word.view(np.uint64) == END_WORD, END, best_class(context.astype(float), table))
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(context.sum(axis=1)), pa.array(found.astype(np.int32))], ["word", "n", "class"])

    return contexts.mapInArrow(assign, "word long, n long, class int")


def _sequences(texts: DataFrame, words: DataFrame, n: int, v: int, sizes: np.ndarray) -> DataFrame:
    """Each text as its words' classes, with the sums that don't depend on their order."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            word = np.frombuffer(row["words"], np.int64)
            columns = [pa.array(np.full(len(word), row["block"])), pa.array(np.arange(len(word), dtype=np.int32)), pa.array(word)]
            yield pa.RecordBatch.from_arrays(columns, ["block", "number", "word"])

    asked = texts.select("block", "words").mapInArrow(listed, "block long, number int, word long")
    # Both lists take the rows in one order; plain numbers are a third the size of structs.
    known = asked.join(words, "word").groupBy("block").agg(
        F.collect_list("number").alias("known"), F.collect_list(F.col("n") * 128 + F.col("class")).alias("found")
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                known, found = (batch.column(c)[i].values for c in ("known", "found"))
                row = batch.drop_columns(["known", "found"]).slice(i, 1).to_pylist()[0]
                length, _, numbers = _open(row)
                held, kind = np.zeros(row["words"], np.int64), np.full(row["words"], UNSEEN, np.uint8)
                if known is not None:
                    at, found = known.to_numpy(), found.to_numpy()
                    held[at], kind[at] = found // 128, found % 128
                base = np.log10((held + 1) / (n + v + 1))
                share = np.where(held > 0, np.log10(np.maximum(held, 1) / np.maximum(sizes[kind], 1)), 0)
                first = np.cumsum(length) - length
                sums = [np.add.reduceat(x[numbers], first) for x in ((held > 0).astype(np.int64), base, share)]
                line = kind[numbers].tobytes()
                lines = [line[a : a + m] for a, m in zip(first.tolist(), length.tolist(), strict=True)]
                columns = [row["doc_ids"], row["held_out"], length, *sums, lines]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kinds, strict=True)], schema=kinds)

    kind = texts.schema["doc_ids"].dataType.elementType.simpleString()
    kinds = pa.schema(
        [("doc_id", pa.string() if kind == "string" else pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("share", pa.float64()), ("line", pa.binary())]
    )
    schema = f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, share double, line binary"
    numbered = texts.withColumn("words", (F.octet_length("words") / 8).cast("int"))
    return numbered.join(known, "block", "left").mapInArrow(score, schema)


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Learn from the texts where ``held_out`` is false and score all texts.

    ``docs`` needs doc_id and text; other columns are ignored. Returns a row for each input
    row: doc_id, held_out, n_tokens (words and one end), n_known (those seen in training),
    train_tokens, base_score (a unigram model with one added to each count), score (this
    model) and perplexity. Scores are log10 probabilities of the whole text. Null and empty
    texts are an end alone. Without training texts every word is unseen and has probability 1.
    """
    texts = written(blocks(docs, held_out), "text-blocks")
    contexts = written(word_contexts(texts), "word-contexts")
    words = written(classes(contexts, exchange(contexts)), "word-classes")
    sizes, n, v, once = np.zeros(CLASSES + 2), 0, 0, 0
    for row in words.groupBy("class").agg(F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1)).collect():
        sizes[row[0]] = row[1]
        n, v, once = n + row[1], v + row[2], once + row[3]
    lines = written(_sequences(texts, words, n, v, sizes), "class-sequences")

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((CLASSES + 2) ** 2, np.int64)
        for batch in batches:
            line = np.frombuffer(b"".join(batch.column("line").to_pylist()), np.uint8).astype(np.int64)
            total += np.bincount(np.concatenate([[END], line[:-1]]) * (CLASSES + 2) + line, minlength=len(total)) if len(line) else 0
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["pair", "n"])

    pairs = np.zeros((CLASSES + 2) ** 2)
    for row in lines.where("not held_out").select("line").mapInArrow(follow, "pair long, n long").groupBy("pair").agg(F.sum("n")).collect():
        pairs[row[0]] = row[1]
    pairs = pairs.reshape(CLASSES + 2, -1)
    unseen = (once + 1) / (n + 2) if n else 1.0
    overall = sizes / max(n, 1)
    chance = (pairs + SMOOTHING * overall) / (pairs.sum(axis=1, keepdims=True) + SMOOTHING)
    step = np.log10(np.maximum(chance * (1 - unseen), 1e-300))
    step[:, UNSEEN] = np.log10(unseen)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column("n_tokens").to_numpy()
            line = np.frombuffer(b"".join(batch.column("line").to_pylist()), np.uint8)
            if len(line):
                each = step[np.concatenate([[END], line[:-1]]), line]  # each text ends with the class END
                order = np.add.reduceat(each, np.cumsum(size) - size)
                score = pa.array(order + batch.column("share").to_numpy())
                yield batch.drop_columns(["share", "line"]).append_column("score", score)

    schema = lines.drop("share", "line").withColumn("score", F.lit(0.0)).schema
    scored = lines.mapInArrow(total, schema).withColumn("train_tokens", F.lit(n).cast("long"))
    perplexity = F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", perplexity.alias("perplexity"))
