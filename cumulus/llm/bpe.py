"""Byte-pair encoding and decoding with a contiguous array of ranks.

A word starts as one part for each byte. Beside the parts stands the rank of each
adjacent pair; the smallest rank is looked up, its boundary deleted and the two
neighbouring ranks refreshed, until no pair can merge. Words of similar length are
worked on together, a row for each.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cumulus.llm.chunks import ChunkEncoder
from cumulus.llm.tables import slices

NONE = np.int32(2**31 - 1)
#: Words beyond this length merge all equal pairs at once instead of one by one.
SHORT_WORD = 64
#: Distinct words remembered before the memory is emptied.
REMEMBERED_WORDS = 400_000
#: Chunks of common Latin characters, which split alike in every version of Unicode.
SIMPLE = re.compile("[!-~\u00a1-\u00ac\u00ae-\u024f]+").fullmatch


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: printable
    characters for themselves, all others in turn from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(i if i in plain else next(others)) for i in range(256)]


class BytePairs:
    """The merges of a tokenizer definition (JSON text) with byte-level letters, a
    word-end suffix and a split pattern that drops white space."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        self.split = regex.compile(model["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        model = model["model"]
        self.tokenizer = Tokenizer.from_str(definition)
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.tokens = {i: t for t, i in (vocab | self.special).items()}
        self.forget()
        letters = _byte_letters()
        self.letter = np.array([[vocab[c] for c in letters], [vocab[c + end] for c in letters]])
        self.byte = {c: i for i, c in enumerate(letters)}
        left, right = zip(*(m if isinstance(m, list) else m.split(" ") for m in model["merges"]), strict=True)
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in zip(left, right, strict=True)], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.rank = keys[order], order.astype(np.int32)
        self.made = np.array([vocab[a + b] for a, b in zip(left, right, strict=True)], np.int64)

    def forget(self) -> None:
        """Remember the special tokens alone, as ids; words come as bytes."""
        self.known: dict[bytes | int, bytes] = {i: i.to_bytes(4, "little") for i in self.special.values()}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.rank[at], NONE)

    def merge_short(self, parts: np.ndarray) -> np.ndarray:
        """Merge words given as rows of token ids, filled up with -1."""
        ranks = self.ranks(parts[:, :-1], parts[:, 1:])
        rows, column = np.arange(len(parts)), np.arange(parts.shape[1] - 1)
        done = parts.copy()
        while len(rows):
            at = ranks.argmin(axis=1)
            least = ranks[np.arange(len(rows)), at]
            open_ = least < NONE
            done[rows[~open_]] = -1
            done[rows[~open_], : parts.shape[1]] = parts[~open_]
            rows, parts, ranks, at, least = rows[open_], parts[open_], ranks[open_], at[open_], least[open_]
            if not len(rows):
                break
            row, at_ = np.arange(len(rows)), at[:, None]
            parts[row, at] = self.made[least]
            parts = np.where(column[: parts.shape[1] - 1] > at_, parts[:, 1:], parts[:, :-1])
            ranks = np.where(column[: ranks.shape[1] - 1] >= at_, ranks[:, 1:], ranks[:, :-1])
            if parts.shape[1] == 1:
                done[rows] = -1
                done[rows, :1] = parts
                break
            for side in (at - 1, at):
                ok = (side >= 0) & (side < parts.shape[1] - 1)
                ranks[row[ok], side[ok]] = self.ranks(parts[row[ok], side[ok]], parts[row[ok], side[ok] + 1])
        return done

    def merge_long(self, parts: np.ndarray) -> np.ndarray:
        """Merge one word. A merge never makes a pair of lower rank, so equal pairs can merge together."""
        while len(parts) > 1:
            ranks = self.ranks(parts[:-1], parts[1:])
            least = ranks.min()
            if least == NONE:
                break
            at = np.flatnonzero(ranks == least)
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)  # of overlapping pairs every other one merges
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff([*run, len(at)]))) % 2 == 0]
            parts[at] = self.made[least]
            parts = np.delete(parts, at + 1)
        return parts

    def words(self, words: list[bytes]) -> list[bytes]:
        """Token ids of single words."""
        if not words:
            return []
        size = np.array([len(w) for w in words], np.int64)
        letters = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum(size)
        last = np.zeros(len(letters), np.int64)
        last[ends - 1] = 1
        ids = self.letter[last, letters]
        out = [b""] * len(words)
        low = 0
        for high in (1, 4, 6, 8, 10, 12, 16, 24, 32, SHORT_WORD):
            which = np.flatnonzero((size > low) & (size <= high))
            low = high
            if not len(which):
                continue
            at = (ends - size)[which, None] + np.arange(high)
            parts = np.where(np.arange(high) < size[which, None], ids[np.minimum(at, len(ids) - 1)], -1)
            if high > 1:
                parts = self.merge_short(parts)
            held, at = parts[parts >= 0].astype("<u4").tobytes(), 0
            for i, n in zip(which.tolist(), (4 * (parts >= 0).sum(axis=1)).tolist(), strict=True):
                out[i] = held[at : at + n]
                at += n
        for i in np.flatnonzero(size > SHORT_WORD):
            out[i] = self.merge_long(ids[ends[i] - size[i] : ends[i]].copy()).astype("<u4").tobytes()
        return out

    def chunks(self, chunks: list[str]) -> list[bytes]:
        """Token ids of chunks without ASCII white space, as little-endian unsigned 32-bit integers."""
        simple = [c for c in chunks if SIMPLE(c)]
        if any(name in " ".join(simple) for name in self.special):
            simple = [c for c in simple if not any(name in c for name in self.special)]
        flat, counts = [], []
        for text in self.tokenizer.normalizer.normalize_str(" ".join(simple)).split(" ") if simple else ():
            found = (text,) if text.isalpha() else self.split(text)
            flat.extend(found)
            counts.append(len(found))
        flat = "\n".join(flat).encode().split(b"\n") if flat else []
        for chunk in set(chunks).difference(simple) if len(simple) < len(chunks) else ():
            parts = [*self.parts(chunk)]
            simple.append(chunk)
            flat.extend(parts)
            counts.append(len(parts))
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        new = list(set(flat).difference(self.known))
        self.known.update(zip(new, self.words(new), strict=True))
        found = map(self.known.__getitem__, flat)
        ids = {c: next(found) if n == 1 else b"".join(islice(found, n)) for c, n in zip(simple, counts, strict=True)}
        return [ids[c] for c in chunks]

    def parts(self, text: str) -> Iterator[bytes | int]:
        """Words and special tokens of any text, by the tokenizer's own rules."""
        while found := [(text.index(s), s) for s in self.special if s in text]:
            at, name = min(found)
            yield from self.parts(text[:at])
            yield self.special[name]
            text = text[at + len(name) :]
        text = self.tokenizer.normalizer.normalize_str(text)
        for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text):
            yield bytes(map(self.byte.__getitem__, piece))

    def decode(self, ids: bytes) -> str:
        """The text of token ids, special tokens included: their strings joined by spaces."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def definition(path: str | None = None) -> str:
    """A tokenizer file's text, read once on the driver; by default word_bpe_49k.json in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def round_trip(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode whole texts: the input's columns with text replaced by the
    decoded text, and ids, the tokens as little-endian unsigned 32-bit integers (binary).

    A null or empty text has no tokens and decodes to an empty text.
    """
    rules = definition(tokenizer)
    columns = [c for c in docs.columns if c not in ("text", "ids")]
    schema = docs.select(*columns, F.lit("").alias("text"), F.lit(b"").alias("ids")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(rules)
        encode = ChunkEncoder(pairs.chunks)
        for batch in (part for whole in batches for part in slices(whole, "text")):
            ids = encode(batch.column("text").to_pylist())
            text = pa.array([pairs.decode(i) for i in ids], pa.string())
            yield batch.drop_columns(["text"]).append_column("text", text).append_column("ids", pa.array(ids, pa.binary()))

    return docs.select(*columns, F.col("text").cast("binary").alias("text")).mapInArrow(run, schema)
