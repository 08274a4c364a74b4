"""Byte-level byte-pair encoding by dynamic programming over prefixes.

The encoding of every prefix of a byte string ends in exactly one token, and that token
tells how long the rest is, whose last token is known already. So one number for each byte
holds the encodings of all prefixes. A longer string needs only its new bytes, and after an
edit the old numbers hold again once they have met the new ones for as many bytes as the
longest token has.

Which token ends a prefix is decided by its predecessor alone: two tokens may follow each
other if merging their joined bytes gives the two of them back.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.tables import slices

#: How texts are cut into pieces that are encoded on their own.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A letter, a number and a character that is neither, in every version of Unicode.
LETTER, NUMBER, OTHER = "a", "1", "\ue000"
#: Distinct pieces, and pairs of tokens, remembered before the memory is emptied.
REMEMBERED = 600_000


class Vocabulary:
    """Tokens by rank: of all neighbours, those whose joined bytes have the lowest rank merge
    first. Every single byte must be a token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.size = {rank: len(token) for token, rank in ranks.items()}
        self.longest = max(self.size.values())
        self.ends = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.ends.add_word(token.decode("latin-1"), rank)
        self.ends.make_automaton()
        self.parts: dict[int, tuple[int, int]] = {}
        for rank in sorted(self.tokens):
            self._part(rank)
        self.follows: dict[tuple[int, int], bool] = {}

    def _part(self, rank: int) -> None:
        """Find the two tokens whose merge makes this one."""
        token = self.tokens[rank]
        for cut in range(1, len(token)):
            left, right = self.ranks.get(token[:cut], rank), self.ranks.get(token[cut:], rank)
            if left < rank and right < rank and self._stay_apart(left, right, rank):
                self.parts[rank] = left, right
                return

    def _stay_apart(self, left: int, right: int, before: int = 1 << 62) -> bool:
        """Whether no merge of a rank under ``before`` joins parts of two neighbouring tokens.

        Undoes the merges of both, the latest first. Whatever stood at the boundary must not
        have been able to merge before its next merge within its own token; of equal ranks the
        leftmost merges first.
        """
        while self.ranks.get(self.tokens[left] + self.tokens[right], before) >= before:
            a, b = self.parts.get(left), self.parts.get(right)
            if a and (not b or left > right):
                before, left = left, a[1]
            elif b:
                before, right = right + 1, b[0]
            else:
                return True
        return False

    def may_follow(self, left: int, right: int) -> bool:
        """Whether ``right`` can come after ``left`` in an encoding."""
        known = self.follows.get((left, right))
        if known is None:
            if len(self.follows) > REMEMBERED:
                self.follows.clear()
            known = self.follows[left, right] = self._stay_apart(left, right)
        return known

    def last_tokens(self, data: bytes, last: list[int]) -> Iterator[int]:
        """The last token of each prefix longer than those in ``last``, to which the caller adds it."""
        begin = max(0, len(last) - self.longest)
        for end, token in self.ends.iter(data[begin:].decode("latin-1")):
            at = begin + end + 1
            if at == len(last):
                start = at - self.size[token]
                if not start or self.may_follow(last[start], token):
                    yield token


class PrefixTokens:
    """The last tokens of all prefixes of one byte string, which can grow and change."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.append(data)

    def append(self, data: bytes) -> None:
        """Add bytes at the end. Nothing before them is encoded again."""
        self.data += data
        for token in self.vocabulary.last_tokens(self.data, self.last):
            self.last.append(token)

    def replace(self, start: int, end: int, data: bytes) -> int:
        """Put ``data`` in place of the bytes from ``start`` to ``end``. Returns the number of
        bytes that were encoded again."""
        old, moved, settled = self.last, end - start - len(data), 0
        self.data = self.data[:start] + data + self.data[end:]
        self.last = old[: start + 1]
        for token in self.vocabulary.last_tokens(self.data, self.last):
            self.last.append(token)
            at = len(self.last) - 1
            settled = settled + 1 if at > start + len(data) and old[at + moved] == token else 0
            if settled == self.vocabulary.longest:
                self.last += old[at + moved + 1 :]
                return at - start
        return len(self.data) - start

    def ids(self, end: int | None = None) -> list[int]:
        """Token ids of the first ``end`` bytes, by default of all."""
        at, found = len(self.data) if end is None else end, []
        while at:
            found.append(self.last[at])
            at -= self.vocabulary.size[found[-1]]
        return found[::-1]


class KnownPieces(dict[str, bytes]):
    """Token ids of pieces of text, each found when it is first asked for."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        whole = self.vocabulary.ranks.get(data)
        ids = PrefixTokens(self.vocabulary, data).ids() if whole is None else [whole]
        self[piece] = found = np.array(ids, "<u4").tobytes()
        return found


class TextEncoder:
    """Token ids of whole texts, each distinct piece encoded once."""

    def __init__(self, ranks: str):
        """``ranks`` holds a line for each token: its bytes in base64, and its rank."""
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.vocabulary = Vocabulary({base64.b64decode(token): int(rank) for token, rank in pairs})
        self.find = regex.compile(SPLIT).findall
        self.stand_ins = _stand_ins()
        self.known = KnownPieces(self.vocabulary)

    def pieces(self, text: str) -> list[str]:
        """Cut a text as the library does, whose version of Unicode may be another."""
        if text.isascii() or self.stand_ins.keys().isdisjoint(text):
            return self.find(text)
        cut, at = [], 0
        for piece in self.find(text.translate(str.maketrans(self.stand_ins))):
            cut.append(text[at : at + len(piece)])
            at += len(piece)
        return cut

    def encode(self, text: str | None) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers. Null counts as empty."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        return b"".join(map(self.known.__getitem__, self.pieces(text or "")))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(map(self.vocabulary.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _stand_ins() -> dict[str, str]:
    """Characters that the tokenizer library classes differently from the pattern library,
    each with a character that both class as the former does."""
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    ranks = {bytes([i]): i for i in range(256)}

    def kinds(find) -> dict[str, str]:
        return dict.fromkeys(find(r"\p{L}"), LETTER) | dict.fromkeys(find(r"\p{N}"), NUMBER)

    theirs = kinds(lambda kind: bytes(tiktoken.Encoding("bytes", pat_str=kind, mergeable_ranks=ranks, special_tokens={}).encode_ordinary(every)).decode())
    ours = kinds(lambda kind: regex.findall(kind, every))
    return {c: theirs.get(c, OTHER) for c in theirs.keys() | ours.keys() if theirs.get(c) != ours.get(c)}


def rank_file(path: str | None = None) -> str:
    """A rank file's text, read once on the driver; by default byte_bpe_50k.tiktoken in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), encoding="ascii") as file:
        return file.read()


@lru_cache(maxsize=1)
def _encoder(ranks: str) -> TextEncoder:
    """One encoder for all tasks of a Python process, which remembers what it has encoded."""
    return TextEncoder(ranks)


def round_trip(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Encode and decode whole texts: the input's columns with text replaced by the decoded
    text, and ids, the tokens as little-endian unsigned 32-bit integers (binary).

    ``ranks`` is the path of a rank file. A null or empty text has no tokens and decodes to an
    empty text. An earlier column named ids is replaced.
    """
    rules = rank_file(ranks)
    columns = [c for c in docs.columns if c not in ("text", "ids")]
    schema = docs.select(*columns, F.lit("").alias("text"), F.lit(b"").alias("ids")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(rules)
        for batch in (part for whole in batches for part in slices(whole, "text")):
            ids = [encoder.encode(text) for text in batch.column("text").to_pylist()]
            text = pa.array([encoder.decode(i).decode() for i in ids], pa.string())
            yield batch.drop_columns(["text"]).append_column("text", text).append_column("ids", pa.array(ids, pa.binary()))

    return docs.select(*columns, "text").mapInArrow(run, schema)
