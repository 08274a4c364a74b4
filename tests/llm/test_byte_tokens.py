"""Byte-level tokens by prefixes against the tiktoken library."""

from __future__ import annotations

import random

import numpy as np
import pytest
import tiktoken

from cumulus.llm import prefix_bpe
from tests.llm.test_text_operators import LONG, empty, odd_texts


@pytest.fixture(scope="module")
def encoder():
    return prefix_bpe.TextEncoder(prefix_bpe.rank_file())


@pytest.fixture(scope="module")
def library(encoder):
    return tiktoken.Encoding("own", pat_str=prefix_bpe.SPLIT, mergeable_ranks=encoder.vocabulary.ranks, special_tokens={})


def test_texts_match_the_library(spark, library):
    rows = [*odd_texts(), "  a  \n\n b\t", "we'll 'REST it's", "՘ㄵ0 x", " " * 3000, "ab" * 2000, "=" * 999, LONG]
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate([*rows, None])], "doc_id long, text string, ids string")
    found = prefix_bpe.round_trip(docs).collect()
    assert len(found) == len(rows) + 1
    for row in found:
        text = rows[row.doc_id] if row.doc_id < len(rows) else ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert row.text == text
    assert prefix_bpe.round_trip(empty(docs)).count() == 0


def test_joined_tokens_match_the_library(encoder, library):
    rng = random.Random(7)
    tokens = sorted(encoder.vocabulary.ranks)
    for _ in range(3000):
        text = b"".join(rng.choice(tokens) for _ in range(rng.randrange(10))).decode("utf-8", "replace")
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode_ordinary(text)


def test_grown_and_changed_strings_match_new_ones(encoder):
    rng = random.Random(9)
    words = ["the", "ation", "an", "s", "ing", "zq", "aaaa", "-", "é"]

    def made(n):
        return "".join(rng.choice(words) for _ in range(n)).encode()

    for _ in range(200):
        held = prefix_bpe.PrefixTokens(encoder.vocabulary, made(40))
        held.append(made(5))
        start = rng.randrange(len(held.data))
        held.replace(start, rng.randrange(start, len(held.data)), made(rng.randrange(4)))
        assert held.last == prefix_bpe.PrefixTokens(encoder.vocabulary, held.data).last
        end = rng.randrange(len(held.data))
        assert held.ids(end) == prefix_bpe.PrefixTokens(encoder.vocabulary, held.data[:end]).ids()


def test_an_edit_encodes_little_again(encoder):
    held = prefix_bpe.PrefixTokens(encoder.vocabulary, b"thenation" * 1000)
    assert held.replace(4000, 4003, b"xyz") < 300
    assert held.ids() == prefix_bpe.PrefixTokens(encoder.vocabulary, held.data).ids()
