"""Tests comparing the prefix-table tokenizer with SentencePiece and naive BPE merging."""

import dataclasses
import hashlib
import random
import struct
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.jobs import piece_round_trip
from riskloom.llm.piece_codec import PieceCodec, PrefixTable, decode, encode


@pytest.fixture(scope="module")
def codec(vocabulary):
    return PieceCodec(vocabulary)


def apply_bpe_merges(text, scores):
    symbols = list(text)
    while pairs := {
        n: a + b for n, (a, b) in enumerate(pairwise(symbols)) if a + b in scores
    }:
        index = max(pairs, key=lambda n: scores[pairs[n]])
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
    return symbols


def test_encode_matches_sentencepiece_on_random_text(codec, vocabulary, library):
    rng = random.Random(0)
    pieces = [*vocabulary.ids, *[" "] * 8000, *"\n▁𠮷" * 300]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(12))) for _ in range(5000)]
    texts += [
        char * n + suffix
        for char in " -=a"
        for n in range(70)
        for suffix in ("", "the")
    ]
    expected = library.encode(texts, add_bos=True, add_eos=True)
    assert codec.encode(pa.array(texts)).to_pylist() == expected


def test_decode_matches_sentencepiece_on_random_ids(codec, library):
    rng = random.Random(0)
    ids = [
        rng.choices([*range(300), *[0, 1, 2, 28705] * 20], k=n % 7)
        for n in range(1, 4000)
    ]
    actual = codec.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist()
    assert actual == [library.decode(row) if row else "" for row in ids]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(-4, 0), min_size=1
    ),
    st.text("ab", max_size=30),
)
def test_prefix_table_matches_naive_bpe_including_tied_scores(scores, text):
    scores = {"ab": -2, **scores}
    assert PrefixTable(scores).segment(text) == apply_bpe_merges(text, scores)


def test_rejects_model_that_normalizes_text(vocabulary):
    with pytest.raises(ValueError, match="normalize"):
        PieceCodec(dataclasses.replace(vocabulary, keeps_text=False))
