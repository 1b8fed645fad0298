"""Tests for the subword forward algorithm, with a reference that enumerates all segmentations."""

import math
from zlib import crc32

import numpy as np
import pytest

from riskloom.llm.jobs import document_likelihoods
from riskloom.llm.lattice_likelihood import SubwordModel
from riskloom.llm.vocabulary import Vocabulary
from tests.llm.brute_force import lower, words

SCORES = {
    " ": -1.5,
    "a": -1.2,
    "b": -2.1,
    "ab": -2.4,
    " a": -2.9,
    "bab": -3.3,
    "é": -4.5,
}
UNIGRAM = Vocabulary(
    ids={piece: 259 + n for n, piece in enumerate(SCORES)},
    scores=SCORES,
    byte_ids=list(range(3, 259)),
    size=259 + len(SCORES),
    unknown_id=0,
    begin_id=1,
    end_id=2,
    keeps_text=True,
)


def segmentations(content: bytes):
    piece_ids = {content[:1]: 3 + content[0]} | {
        p.encode(): n for p, n in UNIGRAM.ids.items()
    }
    for piece, piece_id in piece_ids.items():
        if content == piece:
            yield [piece_id]
        elif content.startswith(piece):
            yield from (
                [piece_id, *rest] for rest in segmentations(content[len(piece) :])
            )


def log10_probability(text, weights):
    marginals = [
        sum(
            math.exp(weights[path].sum()) for path in segmentations(f" {word}".encode())
        )
        for word in words(lower(text))
    ]
    return sum(map(math.log10, marginals)) + weights[UNIGRAM.end_id] / math.log(10)


def test_long_word_does_not_underflow():
    model = SubwordModel(UNIGRAM)
    expected = model.weights[UNIGRAM.ids[" "]] + 5000 * model.weights[UNIGRAM.ids["b"]]
    assert model.log_probabilities([b"b" * 5000]) == pytest.approx([expected])
