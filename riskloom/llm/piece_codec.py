"""SentencePiece BPE encoding with a prefix table, and decoding.

A token sequence is a valid BPE encoding if and only if every adjacent token pair is the encoding of
its own text. So of the pieces that end a given prefix, exactly one is compatible with the last
token of the preceding text. A single Aho-Corasick pass records the last token of every prefix, and
backtracking through that table gives the token ids. No merges are applied to the text itself.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property, lru_cache
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col

from riskloom.llm.batches import cut, flatten, map_slices
from riskloom.llm.expressions import select_doc_text
from riskloom.llm.vocabulary import SPACE_MARK, Vocabulary

MAX_CACHE_ENTRIES = 1 << 18
MAX_CACHED_BYTES = 64
UNKNOWN_TEXT = " ⁇ "

_INVALID_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row's full text and return ``doc_id`` and ``ids``, including BOS and EOS.

    Null text is treated as empty and yields only BOS and EOS. Rows are encoded independently, so
    duplicates are preserved. Other columns are ignored.
    """
    codec = docs.sparkSession.sparkContext.broadcast(PieceCodec(vocabulary))

    def encode_batch(batch: pa.RecordBatch) -> Sequence:
        return batch["doc_id"], codec.value.encode(batch["text"])

    return map_slices(
        select_doc_text(docs), "text", encode_batch, "doc_id long, ids array<int>"
    )


def decode(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id`` and ``text``.

    Null arrays, null ids and control tokens produce no text, and each invalid UTF-8 byte is
    replaced with U+FFFD. An out-of-vocabulary id fails the job.
    """
    codec = tokens.sparkSession.sparkContext.broadcast(PieceCodec(vocabulary))

    def decode_batch(batch: pa.RecordBatch) -> Sequence:
        return batch["doc_id"], codec.value.decode(batch["ids"])

    ids = coalesce(array_compact(col("ids").cast("array<int>")), array())
    df = tokens.select(col("doc_id").cast("long"), ids.alias("ids"))
    return map_slices(df, "ids", decode_batch, "doc_id long, text string")


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass, returning ``doc_id``, ``packed_ids`` and ``decoded``.

    Ids are packed as little-endian uint32, the format that training data loaders expect.
    """
    codec = docs.sparkSession.sparkContext.broadcast(PieceCodec(vocabulary))

    def round_trip_batch(batch: pa.RecordBatch) -> Sequence:
        ids = codec.value.encode(batch["text"])
        packed = cut(ids.values.to_numpy().astype("<u4"), 4 * ids.offsets.to_numpy())
        return batch["doc_id"], packed, codec.value.decode(ids)

    schema = "doc_id long, packed_ids binary, decoded string"
    return map_slices(select_doc_text(docs), "text", round_trip_batch, schema)


class _MergeState(NamedTuple):
    """A piece's first and last symbols at one BPE merge step, and the score of the next merge."""

    first: str
    last: str
    next_score: float


class PrefixTable:
    """Segments text as BPE does: highest-scoring pair first, with ties going to the leftmost."""

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        self._stages = lru_cache(len(scores) + MAX_CACHE_ENTRIES)(self._trace)
        self._compatible = lru_cache(MAX_CACHE_ENTRIES)(self._stay_apart)
        self._automaton = ahocorasick.Automaton()
        for piece in scores:
            if len(piece) > 1 and self._stages(piece)[-1].first == piece:
                self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()

    def segment(self, text: str) -> list[str]:
        last_token = list(text)
        for end, piece in self._automaton.iter(text):
            if len(last_token[end]) == 1:
                prev_end = end - len(piece)
                if prev_end < 0 or self._compatible(last_token[prev_end], piece):
                    last_token[end] = piece
        tokens, end = [], len(text) - 1
        while end >= 0:
            tokens.append(last_token[end])
            end -= len(last_token[end])
        return tokens[::-1]

    def _trace(self, piece: str) -> list[_MergeState]:
        symbols, states = list(piece), []
        while True:
            scores = [self._scores.get(a + b, -math.inf) for a, b in pairwise(symbols)]
            best_score = max(scores, default=-math.inf)
            states.append(_MergeState(symbols[0], symbols[-1], best_score))
            if best_score == -math.inf:
                return states
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE forms both adjacent tokens without merging across their boundary."""
        left_states = iter(self._stages(left))
        right_states = iter(self._stages(right))
        left_state = next(left_states)
        right_state = next(right_states)
        while True:
            boundary_score = self._scores.get(
                left_state.last + right_state.first, -math.inf
            )
            if (
                boundary_score > left_state.next_score
                and boundary_score >= right_state.next_score
            ):
                return False
            if left_state.next_score < right_state.next_score:
                right_state = next(right_states)
            elif left_state.next_score == -math.inf:
                return True
            else:
                left_state = next(left_states)


class PieceCodec:
    """Encodes and decodes Arrow arrays. Memory use is bounded by the vocabulary and two caches."""

    def __init__(self, vocabulary: Vocabulary):
        if not (vocabulary.is_merge_type and vocabulary.keeps_text):
            raise ValueError(
                "Only merge-type models that don't normalize text are supported"
            )
        self._vocabulary = vocabulary
        self._packed = {
            piece: _pack_uint32(token_id) for piece, token_id in vocabulary.ids.items()
        }
        self._known: dict[bytes, bytes] = {}
        self._joined = np.zeros((256, 256), bool)
        self._joined[:, 0x80:0xC0] = True
        self._opens_word = np.zeros(vocabulary.size, bool)
        token_bytes = [b""] * vocabulary.size
        token_bytes[vocabulary.unknown_id] = UNKNOWN_TEXT.encode()
        for byte, token_id in enumerate(vocabulary.byte_ids):
            token_bytes[token_id] = bytes([byte])
        for piece, token_id in vocabulary.ids.items():
            token_bytes[token_id] = piece.encode()
            self._opens_word[token_id] = piece.startswith(" ")
            for pair in pairwise(token_bytes[token_id]):
                self._joined[pair] = True
        self._spellings = pa.array(token_bytes, pa.large_binary())

    @cached_property
    def _table(self) -> PrefixTable:
        return PrefixTable(self._vocabulary.scores)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Split texts at byte pairs that occur in no piece, and encode each distinct span once."""
        mark = SPACE_MARK.encode()
        prefixed = [
            t and b" " + t.replace(mark, b" ")
            for t in texts.cast(pa.binary()).to_pylist()
        ]
        content, text_offsets = flatten(pa.array(prefixed, pa.large_binary()))
        is_boundary = np.ones(len(content) + 1, bool)
        is_boundary[1:-1] = ~self._joined.take(
            content[:-1].astype(np.uint16) << 8 | content[1:]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        spans = cut(content, boundaries).dictionary_encode()
        distinct_spans = spans.dictionary.to_numpy(zero_copy_only=False)
        encoded = [
            self._known.get(span) or self._encode_span(span) for span in distinct_spans
        ]
        packed, span_offsets = flatten(
            pa.array(encoded, pa.large_binary()).take(spans.indices)
        )

        offsets = span_offsets[np.searchsorted(boundaries, text_offsets)] // 4
        bos_eos_ids = np.tile(
            [self._vocabulary.begin_id, self._vocabulary.end_id], len(texts)
        )
        ids = np.insert(packed.view("<i4"), np.repeat(offsets, 2)[1:-1], bos_eos_ids)
        offsets += 2 * np.arange(len(offsets))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Concatenate the pieces and strip the leading space added during encoding."""
        flat_ids = ids.flatten().to_numpy()
        content, piece_offsets = flatten(self._spellings.take(flat_ids))
        offsets = piece_offsets[np.append(0, np.cumsum(pc.list_value_length(ids)))]
        first_nonempty = np.searchsorted(piece_offsets, offsets[:-1], side="right") - 1
        # Bytes separated by a control token must not be decoded as one character.
        control_offsets = piece_offsets[:-1][np.diff(piece_offsets) == 0]
        splits = np.split(
            control_offsets,
            np.searchsorted(control_offsets, offsets[:-1], side="right"),
        )[1:]
        texts = []
        for (start, end), first, row_splits in zip(
            pairwise(offsets), first_nonempty, splits, strict=True
        ):
            start += start < end and self._opens_word[flat_ids[first]]
            chunks = (
                content[a:b].tobytes() for a, b in pairwise([start, *row_splits, end])
            )
            texts.append("".join(map(_decode_utf8, chunks)))
        return pa.array(texts, pa.string())

    def _encode_span(self, span: bytes) -> bytes:
        tokens = self._table.segment(_decode_utf8(span))
        packed = b"".join(
            [self._packed.get(token) or self._as_bytes(token) for token in tokens]
        )
        if len(self._known) >= MAX_CACHE_ENTRIES:
            self._known.clear()
        if len(span) <= MAX_CACHED_BYTES:
            self._known[span] = packed
        return packed

    def _as_bytes(self, character: str) -> bytes:
        return b"".join(
            _pack_uint32(self._vocabulary.byte_ids[byte]) for byte in character.encode()
        )


def _pack_uint32(value: int) -> bytes:
    return value.to_bytes(4, "little")


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return content.decode(errors="surrogateescape").translate(_INVALID_BYTES)
