"""License notice detection using a positional inverted index of rare template words.

The index maps the template words with the highest inverse document frequency (IDF) to postings of
(key phrase, offset). Each occurrence in a text votes for a candidate start position of that
phrase. Only positions matched by all of a phrase's postings are verified word by word. Key phrases
are required for a match, so the index introduces no false negatives.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskloom.llm.batches import WordSplitter, map_slices, concat_ranges
from riskloom.llm.expressions import select_doc_text
from riskloom.llm.license_templates import TEMPLATES, LicenseTemplate

POSTINGS_PER_PHRASE = 2

_split_words = WordSplitter(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.6,
    slack: int = 8,
) -> DataFrame:
    """Scan each full text and return ``doc_id``, ``n_words`` and ``notices`` sorted by position.

    Words are runs of ASCII letters, digits and non-ASCII characters, ASCII-lowercased and indexed
    from 0. A match must contain all of a template's key phrases, each within ``slack`` words of its
    expected position. It spans ``first_word`` to ``end_word`` (exclusive). Its ``score`` is the
    IDF-weighted fraction of template words found within the same tolerance, and must be at least
    ``min_score``. Matches nested in a longer match are dropped unless ``is_base`` is true.

    Null text has no words. Rows are processed independently, so duplicates are preserved. Other
    columns are ignored.
    """
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        LicenseIndex(templates, min_score, slack)
    )

    def scan_batch(batch: pa.RecordBatch) -> Sequence:
        return batch["doc_id"], *broadcast_index.value.scan(batch["text"])

    notice_fields = "first_word: long, end_word: long, label: string, is_base: boolean, score: double"
    schema = f"doc_id long, n_words long, notices array<struct<{notice_fields}>>"
    return map_slices(select_doc_text(docs), "text", scan_batch, schema)


class LicenseMatch(NamedTuple):
    first_word: int
    end_word: int
    label: str
    is_base: bool
    score: float


class _Phrase(NamedTuple):
    template: int
    start: int
    end: int


class LicenseIndex:
    """License templates encoded as term ids, with an inverted index of their rare terms."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_score: float, slack: int
    ):
        self._templates = templates
        self._min_score = min_score
        self._slack = slack
        template_words, self._keys = [], []
        for template_id, template in enumerate(templates):
            words, bounds = _split_words(pa.array(re.split("[{}]", template.text)))
            phrases = [
                _Phrase(template_id, *span)
                for span in bounds[1:-1].reshape(-1, 2).tolist()
            ]
            if not phrases or any(phrase.start == phrase.end for phrase in phrases):
                raise ValueError(f"A template of '{template.label}' lacks a key phrase")
            template_words.append(words.to_pylist())
            self._keys.append(phrases)
        doc_freq = Counter(
            word for words in template_words for word in dict.fromkeys(words)
        )
        term_ids = {word: term for term, word in enumerate(doc_freq)}
        self._words = pa.array(doc_freq, pa.binary())
        self._idf = np.array(
            [math.log1p(len(templates) / n) for n in doc_freq.values()]
        )
        self._terms = [
            np.array([term_ids[word] for word in words]) for words in template_words
        ]
        self._phrases = [phrase for phrases in self._keys for phrase in phrases]
        terms, self._posted, self._offsets = np.array(sorted(self._postings())).T
        # The extra slot at the end is for out-of-vocabulary words.
        self._n_postings = np.bincount(terms, minlength=len(term_ids) + 1)
        self._first_posting = np.cumsum(self._n_postings) - self._n_postings
        self._votes_needed = np.bincount(self._posted)

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, list[list[LicenseMatch]]]:
        """Return the word count and license matches for each text."""
        words, bounds = _split_words(texts)
        terms = pc.index_in(words, self._words).fill_null(len(self._words)).to_numpy()
        positions_by_row: dict[int, dict[_Phrase, list[int]]] = defaultdict(dict)
        for phrase, start in self._candidates(terms):
            expected = self._terms[phrase.template][phrase.start : phrase.end]
            row = np.searchsorted(bounds, start, side="right") - 1
            if np.array_equal(
                terms[start : min(start + len(expected), bounds[row + 1])], expected
            ):
                positions_by_row[row].setdefault(phrase, []).append(
                    int(start - bounds[row])
                )
        matches: list[list[LicenseMatch]] = [[] for _ in range(len(texts))]
        for row, positions in positions_by_row.items():
            matches[row] = _drop_nested_matches(
                self._verify(terms[bounds[row] : bounds[row + 1]], positions)
            )
        return np.diff(bounds), matches

    def _postings(self) -> Iterator[tuple[int, int, int]]:
        for phrase_id, phrase in enumerate(self._phrases):
            terms = self._terms[phrase.template][phrase.start : phrase.end]
            for offset in np.argsort(-self._idf[terms], kind="stable")[
                :POSTINGS_PER_PHRASE
            ]:
                yield terms[offset], phrase_id, offset

    def _candidates(self, terms: np.ndarray) -> Iterator[tuple[_Phrase, int]]:
        """Yield (phrase, start) where all of the phrase's postings match, in ascending start order."""
        hit_positions = np.flatnonzero(self._n_postings[terms])
        counts = self._n_postings[terms[hit_positions]]
        postings = concat_ranges(self._first_posting[terms[hit_positions]], counts)
        starts = np.repeat(hit_positions, counts) - self._offsets[postings]
        candidate_keys = starts * len(self._phrases) + self._posted[postings]
        candidate_keys, votes = np.unique(
            candidate_keys[starts >= 0], return_counts=True
        )
        starts, phrase_ids = np.divmod(candidate_keys, len(self._phrases))
        for i in np.flatnonzero(votes == self._votes_needed[phrase_ids]):
            yield self._phrases[phrase_ids[i]], starts[i]

    def _verify(
        self, terms: np.ndarray, positions: dict[_Phrase, list[int]]
    ) -> Iterator[LicenseMatch]:
        for template, (anchor, *other_phrases) in zip(
            self._templates, self._keys, strict=True
        ):
            for start in positions.get(anchor, ()):
                template_start = start - anchor.start
                end = template_start + anchor.end
                for phrase in other_phrases:
                    starts = positions.get(phrase, ())
                    i = bisect_left(
                        starts, max(end, template_start + phrase.start - self._slack)
                    )
                    if (
                        i == len(starts)
                        or starts[i] > template_start + phrase.start + self._slack
                    ):
                        break
                    end = starts[i] + phrase.end - phrase.start
                else:
                    score = self._coverage(
                        terms, self._terms[anchor.template], template_start
                    )
                    if score >= self._min_score:
                        yield LicenseMatch(
                            start, end, template.label, template.is_base, score
                        )

    def _coverage(
        self, terms: np.ndarray, expected: np.ndarray, template_start: int
    ) -> float:
        windows = (
            template_start
            + np.arange(len(expected))[:, None]
            + np.arange(-self._slack, self._slack + 1)
        )
        in_bounds = (windows >= 0) & (windows < len(terms))
        is_matched = (
            in_bounds & (terms.take(windows, mode="clip") == expected[:, None])
        ).any(axis=1)
        weights = self._idf[expected]
        return float(1 - weights[~is_matched].sum() / weights.sum())


def _drop_nested_matches(matches: Iterator[LicenseMatch]) -> list[LicenseMatch]:
    filtered_matches, max_end = [], 0
    for match in sorted(matches, key=lambda m: (m.first_word, -m.end_word, -m.score)):
        if match.is_base or match.end_word > max_end:
            filtered_matches.append(match)
        max_end = max(max_end, match.end_word)
    return filtered_matches
