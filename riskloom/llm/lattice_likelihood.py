"""Marginal likelihood of text under a unigram subword model, summed over all segmentations.

Pieces never cross word boundaries, so a text's probability is the product of its word
probabilities and the end-token probability. The forward algorithm therefore runs once per distinct
word in the corpus, and Spark aggregates the results per document.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    floor,
    length,
    lit,
    log10,
    log2,
    octet_length,
    sha2,
    when,
    xxhash64,
)

from riskloom.llm.batches import map_slices, find_run_boundaries
from riskloom.llm.expressions import lower_ascii, text_or_empty, split_words
from riskloom.llm.tables import join_lookup, materialize
from riskloom.llm.vocabulary import Vocabulary

END_TOKEN = ""
PSEUDO_COUNT = 0.5
MAX_KEY_BYTES = 64
LATTICE_BYTES = 1 << 17
# Grouping key for per-document aggregation. The version column is a hash of the text.
DOCUMENT_KEY_COLUMNS = ("doc_id", "held_out", "version")

# Delimits Latin-1 decoded words. It is outside the byte range, so no piece can contain it.
_SEPARATOR = "\u0100"


def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column,
    refits: int = 1,
    max_frequent_words: int = 500_000,
) -> DataFrame:
    """Score each document's full text after training on rows where ``held_out`` is false or null.

    Tokens are the ASCII-lowercased words plus one end token. ``score`` is their log10 probability
    under the subword model. Model weights are initialized from the vocabulary scores, then
    re-estimated from expected piece counts in the training words for ``refits`` EM iterations.
    ``base_score`` is the log10 probability under a word-level model with add-0.5 smoothing.
    ``n_tokens`` is the document's token count, ``n_known`` is how many of those were seen in
    training, and ``train_tokens`` is the total number of training tokens.

    Null text is treated as empty and has only the end token. Each input row produces an output row,
    even if its id is null, and duplicate rows each count in training. Other columns are ignored.
    With no training rows, the vocabulary scores are used unchanged. Up to ``max_frequent_words``
    words use a broadcast join; the rest are too rare to cause skew and use a regular join.
    """
    text = text_or_empty()
    keyed_docs = docs.select(
        col("doc_id").cast("long"),
        coalesce(held_out, lit(False)).alias("held_out"),
        xxhash64(text).alias("version"),
        text.alias("text"),
    )
    tokens = keyed_docs.withColumn(
        "word", explode(array_append(split_words(col("text")), END_TOKEN))
    )
    tokens = tokens.withColumn("word", lower_ascii(col("word"))).drop("text")
    count_aggs = count("*").alias("n_all"), count_if(~col("held_out")).alias("n_train")
    word_counts = materialize(tokens.groupBy("word").agg(*count_aggs), "word-counts")

    model = SubwordModel(vocabulary)
    for _ in range(refits):
        model = _run_em_step(model, word_counts.where("n_train > 0"))
    n_train, n_distinct, min_broadcast_band = _compute_token_stats(
        word_counts, max_frequent_words
    )
    doc_totals = _sum_by_document(
        tokens, _build_lexicon(word_counts, model), min_broadcast_band
    )

    n_tokens = expr("n_tokens div n_ends")
    log_denominator = math.log10(n_train + PSEUDO_COUNT * (n_distinct + 1))
    return _expand_to_input_rows(keyed_docs, doc_totals).select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        expr("n_known div n_ends").alias("n_known"),
        lit(n_train).cast("long").alias("train_tokens"),
        (col("log_counts") / col("n_ends") - n_tokens * log_denominator).alias(
            "base_score"
        ),
        (col("score") / col("n_ends")).alias("score"),
    )


def piece_log_probabilities(vocabulary: Vocabulary) -> np.ndarray:
    """Normalize vocabulary scores to natural-log probabilities, indexed by piece id.

    Merge ranks are treated as frequency ranks under Zipf's law. Byte tokens and the end token have
    no score, so they get the probability of the rarest piece.
    """
    scores = np.array(list(vocabulary.scores.values()))
    if vocabulary.is_merge_type:
        scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
    weights = np.full(vocabulary.size, scores.min())
    weights[[vocabulary.ids[piece] for piece in vocabulary.scores]] = scores
    return weights - np.logaddexp.reduce(weights)


class SubwordModel:
    """Piece log probabilities and an Aho-Corasick automaton that matches pieces in UTF-8 bytes."""

    def __init__(self, vocabulary: Vocabulary, weights: np.ndarray | None = None):
        self.vocabulary = vocabulary
        self.weights = (
            piece_log_probabilities(vocabulary) if weights is None else weights
        )
        pattern_ids = {
            chr(byte): piece_id for byte, piece_id in enumerate(vocabulary.byte_ids)
        }
        pattern_ids |= {
            piece.encode().decode("latin-1"): i for piece, i in vocabulary.ids.items()
        }
        self.lengths = np.zeros(vocabulary.size, np.int64)
        self.automaton = ahocorasick.Automaton()
        for pattern, piece_id in pattern_ids.items():
            self.automaton.add_word(pattern, piece_id)
            self.lengths[piece_id] = len(pattern)
        self.automaton.make_automaton()

    def log_probabilities(self, tokens: Sequence[bytes]) -> np.ndarray:
        """Return each token's natural-log marginal probability. An empty token is the end token."""
        lattice = _Lattice(self, tokens)
        marginals = lattice.forward()[lattice.last]
        return np.where(lattice.is_end, self.weights[self.vocabulary.end_id], marginals)

    def expected_counts(
        self, tokens: Sequence[bytes], counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts with forward-backward, weighting tokens by ``counts``."""
        lattice = _Lattice(self, tokens)
        log_alpha = lattice.forward()
        log_beta = lattice.backward()
        edge_log_probs = (
            log_alpha[lattice.start] + lattice.weight + log_beta[lattice.end]
        )
        posteriors = np.exp(edge_log_probs - log_alpha[lattice.last][lattice.token])
        edge_counts = posteriors * np.where(lattice.is_end, 0, counts)[lattice.token]
        expected = np.bincount(lattice.piece, edge_counts, self.vocabulary.size)
        expected[self.vocabulary.end_id] = counts[lattice.is_end].sum()
        return expected


class _Lattice:
    """Segmentation lattice for a batch of tokens. Nodes are byte boundaries; edges are pieces."""

    def __init__(self, model: SubwordModel, tokens: Sequence[bytes]):
        text = _SEPARATOR.join([" " + token.decode("latin-1") for token in tokens])
        matches = np.fromiter(chain.from_iterable(model.automaton.iter(text)), np.int64)
        self.end = matches[::2] + 1
        self.piece = matches[1::2]
        self.start = self.end - model.lengths[self.piece]
        self.weight = model.weights[self.piece]
        sizes = np.fromiter(map(len, tokens), np.int64) + 1
        self.is_end = sizes == 1
        self.last = np.cumsum(sizes + 1) - 1
        self.first = self.last - sizes
        self.token = np.repeat(np.arange(len(sizes)), sizes + 1)[self.end]

    def forward(self) -> np.ndarray:
        return self._sweep(self.first, self.start, self.end)

    def backward(self) -> np.ndarray:
        return self._sweep(self.last, self.end, self.start)

    def _sweep(
        self, origins: np.ndarray, source: np.ndarray, target: np.ndarray
    ) -> np.ndarray:
        """Compute the log-sum-exp of all path weights to each node, vectorized across tokens."""
        log_probs = np.full(self.last[-1] + 1, -np.inf)
        log_probs[origins] = 0
        distance = np.abs(target - origins[self.token])
        order = np.argsort(
            distance.astype(np.min_scalar_type(distance.max())), kind="stable"
        )
        source = source[order]
        target = target[order]
        weight = self.weight[order]
        for lo, hi in pairwise(find_run_boundaries(distance[order])):
            np.logaddexp.at(
                log_probs, target[lo:hi], log_probs[source[lo:hi]] + weight[lo:hi]
            )
        return log_probs


def _spellings(batch: pa.RecordBatch) -> Sequence[bytes]:
    return batch["word"].cast(pa.binary()).to_numpy(zero_copy_only=False)


def _run_em_step(model: SubwordModel, word_counts: DataFrame) -> SubwordModel:
    """Run one EM iteration, with the vocabulary scores as a prior averaging one count per piece."""
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(model)

    def count_pieces(batch: pa.RecordBatch) -> Sequence:
        expected = broadcast_model.value.expected_counts(
            _spellings(batch), batch["n_train"].to_numpy()
        )
        return np.flatnonzero(expected), expected[expected != 0]

    train_counts = word_counts.select("word", "n_train")
    partial_counts = map_slices(
        train_counts, "word", count_pieces, "piece long, uses double", LATTICE_BYTES
    )
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    counts = model.vocabulary.size * np.exp(piece_log_probabilities(model.vocabulary))
    counts[totals["piece"].to_numpy()] += totals["uses"].to_numpy()
    return SubwordModel(model.vocabulary, np.log(counts / counts.sum()))


def _compute_token_stats(
    word_counts: DataFrame, max_frequent_words: int
) -> tuple[int, int, int]:
    """Return total and distinct training token counts and the lowest frequency band to broadcast."""
    total_aggs = count("*").alias("n_words"), F.sum("n_train").alias("n_train")
    known_agg = count_if(col("n_train") > 0).alias("n_known")
    bands = (
        word_counts.groupBy(_frequency_band().alias("band"))
        .agg(*total_aggs, known_agg)
        .collect()
    )
    min_broadcast_band = n_words = 0
    for band in sorted(bands, reverse=True):
        n_words += band.n_words
        if n_words > max_frequent_words:
            min_broadcast_band = band.band + 1
            break
    return (
        sum(b.n_train for b in bands),
        sum(b.n_known for b in bands),
        min_broadcast_band,
    )


def _frequency_band() -> Column:
    """Bin word counts on a log scale with eight bands per doubling, or about 500 bands at most."""
    return floor(8 * log2("n_all"))


def _word_join_key() -> Column:
    """Hash long words to bound join key length. A space prefix avoids collisions with real words."""
    digest = concat(lit(" "), sha2("word", 256))
    return when(octet_length("word") <= MAX_KEY_BYTES, col("word")).otherwise(digest)


def _build_lexicon(word_counts: DataFrame, model: SubwordModel) -> DataFrame:
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> Sequence:
        return *batch.columns, broadcast_model.value.log_probabilities(
            _spellings(batch)
        ) / math.log(10)

    schema = "word string, n_all long, n_train long, log_p double"
    scored = map_slices(word_counts, "word", score_batch, schema, LATTICE_BYTES)
    entries = scored.select(
        _word_join_key().alias("key"),
        _frequency_band().alias("band"),
        "n_train",
        "log_p",
    )
    return materialize(entries, "lexicon")


def _sum_by_document(
    tokens: DataFrame, lexicon: DataFrame, min_broadcast_band: int
) -> DataFrame:
    """Sum token metrics per document, pre-aggregating frequent words before shuffling rare ones."""
    metrics = {
        "n_tokens": col("n_train").isNotNull().cast("long"),
        "n_ends": (col("n_train").isNotNull() & (col("key") == END_TOKEN)).cast("long"),
        "n_known": (col("n_train") > 0).cast("long"),
        "log_counts": log10(col("n_train") + PSEUDO_COUNT),
        "score": col("log_p"),
    }
    is_frequent = col("band") >= min_broadcast_band
    frequent_words = broadcast(lexicon.where(is_frequent).drop("band"))
    joined = tokens.withColumn("key", _word_join_key()).join(
        frequent_words, "key", "left"
    )
    rare_key = when(col("n_train").isNull(), col("key")).alias("rare_key")
    sum_aggs = [F.sum(metric).alias(name) for name, metric in metrics.items()]
    partial_sums = joined.groupBy(*DOCUMENT_KEY_COLUMNS, rare_key).agg(
        count("*").alias("uses"), *sum_aggs
    )
    partial_sums = materialize(
        partial_sums.withColumnRenamed("rare_key", "key"), "document-words"
    )

    rare_words = partial_sums.select(*DOCUMENT_KEY_COLUMNS, "key", "uses").join(
        lexicon.where(~is_frequent), "key"
    )
    weighted_metrics = [
        (metric * col("uses")).alias(name) for name, metric in metrics.items()
    ]
    subtotals = partial_sums.where("key IS NULL").select(
        *DOCUMENT_KEY_COLUMNS, *metrics
    )
    subtotals = subtotals.unionByName(
        rare_words.select(*DOCUMENT_KEY_COLUMNS, *weighted_metrics)
    )
    totals = subtotals.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in metrics)
    )
    return materialize(totals, "document-sums")


def _expand_to_input_rows(docs: DataFrame, doc_totals: DataFrame) -> DataFrame:
    """Return document totals for each input row, rescanning the input only if it has duplicates."""
    if doc_totals.where("n_ends > 1").isEmpty():
        return doc_totals
    join_key = concat_ws(" ", *DOCUMENT_KEY_COLUMNS).alias("key")
    return join_lookup(
        docs.select(join_key), doc_totals.select("*", join_key), "key", length("key")
    )
