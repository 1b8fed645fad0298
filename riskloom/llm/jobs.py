"""Jobs that run the corpus operators on a directory of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from riskloom.llm import piece_codec
from riskloom.llm.lattice_hashing import embedding_components
from riskloom.llm.lattice_likelihood import score_documents
from riskloom.llm.license_scan import scan_licenses
from riskloom.llm.line_cleaning import LINE_REJECT_REASONS, evaluate_documents
from riskloom.llm.minmax_hashing import MinMaxSettings, near_duplicate_components
from riskloom.llm.rule_ensemble import classify_quality
from riskloom.llm.secret_scan import PATTERN_KINDS, scan_secrets
from riskloom.llm.source_mixing import MixPlan, plan_mix, round_robin_weights
from riskloom.llm.vocabulary import load_vocabulary
from riskloom.llm.warc import read_archives, write_archives
from riskloom.runtime import new_shared_path
from riskloom.sources.catalog import Tables

MIX_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MIX_EPOCHS = 2


def piece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and id and text digests."""
    docs = Tables(spark, data_dir)["documents"]
    return piece_codec.round_trip(docs, load_vocabulary(model_path)).select(
        "doc_id",
        expr("length(packed_ids) div 4").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_likelihoods(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Compute log10 probabilities for all documents, using models trained on four of five folds."""
    docs = Tables(spark, data_dir)["documents"]
    return score_documents(docs, load_vocabulary(model_path), _is_held_out(5))


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read them back and return each record's metadata."""
    archive_dir = out_dir or new_shared_path(spark, "archives")
    write_archives(Tables(spark, data_dir)["pages"], archive_dir)
    records = read_archives(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license labels, base phrase positions and highest match score."""
    notices = col("notices")
    base_notices = F.filter(notices, lambda notice: notice["is_base"])

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return scan_licenses(Tables(spark, data_dir)["documents"]).select(
        "doc_id",
        "n_words",
        size(base_notices).cast("long").alias("n_base"),
        array_min(base_notices["first_word"]).alias("first_word"),
        array_max(base_notices["first_word"]).alias("last_word"),
        format_labels(base_notices).alias("base_labels"),
        format_labels(notices).alias("labels"),
        coalesce(array_max(notices["score"]), lit(0.0)).alias("score"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a rule ensemble trained on two thirds of the labels."""
    tables = Tables(spark, data_dir)
    scores = classify_quality(
        tables["documents"], tables["labels"].where(~_is_held_out(3))
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select(
        "doc_id", _is_held_out(3).alias("held_out"), "score", predicted
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label (cosine similarity >= 0.98)."""
    return embedding_components(Tables(spark, data_dir)["embeddings"])


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document as kind:start:end, with counts and a digest of pattern matches."""
    spans = col("spans")

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(matches: Column) -> Column:
        parts = transform(
            matches, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return scan_secrets(Tables(spark, data_dir)["documents"]).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def line_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word, symbol, repetition and failed-line counts and filter result."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    reject_columns = [f"n_{reason}_lines" for reason in LINE_REJECT_REASONS]
    results = evaluate_documents(Tables(spark, data_dir)["documents"])
    return results.select(
        "doc_id", *count_columns, "base_failed", "kept", "lost_share", *reject_columns
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents (similarity >= 0.8 on four-word shingles)."""
    docs = Tables(spark, data_dir)["documents"]
    return near_duplicate_components(docs, MinMaxSettings(shingle_words=4))


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count in the standard mix and its source's target."""
    return plan_standard_mix(Tables(spark, data_dir)["documents"]).report(MIX_SHARE)


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 150% of all words, with round-robin source weights 3, 1, 2 and a 2-epoch cap."""
    return plan_mix(docs, round_robin_weights(MIX_WEIGHTS), [MIX_SHARE], MIX_EPOCHS)


def _is_held_out(n_folds: int) -> Column:
    """Flag one of ``n_folds`` folds as the holdout, using a CRC32 of the id for portability."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % n_folds
    return fold.eqNullSafe(1)
