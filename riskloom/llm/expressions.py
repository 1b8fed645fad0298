"""Text and array column expressions shared by the operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    explode,
    floor,
    inline,
    lit,
    log2,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
    when,
)

# In JVM regexes, whitespace is the space character plus the range from tab to carriage return.
WORD_PATTERN = r"\S+"


def select_doc_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions. Null text becomes empty."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def split_words(text: Column) -> Column:
    """Split ``text`` into whitespace-delimited words."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def lower_ascii(word: Column) -> Column:
    """Lowercase A-Z only, using the much faster ``lower`` when the input is pure ASCII."""
    translated = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(word) == F.length(word), lower(word)).otherwise(translated)


def array_sum(values: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if several lambdas reference it."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of ``values`` with the associative function ``combine``.

    The stride doubles on each pass, which takes O(n log n) steps where appending would take O(n^2).
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        last_level = floor(log2(size(array) + 0.5) + 1)
        return aggregate(sequence(lit(0), last_level), array, scan_step)

    return bind(values, scan)


def expand_struct_once(struct: Column) -> Column:
    """Expand an expensive struct into columns so that downstream filters don't recompute it."""
    return inline(F.array(struct))


def rewrite_texts(docs: DataFrame, replacements: Column) -> DataFrame:
    """Explode ``replacements`` into one row per element, using that element as ``text``.

    If present, ``n_chars`` is recomputed where the text changed. All other columns are preserved.
    """
    exploded = docs.select(
        F.struct("*").alias("row"), explode(replacements).alias("new")
    )
    row = col("row").withField("text", col("new"))
    if "n_chars" in docs.columns:
        length = F.length("new").cast(docs.schema["n_chars"].dataType)
        is_unchanged = col("new").eqNullSafe(col("row.text"))
        row = row.withField(
            "n_chars", when(is_unchanged, col("row.n_chars")).otherwise(length)
        )
    return exploded.select(row.alias("row")).select("row.*")
