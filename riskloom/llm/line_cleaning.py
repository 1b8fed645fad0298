"""Quality rules that judge lines first and documents after, with built-in functions only.

Lines that fail a punctuation, navigation or boilerplate rule are removed. A document goes if that
costs it too much of its text, or if it is too short or too repetitive to begin with.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    concat_ws,
    get,
    greatest,
    least,
    lit,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from riskloom.llm.expressions import (
    WORD_PATTERN,
    array_sum,
    bind,
    count_matches,
    expand_struct_once,
    rewrite_texts,
    text_or_empty,
    select_doc_text,
    split_words,
)

LINE_REJECT_REASONS = ("navigation", "boilerplate", "punctuation")

SYMBOL_PATTERN = "[#*$%&|<>]"
SENTENCE_END_PATTERN = r"""[.!?…:؟।]["'”’»)\]]*(?:\s|$)|[。！？]"""
NOISE_PATTERN = r"[#*$%&|<>=~^_{}]{2,}|[!?]{2,}"
MENU_SEPARATOR_PATTERN = r"[|»›•·]| [>/] "
# Whole lines that are a link or a button.
MENU_ITEM_PATTERN = (
    r"(?i)^\W*(?:home|menu|search|next|previous|back to top|skip to (?:main )?content|read more"
    r"|log ?in|log ?out|sign (?:in|up)|share|print|contact us|about us)\W*$"
)
# Phrases of page furniture. Copyright and licence lines are not among them: later scans need those.
BOILERPLATE_PATTERN = (
    r"(?i)uses? cookies|cookie (?:policy|settings)|accept (?:all )?cookies|privacy policy"
    r"|terms of (?:use|service)|enable javascript|javascript is (?:disabled|required)"
    r"|subscribe to our|follow us on|click here|powered by|lorem ipsum"
)


@dataclass(frozen=True)
class LineRules:
    """The limits of the rules. Shares are of characters.

    A line is navigation if it is a menu item, or has two or more separators with at most
    ``max_item_chars`` to each. It is boilerplate if it has such a phrase and is no longer than
    ``max_notice_chars``. Its punctuation fails if no sentence ends in it, or if runs of symbols and
    exclamation marks make up more than ``max_noise_share`` of it.
    """

    max_item_chars: int = 30
    max_notice_chars: int = 200
    max_noise_share: float = 0.1
    max_lost_share: float = 0.4
    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20


def evaluate_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """``doc_id`` and the fields of :func:`verdict` for each row.

    A null text counts as empty, has no words and is rejected. Rows are independent, so repeated
    ones repeat in the result. Other columns are ignored.
    """
    return select_doc_text(docs).select(
        "doc_id", expand_struct_once(evaluate_text(col("text"), rules))
    )


def clean_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """The rows that :func:`judge_documents` keeps, with all columns and without failed lines."""
    survivor = bind(
        evaluate_text(text_or_empty(), rules),
        lambda v: when(v["kept"], array(v["clean_text"])),
    )
    return rewrite_texts(docs, survivor)


def evaluate_text(text: Column, rules: LineRules = LineRules()) -> Column:
    """A struct of a whole text's counts, what its lines failed, its ``clean_text`` and ``kept``.

    ``n_repeat_words`` stand in a window of words that occurs more than once, and ``n_dup_lines``
    have a word and equal an earlier line. ``base_failed`` means too few words or too many repeated
    ones. ``lost_share`` is the share of characters in failed lines. A value at a limit passes.
    """

    def measure(parts: Column) -> Column:
        all_words, lines = parts["words"], parts["lines"]
        filled = F.filter(lines["text"], lambda line: line.rlike(WORD_PATTERN))
        passed = F.filter(lines, lambda line: line["fault"].isNull())
        counts = {
            "n_words": size(all_words),
            "word_chars": F.length(concat_ws("", all_words)),
            "n_symbols": count_matches(text, SYMBOL_PATTERN),
            "n_dup_lines": bind(
                filled, lambda kept: size(kept) - size(array_distinct(kept))
            ),
            "n_repeat_words": _count_repeated_ngram_words(
                all_words, rules.repeat_window
            ),
            **{
                f"n_{fault}_lines": _count_occurrences(lines["fault"], fault)
                for fault in LINE_REJECT_REASONS
            },
        }
        fields = [count.cast("long").alias(name) for name, count in counts.items()]
        return struct(*fields, concat_ws("\n", passed["text"]).alias("clean_text"))

    def decide(found: Column) -> Column:
        repetitive = (
            100 * found["n_repeat_words"] > rules.max_repeat_percent * found["n_words"]
        )
        base_failed = (found["n_words"] < rules.min_words) | repetitive
        lost_chars = F.length(text) - F.length(found["clean_text"])
        lost_share = lost_chars / greatest(F.length(text), lit(1))
        return (
            found.withField("base_failed", base_failed)
            .withField("lost_share", lost_share)
            .withField("kept", ~base_failed & (lost_share <= rules.max_lost_share))
        )

    judged_lines = transform(
        split(text, "\n"),
        lambda line: struct(
            line.alias("text"), line_reject_reason(line, rules).alias("fault")
        ),
    )
    parts = struct(split_words(text).alias("words"), judged_lines.alias("lines"))
    return bind(bind(parts, measure), decide)


def line_reject_reason(line: Column, rules: LineRules = LineRules()) -> Column:
    """The first of the :data:`FAULTS` that a line has, or null. A blank line has none."""
    length = F.length(line)
    separators_needed = greatest(lit(2), length / rules.max_item_chars - 1)
    is_menu = (
        count_matches(line, MENU_SEPARATOR_PATTERN) >= separators_needed
    ) | line.rlike(MENU_ITEM_PATTERN)
    is_notice = (length <= rules.max_notice_chars) & line.rlike(BOILERPLATE_PATTERN)
    noise = F.length(concat_ws("", regexp_extract_all(line, lit(NOISE_PATTERN), 0)))
    has_sentence = line.endswith(".") | line.rlike(SENTENCE_END_PATTERN)
    return (
        when(~line.rlike(WORD_PATTERN), lit(None).cast("string"))
        .when(is_menu, "navigation")
        .when(is_notice, "boilerplate")
        .when(~has_sentence | (noise > rules.max_noise_share * length), "punctuation")
    )


def _count_occurrences(values: Column, wanted: str) -> Column:
    return size(F.filter(values, lambda value: value == wanted))


def _count_repeated_ngram_words(all_words: Column, width: int) -> Column:
    """Sorting brings equal windows together; the words that their places cover are then counted.

    Numbers sort far faster than texts, so only windows with a repeated hash are spelled out.
    """
    n_windows = size(all_words) - width + 1

    def ticket(content: Column, at: Column) -> Column:
        return shiftleft(xxhash64(content), 32).bitwiseOR(at)

    def suspects(tickets: Column) -> Column:
        def shares_hash(own: Column, n: Column) -> Column:
            before, after = (own.bitwiseXOR(get(tickets, n + step)) for step in (-1, 1))
            return (shiftright(before, 32) == 0) | (shiftright(after, 32) == 0)

        found = F.filter(tickets, shares_hash)
        return transform(found, lambda own: own.bitwiseAND(2**31 - 1).cast("int"))

    def window(at: Column) -> Column:
        content = concat_ws(" ", *(all_words[at + n] for n in range(width)))
        return struct(content.alias("content"), at.alias("at"))

    def repeated_places(ordered: Column) -> Column:
        def has_twin(entry: Column, n: Column) -> Column:
            before = get(ordered, n - 1)
            after = get(ordered, n + 1)
            return (entry["content"] == before["content"]) | (
                entry["content"] == after["content"]
            )

        return sort_array(F.filter(ordered, has_twin)["at"])

    def covered(places: Column) -> Column:
        new = transform(
            places, lambda at, n: least(lit(width), at - get(places, n - 1))
        )
        return array_sum(new)

    shifted = arrays_zip(*(F.slice(all_words, n + 1, n_windows) for n in range(width)))
    windows = transform(bind(sort_array(transform(shifted, ticket)), suspects), window)
    count = bind(bind(sort_array(windows), repeated_places), covered)
    return when(size(all_words) > width, count).otherwise(0)
