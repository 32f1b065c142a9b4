"""Line-level quality filtering: remove non-prose lines, then reject documents that lose too much content.

All logic uses row-level column expressions, so it needs no shuffle and runs entirely in the JVM.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from ticketloom.llm.frames import indexes, let, sanitize_text, with_struct_fields
from ticketloom.llm.words import NOT_SPACE
from ticketloom.sources.tables import open_table

LINE_RULES = ("navigation", "boilerplate", "punctuation")

_SYMBOL = r"[#*$%&|<>]"
_NOISE_MARK = r"[#*$%&|<>!?{}~^]"
_MENU_SEPARATOR = r"[|>»›·•]"
_SENTENCE_END = r"""[.!?…]["'”’»)\]]?(?:\s|\z)|[。！？।؟]"""


@dataclass(frozen=True)
class QualityRules:
    """Patterns and thresholds for the line-level and document-level quality checks."""

    # A line is navigation if it matches one of these labels or is a menu whose mean entry length is within this limit.
    navigation_labels: tuple[str, ...] = (
        *(
            "home",
            "menu",
            "search",
            "next",
            "previous",
            "back to top",
            "skip to content",
            "read more",
            "click here",
        ),
        *(
            "log in",
            "sign in",
            "sign up",
            "subscribe",
            "share this",
            "contact us",
            "about us",
        ),
    )
    menu_entry_chars: int = 25
    # A line is boilerplate if it contains one of these phrases and is too short to be a paragraph discussing it.
    boilerplate_phrases: tuple[str, ...] = (
        *(
            "all rights reserved",
            "copyright (c)",
            "©",
            "licensed under",
            "spdx-license-identifier",
            "lorem ipsum",
        ),
        *(
            "privacy policy",
            "cookie policy",
            "terms of use",
            "uses cookies",
            "use cookies",
            "enable javascript",
        ),
    )
    boilerplate_chars: int = 200
    # A line fails the punctuation rule if it has no sentence terminator or its noise characters exceed this percentage.
    max_noise_percent: int = 10

    max_lost_percent: int = 30
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add ``clean_text``, the ``kept`` flag and the underlying quality metrics to each document.

    Input metrics: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line), ``n_repeat_words`` (words covered by repeated n-grams) and ``base_failed`` (too short or too
    repetitive). Cleaning metrics: ``n_<rule>_lines``, which counts each line under the first rule it fails, and
    ``lost_share``, the fraction of characters removed from non-blank lines. Blank lines are preserved.

    Null text is treated as empty and rejected. Each row is evaluated independently and in full, regardless of length
    or id, so duplicate rows get the same result and empty input gives empty output. Other columns pass through unless
    an output column has the same name.
    """
    text = sanitize_text()
    docs = with_struct_fields(
        docs, let(text, lambda sanitized: _text_metrics(sanitized, rules))
    )
    docs = with_struct_fields(docs, let(_evaluate_lines(text, rules), _cleaning_result))
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeat_percent * n_words
    )
    within_loss_limit = col("lost_share") <= rules.max_lost_percent / 100
    return docs.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_loss_limit}
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the length, repetition and prose content rules."""
    return clean_documents(open_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *(f"n_{rule}_lines" for rule in LINE_RULES),
        "lost_share",
    )


def _evaluate_lines(text: Column, rules: QualityRules) -> Column:
    def evaluate_line(line: Column) -> Column:
        has_word = line.rlike(NOT_SPACE)
        return struct(
            line.alias("line"),
            when(has_word, length(line)).otherwise(0).alias("chars"),
            when(has_word, _first_failed_rule(line, rules)).alias("failed"),
        )

    return transform(split(text, "\n"), evaluate_line)


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule the line fails, or null. The first two noise characters are not counted."""
    n_chars = length(line)
    is_short = n_chars <= rules.boilerplate_chars
    is_label = is_short & line.rlike(
        rf"(?iu)\A\P{{L}}*{_regex_alternation(rules.navigation_labels)}\P{{L}}*\z"
    )
    n_menu_entries = regexp_count(line, lit(_MENU_SEPARATOR)) + 1
    is_menu = n_menu_entries >= greatest(n_chars / rules.menu_entry_chars, lit(3))
    is_noisy = (
        100.0 * (regexp_count(line, lit(_NOISE_MARK)) - 2)
        > float(rules.max_noise_percent) * n_chars
    )
    return (
        when(is_label | is_menu, "navigation")
        .when(
            is_short
            & line.rlike(f"(?iu){_regex_alternation(rules.boilerplate_phrases)}"),
            "boilerplate",
        )
        .when(~line.rlike(_SENTENCE_END) | is_noisy, "punctuation")
    )


def _regex_alternation(phrases: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases))})" if phrases else "(?!)"


def _cleaning_result(lines: Column) -> Column:
    def sum_chars(subset: Column) -> Column:
        return aggregate(subset["chars"], lit(0), lambda acc, x: acc + x)

    def count_failures(rule: str) -> Column:
        return (
            F.size(F.filter(lines, lambda line: line["failed"] == rule))
            .cast("bigint")
            .alias(f"n_{rule}_lines")
        )

    valid_lines = F.filter(lines, lambda line: line["failed"].isNull())
    lost_share = coalesce(
        try_divide(sum_chars(lines) - sum_chars(valid_lines), sum_chars(lines)),
        lit(0.0),
    )
    return struct(
        array_join(valid_lines["line"], "\n").alias("clean_text"),
        *map(count_failures, LINE_RULES),
        lost_share.alias("lost_share"),
    )


def _text_metrics(text: Column, rules: QualityRules) -> Column:
    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": let(
                F.filter(split(text, "\n"), lambda line: line.rlike(NOT_SPACE)),
                _count_duplicates,
            ),
            "n_repeat_words": _count_repeated_words(words, rules.repeat_window),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return let(regexp_extract_all(text, lit(f"{NOT_SPACE}+"), 0), compute_metrics)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(array_distinct(values))


def _count_repeated_words(words: Column, size: int) -> Column:
    """Count the words covered by repeated n-grams. A hash prefilter avoids the sort for most texts."""

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(size)]

    def build_ngram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def find_repeat_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                get(ngrams, i - 1)["words"], get(ngrams, i + 1)["words"]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(repeat_starts: Column) -> Column:
        increments = transform(
            repeat_starts,
            lambda start, i: least(start - get(repeat_starts, i - 1), lit(size)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    starts = indexes(F.size(words) - size + 1)
    may_repeat = (
        let(
            transform(starts, lambda start: xxhash64(*get_ngram(start))),
            _count_duplicates,
        )
        > 0
    )
    repeat_starts = let(
        sort_array(transform(starts, build_ngram_struct)), find_repeat_starts
    )
    return when(may_repeat, let(repeat_starts, count_covered_words)).otherwise(0)
