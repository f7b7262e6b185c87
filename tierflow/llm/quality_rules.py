"""Quality filtering with interpretable rules on text statistics: two fixed rules and a learned decision list.

Statistics and rules are row-level SQL expressions, so evaluating them needs no shuffle and no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.llm.decision_list import DecisionList, learn_decision_list
from tierflow.llm.frames import sanitize_text, with_struct_fields

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"
# Target margin between examples and a learned threshold, in standard deviations of the high-quality examples.
SAFETY_MARGIN = 2.0

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Features available to the learned rules, as (numerator, denominator) columns.
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "upper_case_share": ("n_upper_case", "word_chars"),
    "mean_word_length": ("word_chars", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def with_statistics(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Add counts over the full text and the ``RATIOS`` derived from them. Words are split on ASCII whitespace.

    - ``n_words``, ``n_distinct_words``: total and distinct words; ``n_stutters``: words equal to the previous word.
    - ``word_chars``: code points in words; ``n_upper_case`` and ``n_symbols``: those in upper case or in ``SYMBOLS``.
    - ``n_lines``: non-blank lines; ``n_dup_lines``: those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by repeated 8-grams, including the first occurrence.

    All values are 0 for null or empty text. All rows are preserved; existing columns with these names are overwritten.
    """

    def build_counts(text: Column, words: Column, lines: Column) -> Column:
        consecutive_repeats = F.filter(
            words, lambda word, i: word == F.get(words, i - 1)
        )
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_stutters": F.size(consecutive_repeats),
            "n_upper_case": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(lines),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    def compute_statistics(text: Column) -> Column:
        all_words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
        all_lines = F.filter(
            F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
        )
        return _let(
            all_words,
            lambda words: _let(
                all_lines, lambda lines: build_counts(text, words, lines)
            ),
        )

    ratios = {
        name: F.col(numerator) / F.greatest(denominator, F.lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
    return with_struct_fields(
        documents, _let(sanitize_text(text_col), compute_statistics)
    ).withColumns(ratios)


def learn_quality_rules(
    examples: DataFrame,
    max_examples: int = 20_000,
    label_col: str = "quality",
    text_col: str = "text",
) -> DecisionList:
    """Learn rules that reject the ``examples`` labelled 0 that pass the fixed rules.

    The decision list is fitted on the statistics of at most ``max_examples`` rows, sampled by text hash. Rows with a
    null label are dropped. Unless both labels are present, the list is empty and rejects nothing.
    """
    labelled_df = examples.select(
        sanitize_text(text_col).alias("text"),
        F.col(label_col).cast("double").alias("label"),
    ).dropna()
    stats_df = (
        with_statistics(labelled_df)
        .filter(~_fails_base_rules())
        .withColumn("draw", F.xxhash64("text"))
    )
    sample_df = (
        stats_df.select("draw", "label", *RATIOS)
        .orderBy("draw", "label")
        .limit(max_examples)
    )
    values = np.array(sample_df.drop("draw").collect(), float).reshape(
        -1, 1 + len(RATIOS)
    )
    return learn_decision_list(
        list(RATIOS), values[:, 1:], values[:, 0] == 0, margin=SAFETY_MARGIN
    )


def apply_quality_rules(
    documents: DataFrame, rules: DecisionList, text_col: str = "text"
) -> DataFrame:
    """Add the :func:`with_statistics` columns, plus ``base_failed``, ``rejected_by`` and ``kept``.

    ``base_failed`` flags texts with fewer than 20 words (including null and empty texts) or with over 30% of their
    words in repeated n-grams. ``rejected_by`` is the first matching rule in ``rules``, or null. ``kept`` is true if the
    document passes both checks. Each row is evaluated on its text alone, so duplicates get the same result. Existing
    columns with these names are overwritten.
    """
    evaluated_df = with_statistics(documents, text_col).withColumns(
        {"base_failed": _fails_base_rules(), "rejected_by": rules.first_match()}
    )
    return evaluated_df.withColumn(
        "kept", ~F.col("base_failed") & F.isnull("rejected_by")
    )


def _fails_base_rules() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it on every lambda call."""
    return F.transform(F.array(value), body)[0]


def _map_windows(words: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to the 1-based start position of each n-gram."""
    return F.transform(F.sequence(F.lit(1), F.size(words) - (REPEAT_WINDOW - 1)), func)


def _may_have_repeats(words: Column) -> Column:
    """Check for possible repeated n-grams using a one-byte hash per word. This cheaply rules out most texts."""

    def has_duplicate_ngrams(sketch: Column) -> Column:
        ngrams = _map_windows(
            words,
            lambda start: F.substring(sketch, start, REPEAT_WINDOW).cast("string"),
        )
        return F.size(F.array_distinct(ngrams)) <= F.size(words) - REPEAT_WINDOW

    word_hashes = F.transform(
        words, lambda word: F.char(F.crc32(word).bitwiseAND(0x7F))
    )
    return _let(F.concat_ws("", word_hashes).cast("binary"), has_duplicate_ngrams)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting the n-grams so that duplicates are adjacent."""

    def build_ngram(start: Column) -> Column:
        ngram_words = [
            F.get(words, start + offset) for offset in range(-1, REPEAT_WINDOW - 1)
        ]
        return F.struct(
            F.concat_ws(" ", *ngram_words).alias("words"), start.alias("at")
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                F.get(sorted_ngrams, i - 1)["words"],
                F.get(sorted_ngrams, i + 1)["words"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(
            new_word_counts, F.lit(0), lambda total, count: total + count
        )

    exact_count = _let(
        _let(F.sort_array(_map_windows(words, build_ngram)), find_duplicate_starts),
        count_covered_words,
    )
    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(_may_have_repeats(words), exact_count)
        .otherwise(0)
    )
