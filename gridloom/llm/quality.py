"""Quality filtering with fixed thresholds and a learned decision list, using only built-in Spark expressions.

All metrics are computed per row, so evaluating a corpus requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.llm.decision_list import Rule, first_match, learn_rules
from gridloom.llm.frames import passthrough_struct, text_or_empty
from gridloom.llm.words import STOP_WORDS, WORD_PATTERN
from gridloom.operators.joins import broadcast_if_small

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RESULT_COLUMNS = (*COUNT_COLUMNS, "base_failed", "kept", "rejected_by")


def fit_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    max_samples: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> list[Rule]:
    """Learn rules that detect low-quality documents (``quality`` = 0) that pass the fixed thresholds.

    Samples at most ``max_samples`` labelled documents by id hash and collects their metrics to the
    driver. Null labels are ignored, and conflicting labels resolve to the highest quality. Returns no
    rules unless both classes are present.
    """
    sample_order = (F.xxhash64("id"), "id")
    sampled_labels = (
        labels.select(
            F.col(id_column).alias("id"), F.col("quality").cast("int").alias("quality")
        )
        .dropna()
        .groupBy("id")
        .agg((F.max("quality") == 0).alias("is_bad"))
        .join(documents.select(F.col(id_column).alias("id")), "id", "left_semi")
        .orderBy(*sample_order)
        .limit(max_samples)
    )
    texts = documents.select(
        F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    examples = (
        _compute_quality_metrics(
            texts.join(broadcast_if_small(sampled_labels, max_samples), "id"), "text"
        )
        .filter(~F.col("base_failed"))
        .select("row.id", "row.is_bad", "statistics")
        .distinct()
        .orderBy(*sample_order, "statistics")
        .limit(max_samples)
    )
    rows = examples.collect()
    feature_names = examples.schema["statistics"].dataType.names
    features = np.array([row.statistics for row in rows], float).reshape(
        len(rows), len(feature_names)
    )
    return learn_rules(
        dict(zip(feature_names, features.T)),
        np.array([row.is_bad for row in rows], bool),
    )


def evaluate_quality(
    documents: DataFrame, rules: list[Rule], text_column: str = "text"
) -> DataFrame:
    """Add quality counts and the filter result to each document.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``#*$%&|<>``);
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line;
    - ``n_repeat_words``: words covered by a trigram that occurs more than once;
    - ``base_failed``: fewer than 50 words, or more than half of them in repeated trigrams;
    - ``kept``: passes the fixed thresholds and all rules; otherwise ``rejected_by`` gives the reason.

    Null text has no words and therefore fails. Rows are evaluated independently, including duplicates.
    Input columns with the same names as these outputs are replaced.
    """
    reason = F.when(F.col("base_failed"), "fixed limits").otherwise(
        first_match(rules, F.col("statistics"))
    )
    return _compute_quality_metrics(documents, text_column).select(
        "row.*",
        *COUNT_COLUMNS,
        "base_failed",
        reason.isNull().alias("kept"),
        reason.alias("rejected_by"),
    )


def _compute_quality_metrics(documents: DataFrame, text_column: str) -> DataFrame:
    """Return the input ``row``, its counts, ``base_failed`` and the ``statistics`` used as rule features."""
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")

    def count_chars(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": count_chars("[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
        "n_lines": F.size(lines),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_non_letters": count_chars(r"[\p{Punct}0-9]"),
        "n_stop_words": F.size(
            F.filter(words, lambda word: word.isin(*sorted(STOP_WORDS)))
        ),
    }
    counts_df = (
        documents.select(
            passthrough_struct(documents, RESULT_COLUMNS),
            text_or_empty(text_column).alias("text"),
        )
        .withColumn("words", F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0))
        .withColumn(
            "lines",
            F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        )
        .withColumn("codes", _window_codes(words))
        .withColumn("windows", _candidate_duplicate_windows(words, F.col("codes")))
        # The generator blocks predicate pushdown. If pushed below it, downstream filters would split
        # the text again for every word they access.
        .select(
            "row",
            F.inline(
                F.array(
                    F.struct(
                        *(
                            expr.cast("long").alias(name)
                            for name, expr in counts.items()
                        )
                    )
                )
            ),
        )
    )

    def ratio(numerator: str, denominator: str) -> Column:
        return F.col(numerator) / F.greatest(denominator, F.lit(1))

    statistics = F.struct(
        ratio("n_symbols", "n_words").alias("symbols_per_word"),
        ratio("n_capitals", "word_chars").alias("capital_share"),
        ratio("n_non_letters", "word_chars").alias("non_letter_share"),
        ratio("n_repeat_words", "n_words").alias("repeat_word_share"),
        ratio("n_dup_lines", "n_lines").alias("dup_line_share"),
        ratio("n_stop_words", "n_words").alias("stop_word_share"),
        ratio("word_chars", "n_words").alias("mean_word_length"),
        ratio("n_words", "n_lines").alias("words_per_line"),
    )
    n_words = F.col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return counts_df.select(
        "row",
        *COUNT_COLUMNS,
        failed.alias("base_failed"),
        statistics.alias("statistics"),
    )


def _window_codes(words: Column) -> Column:
    """Return sorted trigram codes, each with the hash in the high 32 bits and the position in the low 32."""

    def encode_window(word: Column, index: Column) -> Column:
        return (
            F.shiftleft(
                F.xxhash64(word, F.get(words, index + 1), F.get(words, index + 2)), 32
            )
            + index
        )

    return F.sort_array(
        F.transform(
            F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), encode_window
        )
    )


def _candidate_duplicate_windows(words: Column, codes: Column) -> Column:
    """Return the text and position of trigrams that share a hash, sorted so equal texts are adjacent."""

    def decode_window(code: Column) -> Column:
        index = code.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.array_join(F.slice(words, index + 1, 3), " ").alias("text"),
            index.alias("at"),
        )

    return F.sort_array(
        F.transform(
            _adjacent_duplicates(codes, lambda code: F.shiftright(code, 32)),
            decode_window,
        )
    )


def _count_repeated_words(windows: Column) -> Column:
    def get_word_positions(window: Column) -> Column:
        return F.array(window["at"], window["at"] + 1, window["at"] + 2)

    duplicates = _adjacent_duplicates(windows, lambda window: window["text"])
    return F.size(
        F.array_distinct(F.flatten(F.transform(duplicates, get_word_positions)))
    )


def _adjacent_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items of a sorted array that have the same key as an adjacent item."""

    def is_duplicate(item: Column, index: Column) -> Column:
        return (key(item) == key(F.get(items, index - 1))) | (
            key(item) == key(F.get(items, index + 1))
        )

    return F.filter(items, is_duplicate)
