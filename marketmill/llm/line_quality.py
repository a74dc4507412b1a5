"""Line-level quality filtering: drop lines that violate a rule, then documents that lost too much.

The rules are column expressions over each document's array of lines, so no shuffle is needed.
Words are delimited by ASCII whitespace, and lines by line feeds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    size,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from marketmill.llm.workers import make_sliced_udf, split_words

RULES = ("navigation", "boilerplate", "punctuation")

_REPEAT_NGRAM_SIZE = 3
_WORD = r"[^\x20\x09-\x0D]+"
_WHITESPACE = r"[\x20\x09-\x0D]"
_SYMBOL = r"[#*$%&|<>]"
_SENTENCE_END = r"""[.!?…।؟](?=["'”’»)\]]{0,3}(?:\s|$))|[。！？]"""
_REPEATED_PUNCTUATION = r"[!?#*$%&~^=+@]{2,}"
_MENU_SEPARATOR = r"[|>»›•·/](?<=\s.)(?=\s|$)"
# A line consisting of one of these labels is treated as a site navigation link.
_MENU_LABELS = (
    "home|menu|search|share|print|next|previous|next page|previous page|back to top|read more|"
    "skip to (?:main )?content|log ?in|log ?out|sign in|sign up|contact us|about us"
)
# Phrases found in legal notices, cookie banners and calls to action.
_BOILERPLATE_PHRASES = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
    "©",
    "copyright (c)",
    "licensed under",
    "released under the",
    "spdx-license-identifier",
    "privacy policy",
    "terms of use",
    "terms of service",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "enable javascript",
    "subscribe to our",
    "follow us on",
    "lorem ipsum",
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the line-level and document-level quality rules."""

    # Minimum separator-to-word ratio for a line with two or more separators to count as a menu.
    menu_separator_share: float = 0.2
    # Longer lines that contain a boilerplate phrase are treated as ordinary prose.
    max_notice_words: int = 30
    # Maximum number of punctuation runs, such as `!!` or `###`, per word in a line.
    max_mark_run_share: float = 0.3
    # Maximum fraction of a document's characters, excluding line feeds, that may be removed.
    max_lost_share: float = 0.4
    min_words: int = 50
    max_repeated_percent: int = 50


def clean_lines(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Apply the line rules to `text`, then the document rules. Return every row, adding:

    - `clean_text`: the lines that violate no rule. Blank lines are always kept.
    - `n_<rule>_lines`: the number of lines removed, by the first of `RULES` that each violates.
    - `lost_share`: the fraction of characters removed.
    - Metrics on the original text: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank
      lines that duplicate an earlier line) and `n_repeat_words` (words in a repeated trigram),
      plus `base_failed` if these show the text to be too short or too repetitive.
    - `kept`: true if `base_failed` is false and `lost_share` is within its threshold.

    Null text is treated as empty and fails. Existing columns with these names are replaced.
    """
    text = coalesce("text", lit(""))
    repeated_words_udf = make_sliced_udf(
        docs.sparkSession, _count_repeated_words, "bigint"
    )
    lines_with_counts = transform(
        split(text, "\n"),
        lambda line: struct(
            line.alias("text"), _count_matches(line, _WORD).alias("words")
        ),
    )
    annotated = docs.withColumn(
        "n_repeat_words", repeated_words_udf("text")
    ).withColumn(
        # This column temporarily holds the annotated lines; the cleaned text overwrites it below.
        "clean_text",
        transform(
            lines_with_counts,
            lambda line: line.withField(
                "broke", _first_violated_rule(line, thresholds)
            ),
        ),
    )
    lines = col("clean_text")
    non_blank = F.filter(lines, lambda line: line.words > 0)["text"]
    removed = F.filter(lines, lambda line: line.broke.isNotNull())["text"]
    remaining = F.filter(lines, lambda line: line.broke.isNull())["text"]
    removed_fraction = try_divide(
        length(array_join(removed, "")), length(text) - size(lines) + 1
    )
    with_metrics = annotated.withColumns(
        {
            "n_words": aggregate(
                lines["words"], lit(0).cast("bigint"), lambda acc, x: acc + x
            ),
            "word_chars": length(text) - _count_matches(text, _WHITESPACE),
            "n_symbols": _count_matches(text, _SYMBOL),
            "n_dup_lines": (size(non_blank) - size(array_distinct(non_blank))).cast(
                "bigint"
            ),
            **{f"n_{rule}_lines": _count_violations(lines, rule) for rule in RULES},
            "lost_share": coalesce(removed_fraction, lit(0.0)),
            "clean_text": array_join(remaining, "\n"),
        }
    )
    n_words = col("n_words")
    is_repetitive = (
        100 * col("n_repeat_words") > thresholds.max_repeated_percent * n_words
    )
    base_failed = (n_words < thresholds.min_words) | is_repetitive
    passes_checks = ~base_failed & (col("lost_share") <= thresholds.max_lost_share)
    return with_metrics.withColumns({"base_failed": base_failed, "kept": passes_checks})


def _first_violated_rule(line: Column, thresholds: QualityThresholds) -> Column:
    """Return the name of the first rule a line violates, or null if it passes all rules."""
    text, n_words = line.text, line.words
    min_separators = greatest(lit(2), thresholds.menu_separator_share * n_words)
    is_menu = _count_matches(text, _MENU_SEPARATOR) >= min_separators
    is_link = text.rlike(rf"(?i)^\P{{L}}*+(?:{_MENU_LABELS})\P{{L}}*+$")
    boilerplate_pattern = "|".join(rf"\Q{phrase}\E" for phrase in _BOILERPLATE_PHRASES)
    is_boilerplate = (n_words <= thresholds.max_notice_words) & lower(text).rlike(
        boilerplate_pattern
    )
    is_noisy = (
        _count_matches(text, _REPEATED_PUNCTUATION)
        > thresholds.max_mark_run_share * n_words
    )
    return (
        when(n_words == 0, None)
        .when(is_menu | is_link, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(is_noisy | ~text.rlike(_SENTENCE_END), "punctuation")
    )


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("bigint")


def _count_violations(lines: Column, rule: str) -> Column:
    return size(F.filter(lines, lambda line: line.broke == rule)).cast("bigint")


def _count_repeated_words(texts: pa.Array) -> pa.Array:
    """Count the words in each text that belong to a repeated trigram.

    Trigrams are dictionary-encoded one word at a time, so equal trigrams in a text share an id.
    """
    words, text_ids = split_words(texts)
    starts = np.flatnonzero(
        text_ids[: 1 - _REPEAT_NGRAM_SIZE] == text_ids[_REPEAT_NGRAM_SIZE - 1 :]
    )
    ngram_ids = text_ids[starts]
    for offset in range(_REPEAT_NGRAM_SIZE):
        packed_keys = (
            ngram_ids.astype(np.int64) << 32 | words.indices.to_numpy()[starts + offset]
        )
        ngram_ids = pa.array(packed_keys).dictionary_encode().indices.to_numpy()
    is_repeated = np.zeros(len(text_ids), bool)
    is_repeated[
        starts[np.bincount(ngram_ids)[ngram_ids] > 1, None]
        + np.arange(_REPEAT_NGRAM_SIZE)
    ] = True
    return pa.array(np.bincount(text_ids[is_repeated], minlength=len(texts)))
