"""Blocking for edit-distance matching, to avoid comparing all pairs of strings.

Each reference string is split into `max_edits + 1` segments. Any string within that edit distance
contains one segment unchanged, at nearly the same offset (Li, Deng, Wang and Feng, 2011). The
segments cover the whole string, so typos are handled alike at any position and string length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, floor, length, lit, substr, xxhash64

from marketmill.operators.joins import lookup_join


def find_fuzzy_candidates(
    texts: DataFrame, reference: DataFrame, join_keys: Sequence[str], max_edits: int
) -> DataFrame:
    """Return distinct candidate pairs as rows of `join_keys`, `text` and `known_text`.

    The result includes every pair within `max_edits`, and may include false positives.
    """
    segments = range(max_edits + 1)
    shifts = range(-max_edits, max_edits + 1)
    # An intact segment can be chosen with at most `index` edits before it and the rest after it.
    probes = [
        (index, length_diff, shift)
        for index in segments
        for length_diff in shifts
        for shift in shifts
        if abs(shift) <= index and abs(length_diff - shift) <= max_edits - index
    ]
    indexed = _with_blocking_keys(
        reference, "known_text", [(index, 0, 0) for index in segments], len(segments)
    )
    candidates = lookup_join(
        _with_blocking_keys(texts, "text", probes, len(segments)),
        indexed,
        [*join_keys, "_key"],
    )
    return candidates.select(*join_keys, "text", "known_text").distinct()


def _with_blocking_keys(
    df: DataFrame,
    text_col: str,
    probes: Sequence[tuple[int, int, int]],
    num_segments: int,
) -> DataFrame:
    """Emit a row per probe, with a `_key` hash of reference length, segment index and substring."""
    index, length_diff, shift = (col("_probe")[i] for i in range(3))
    reference_length = length(text_col) - length_diff

    def segment_offset(segment_index: Column) -> Column:
        return floor(
            reference_length.cast("bigint") * segment_index / num_segments
        ).cast("int")

    start = segment_offset(index)
    end = segment_offset(index + 1)
    segment = substr(col(text_col), start + shift + 1, end - start)
    exploded = df.withColumn("_probe", explode(lit(list(map(list, probes)))))
    return exploded.withColumn("_key", xxhash64(reference_length, index, segment)).drop(
        "_probe"
    )
