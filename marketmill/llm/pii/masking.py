"""Detect and mask personal data (PII) in a DataFrame of documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marketmill.llm.pii.patterns import (
    PATTERN_KINDS,
    PREFILTER_PATTERN,
    Span,
    find_pattern_spans,
)
from marketmill.llm.pii.tagger import Tagger, default_tagger
from marketmill.llm.workers import make_sliced_udf

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
_SPAN_FIELD_TYPES = {
    "kind": pa.utf8(),
    "start": pa.int32(),
    "end": pa.int32(),
    "by_pattern": pa.bool_(),
}
_ARROW_SPANS_TYPE = pa.list_(pa.struct(_SPAN_FIELD_TYPES))


def find_personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Add a `spans` column with the kind, start and end of each PII span in the full `text`.

    Emails, IP addresses, card numbers and international phone numbers are matched by regex and
    flagged `by_pattern`. The tagger adds spans that those matches do not fully cover. Spans are
    sorted by kind, those four first, then by start. Offsets are code points, with an exclusive end.

    A null or empty text has no spans. Rows are processed independently, without a shuffle, and an
    existing `spans` column is replaced.
    """
    spark = docs.sparkSession
    model = tagger or default_tagger()
    spans_udf = make_sliced_udf(
        spark,
        lambda texts: pa.array(_find_spans(texts, model), _ARROW_SPANS_TYPE),
        _SPANS_TYPE,
    )
    return docs.withColumn("spans", spans_udf("text"))


def mask_personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Replace each PII span in `text` with its kind, e.g. `[EMAIL]`, merging overlapping spans.

    Null texts, texts without PII and all other columns are unchanged.
    """
    model = tagger or default_tagger()
    mask_udf = make_sliced_udf(
        docs.sparkSession, lambda texts: _mask_texts(texts, model), "string"
    )
    return docs.withColumn("text", mask_udf("text"))


def _find_spans(
    texts: pa.Array, tagger: Tagger
) -> list[list[tuple[str, int, int, bool]]]:
    texts = texts.fill_null("")
    candidates = np.flatnonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN))
    matched = {
        index: list(find_pattern_spans(texts[index].as_py())) for index in candidates
    }
    tagged = tagger.tag(texts)
    kinds = PATTERN_KINDS + tagger.kinds
    spans_by_text = [[] for _ in texts]
    for index in matched.keys() | tagged.keys():
        pattern_spans = matched.get(index, [])
        spans = [(*span, True) for span in pattern_spans]
        spans += [
            (*span, False)
            for span in _drop_covered_spans(pattern_spans, tagged.get(index, []))
        ]
        spans_by_text[index] = sorted(
            spans, key=lambda span: (kinds.index(span[0]), span[1])
        )
    return spans_by_text


def _drop_covered_spans(
    pattern_spans: list[Span], tagger_spans: list[Span]
) -> list[Span]:
    is_covered = np.zeros(max((span.end for span in tagger_spans), default=0), bool)
    for span in pattern_spans:
        is_covered[span.start : span.end] = True
    return [
        span for span in tagger_spans if not is_covered[span.start : span.end].all()
    ]


def _mask_texts(texts: pa.Array, tagger: Tagger) -> pa.Array:
    masked = texts.to_pylist()
    for index, spans in enumerate(_find_spans(texts, tagger)):
        text, parts, cursor = masked[index], [], 0
        for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        if parts:
            masked[index] = "".join(parts) + text[cursor:]
    return pa.array(masked, pa.string())
