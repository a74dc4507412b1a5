"""Tag names, addresses and numbers that can only be identified as PII from their context."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from marketmill.llm.pii.examples import Example, generate_synthetic_examples
from marketmill.llm.pii.patterns import Span
from marketmill.llm.pii.skip_chain import SkipChainCrf
from marketmill.llm.pii.token_graph import (
    WORD_CORE,
    N_FEATURES,
    WORD,
    build_graph,
    find_lowercase_mentions,
)

MAX_TRAINING_TEXTS = 5_000

# Matches a word without surrounding punctuation, except the leading "+" or "(" of a dialling code.
_SPAN_EXTENT_PATTERN = re.compile(
    rf"(?:\+(?=\d)|\((?=\d+\)))?{WORD_CORE.pattern}", WORD_CORE.flags
)


@dataclass(frozen=True)
class Tagger:
    """A CRF tagger where label 0 is "outside" and the remaining labels map to `kinds`.

    Classifies all words if `every_word` is set, otherwise only candidates selected by
    capitalisation, a digit or a preceding cue.
    """

    kinds: tuple[str, ...]
    field: SkipChainCrf
    every_word: bool

    @classmethod
    def fit(cls, examples: Sequence[Example], every_word: bool = True) -> Tagger:
        kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
        nodes = build_graph(
            pa.array([text for text, _ in examples], pa.string()), every_word
        )
        word_labels = [
            _spans_to_word_labels(text, spans, kinds) for text, spans in examples
        ]
        labels = np.array(
            [word_labels[i][pos] for i, pos in zip(nodes.texts, nodes.places)], int
        )
        crf = SkipChainCrf.fit(nodes.graph, labels, len(kinds) + 1, N_FEATURES)
        return cls(kinds, crf, every_word)

    def tag(self, texts: pa.Array) -> dict[int, list[Span]]:
        """Return predicted spans keyed by text index, omitting texts with no spans.

        Adjacent words of the same kind are merged into one span. Lowercase or uncased mentions of
        a name in the same text are also tagged as names.
        """
        nodes = build_graph(texts, self.every_word)
        labels = self.field.marginals(nodes.graph).argmax(axis=0)
        spans_by_text = {}
        for index, tagged in groupby(np.flatnonzero(labels), nodes.texts.item):
            text = texts[index].as_py()
            word_offsets = [word.span() for word in WORD.finditer(text)]
            kind_by_pos = {
                nodes.places[node]: self.kinds[labels[node] - 1] for node in tagged
            }
            if name_positions := [
                pos for pos, kind in kind_by_pos.items() if kind == "name"
            ]:
                kind_by_pos = (
                    dict.fromkeys(
                        find_lowercase_mentions(WORD.findall(text), name_positions),
                        "name",
                    )
                    | kind_by_pos
                )
            spans, continuation = [], None
            for pos, kind in sorted(kind_by_pos.items()):
                start, end = _SPAN_EXTENT_PATTERN.search(
                    text, *word_offsets[pos]
                ).span()
                if (kind, pos) == continuation:
                    start = spans.pop().start
                spans.append(Span(kind, start, end))
                continuation = (kind, pos + 1)
            spans_by_text[index] = spans
        return spans_by_text


def fit_tagger(train_df: DataFrame, max_texts: int = MAX_TRAINING_TEXTS) -> Tagger:
    """Train on `text` and `spans` (kind, start, end), sampling up to `max_texts` rows by hash."""
    sample = (
        train_df.select("text", "spans")
        .dropna()
        .orderBy(xxhash64("text"))
        .limit(max_texts)
    )
    return Tagger.fit([(text, spans) for text, spans in sample.collect()])


@cache
def default_tagger() -> Tagger:
    """Return a tagger trained deterministically on synthetic examples.

    Candidate selection covers the entities in these examples, so `every_word` would only be slower.
    """
    return Tagger.fit(generate_synthetic_examples(), every_word=False)


def _spans_to_word_labels(
    text: str, spans: Sequence[Span], kinds: tuple[str, ...]
) -> list[int]:
    char_labels = np.zeros(len(text), int)
    for span in spans:
        char_labels[span.start : span.end] = kinds.index(span.kind) + 1
    return [
        char_labels[word.start() : word.end()].max() for word in WORD.finditer(text)
    ]
