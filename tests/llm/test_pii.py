"""All names, addresses and numbers in these tests are synthetic."""

from __future__ import annotations

import itertools
import random
import re
from dataclasses import replace

import numpy as np
import pyarrow as pa

from marketmill.llm import queries
from marketmill.llm.pii.examples import generate_synthetic_examples
from marketmill.llm.pii.masking import find_personal_data, mask_personal_data
from marketmill.llm.pii.patterns import PATTERN_KINDS, Span, find_pattern_spans
from marketmill.llm.pii.skip_chain import SkipChainCrf, TokenGraph
from marketmill.llm.pii.tagger import Tagger, default_tagger, fit_tagger
from marketmill.llm.pii.token_graph import find_lowercase_mentions
from marketmill.workspace import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents,
    sha256,
    read_stored_rows,
    with_conflicting_columns,
)

FIRST_MENTION_TEXT = "We wrote to Dr. Ana Müller about the trip to Lisbon."
LATER_MENTIONS_TEXT = (
    " and then nothing happened" * 40
    + ". In the end MULLER agreed, so Müller's file shut."
)


def reference_spans(text: str) -> list[tuple]:
    def extract_digits(match: str) -> list[int]:
        return list(map(int, re.findall("[0-9]", match)))

    def passes_luhn(match: str) -> bool:
        weighted = (
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(match)))
        )
        return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda m: 13 <= len(extract_digits(m)) <= 19 and passes_luhn(m),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def extract_tagged_spans(text: str, tagger=None) -> list[tuple[str, str]]:
    spans = (tagger or default_tagger()).tag(pa.array([text])).get(0, [])
    return [(span.kind, text[span.start : span.end]) for span in spans]


def test_pattern_spans_match_reference_and_clean_documents_have_no_spans(
    spark, small_dir
):
    rows_by_id = by_id(queries.personal_data(spark, small_dir))
    for doc in read_stored_rows(small_dir, "documents"):
        row, spans = rows_by_id[doc["doc_id"]], reference_spans(doc["text"] or "")
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == sha256(serialized_spans)
        assert set(serialized_spans.split(",")) <= set(row.spans.split(","))
        assert bool(row.spans) == bool(spans)
        for kind in PATTERN_KINDS:
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)


def test_adjacent_pattern_spans_match_reference():
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        " ",
        "-",
        "+1 (555) 010-9999",
        "4111 1111 1111 1111",
        "1.2",
        "256",
        "007",
        "😀",
    ]
    rng = random.Random(0)
    for _ in range(5_000):
        text = "".join(rng.choices(fragments, k=8))
        assert list(find_pattern_spans(text)) == reference_spans(text)


def test_long_character_runs_are_searched_in_linear_time():
    text = "a" * 2_000_000 + " " + "1" * 2_000_000 + ".1.1.1 x@y.zz"
    assert [span.kind for span in find_pattern_spans(text)] == ["email"]


def test_tagger_detects_contextual_pii_missed_by_patterns():
    text = (
        "My name is John Smith and I live at 42 Maple Street. I was born on 12 March 1985. "
        "Call 555-123-4567 or quote passport number X12345678."
    )
    assert extract_tagged_spans(text) == [
        ("name", "John Smith"),
        ("address", "42 Maple Street"),
        ("birth_date", "12 March 1985"),
        ("phone", "555-123-4567"),
        ("identifier", "X12345678"),
    ]
    assert (
        extract_tagged_spans(
            "The Eiffel Tower is in Paris. Version 3.2 came out on 12 March 2021."
        )
        == []
    )


def test_masks_adjacent_phone_and_card_numbers(spark):
    text = "then +1 (555) 010-9999 4111111111111111 and 4111111111111112 came"
    assert reference_spans(text) == []
    masked_text = mask_personal_data(make_documents(spark, [text])).first().text
    assert masked_text == "then [PHONE] [CARD] and 4111111111111112 came"


def test_skip_edges_propagate_name_label_to_distant_similar_mentions():
    mentions = ["Ana Müller", "MULLER", "Müller's"]
    assert extract_tagged_spans(FIRST_MENTION_TEXT + LATER_MENTIONS_TEXT) == [
        ("name", mention) for mention in mentions
    ]
    tagger = default_tagger()
    assert list(tagger.tag(pa.array([FIRST_MENTION_TEXT, LATER_MENTIONS_TEXT]))) == [0]
    chain_only_weights = (
        tagger.field.edge_weights * np.float32([1, 1, 0, 0])[:, None, None]
    )
    chain_only_tagger = replace(
        tagger, field=replace(tagger.field, edge_weights=chain_only_weights)
    )
    assert extract_tagged_spans(
        FIRST_MENTION_TEXT + LATER_MENTIONS_TEXT, chain_only_tagger
    ) == [("name", "Ana Müller")]


def test_lowercase_name_mentions_are_tagged_without_suppressing_other_mentions():
    for count in (1, 50):
        text = (
            FIRST_MENTION_TEXT
            + " Then ask müller about it." * count
            + LATER_MENTIONS_TEXT
        )
        mentions = ["Ana Müller", *["müller"] * count, "MULLER", "Müller's"]
        assert extract_tagged_spans(text) == [("name", mention) for mention in mentions]
    text = "Dr. Ana Silva lives at 42 Maple Street and saw a maple in the street."
    assert extract_tagged_spans(text) == [
        ("name", "Ana Silva"),
        ("address", "42 Maple Street"),
    ]
    assert find_lowercase_mentions("Ana A. Silva is a silva".split(), [0, 1, 2]) == [5]


def test_tagger_detects_uncapitalized_names_after_cue_word():
    for name in ("silva", "田中", "محمد علي", "अनिल शर्मा"):
        last_name = name.split()[-1]
        text = f"We wrote to Dr. {name} about the trip. In the end {last_name} agreed."
        assert extract_tagged_spans(text) == [("name", name), ("name", last_name)]
    assert (
        extract_tagged_spans(
            "The customer said that the name was wrong, and we miss the trip to 東京."
        )
        == []
    )


def test_tagger_learns_lowercase_entities_without_cue_words():
    rows = [
        (f"we heard from {'ab' * n}: all is well", 14, 14 + 2 * n) for n in range(1, 30)
    ]
    tagger = Tagger.fit(
        [(text, [Span("handle", start, end)]) for text, start, end in rows]
    )
    assert extract_tagged_spans("they got word from kimo: all is well", tagger) == [
        ("handle", "kimo")
    ]


def test_tagger_is_accurate_on_unseen_examples():
    examples = generate_synthetic_examples(300, seed=1)
    predictions = default_tagger().tag(pa.array([text for text, _ in examples]))
    actual = {(index, span) for index, spans in predictions.items() for span in spans}
    expected = {
        (index, span) for index, (_, spans) in enumerate(examples) for span in spans
    }
    assert len(actual & expected) >= 0.95 * max(len(actual), len(expected))


def test_message_passing_approximates_exact_marginals_on_cyclic_graph():
    rng = np.random.default_rng(0)
    crf = SkipChainCrf(rng.normal(size=(3, 5)), rng.normal(size=(2, 3, 3)) / 2)
    edges = [np.array([[0, 1, 2, 3], [1, 2, 3, 4]]), np.array([[0], [3]])]
    exact = np.zeros((3, 5))
    for labels in map(np.array, itertools.product(range(3), repeat=5)):
        edge_scores = (
            weights[tuple(labels[endpoints])].sum()
            for weights, endpoints in zip(crf.edge_weights, edges)
        )
        exact[labels, range(5)] += np.exp(
            crf.feature_weights[labels, range(5)].sum() + sum(edge_scores)
        )
    marginals = crf.marginals(TokenGraph(np.arange(5)[None], edges))
    assert np.allclose(marginals, exact / exact.sum(axis=0), atol=0.005)


def test_tagger_learns_new_entity_types_from_dataframe(spark):
    rows = [(f"badge ZX{900_000 + n} was Lost", [("badge", 6, 14)]) for n in range(40)]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    tagger = fit_tagger(
        create_local_dataframe(spark, [*rows, (None, None)], schema), max_texts=30
    )
    masked_df = mask_personal_data(
        make_documents(spark, ["badge QQ123456 was Found"]), tagger
    )
    assert masked_df.first().text == "badge [BADGE] was Found"


def test_masking_merges_overlapping_spans_and_uses_code_point_offsets(spark):
    text = "😀 Dear Ana Silva, write to 4111111111111111@mail.example or 10.0.0.1."
    docs = make_documents(spark, [text])
    assert (
        mask_personal_data(docs).first().text
        == "😀 Dear [NAME], write to [EMAIL] or [IP]."
    )
    spans = find_personal_data(docs).first().spans
    assert [(span.kind, span.start) for span in spans] == [
        ("email", 27),
        ("ip", 60),
        ("card", 27),
        ("name", 7),
    ]


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_TEXTS, "Echo " * 20_000])
    )
    docs = docs.unionAll(docs)
    assert mask_personal_data(docs).collect() == docs.collect()
    assert [row.spans for row in find_personal_data(docs).collect()] == [
        []
    ] * docs.count()
    assert find_personal_data(make_documents(spark, [])).isEmpty()
