from __future__ import annotations

import re
from collections import Counter

import pytest

from marketmill.llm import queries
from marketmill.llm.line_quality import RULES, clean_lines
from tests.helpers import get_final_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents,
    generate_prose,
    read_stored_rows,
    with_conflicting_columns,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_counts_match_reference_and_kept_flag_matches_labels(spark, small_dir):
    actual = by_id(queries.line_quality(spark, small_dir))
    for doc in read_stored_rows(small_dir, "documents"):
        assert tuple(
            actual[doc["doc_id"]][name] for name in COUNT_COLUMNS
        ) == reference_counts(doc["text"])
    labelled_rows = [
        (actual[label["doc_id"]], label["quality"])
        for label in read_stored_rows(small_dir, "labels")
    ]
    correct = [
        row.kept == bool(quality)
        for row, quality in labelled_rows
        if not row.base_failed
    ]
    assert sum(correct) >= 0.98 * len(correct)
    assert not any(row.kept and row.base_failed for row in actual.values())


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c a b c d",
        "x x x x",
        "one\n\n\none\n one\none\r\n \n ",
        "<a|b> 5% #1",
    ]
    docs_df = with_conflicting_columns(make_documents(spark, texts))
    rows = clean_lines(docs_df.unionAll(docs_df)).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        assert tuple(row[name] for name in COUNT_COLUMNS) == reference_counts(
            texts[row.doc_id]
        )
        assert (row.text, row.node, row.kept) == (texts[row.doc_id], "clash", False)


@pytest.mark.parametrize(
    ("line", "rule"),
    [
        ("Home | Products | Contact.", "navigation"),
        ("Shop > Garden tools > Spades", "navigation"),
        ("  Skip to content »", "navigation"),
        ("© 2021 Somebody. ALL RIGHTS RESERVED.", "boilerplate"),
        ("This site uses cookies.", "boilerplate"),
        ("a heading without a stop", "punctuation"),
        ("BUY!! THIS!! NOW!!", "punctuation"),
        ('She said, "it works."', None),
        ("A whole sentence. Then one that is cut", None),
        (
            "If a > b holds and b > c holds too, then the first of them is the largest.",
            None,
        ),
        ("これは文です。", None),
        ("   ", None),
    ],
)
def test_removes_line_and_counts_violated_rule(spark, line, rule):
    before = generate_prose(4, 1)
    after = generate_prose(4, 2)
    text = f"{before}\n{line}\n{after}"
    row = clean_lines(make_documents(spark, [text])).first()
    assert {name: row[f"n_{name}_lines"] for name in RULES} == {
        name: name == rule for name in RULES
    }
    assert row.clean_text == (f"{before}\n{after}" if rule else text)
    assert row.kept


def test_rejects_document_when_removed_fraction_exceeds_limit(spark):
    body = generate_prose(20, 3).replace("\n", " ")[:599] + "."
    rows = by_id(
        clean_lines(
            make_documents(
                spark, [f"{body}\n{'x' * num_removed}" for num_removed in (400, 401)]
            )
        )
    )
    assert (rows[0].lost_share, rows[0].kept) == (0.4, True)
    assert (rows[1].base_failed, rows[1].kept) == (False, False)


def test_avoids_shuffle_and_handles_empty_input(spark):
    assert "Exchange" not in get_final_plan(
        clean_lines(make_documents(spark, ["One line."]))
    )
    assert clean_lines(make_documents(spark, [])).isEmpty()
