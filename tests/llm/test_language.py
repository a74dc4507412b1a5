from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa

from marketmill.llm import queries
from marketmill.llm.language import (
    MIN_SCORE,
    identify_languages,
    filter_known_languages,
    fit_language_profiles,
    get_letter_vector,
    compute_text_profiles,
)
from marketmill.llm.tables import read_documents
from tests.helpers import collect_as_set
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents,
    random_words,
    read_stored_rows,
    with_conflicting_columns,
)


def two_languages(spark):
    texts = [" ".join(random_words(200, n, ("abcd", "wxyz")[n % 2])) for n in range(10)]
    return fit_language_profiles(
        make_documents(spark, texts, lang=["early", "late"] * 5)
    )


def reference_profile(text: str | None, dimensions: int) -> np.ndarray:
    letters = re.sub(r"[\W\d_]+", " ", f" {(text or '').lower()} ")
    vectors = [
        1 - 2 * get_letter_vector(letter, dimensions).astype(int) for letter in letters
    ]
    trigram_vectors = (
        np.roll(a, 2) * np.roll(b, 1) * c
        for a, b, c in zip(vectors, vectors[1:], vectors[2:])
    )
    return sum(trigram_vectors, np.zeros(dimensions))


def test_profiles_match_reference_implementation(monkeypatch):
    monkeypatch.setattr("marketmill.llm.language._LETTERS_PER_STEP", 7)
    monkeypatch.setattr("marketmill.llm.language._GRAMS_PER_STEP", 3)
    texts = [
        "Hello, wörld 42 hello",
        None,
        "",
        "",
        "a",
        "...",
        "日本語のテキスト",
        "abc cba" * 9,
    ]
    expected = [reference_profile(text, 64) for text in texts]
    assert np.array_equal(compute_text_profiles(pa.array(texts), 64), expected)


def test_identifies_held_out_documents_without_label_leakage(
    spark, small_dir, tmp_path
):
    actual = by_id(queries.document_languages(spark, small_dir))
    docs = read_stored_rows(small_dir, "documents")
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2]
    assert {doc["doc_id"] for doc in held_out} == {
        doc_id for doc_id in actual if actual[doc_id].held_out
    }
    correct = [actual[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out]
    assert sum(correct) >= 0.98 * len(correct)
    assert len(actual) == len(docs) and all(
        0 <= row.score <= 1 for row in actual.values()
    )

    mislabelled_df = read_documents(spark, small_dir).selectExpr(
        "doc_id", "text", "if(crc32(string(doc_id)) % 4 = 2, 'xx', lang) AS lang"
    )
    mislabelled_df.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    assert by_id(queries.document_languages(spark, str(tmp_path))) == actual


def test_long_text_is_not_truncated(spark):
    text = " ".join(random_words(60_000, 1, "abcd") + random_words(90_000, 2, "wxyz"))
    assert (
        identify_languages(make_documents(spark, [text]), two_languages(spark))
        .first()
        .lang_pred
        == "late"
    )


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark):
    labels = [
        "no letter",
        "no letter",
        "no letter",
        None,
        *["en"] * (len(EDGE_CASE_TEXTS) - 4),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_TEXTS, lang=labels)
    )
    rows = identify_languages(
        docs_df.unionAll(docs_df), fit_language_profiles(docs_df)
    ).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred == "en" and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0.0)


def test_breaks_ties_alphabetically_and_predicts_undetermined_without_labels(spark):
    docs_df = make_documents(spark, ["same text"] * 2, lang=["b", "a"])
    assert collect_as_set(
        identify_languages(docs_df, fit_language_profiles(docs_df)), "lang_pred"
    ) == {("a",)}
    empty_profiles = fit_language_profiles(make_documents(spark, []))
    assert collect_as_set(
        identify_languages(docs_df, empty_profiles), "lang_pred", "score"
    ) == {("und", 0.0)}
    assert filter_known_languages(docs_df, empty_profiles).count() == 2


def test_filter_drops_only_documents_matching_no_language(spark):
    texts = [
        " ".join(random_words(60, 9, alphabet))
        for alphabet in ("abcd", "wxyz", "αβγδεζηθ")
    ]
    docs_df = with_conflicting_columns(make_documents(spark, [*texts, None, "123"]))
    assert filter_known_languages(
        docs_df, two_languages(spark)
    ).collect() == docs_df.take(2)


def test_filter_uses_lower_threshold_for_short_texts(spark, medium_dir):
    profiles = fit_language_profiles(read_documents(spark, medium_dir))
    unknown_lang_texts = [
        " ".join(random_words(count, 9, "აბგდევზთ")) for count in (12, 60)
    ]
    docs_df = make_documents(
        spark,
        [
            "Avec.",
            "Edrere.",
            "Avec" + " 12." * 100,
            *unknown_lang_texts,
            "1.",
            "",
            None,
        ],
    )
    assert all(
        row.score < MIN_SCORE for row in identify_languages(docs_df, profiles).collect()
    )
    assert filter_known_languages(docs_df, profiles).collect() == docs_df.take(3)
