"""The contact details in these tests are synthetic."""

from __future__ import annotations

import pytest

import corpus_pipeline
from marketmill.llm.tables import read_documents
from marketmill.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents,
    generate_prose,
    with_conflicting_columns,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, monkeypatch):
    texts = [generate_prose(120, seed) for seed in range(40)]
    texts[1] += " Write to someone@mail.example today."
    texts += [None, "123 456", texts[0], texts[2] + " One more line."]
    sources = ["small"] * 8 + ["large"] * 36
    make_documents(spark, texts, source=sources).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    results = [read_documents(spark, str(tmp_path))]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])
    _, language_filtered, deduplicated, masked, mixed, encoded = map(by_id, results)
    assert set(language_filtered) == {*range(40), 42, 43}
    assert set(deduplicated) == set(masked) == set(range(40))
    assert [doc_id for doc_id in masked if masked[doc_id] != deduplicated[doc_id]] == [
        1
    ]
    assert masked[1].text.endswith("Write to [EMAIL] today.")
    assert masked[1].n_chars == len(masked[1].text)
    assert set(range(8)) < set(mixed) < set(masked)
    assert set(encoded) == set(mixed) and all(
        row.round_trips for row in encoded.values()
    )

    scratch_dir = tmp_path / "scratch"
    monkeypatch.setattr(
        "marketmill.workspace.shared_folder", lambda spark: str(scratch_dir)
    )
    assert by_id(corpus_pipeline.run(spark, str(tmp_path))) == encoded
    assert len(list(scratch_dir.iterdir())) == 1


@pytest.mark.parametrize(
    ("name", "rows_left"),
    [
        ("language_id", 12),
        ("near_duplicates", 9),
        ("personal_data", 20),
        ("source_mix", 20),
        ("byte_bpe", 20),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, name, rows_left):
    stage = dict(corpus_pipeline.STAGES)[name]
    num_docs = len(EDGE_CASE_TEXTS)
    nulls = [None] * num_docs
    docs = make_documents(
        spark,
        EDGE_CASE_TEXTS,
        doc_id=[None, *range(num_docs - 1)],
        lang=nulls,
        source=nulls,
    )
    docs = with_conflicting_columns(docs)
    assert len(stage(spark, docs.unionAll(docs), "").collect()) == rows_left
    assert stage(spark, docs.limit(0), "").collect() == []
