from __future__ import annotations

import random
from itertools import combinations

import pytest

from marketmill.llm import queries
from marketmill.llm.chosen_path import (
    SimilarityJoinSettings,
    drop_near_duplicates,
    find_similar_documents,
)
from tests.helpers import collect_as_set, capture_tasks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents,
    summarize_graph,
    random_words,
    read_stored_rows,
    with_conflicting_columns,
)


def brute_force_summary(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    shingles = {}
    for doc_id, text in texts.items():
        if words := (text or "").lower().encode().split():
            shingles[doc_id] = {
                b" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
            }
    adjacency = {doc_id: set() for doc_id in texts}
    for left_id, right_id in combinations(shingles, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if 5 * overlap >= 4 * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            adjacency[left_id].add(right_id)
            adjacency[right_id].add(left_id)
    return summarize_graph(adjacency)


def summarize_result(result_df) -> dict[int, tuple[int, int]]:
    rows = by_id(result_df)
    assert all(row.kept == (row.class_id == doc_id) for doc_id, row in rows.items())
    return {doc_id: (row.n_links, row.class_id) for doc_id, row in rows.items()}


def test_near_duplicates_match_brute_force(spark, small_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_stored_rows(small_dir, "documents")
    }
    assert summarize_result(
        queries.near_duplicate_documents(spark, small_dir)
    ) == brute_force_summary(texts)


def test_meets_recall_at_threshold_without_false_positives(spark):
    # 104 words yield 100 shingles. An 84-word prefix shares 80 of them; an 83-word prefix only 79.
    texts = []
    for pair in range(500):
        words = random_words(104, pair)
        texts += [" ".join(words), " ".join(words[: 84 if pair < 400 else 83])]
    actual = summarize_result(find_similar_documents(make_documents(spark, texts)))
    assert (
        sum(actual[2 * pair + 1] == (1, 2 * pair) for pair in range(400)) >= 0.99 * 400
    )
    assert all(actual[doc_id] == (0, doc_id) for doc_id in range(800, 1000))


def test_splitting_large_buckets_preserves_all_links(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr("marketmill.llm.links.BLOCK_NODES", 25)
    rng = random.Random(0)
    base = random_words(150, 1)
    chain = random_words(600, 2)
    edited = [
        [word if rng.random() > 0.012 else f"x{n}" for word in base] for n in range(200)
    ]
    shared_prefix = [base[:90] + random_words(60, 10 + n) for n in range(100)]
    overlapping = [chain[i : i + 100] for i in range(0, 500, 8)]
    texts = [
        " ".join(words)
        for words in [*[base] * 200, *edited, *shared_prefix, *overlapping]
    ]
    rng.shuffle(texts)
    result_df = find_similar_documents(
        make_documents(spark, texts), SimilarityJoinSettings(small_bucket=12)
    )
    assert summarize_result(result_df) == brute_force_summary(dict(enumerate(texts)))


def test_counts_large_near_duplicate_cluster_without_pairwise_join(spark, monkeypatch):
    monkeypatch.setattr("marketmill.llm.links.BLOCK_NODES", 10)
    # Each text is a one-word edit of a base that is not in the corpus, so pairwise Jaccard
    # similarity can be as low as 0.83.
    base = random_words(110, 1)
    edited = (
        [*base[: n % 110], f"visitor{n}", *base[n % 110 + 1 :]] for n in range(3_000)
    )
    docs_df = make_documents(spark, map(" ".join, edited))
    actual = {}
    tasks = capture_tasks(
        spark, lambda: actual.update(summarize_result(find_similar_documents(docs_df)))
    )
    assert actual == dict.fromkeys(range(3_000), (2_999, 0))
    # A tiled all-pairs comparison would replicate each of the 3,000 texts to 300 blocks.
    assert sum(task.rows_sent for task in tasks) < 3_000 * 150


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark):
    words = random_words(30_000, 3)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        " ".join(words),
        " ".join(words[:15_000] + words[:15_000:-1]),
    ]
    docs_df = with_conflicting_columns(make_documents(spark, texts))
    null_id_df = with_conflicting_columns(make_documents(spark, ["x"], doc_id=[None]))
    expected = brute_force_summary(dict(enumerate(texts)))
    assert (
        summarize_result(
            find_similar_documents(docs_df.unionAll(docs_df).unionAll(null_id_df))
        )
        == expected
    )
    deduped_rows = drop_near_duplicates(docs_df.unionAll(docs_df)).collect()
    assert sorted(deduped_rows) == [
        row for row in docs_df.collect() if expected[row.doc_id][1] == row.doc_id
    ]


@pytest.mark.parametrize("texts", [[], [None], ["nothing like it"]])
def test_handles_input_without_similar_pairs(spark, texts):
    actual = collect_as_set(find_similar_documents(make_documents(spark, texts)))
    assert actual == {(0, 0, 0, True) for _ in texts}


def test_higher_recall_needs_more_runs_and_perfect_recall_is_rejected():
    assert (
        SimilarityJoinSettings(recall=0.9).runs
        < SimilarityJoinSettings(recall=0.99).runs
    )
    assert SimilarityJoinSettings(threshold=1.0).runs == 1
    with pytest.raises(ValueError):
        assert SimilarityJoinSettings(recall=1.0).runs
