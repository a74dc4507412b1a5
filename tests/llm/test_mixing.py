from __future__ import annotations

import math
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from marketmill.llm import queries
from marketmill.llm.mixing import (
    compute_balanced_weights,
    mix_sources,
    schedule_sources,
)
from marketmill.workspace import create_local_dataframe
from tests.helpers import (
    MANY_SMALL_PARTITIONS,
    collect_as_set,
    get_final_plan,
    settings,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents,
    read_stored_rows,
    with_conflicting_columns,
)


def schedule_single_block_docs(spark, doc_counts: dict, weights: dict):
    sources = list(Counter(doc_counts).elements())
    docs = make_documents(spark, ["text"] * len(sources), source=sources)
    weights_df = create_local_dataframe(
        spark, weights.items(), "source string, weight double"
    )
    return schedule_sources(docs, weights_df, lit(1), block_size=1)


def reference_schedule(doc_counts: dict, weights: dict) -> list[str]:
    """Assign slots sequentially, earliest deadline first, until a source is exhausted."""
    total_weight = sum(weights.values())
    scheduled_counts = Counter()
    schedule = []

    def priority_key(source: str) -> tuple:
        return (
            math.ceil((scheduled_counts[source] + 1) * total_weight / weights[source]),
            -weights[source],
            source,
        )

    while True:
        released = (
            source
            for source in weights
            if scheduled_counts[source] * total_weight // weights[source]
            <= len(schedule)
        )
        next_source = min(released, key=priority_key)
        if scheduled_counts[next_source] == doc_counts[next_source]:
            return schedule
        scheduled_counts[next_source] += 1
        schedule.append(next_source)


def assert_within_one_block(mix: list, weights: dict) -> None:
    """Assert that every source stays within one block of its target share.

    A source deviates most from its target just before and just after one of its slots.
    """
    total_weight = sum(map(Fraction, weights.values()))
    scheduled_counts = Counter()
    for slot, row in enumerate(mix):
        target_share = Fraction(weights[row.source]) / total_weight
        assert row.release <= slot == row.slot < row.deadline
        assert (
            target_share * slot - 1
            < scheduled_counts[row.source]
            < target_share * (slot + 1)
        )
        scheduled_counts[row.source] += 1
    assert all(
        scheduled_counts[source]
        > Fraction(weights[source]) / total_weight * len(mix) - 1
        for source in weights
    )


@pytest.mark.parametrize(
    "weights",
    [
        {"a": 5, "b": 3, "c": 2},
        {"a": 1},
        {"a": 13, **dict.fromkeys("bcdefghijk", 1)},
        {
            "a": 100_003,
            "b": 61_007,
            "c": 2_011,
            "d": 2_011,
            "e": 1_499,
            "f": 977,
            "g": 31_013,
        },
        # Blocks of low-weight sources stay pending for many chunks, some past the end of the mix.
        {"a": 700, "b": 350, "c": 349, "d": 3, "e": 2, "f": 2, "g": 1},
        {"a": 500_000_000, "b": 300_000_000, "c": 700_000, "d": 1},
        {f"host{rank}": 2_000 // rank**2 for rank in range(1, 41)},
    ],
)
def test_chunked_schedule_matches_sequential_reference(spark, monkeypatch, weights):
    monkeypatch.setattr("marketmill.llm.pfair._SLOTS_PER_CHUNK", 7)
    doc_counts = dict.fromkeys(weights, 900)
    rows = (
        schedule_single_block_docs(spark, doc_counts, weights).orderBy("slot").collect()
    )
    mix = [row for row in rows if row.selected]
    assert len(rows) == sum(doc_counts.values())
    assert [row.source for row in mix] == reference_schedule(doc_counts, weights)
    assert_within_one_block(mix, weights)


def test_thousands_of_low_weight_sources_meet_target_shares(spark):
    low_weights = {f"host{i}": 1 + i % 3 for i in range(6_000)}
    weights = {"a": 9_001, None: 4_999, **low_weights}
    doc_counts = {"a": 12_000, None: 12_000, **dict.fromkeys(low_weights, 5)}
    mix = (
        schedule_single_block_docs(spark, doc_counts, weights)
        .where("selected")
        .orderBy("slot")
        .collect()
    )
    assert sum(row.source == "a" for row in mix) == 12_000
    assert_within_one_block(mix, weights)


def test_supports_fractional_weights(spark):
    weights = {"a": math.pi, "b": 1 / math.e, "c": 0.0007}
    schedule_df = schedule_single_block_docs(
        spark, dict.fromkeys(weights, 12_000), weights
    )
    assert_within_one_block(
        schedule_df.where("selected").orderBy("slot").collect(), weights
    )


def test_sources_without_valid_weight_are_returned_but_not_selected(spark):
    weights = {"a": 1, "zero": 0, "negative": -1, "null": None, "nan": math.nan}
    schedule_df = schedule_single_block_docs(
        spark, dict.fromkeys([*weights, "unlisted"], 2), weights
    )
    assert schedule_df.count() == 12
    assert collect_as_set(
        schedule_df.where("selected OR slot IS NOT NULL"), "source"
    ) == {("a",)}
    assert not any(
        row.selected
        for row in schedule_single_block_docs(spark, {"a": 2}, {}).collect()
    )


def test_balanced_weights_cap_dominant_source_at_average_and_retain_small_sources(
    spark,
):
    sources = ["large"] * 700 + ["small"] * 100 + ["tiny"] + [None] * 99
    docs = make_documents(spark, ["ten chars."] * len(sources), source=sources)
    mix = mix_sources(
        docs, compute_balanced_weights(docs, block_size=10), block_size=10
    ).collect()
    # The average is 225. "large" gets two more slots in the next period before a small source is due.
    assert Counter(row.source for row in mix) == {
        "large": 227,
        "small": 100,
        "tiny": 1,
        None: 99,
    }
    assert {row.source for row in mix[:5]} == {"large", "small", None}


def test_schedule_uses_native_operators_and_is_independent_of_partitioning(
    spark, small_dir
):
    schedule_df = queries.source_schedule(spark, small_dir)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_final_plan(schedule_df)
    )
    rows = by_id(schedule_df)
    assert len({(row.slot, row.block_offset) for row in rows.values()}) == len(
        read_stored_rows(small_dir, "documents")
    )
    with settings(spark, MANY_SMALL_PARTITIONS):
        assert by_id(queries.source_schedule(spark, small_dir)) == rows


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(spark):
    doc_ids = [None, *range(len(EDGE_CASE_TEXTS) - 1)]
    docs = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_TEXTS, doc_id=doc_ids)
    )
    docs = docs.unionAll(docs)
    assert Counter(
        mix_sources(docs, compute_balanced_weights(docs)).collect()
    ) == Counter(docs.collect())
    positions = collect_as_set(
        schedule_sources(docs, compute_balanced_weights(docs)),
        "slot",
        "block_offset",
        "lane",
    )
    assert len(positions) == len(EDGE_CASE_TEXTS) and {
        lane for *_, lane in positions
    } == {"clash"}
    assert mix_sources(docs.limit(0), compute_balanced_weights(docs.limit(0))).isEmpty()
