from __future__ import annotations

import pytest

from marketmill.datasets import DATASETS
from marketmill.operators import rules
from marketmill.operators.rules import DatasetRejected
from marketmill.star.schema import STAR_TABLES
from marketmill.workspace import create_local_dataframe
from tests.helpers import collect_as_set

RULES = (
    rules.unique("id")
    + rules.not_null("id")
    + rules.between(1, 5, "score")
    + rules.one_of(["a", "it's"], "kind")
    + rules.max_length(4, "kind")
)


@pytest.fixture
def rows(spark):
    values = [
        (1, "x", 1, "a"),
        (1, "x", 6, "it's"),
        (1, None, 5, None),
        (2, None, None, "a"),
        (2, "x", 0, "🙂🙂🙂🙂"),
        (2, "y", 3, "A    "),
    ]
    return create_local_dataframe(
        spark, values, "file int, id string, score int, kind string"
    )


def test_nulls_violate_only_not_null_and_bounds_are_inclusive(rows):
    result = rules.validate_dataset(rows, RULES)
    assert result.row_count == 6
    assert {rule.name: count for rule, count in result.violations.items()} == {
        "id:unique": 3,
        "id:not_null": 2,
        "score:range": 2,
        "kind:allowed": 2,
        "kind:max_length": 1,
    }


def test_broken_rules_column_lists_all_violations(rows):
    violations_by_score = dict(
        collect_as_set(rules.with_broken_rules(rows, RULES), "score", "broken_rules")
    )
    assert violations_by_score[0] == "id:unique score:range kind:allowed"
    assert violations_by_score[None] == "id:not_null"


def test_uniqueness_is_checked_per_group(rows):
    duplicate_counts = rules.count_violations(rows, RULES, ["file"]).filter(
        "rule = 'unique'"
    )
    assert collect_as_set(duplicate_counts, "file", "checked_rows", "violations") == {
        (1, 3, 2),
        (2, 3, 0),
    }


def test_rejection_message_lists_violated_rules(rows):
    with pytest.raises(
        DatasetRejected, match="id:unique in 3 rows, id:not_null in 2 rows"
    ):
        rules.require_valid(rows, RULES)
    rules.require_valid(rows.filter("false"), RULES)


def test_rules_reference_only_schema_columns():
    for dataset in DATASETS:
        assert {rule.column for rule in dataset.raw_rules} <= set(dataset.columns)
    for table in STAR_TABLES:
        assert {rule.column for rule in table.constraints} <= set(table.columns)
