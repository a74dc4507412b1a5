"""Declarative validation rules, with helpers to flag rows, count violations or reject a dataset."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    expr,
    isnotnull,
    substring_index,
    when,
)

from marketmill.operators.joins import lookup_join

UNIQUE = "unique"


class DatasetRejected(Exception):
    """Raised when a dataset is unusable. The message gives the reason."""


@dataclass(frozen=True)
class Rule:
    """A validation rule for a single column. Nulls violate only `not_null` rules."""

    column: str
    kind: str
    # SQL predicate with {} as the column placeholder. A true or null result passes.
    condition: str = field(default="", compare=False)

    @property
    def name(self) -> str:
        return f"{self.column}:{self.kind}"

    def is_broken(self) -> Column:
        """Return a non-null violation flag. For `unique` rules, apply `flag_duplicates` first."""
        if self.kind == UNIQUE:
            return isnotnull(_duplicate_flag_name(self.column))
        return expr(f"({self.condition}) IS FALSE".format(f"`{self.column}`"))


def not_null(*columns: str) -> list[Rule]:
    return [Rule(column, "not_null", "{} IS NOT NULL") for column in columns]


def unique(column: str) -> list[Rule]:
    """Require unique values. Every occurrence of a duplicated value is a violation."""
    return [Rule(column, UNIQUE)]


def at_least(low: float, *columns: str) -> list[Rule]:
    return [Rule(column, "range", f"{{}} >= {low}") for column in columns]


def between(low: float, high: float, column: str) -> list[Rule]:
    return [Rule(column, "range", f"{{}} BETWEEN {low} AND {high}")]


def one_of(allowed_values: Sequence[str], column: str) -> list[Rule]:
    return [
        Rule(column, "allowed", f"{{}} IN ({', '.join(map(repr, allowed_values))})")
    ]


def max_length(limit: int, *columns: str) -> list[Rule]:
    return [
        Rule(column, "max_length", f"length({{}}) <= {limit}") for column in columns
    ]


def flag_duplicates(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Flag rows that violate a `unique` rule. Only duplicate keys are joined back."""
    flagged = df
    for column in _unique_columns(rules):
        duplicates = df.groupBy(column).count().filter(col("count") > 1)
        duplicates = duplicates.withColumnRenamed("count", _duplicate_flag_name(column))
        flagged = lookup_join(flagged, duplicates, column, "left")
    return flagged


def with_broken_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add `broken_rules`, a space-separated string of violated rule names (empty if valid)."""
    rule_names = concat_ws(" ", *(when(rule.is_broken(), rule.name) for rule in rules))
    return flag_duplicates(df, rules).select(
        *df.columns, rule_names.alias("broken_rules")
    )


def count_violations(
    df: DataFrame, rules: Sequence[Rule], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return column_name, rule, checked_rows and violations for each rule and group."""
    counts = _aggregate_violations(df, rules, group_cols).unpivot(
        [*group_cols, "checked_rows"], None, "name", "violations"
    )
    return counts.select(
        *group_cols,
        substring_index("name", ":", 1).alias("column_name"),
        substring_index("name", ":", -1).alias("rule"),
        "checked_rows",
        "violations",
    )


@dataclass(frozen=True)
class ValidationResult:
    """The number of rows checked and the violation count for each failed rule."""

    row_count: int
    violations: dict[Rule, int]

    @property
    def reason(self) -> str:
        counts = (
            f"{rule.name} in {count} rows" for rule, count in self.violations.items()
        )
        return f"broken rules: {', '.join(counts)}"


def validate_dataset(df: DataFrame, rules: Sequence[Rule]) -> ValidationResult:
    """Validate a dataset against all rules in a single pass."""
    counts = _aggregate_violations(df, rules, ()).first()
    violations = {rule: counts[rule.name] for rule in rules if counts[rule.name]}
    return ValidationResult(counts.checked_rows, violations)


def require_valid(df: DataFrame, rules: Sequence[Rule]) -> None:
    """Raise `DatasetRejected` if any row violates a rule."""
    result = validate_dataset(df, rules)
    if result.violations:
        raise DatasetRejected(result.reason)


def _aggregate_violations(
    df: DataFrame, rules: Sequence[Rule], group_cols: Sequence[str]
) -> DataFrame:
    """Return one row per group with checked_rows and a violation count named after each rule.

    All rules are evaluated in one scan. With a `unique` rule, the counts are included in the
    shuffle on its column; otherwise only each task's partial aggregates are shuffled.
    """
    keys = _unique_columns(rules)
    if len(keys) > 1:
        raise ValueError("a rule set can have only one unique column")
    counts = df.groupBy(*group_cols, *keys).agg(
        F.count("*").alias("checked_rows"),
        *(
            count_if(rule.is_broken()).alias(rule.name)
            for rule in rules
            if rule.kind != UNIQUE
        ),
    )
    if not keys:
        return counts
    is_duplicate = isnotnull(keys[0]) & (col("checked_rows") > 1)
    count_cols = ["checked_rows", *(rule.name for rule in rules)]
    return (
        counts.withColumn(
            Rule(keys[0], UNIQUE).name, when(is_duplicate, col("checked_rows"))
        )
        .groupBy(*group_cols)
        .agg(*(expr(f"coalesce(sum(`{name}`), 0) AS `{name}`") for name in count_cols))
    )


def _unique_columns(rules: Sequence[Rule]) -> list[str]:
    return [rule.column for rule in rules if rule.kind == UNIQUE]


def _duplicate_flag_name(column: str) -> str:
    return f"_repeats_of_{column}"
