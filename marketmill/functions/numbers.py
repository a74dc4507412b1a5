"""Numeric expressions that follow the reports' null-handling and rounding conventions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    greatest,
    least,
    lit,
    nanvl,
    rint,
    when,
)


def nan_to_null(value: Column | str) -> Column:
    return nanvl(value, lit(None).cast("double"))


def is_finite(value: Column) -> Column:
    """Return false for both infinities and for NaN, which Spark sorts above infinity."""
    return F.abs(value) < math.inf


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to the range [low, high], preserving nulls."""
    return when(value.isNotNull(), least(greatest(value, lit(low)), lit(high)))


def two_places(value: Column) -> Column:
    """Round to two decimal places by applying half-even rounding to `value * 100`."""
    return rint(value * 100) / 100


def cents(amount: Column | str) -> Column:
    """Convert an amount to whole cents, rounding its decimal representation half away from zero.

    Sums of cents are exact, so equal totals compare equal. As decimals they hold up to 38 digits.
    Amounts of 10^26 or more are not plausible monetary values and become null.
    """
    amount = col(amount) if isinstance(amount, str) else amount
    return (amount.try_cast("decimal(28, 2)") * 100).cast("decimal(28)")


def from_cents(column: str) -> Column:
    return col(column).cast("double") / 100


def sum_or_zero(value: Column | str) -> Column:
    """Sum the values, returning 0 for a group with no non-null values."""
    return coalesce(F.sum(value), lit(0))


def sums(*columns: str) -> list[Column]:
    """Sum each column, keeping its name, to combine partial aggregates."""
    return [F.sum(column).alias(column) for column in columns]


def truncated_quotient(dividend: Column, divisor: Column) -> Column:
    """Perform integer division, truncating toward zero."""
    return call_function("div", dividend, divisor)
