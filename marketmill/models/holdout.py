"""Time-based split between training data and the holdout period used for evaluation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import lit, to_date

DEFAULT_CUTOFF = date(2022, 10, 1)


def is_before(timestamp_col: str, cutoff: date) -> Column:
    return to_date(timestamp_col) < lit(cutoff)
