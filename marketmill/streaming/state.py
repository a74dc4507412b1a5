"""Per-order streaming state, used to emit only the orders that change in each batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marketmill.datasets import BIGINT, to_schema_ddl
from marketmill.shipping import ship_package

# State is keyed by shard, so the shard count must not change while a checkpoint is in use.
SHARDS = 1 << 13
_SHARD_COLUMN = "_shard"


@dataclass(frozen=True)
class OrderState:
    """Keeps one row per `key`, selected by `pick` (min or max) over the `rank` columns.

    Rows are pre-aggregated before the shuffle to avoid skew from orders with many rows.
    `key` must include `order_id`, and no column may contain nulls.

    Passing a group to Python costs as much as processing hundreds of rows. Orders are therefore
    hashed into shards, and each batch makes one call per affected shard.
    """

    key: list[str]
    rank: list[str]
    pick: Callable

    def changes(self, df: DataFrame) -> DataFrame:
        """Emit the previous rows (`sign` -1) and current rows (`sign` 1) of each changed order."""
        ship_package(df.sparkSession)
        df = df.withColumn(
            _SHARD_COLUMN, pmod(xxhash64("order_id"), lit(SHARDS)).cast("int")
        )
        state_schema = to_schema_ddl(
            {name: f"array<{dtype}>" for name, dtype in df.dtypes}
        )
        output_schema = to_schema_ddl(dict(df.dtypes, sign=BIGINT))
        preaggregated_df = df.mapInPandas(self._pick_in_task, df.schema)
        changes_df = preaggregated_df.groupBy(_SHARD_COLUMN).applyInPandasWithState(
            self._update,
            output_schema,
            state_schema,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        return changes_df.drop(_SHARD_COLUMN)

    def _pick_in_task(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(self._merge([], batch), columns=batch.columns)

    def _update(
        self, shard: Sequence, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous_rows = current_rows = list(zip(*state.get)) if state.exists else []
        for batch in batches:
            current_rows = self._merge(current_rows, batch)
        get_order_id = itemgetter(batch.columns.get_loc("order_id"))
        if changed_ids := set(
            map(get_order_id, set(current_rows).difference(previous_rows))
        ):
            state.update(tuple(map(list, zip(*current_rows))))
            change_rows = [
                (*row, -1) for row in previous_rows if get_order_id(row) in changed_ids
            ]
            change_rows += [
                (*row, 1) for row in current_rows if get_order_id(row) in changed_ids
            ]
            yield pd.DataFrame(change_rows, columns=[*batch.columns, "sign"])

    def _merge(self, state_rows: list[tuple], batch: pd.DataFrame) -> list[tuple]:
        """Merge `batch` with `state_rows`, keeping one row per key.

        Uses tuples because a shard has too few rows to justify the overhead of a pandas call.
        """
        names = list(batch.columns)
        get_key, get_rank = (
            itemgetter(*map(names.index, cols)) for cols in (self.key, self.rank)
        )
        rows_by_key = dict(zip(map(get_key, state_rows), state_rows, strict=True))
        for row in map(tuple, batch.to_numpy(object).tolist()):
            rows_by_key[get_key(row)] = self.pick(
                rows_by_key.get(get_key(row), row), row, key=get_rank
            )
        return list(rows_by_key.values())
