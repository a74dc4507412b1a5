"""Parallel proportionate-fair scheduling (Baruah et al., 1996) using the DataFrame API.

For a source with weight w, block j is released at slot floor(j / w) and is due before slot
ceil((j + 1) / w). Each slot is assigned to the released block with the earliest deadline. No block
misses its deadline, so after any number of slots each source is less than one block from target.

The algorithm looks sequential, but its state at any slot can be computed without scheduling earlier
slots. The number of pending blocks (the *backlog*) depends only on the weights. The pending blocks
are those with the latest deadlines, limited by the minimum backlog since their release. Slots are
therefore split into small chunks that are scheduled in parallel, and only running minima of the
backlog are shared between chunks.

Sources with equal weights have equal deadlines, so they share a *lane* and are served round-robin.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_sort,
    bool_and,
    col,
    collect_list,
    concat,
    count,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from marketmill.functions.numbers import truncated_quotient
from marketmill.operators.joins import lookup_join
from marketmill.operators.ordering import balanced_window
from marketmill.workspace import materialize

# Weights are quantized to integer shares that sum to roughly this value at most. Each lane has a
# distinct share, so there are fewer than 45,000 lanes regardless of the number of sources.
WEIGHT_RESOLUTION = 10**9

_SLOTS_PER_CHUNK = 1024
_SLOTS_TYPE = (
    "array<struct<slot: bigint, share: bigint, member: bigint, block: bigint>>"
)


def build_schedule(sources: DataFrame) -> DataFrame:
    """Schedule `sources` (key, positive weight, blocks) until the next source due is exhausted.

    Returns key, block, target_weight, release, deadline and slot for every slot before that point.
    Deadline ties are broken by higher weight, then by smaller key.
    """
    shares = materialize(_with_shares(materialize(sources)))
    (total,) = shares.agg(F.sum("share")).first()
    scheduler = _EdfScheduler(total or 1)
    (slot_bound,) = shares.agg(
        F.min((col("blocks") + 1) / col("share") * scheduler.total)
    ).first()
    n_chunks = math.ceil(((slot_bound or 0) + 1) / _SLOTS_PER_CHUNK)
    slots = _assign_chunk_slots(
        _compute_chunk_starts(materialize(_build_lanes(shares)), scheduler, n_chunks),
        scheduler,
    )

    lane_window = balanced_window(shares, ["share"], ["key"])
    members = lane_window.select(
        "key", "share", "blocks", (lane_window.row_number() - 1).alias("member")
    )
    slots = materialize(lookup_join(slots, members, ["share", "member"]))
    block, share = col("block"), col("share")
    (first_unfilled,) = slots.filter(block >= col("blocks")).agg(F.min("slot")).first()
    return slots.filter(col("slot") < first_unfilled).select(
        "key",
        block,
        (share / scheduler.total).alias("target_weight"),
        scheduler.release(block, share).alias("release"),
        scheduler.deadline(block, share).alias("deadline"),
        "slot",
    )


@dataclass(frozen=True)
class _EdfScheduler:
    """Earliest-deadline-first (EDF) column expressions for rows with a `lanes` array.

    `served` holds the number of blocks scheduled so far for each lane.
    """

    total: int

    def release(self, block: Column, share: Column) -> Column:
        return _mul_div(block, lit(self.total), share)

    def deadline(self, block: Column, share: Column) -> Column:
        return _mul_div(block + 1, lit(self.total), share, round_up=True)

    def released(self, slot: Column, share: Column) -> Column:
        """Return the number of a source's blocks released before `slot`."""
        return _mul_div(slot, share, lit(self.total), round_up=True)

    def backlog(self, slot: Column) -> Column:
        """Return the number of blocks released before `slot` that are still pending at it."""

        def add_released(acc: Column, lane: Column) -> Column:
            return acc + lane.members * self.released(slot, lane.share)

        return aggregate("lanes", -slot, add_released)

    def winner(self, served: Column, slot: Column) -> Column:
        def get_priority(n_served: Column, index: Column) -> Column:
            lane = col("lanes")[index]
            block = truncated_quotient(n_served, lane.members)
            priority = struct(
                self.deadline(block, lane.share).alias("deadline"), index.alias("index")
            )
            return when(self.release(block, lane.share) <= slot, priority)

        return array_min(transform(served, get_priority)).index


def _mul_div(
    value: Column, multiplier: Column, divisor: Column, round_up: bool = False
) -> Column:
    """Compute value * multiplier / divisor in integers, in two parts to avoid overflow."""
    scaled_remainder = value % divisor * multiplier + (divisor - 1 if round_up else 0)
    return truncated_quotient(value, divisor) * multiplier + truncated_quotient(
        scaled_remainder, divisor
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often it is referenced."""
    return transform(array(value), func)[0]


def _increment_served(served: Column, lane_index: Column) -> Column:
    return transform(
        served, lambda n_served, index: n_served + (index == lane_index).cast("int")
    )


def _chunk_slots(chunk: Column) -> Column:
    return sequence(chunk * _SLOTS_PER_CHUNK, (chunk + 1) * _SLOTS_PER_CHUNK - 1)


def _repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Spread a small number of compute-heavy rows across the shuffle partitions."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _with_shares(sources: DataFrame) -> DataFrame:
    weight = col("weight")
    total, all_integers = sources.agg(F.sum(weight), bool_and(weight % 1 == 0)).first()
    scale = (
        1.0
        if not total or all_integers and total <= WEIGHT_RESOLUTION
        else WEIGHT_RESOLUTION / total
    )
    return sources.withColumn(
        "share", greatest(F.round(weight * scale).cast("bigint"), lit(1))
    )


def _build_lanes(shares: DataFrame) -> DataFrame:
    """Return one row listing each lane's `share` and `members` count, by descending share."""
    lanes = shares.groupBy("share").agg(count("*").alias("members"))
    lane_array = collect_list(struct("share", "members"))
    return lanes.agg(sort_array(lane_array, asc=False).alias("lanes"))


def _compute_chunk_starts(
    lanes: DataFrame, scheduler: _EdfScheduler, n_chunks: int
) -> DataFrame:
    """Return each `chunk` with the `lanes` and their `served` counts at the start of the chunk."""

    def allocate_backlog(state: Column, last_release: Column) -> Column:
        """Mark a lane's last released blocks as pending, up to the remaining backlog capacity."""

        def subtract_pending(n_pending: Column) -> Column:
            def update_lane(lane: Column) -> Column:
                capacity = lane.room - when(
                    lane.release >= last_release.release, n_pending
                ).otherwise(0)
                served = lane.served - when(
                    lane.index == last_release.index, n_pending
                ).otherwise(0)
                return lane.withField("room", capacity).withField("served", served)

            return transform(state, update_lane)

        since_release = F.filter(
            state, lambda lane: lane.release >= last_release.release
        )
        return _let(
            least(last_release.members, array_min(since_release.room)), subtract_pending
        )

    chunks = (
        lanes.sparkSession.range(n_chunks)
        .toDF("chunk")
        .withColumn("lanes", lanes.scalar())
    )
    last_release = struct("deadline", "index", "release", "members", "room", "served")
    by_chunk = _compute_last_releases(
        _repartition_for_parallelism(chunks), scheduler
    ).groupBy("chunk")
    by_chunk = by_chunk.agg(
        sort_array(collect_list(last_release), asc=False).alias("latest_first")
    )
    lane_states = aggregate("latest_first", col("latest_first"), allocate_backlog)
    sorted_states = array_sort(
        lane_states, lambda left, right: left.index - right.index
    )
    return by_chunk.select(
        "chunk", lanes.scalar().alias("lanes"), sorted_states.served.alias("served")
    )


def _compute_last_releases(chunks: DataFrame, scheduler: _EdfScheduler) -> DataFrame:
    """Return each lane's last release of blocks before the start of each `chunk`.

    `served` assumes none of them are pending, and `room` is the minimum backlog since the release.
    """
    start = col("chunk") * _SLOTS_PER_CHUNK

    def build_lane_states(backlogs: Column) -> Column:
        def build_lane_state(lane: Column, index: Column) -> Column:
            n_released = scheduler.released(start, lane.share)
            release = scheduler.release(n_released - 1, lane.share)
            lookback_slots = least(start - release, lit(_SLOTS_PER_CHUNK)).cast("int")
            return struct(
                index.alias("index"),
                lane.members.alias("members"),
                release.alias("release"),
                scheduler.deadline(n_released - 1, lane.share).alias("deadline"),
                (n_released * lane.members).alias("served"),
                array_min(F.slice(backlogs, 1, lookback_slots)).alias("room"),
            )

        return transform("lanes", build_lane_state)

    slots_desc = sequence(start, greatest(start - _SLOTS_PER_CHUNK + 1, lit(0)))
    releases = chunks.select(
        "chunk",
        inline(_let(transform(slots_desc, scheduler.backlog), build_lane_states)),
    )
    # Each window partition has one row per chunk that starts between two consecutive releases.
    release_window = Window.partitionBy("index", "release").orderBy("chunk")
    return releases.withColumn("room", F.min("room").over(release_window))


def _assign_chunk_slots(chunk_starts: DataFrame, scheduler: _EdfScheduler) -> DataFrame:
    """Return each `slot` with its lane's `share`, the round-robin `member`, and its `block`."""

    def assign_slot(state: Column, slot: Column) -> Column:
        def assign_to_lane(lane_index: Column) -> Column:
            lane = col("lanes")[lane_index]
            n_served = state.served[lane_index]
            block = truncated_quotient(n_served, lane.members)
            assignment = struct(slot, lane.share, n_served % lane.members, block)
            slots = concat(state.slots, array(assignment).cast(_SLOTS_TYPE))
            return struct(
                _increment_served(state.served, lane_index).alias("served"),
                slots.alias("slots"),
            )

        return _let(scheduler.winner(state.served, slot), assign_to_lane)

    initial_state = struct("served", array().cast(_SLOTS_TYPE).alias("slots"))
    final_state = aggregate(_chunk_slots(col("chunk")), initial_state, assign_slot)
    return _repartition_for_parallelism(chunk_starts).select(inline(final_state.slots))
