"""Split conversations at turn boundaries into training windows that fit a token budget.

Prefix sums give each turn's token offset within its conversation. Sliding frames, sized to the
budget minus the system turn, cover these offsets and overlap by the history budget. A turn belongs
to the first frame that contains its end offset, so turns are assigned to windows independently.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    first,
    floor,
    format_string,
    greatest,
    instr,
    least,
    length,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from marketmill.llm import chat_template as template
from marketmill.llm.tokenizing import ByteTokenizer, make_encode_udf
from marketmill.llm.workers import MAX_SLICE_ROWS, map_batches
from marketmill.operators.joins import lookup_join
from marketmill.operators.ordering import PlainWindow, chunked_window, has_skewed_group
from marketmill.workspace import materialize

_TURN_ORDER = ["turn", "role", "text"]
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_windows": pa.int64(),
        "max_window_tokens": pa.int64(),
    }
)


@dataclass(frozen=True)
class WindowBudget:
    """Limits on a window's total tokens and on the conversation history it may repeat."""

    tokens: int = 2048
    history_tokens: int = 512
    history_turns: int = 2

    def __post_init__(self) -> None:
        if not 0 <= self.history_tokens < self.tokens or self.history_turns < 0:
            raise ValueError(
                "the history must not be negative, and must leave room for new turns"
            )


def format_windows(
    turns: DataFrame, tokenizer: ByteTokenizer, budget: WindowBudget = WindowBudget()
) -> DataFrame:
    """Format `turns` (conv_id, turn, role, text) into one row per window, with:

    - `conv_id` and `first_turn`, the 1-based position of the window's first new turn.
    - `text`: the system turn if the conversation starts with one, then history, then new turns.
    - `n_repeated`: the number of leading turns repeated from earlier windows.
    - `loss_spans`: start and exclusive end, in code points, of the new assistant texts. Repeated
      turns are masked, so each assistant text is a target exactly once.
    - `n_tokens` and `over_budget`. A window is over budget only when a single turn does not fit
      alongside the system turn; that turn is kept without truncation.

    A null role or text is treated as empty. Rows are ordered by turn (nulls first), role and text,
    and duplicates are kept. Rows with a null `conv_id` form one conversation. Other columns are
    ignored.
    """
    assignments = _assign_turns_to_windows(
        _compute_turn_offsets(turns, tokenizer, budget.history_turns), budget
    )
    turn = struct("place", "start", "end", "is_new", "is_target", "body")
    # A window's new turns share a frame, so the budget bounds the size of the collected list.
    windows = assignments.groupBy("conv_id", "window").agg(
        sort_array(collect_list(turn)).alias("turns"),
        F.min(when(col("is_new"), struct("place", "start"))).alias("first"),
        F.max("end").alias("end"),
        first("system").alias("system"),
    )
    return _render_windows(windows, budget)


def summarize_windows(windows: DataFrame) -> DataFrame:
    """Summarize each conversation, recovering its content from window texts and loss spans alone.

    `turns_sha256` hashes the role, newline, text and newline of each of its `n_turns` new turns.
    `loss_sha256` hashes the `loss_chars` unescaped characters in the loss spans. Hashing is
    sequential, so each conversation streams through a single task, one window at a time.
    """
    text = col("text")
    new_turns = F.filter(
        template.parse(text), lambda _, index: index >= col("n_repeated")
    )
    turn_texts = transform(
        new_turns, lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
    )
    loss_texts = transform(
        "loss_spans", lambda span: text.substr(span.start + 1, span.end - span.start)
    )
    parsed_windows = windows.select(
        col("conv_id").cast("bigint"),
        # row_number co-locates a conversation's windows, shuffling only if necessary.
        row_number()
        .over(Window.partitionBy("conv_id").orderBy("first_turn"))
        .alias("number"),
        "n_tokens",
        turn_texts.alias("turns"),
        array_join(transform(loss_texts, template.unescape), "").alias("loss"),
        length(text).alias("chars"),
    )
    sorted_windows = parsed_windows.sortWithinPartitions("conv_id", "number")
    return map_batches(
        sorted_windows, _digest_conversations, from_arrow_schema(_DIGEST_SCHEMA)
    )


def _compute_turn_offsets(
    turns: DataFrame, tokenizer: ByteTokenizer, look_ahead: int
) -> DataFrame:
    """Compute each turn's token offset and attach its conversation's `system` turn.

    This is the only shuffle of the texts, unless a conversation is too long for one task and has
    to be chunked.
    """
    body = template.format_turn_body(col("role"), col("text"))
    token_count = (
        size(make_encode_udf(turns.sparkSession, tokenizer)(body))
        + template.NUM_CONTROL_TOKENS
    )
    filled_turns = turns.select("conv_id", "turn", "role", "text").fillna(
        "", ["role", "text"]
    )
    with_token_counts = filled_turns.withColumn("tokens", token_count)
    system_turn = when(col("is_system"), struct("tokens", "body"))
    if not has_skewed_group(turns, ["conv_id"]):
        turn_offsets = _compute_prefix_sums(
            PlainWindow(with_token_counts, ["conv_id"], _TURN_ORDER), body, look_ahead
        )
        window_spec = Window.partitionBy("conv_id").orderBy("place")
        return turn_offsets.withColumn("system", first(system_turn).over(window_spec))
    chunks = chunked_window(materialize(with_token_counts), ["conv_id"], _TURN_ORDER)
    turn_offsets = materialize(_compute_prefix_sums(chunks, body, look_ahead))
    # Wrap conv_id in a struct to make the join key null-safe.
    turn_offsets = turn_offsets.withColumn("key", struct("conv_id"))
    system_turns = turn_offsets.where("is_system").select(
        "key", system_turn.alias("system")
    )
    return lookup_join(turn_offsets, system_turns, "key", "left")


def _compute_prefix_sums(
    ordered_turns: PlainWindow, body: Column, look_ahead: int
) -> DataFrame:
    """Compute each turn's position (`place`) and cumulative token count (`through`).

    `ahead` holds the token counts of the next `look_ahead` turns.
    """
    position = ordered_turns.row_number()
    next_token_counts = [
        ordered_turns.lead("tokens", step) for step in range(1, look_ahead + 1)
    ]
    return ordered_turns.select(
        *("conv_id", body.alias("body"), "tokens", position.alias("place")),
        ((position == 1) & (col("role") == "system")).alias("is_system"),
        (col("role") == "assistant").alias("is_target"),
        ordered_turns.sums(col("tokens")).running.alias("through"),
        array(*next_token_counts).cast("array<int>").alias("ahead"),
    )


def _system_token_count() -> Column:
    return coalesce("system.tokens", lit(0))


def _assign_turns_to_windows(
    turn_offsets: DataFrame, budget: WindowBudget
) -> DataFrame:
    """Assign each turn to its primary `window` and to later windows that may use it as history."""
    available_tokens = budget.tokens - _system_token_count()
    overlap = least(
        lit(budget.history_tokens), greatest(floor(available_tokens / 2), lit(0))
    )
    stride = greatest(available_tokens - overlap, lit(1))

    def get_window_id(start: Column, end: Column) -> Column:
        frame = floor(greatest(end - 1 - overlap, lit(0)) / stride)
        # A turn that starts before its frame does not fit in it, so it gets a separate window.
        return when(end.isNotNull(), 2 * frame + (start >= frame * stride).cast("int"))

    end = col("through") - _system_token_count()
    start = greatest(end - col("tokens"), lit(0))
    window_ids = [get_window_id(start, end)]
    next_start = end
    for step in range(budget.history_turns):
        window_ids.append(get_window_id(next_start, next_start + col("ahead")[step]))
        next_start += col("ahead")[step]
    assigned_windows = array_distinct(array_compact(array(*window_ids)))
    assigned_windows = when(col("is_system"), array(window_ids[0])).otherwise(
        assigned_windows
    )
    return turn_offsets.select(
        *("conv_id", "system", "place", "is_target", "body"),
        start.alias("start"),
        end.alias("end"),
        posexplode(assigned_windows).alias("seat", "window"),
    ).withColumn("is_new", col("seat") == 0)


def _render_windows(windows: DataFrame, budget: WindowBudget) -> DataFrame:
    available_tokens = budget.tokens - _system_token_count()
    min_history_start = greatest(
        col("first.start") - budget.history_tokens, col("end") - available_tokens
    )
    included_turns = F.filter(
        "turns", lambda turn: turn.is_new | (turn.start >= min_history_start)
    )
    system_prefix = array_compact(
        array(when(col("first.place") > 1, col("system.body")))
    )
    windows = windows.withColumn("turns", included_turns)
    n_tokens = _system_token_count() + col("end") - col("turns")[0].start
    repeated_bodies = concat(
        system_prefix, F.filter("turns", lambda turn: ~turn.is_new).body
    )
    new_turns = F.filter("turns", lambda turn: turn.is_new)
    return windows.select(
        "conv_id",
        col("first.place").alias("first_turn"),
        template.render(concat(repeated_bodies, new_turns.body)).alias("text"),
        size(repeated_bodies).alias("n_repeated"),
        _loss_spans(repeated_bodies, new_turns).alias("loss_spans"),
        n_tokens.alias("n_tokens"),
        (n_tokens > budget.tokens).alias("over_budget"),
    )


def _loss_spans(repeated_bodies: Column, new_turns: Column) -> Column:
    def advance_offset(offset: Column, body: Column) -> Column:
        return offset + len(template.TURN_START) + length(body) + len(template.TURN_END)

    def accumulate_spans(state: Column, turn: Column) -> Column:
        start = state.offset + len(template.TURN_START) + instr(turn.body, "\n")
        end = advance_offset(state.offset, turn.body) - len(template.TURN_END)
        span = struct(start.alias("start"), end.alias("end"))
        spans = when(turn.is_target, concat(state.spans, array(span))).otherwise(
            state.spans
        )
        return struct(
            advance_offset(state.offset, turn.body).alias("offset"),
            spans.alias("spans"),
        )

    initial_state = struct(
        aggregate(repeated_bodies, lit(0), advance_offset).alias("offset"),
        array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    return aggregate(new_turns, initial_state, accumulate_spans).spans


def _digest_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    windows = (window for batch in batches for window in batch.to_pylist())
    digests = (
        _digest_conversation(*group)
        for group in groupby(windows, lambda window: window["conv_id"])
    )
    while rows := list(islice(digests, MAX_SLICE_ROWS)):
        yield pa.RecordBatch.from_pylist(rows, _DIGEST_SCHEMA)


def _digest_conversation(conv_id: int | None, windows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals, max_tokens = Counter(), 0
    for window in windows:
        turns_hash.update("".join(window["turns"]).encode())
        loss_hash.update(window["loss"].encode())
        totals.update(
            n_turns=len(window["turns"]),
            loss_chars=len(window["loss"]),
            formatted_chars=window["chars"],
            n_windows=1,
        )
        max_tokens = max(max_tokens, window["n_tokens"])
    return {
        **totals,
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        "max_window_tokens": max_tokens,
    }
