"""The chat template: `<|im_start|>role`, a newline, the text, `<|im_end|>` and a newline.

Roles and texts are escaped by doubling backslashes and inserting a backslash into each `<|`, so
they cannot contain a control token and the original can always be recovered.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    instr,
    lit,
    regexp_extract_all,
    replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# The start marker, end marker and trailing newline count as one token each.
NUM_CONTROL_TOKENS = 3


def format_turn_body(role: Column, text: Column) -> Column:
    """Build the escaped content between a turn's markers. Newlines in the role are escaped too."""
    escaped_role = replace(_escape(role), lit("\n"), lit("\\n"))
    return concat(escaped_role, lit("\n"), _escape(text))


def render(bodies: Column) -> Column:
    """Render an array of turn bodies as a single formatted string."""
    return concat(
        lit(TURN_START), array_join(bodies, TURN_END + TURN_START), lit(TURN_END)
    )


def parse(formatted: Column) -> Column:
    """Parse a formatted string into the original `role` and `text` of each turn."""

    def parse_turn(body: Column) -> Column:
        role = unescape(substring_index(body, "\n", 1))
        text = unescape(substr(body, instr(body, "\n") + 1))
        return struct(role.alias("role"), text.alias("text"))

    turn_pattern = lit(rf"(?s)\Q{TURN_START}\E(.*?)\Q{TURN_END}\E")
    return transform(regexp_extract_all(formatted, turn_pattern), parse_turn)


def unescape(escaped: Column) -> Column:
    """Reverse the escaping of a role or text.

    Split on doubled backslashes first, so that neither backslash starts an escape sequence.
    """

    def unescape_part(part: Column) -> Column:
        return replace(replace(part, lit("\\|"), lit("|")), lit("\\n"), lit("\n"))

    return array_join(transform(split(escaped, r"\\\\"), unescape_part), "\\")


def _escape(text: Column) -> Column:
    return replace(replace(text, lit("\\"), lit("\\\\")), lit("<|"), lit("<\\|"))
