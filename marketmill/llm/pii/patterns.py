"""Regex detection of PII that can be identified by its format alone."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A labelled text span. Offsets are code points, with an exclusive end."""

    kind: str
    start: int
    end: int


def _is_ip_address(match: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_card_number(match: str) -> bool:
    digits = _extract_digits(match)
    luhn_doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(luhn_doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


# If a match fails at the start of a run, none can start inside it. (*SKIP) skips those positions,
# which keeps matching linear on long runs.
_PATTERNS = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]+){3}"), _is_ip_address),
    "card": (regex.compile(r"[0-9](?:[\x20-]?[0-9])+"), is_card_number),
    "phone": (regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), _is_phone),
}
PATTERN_KINDS = tuple(_PATTERNS)
# A text must contain one of these characters to match any pattern.
PREFILTER_PATTERN = "[0-9@]"


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost matches that pass validation, ordered by kind and then start."""
    for kind, (pattern, is_valid) in _PATTERNS.items():
        for match in pattern.finditer(text):
            if is_valid(match[0]):
                yield Span(kind, *match.span())
