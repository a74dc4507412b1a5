"""Text normalisation."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    concat,
    initcap,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    translate,
    trim,
    upper,
    when,
)

# Accented Latin letters and their unaccented equivalents.
_ACCENTED = "".join(map(chr, range(0xC0, 0x250)))
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def title_case(text: Column | str) -> Column:
    """Capitalise every letter that does not follow a letter: `d'ouro-SUL` becomes `D'Ouro-Sul`.

    `initcap` treats only spaces as word boundaries. For the few strings with other non-letters, a
    temporary space is inserted after each non-letter and removed after the call.
    """
    padded = regexp_replace(text, r"(\P{L})", "$1 ")
    title_cased = regexp_replace(initcap(padded), r"(\P{L}) ", "$1")
    return when(rlike(text, lit(r"[^\p{L} ]")), title_cased).otherwise(initcap(text))


def snake_case(text: Column | str) -> Column:
    """Convert to lower case and replace each space with an underscore."""
    return replace(lower(text), lit(" "), lit("_"))


def normalize_spaces(text: Column | str) -> Column:
    """Trim leading and trailing spaces and collapse repeated spaces."""
    return trim(regexp_replace(text, " {2,}", " "))


def fold_case(text: Column) -> Column:
    """Case-fold text for case-insensitive comparison, so even the German sharp s matches `SS`."""
    # Without the concat in between, the optimizer would reduce this to a plain `lower`.
    return lower(concat(upper(text), lit("")))


def strip_accents(text: Column) -> Column:
    """Remove accents from Latin letters, whether precomposed or written as combining marks."""
    return regexp_replace(
        translate(text, _ACCENTED, _UNACCENTED), r"[\u0300-\u036f]", ""
    )


def distinct_words(text: Column) -> Column:
    """Tokenise text into distinct case-folded words (sequences of letters in any script)."""
    words = regexp_extract_all(fold_case(text), lit(r"\p{L}[\p{L}\p{M}]*"), 0)
    return array_distinct(words)
