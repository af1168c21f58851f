"""Normalization of place names and categories."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    forall,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    position,
    regexp_replace,
    replace,
    translate,
    trim,
    when,
)

from sirena.functions.expressions import as_column, built_once

# Normalized placeholder values that mean "no province".
ZERO_PLACEHOLDER = "0"
UNDELIMITED_PLACEHOLDER = "zona no delimitada"
PLACEHOLDERS = (ZERO_PLACEHOLDER, UNDELIMITED_PLACEHOLDER)

# All Unicode whitespace, including the separators U+001C to U+001F. The highest code point is U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Characters that Unicode NFD decomposition does not reduce to ASCII.
_ASCII_REPLACEMENTS = {
    "Ø": "o",
    "ø": "o",
    "º": "o",
    "ª": "a",
    "‘": "'",
    "’": "'",
    "“": '"',
    "”": '"',
}
_LIGATURES = {"ß": "ss", "æ": "ae", "œ": "oe"}
_CAPITAL_LIGATURES = "ẞÆŒ"


def _build_folding_table() -> dict[str, str]:
    table = (
        dict.fromkeys(WHITE_SPACE, " ")
        | _ASCII_REPLACEMENTS
        | {c: c.lower() for c in _CAPITAL_LIGATURES}
    )
    for letter in filter(
        unicodedata.decomposition, filter(str.isalpha, map(chr, range(0x20000)))
    ):
        base, *marks = unicodedata.normalize("NFD", letter)
        if marks and all(unicodedata.category(mark).startswith("M") for mark in marks):
            table[letter] = table.get(base, base)
    return table


_FOLDING_TABLE = _build_folding_table()
# Fast-path subset: Spanish accented letters, the no-break space and all ASCII whitespace.
_COMMON_FOLDING_TABLE = {
    c: folded
    for c, folded in _FOLDING_TABLE.items()
    if c.isascii() or c in "ÁÉÍÓÚÜÑáéíóúüñ\xa0"
}


def _fold_characters(text: Column | str, table: dict[str, str]) -> Column:
    return trim(translate(text, "".join(table), "".join(table.values())))


@built_once
def normalize_name(text: Column | str) -> Column:
    """Collapse and trim whitespace, strip accents and lowercase. Null stays null; blank becomes ''.

    A small translation table handles nearly every value. Only values that still contain a double space
    or a non-ASCII character take the slow path through the full table and a regex.
    """
    folded = _fold_characters(text, _COMMON_FOLDING_TABLE)
    is_fully_folded = (octet_length(folded) == length(folded)) & ~folded.contains("  ")
    fallback = regexp_replace(
        _fold_characters(folded, _FOLDING_TABLE), r"(?<= ) +|\p{M}+", ""
    )
    for ligature, replacement in _LIGATURES.items():
        fallback = replace(fallback, lit(ligature), lit(replacement))
    return lower(when(is_fully_folded, folded).otherwise(fallback))


@built_once
def is_usable_name(text: Column | str) -> Column:
    """Check that a raw name is neither null nor a placeholder. Never returns null.

    Normalization preserves every visible ASCII character, so a name containing one that appears in no
    placeholder is accepted without being normalized.
    """
    text = as_column(text)
    placeholder_chars = "".join(sorted(set("".join(PLACEHOLDERS))))
    has_non_placeholder_char = text.rlike(f"(?i)[!-~&&[^{placeholder_chars}]]")
    return text.isNotNull() & (
        has_non_placeholder_char | ~normalize_name(text).isin(*PLACEHOLDERS)
    )


def usable_name(text: Column | str) -> Column:
    """Return the normalized name, or null if it is a placeholder."""
    normalized = normalize_name(text)
    return when(~normalized.isin(*PLACEHOLDERS), normalized)


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(as_column(text), lit(""))


def place_label(parish: Column | str, province: Column | str) -> Column:
    """Format a place as ``parish (province)``; return null if either part is null."""
    return concat(parish, lit(" ("), province, lit(")"))


def contains_all(text: Column, fragments: Column) -> Column:
    """Check whether the text contains every fragment, in any order and allowing overlaps."""
    return forall(fragments, lambda fragment: text.contains(fragment))


def contains_in_order(text: Column, fragments: Column) -> Column:
    """Check whether the text contains the fragments in order, without overlaps."""

    def advance_past(start: Column, fragment: Column) -> Column:
        match_pos = position(fragment, text, start)
        return when(fragment == "", start).when(
            match_pos > 0, match_pos + length(fragment)
        )

    return aggregate(fragments, lit(1), advance_past).isNotNull()
