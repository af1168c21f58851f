"""Repair parish codes that spreadsheets and type inference have turned into ``10150`` or ``10150.0``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    greatest,
    length,
    lit,
    lpad,
    regexp_replace,
    substring,
    substring_index,
    when,
)

from sirena.functions.expressions import as_column, built_once
from sirena.functions.text import WHITE_SPACE

# A parish code has two digits each for province, canton and parish.
CODE_WIDTH = 6
LEVEL_WIDTHS = {"provincia": 2, "canton": 4, "parroquia": CODE_WIDTH}


def trim_white_space(text: Column | str) -> Column:
    """Trim all Unicode whitespace; Spark's ``trim`` only removes spaces."""
    return btrim(text, lit(WHITE_SPACE))


def clean_code(code: Column | str) -> Column:
    """Remove one trailing ``.0``, then trim. Trimming comes last, so ``'10150.0 '`` keeps its suffix."""
    return trim_white_space(
        regexp_replace(as_column(code).cast("string"), r"\.0\z", "")
    )


def pad_digits(code: Column | str) -> Column:
    """Restore the leading zeros of an all-digit code; leave other values unchanged."""
    code = as_column(code)
    return when(
        code.rlike(rf"^[0-9]{{1,{CODE_WIDTH}}}\z"), lpad(code, CODE_WIDTH, "0")
    ).otherwise(code)


def _repair_with_fast_path(code: Column | str, fallback: Column) -> Column:
    """Zero-pad the common case (digits with an optional ``.0``) directly; otherwise use the slower ``fallback``."""
    code = as_column(code).cast("string")
    is_numeric = code.rlike(rf"^[0-9]{{1,{CODE_WIDTH}}}(?:\.0)?\z")
    return when(
        is_numeric, lpad(substring_index(code, ".", 1), CODE_WIDTH, "0")
    ).otherwise(fallback)


@built_once
def repair_code(code: Column | str) -> Column:
    """Remove a trailing ``.0``, trim, and zero-pad the code if it is numeric."""
    return _repair_with_fast_path(code, pad_digits(clean_code(code)))


@built_once
def join_key(code: Column | str) -> Column:
    """Build the join key for a code: cleaned, zero-padded even if non-numeric, and never truncated."""
    cleaned = clean_code(code)
    return _repair_with_fast_path(
        code, lpad(cleaned, greatest(length(cleaned), lit(CODE_WIDTH)), lit("0"))
    )


def inherited_code(code: Column | str) -> Column:
    """Build the join key for a code from a legacy output, mapping its ``nan`` and ``000nan`` markers to null."""
    return when(~as_column(code).contains("nan"), join_key(code))


def code_as_integer(code: Column | str) -> Column:
    """Cast an optionally signed integer string to bigint; return null for other values or on overflow."""
    code = as_column(code)
    return when(code.rlike(r"^[+-]?[0-9]+\z"), code).try_cast("bigint")


def code_as_number(code: Column | str) -> Column:
    """Return the integer part of a decimal string (``10150.7`` gives 10150), or null for other values."""
    code = as_column(code)
    is_decimal = code.rlike(r"^[+-]?[0-9]+(?:\.[0-9]+)?\z")
    return when(is_decimal, substring_index(code, ".", 1)).try_cast("bigint")


def code_at_level(code: Column | str, level: str) -> Column:
    """Return the province or canton prefix of a parish code, or the full code at parish level."""
    return (
        as_column(code)
        if level == "parroquia"
        else substring(code, 1, LEVEL_WIDTHS[level])
    )
