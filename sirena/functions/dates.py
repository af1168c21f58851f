"""Date parsing and calendar parts.

Incident times are local wall-clock times (``timestamp_ntz``). Nothing here depends on the session
time zone or locale, so a timestamp in a daylight-saving gap is preserved as written.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    get,
    hour,
    lit,
    make_dt_interval,
    regexp_replace,
    substring,
    trim,
    trunc,
    try_to_timestamp,
    unix_seconds,
    when,
    year,
)

from sirena.functions.expressions import as_column, built_once
from sirena.functions.text import null_if_empty

# Spanish labels, starting at Monday and January respectively.
WEEKDAY_NAMES = (
    "Lunes",
    "Martes",
    "Miércoles",
    "Jueves",
    "Viernes",
    "Sábado",
    "Domingo",
)
MONTH_ABBREVIATIONS = (
    "Ene",
    "Feb",
    "Mar",
    "Abr",
    "May",
    "Jun",
    "Jul",
    "Ago",
    "Sep",
    "Oct",
    "Nov",
    "Dic",
)

_YEAR = r"(?!0000)\d{4}"
_TIME = r"\d{1,2}:\d\d(?::\d\d)?"
_DAY_FIRST = rf"(\d{{1,2}})([/-])(\d{{1,2}})\2({_YEAR})( {_TIME})?"
_ISO = rf"({_YEAR}-\d\d-\d\d(?:[ T]{_TIME})?)"


@built_once
def parse_incident_date(text: Column | str) -> Column:
    """Parse ``d/m/yyyy``, ``d-m-yyyy`` or ``yyyy-mm-dd`` with an optional time; return null for anything else.

    A single regex replacement reorders day-first dates, keeps ISO dates and discards other text. The
    last two cases leave two leading dashes, which are trimmed. The cast then rejects invalid dates.
    """
    iso_text = regexp_replace(
        text, rf"(?s)^(?: *(?:{_DAY_FIRST}|{_ISO}) *|.*)\z", "$4-$3-$1$5$6"
    )
    return null_if_empty(btrim(iso_text, lit("-"))).try_cast("timestamp_ntz")


def parse_date_with_patterns(text: Column | str, patterns: Sequence[str]) -> Column:
    """Parse with the first matching Spark datetime pattern, such as ``d.M.yy``; return null if none matches.

    Intended for sources with custom date formats: cleaning preserves an already parsed ``fecha``.
    """
    utc_text = concat(trim(text), lit(" Z"))
    instant = coalesce(
        *(try_to_timestamp(utc_text, lit(f"{pattern} X")) for pattern in patterns)
    )
    return epoch() + make_dt_interval(secs=unix_seconds(instant))


def apply_fallback_date_formats(text: Column | str, formats: Sequence[str]) -> Column:
    """Parse a date ahead of cleaning, falling back to ``formats``, each with an optional time.

    Returns the input unchanged if ``formats`` is empty.
    """
    if not formats:
        return as_column(text)
    return coalesce(
        parse_incident_date(text),
        parse_date_with_patterns(text, [f"{fmt}[ H:mm[:ss]]" for fmt in formats]),
    )


def date_parse_status(text: Column | str, parsed: Column | str) -> Column:
    """Classify the parse result as ``missing``, ``invalid``, ``iso`` or ``day_first``."""
    text = as_column(text)
    return (
        when(text.isNull(), "missing")
        .when(as_column(parsed).isNull(), "invalid")
        .when(text.rlike(r"^ *\d{4}"), "iso")
        .otherwise("day_first")
    )


@built_once
def parse_iso_date(text: Column | str) -> Column:
    """Parse the ``yyyy-mm-dd[ hh:mm:ss]`` dates in monthly and yearly outputs; return null for anything else."""
    text = as_column(text)
    return when(
        text.rlike(rf"^{_YEAR}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)?\z"), text
    ).try_cast("timestamp_ntz")


def epoch() -> Column:
    """Return 1970-01-01 00:00:00 as a ``timestamp_ntz`` literal."""
    return lit("1970-01-01").cast("timestamp_ntz")


def to_calendar_date(timestamp: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def has_time_of_day(timestamp: Column | str) -> Column:
    """Return false at exactly midnight, which is how dates without a recorded time are stored."""
    return as_column(timestamp) != to_calendar_date(timestamp).cast("timestamp_ntz")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the wall-clock time from ``start`` to ``end`` in whole seconds."""
    return (as_column(end) - as_column(start)).cast("bigint")


def month_start(timestamp: Column | str) -> Column:
    """Truncate to the first day of the month, a cheap grouping key from which all month columns can be derived."""
    return trunc(to_calendar_date(timestamp), "month")


def month_index(timestamp: Column | str) -> Column:
    """Return a sequential month number for computing differences in calendar months."""
    return year(timestamp) * 12 + F.month(timestamp)


def month_key(timestamp: Column | str) -> Column:
    """Format the month as ``YYYY-MM``."""
    return substring(to_calendar_date(timestamp).cast("string"), 1, 7)


@built_once
def weekday_name(weekday: Column | str) -> Column:
    """Return the Spanish name for a weekday number (Monday is 0)."""
    return get(lit(list(WEEKDAY_NAMES)), as_column(weekday))


@built_once
def month_abbreviation(month: Column | str) -> Column:
    """Return the Spanish abbreviation for a month number (January is 1)."""
    return get(lit(list(MONTH_ABBREVIATIONS)), as_column(month) - 1)


def calendar_parts(timestamp: Column | str) -> dict[str, Column]:
    """Return year, month, hour, weekday (Monday is 0) and month key expressions, keyed by column name."""
    return {
        "anio": year(timestamp),
        "mes": F.month(timestamp),
        "hora": hour(timestamp),
        "dia_semana": F.weekday(timestamp),
        "anio_mes": month_key(timestamp),
    }
