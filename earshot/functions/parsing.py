"""Typing rules for raw text columns, as JVM-side Column expressions.

Every rule here is a plain Column expression, so it stays inside whole-stage code generation and
is evaluated per row without Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event time grammar: yyyy-MM-dd, a space or T, HH:mm:ss, an optional fraction and an
# optional Z or +hh:mm / -hh:mm offset; or yyyy/MM/dd HH:mm:ss. Text without an offset is UTC.
EVENT_TIME_PATTERN = (
    r"^\d{4}(-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?"
    r"|/\d{2}/\d{2} \d{2}:\d{2}:\d{2})$"
)
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
# Release text: a yyyy-MM-dd date, alone or followed by a time after a space or T.
RELEASE_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T].*)?$"

# Characters removed from both ends of catalogue text: space, tab and no-break space, plus the
# other ASCII white space characters.
EDGE_SPACE = " \t\n\r\f\u000b "


def parse_event_time(text: Column) -> Column:
    """Event time text -> TIMESTAMP (an instant), NULL for text outside the grammar.

    Impossible calendar dates (2024-02-30, 0000-00-00) give NULL. Offsets are converted to UTC;
    text without an offset is read as UTC whatever the session time zone is, because an explicit
    ``Z`` is appended before Spark's own string-to-timestamp cast. One regular expression checks
    the grammar; the rest are fixed-position character tests.
    """
    slash = F.substring(text, 5, 1) == "/"
    has_offset = (F.substring(text, -1, 1) == "Z") | F.substring(text, -6, 1).isin("+", "-")
    normal = F.when(slash, F.translate(text, "/", "-")).otherwise(text)
    instant = F.when(has_offset, text).otherwise(F.concat(normal, F.lit("Z"))).try_cast("timestamp")
    return F.when(text.rlike(EVENT_TIME_PATTERN), instant)


def utc_instant(moment: dt.datetime) -> Column:
    """A naive date and time as the instant it names in UTC, whatever time zone the session or the machine has."""
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f") + "Z").cast("timestamp")


def parse_duration(text: Column) -> Column:
    """Duration text -> INT seconds.

    The numeric value of the text (surrounding white space, decimals and exponents allowed),
    rounded half away from zero, when it fits a 32-bit integer; otherwise NULL. ``NaN``, words and
    empty text give NULL.
    """
    return text.try_cast("decimal(20,0)").try_cast("int")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """UTC hour of day (0-23) of an instant, independent of the session time zone."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def whole_epoch_seconds(ts: Column) -> Column:
    """Epoch seconds of an instant with the fraction truncated."""
    micros = F.unix_micros(ts)
    # Remainder takes the sign of the dividend, so this truncates toward zero.
    return ((micros - micros % F.lit(1_000_000)) / F.lit(1_000_000)).cast("long")


def trim_edges(text: Column) -> Column:
    """Remove white space (including no-break space and tab) from both ends of a text."""
    return F.trim(text, F.lit(EDGE_SPACE))


def strict_date(text: Column, what: str, strict: bool = True) -> Column:
    """yyyy-MM-dd text -> DATE; NULL or empty text -> NULL; any other text fails the job.

    With ``strict=False`` other text becomes NULL instead.
    """
    parsed = F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))
    present = text.isNotNull() & (text != "")
    if not strict:
        return F.when(present, parsed)
    return (
        F.when(~present, F.lit(None).cast("date"))
        .when(parsed.isNull(), F.raise_error(F.concat(F.lit(f"{what}: not a yyyy-MM-dd date: "), text)).cast("date"))
        .otherwise(parsed)
    )


def strict_int(text: Column, what: str, strict: bool = True) -> Column:
    """Integer text -> INT; NULL stays NULL; any other text fails the job (NULL when not strict)."""
    parsed = text.try_cast("int")
    if not strict:
        return parsed
    return (
        F.when(text.isNull(), F.lit(None).cast("int"))
        .when(parsed.isNull(), F.raise_error(F.concat(F.lit(f"{what}: not an integer: "), text)).cast("int"))
        .otherwise(parsed)
    )


def leading_date(text: Column) -> Column:
    """The date a text starts with when it is yyyy-MM-dd alone or followed by a time, else NULL."""
    return F.when(text.rlike(RELEASE_DATE_PATTERN), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))
