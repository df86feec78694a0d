"""Weekday of a dose date kept as text.

A valid date is exactly ``YYYY-MM-DD``, optionally followed by a space or ``T`` and
``HH:MM``, ``HH:MM:SS`` or ``HH:MM:SS.fraction``, and then optionally ``Z`` or ``±HH:MM``.
The day must exist. An offset moves the instant to UTC before the weekday is taken.
Everything is integer arithmetic on the parsed fields, so the session time zone plays
no part, and it all stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Portuguese weekday names, Sunday first (index = weekday number).
WEEKDAY_NAMES: tuple[str, ...] = ("Domingo", "Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sábado")

_TIME = r"(?:[ T](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?)?"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}" + _TIME + r"\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _int(s: Column) -> Column:
    # Never raises under ANSI mode, whatever text reaches it.
    return s.try_cast("int")


def utc_day(text: Column | str) -> Column:
    """Days since 1970-01-01 (UTC) of the instant the text names, or null if it is not valid."""
    t = _col(text)
    valid = t.rlike(DATE_PATTERN)
    day = F.substring(t, 1, 10).try_cast("date")
    n = F.length(t)
    has_time = n > 10
    seconds_of_day = F.when(
        has_time,
        _int(F.substring(t, 12, 2)) * 3600
        + _int(F.substring(t, 15, 2)) * 60
        + F.when((n >= 19) & (F.substring(t, 17, 1) == ":"), _int(F.substring(t, 18, 2))).otherwise(0),
    ).otherwise(0)
    sign = F.substring(t, -6, 1)
    offset = F.when(
        has_time & sign.isin("+", "-"),
        F.when(sign == "-", -1).otherwise(1)
        * (_int(F.substring(t, -5, 2)) * 3600 + _int(F.substring(t, -2, 2)) * 60),
    ).otherwise(0)
    utc_seconds = F.unix_date(day).cast("long") * 86400 + seconds_of_day - offset
    return F.when(valid & day.isNotNull(), F.floor(utc_seconds / F.lit(86400)))


def weekday_number(text: Column | str) -> Column:
    """Day of week as text, '0' for Sunday to '6' for Saturday; null if the text is not a valid date."""
    # 1970-01-01 was a Thursday (4).
    return F.pmod(utc_day(text) + 4, F.lit(7)).cast("string")


def weekday_name(text: Column | str) -> Column:
    """Portuguese weekday name of a text date; null stays null."""
    number = F.pmod(utc_day(text) + 4, F.lit(7)).cast("int")
    return F.get(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), number)
