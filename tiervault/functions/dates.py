"""Date handling for raw events.

Raw events carry ``transaction_date`` as text exactly as the producer sent it. An event is
usable only when that text names a real calendar day as ``yyyy-mm-dd``, optionally followed
by ``T`` or a space and anything else (a time part). Everything here is a built-in column
expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiervault.functions._cols import as_col

_DAY_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_SECONDS_PER_DAY = 86400


def event_day(text: Column | str) -> Column:
    """The calendar day a raw ``transaction_date`` names, or NULL when it names none.

    ``2025-03-04`` and ``2025-03-04T10:11:12Z`` give 2025-03-04; ``2026-02-30``,
    ``04/03/2025``, ``2025-3-4`` and ``soon`` give NULL.
    """
    c = as_col(text)
    head = F.substring(c, 1, 10)
    shaped = head.rlike(_DAY_SHAPE) & (
        (F.length(c) == 10) | F.substring(c, 11, 1).isin("T", " ")
    )
    return F.when(shaped, head.try_cast("date"))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    seconds = F.unix_seconds(as_col(ts))
    return F.date_from_unix_date(F.floor(seconds / _SECONDS_PER_DAY).cast("int"))


def hours_since_day_start(ts: Column | str, day: Column | str) -> Column:
    """Hours from 00:00 UTC of ``day`` to the instant ``ts``."""
    seconds = F.unix_micros(as_col(ts)) / 1e6 - F.unix_date(as_col(day)).cast("long") * _SECONDS_PER_DAY
    return seconds / F.lit(3600.0)
