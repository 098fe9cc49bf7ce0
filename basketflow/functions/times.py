"""Event-time parsing for the behaviour log.

Accepted text: ``yyyy-MM-dd HH:mm:ss`` with an optional ``.`` and 1 to 6
fraction digits, the same with ``T`` for the space, and ``MM/dd/yyyy HH:mm``.
Everything else, impossible dates included, is null.  The text is first
rewritten into the ISO form and then cast to ``timestamp_ntz``, so no time zone
is ever applied.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
_US_MINUTES = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})\z"


def _iso_text(c: Column) -> Column:
    return (
        F.when(c.rlike(_ISO), F.regexp_replace(c, "T", " "))
        .when(c.rlike(_US_MINUTES), F.regexp_replace(c, _US_MINUTES, "$3-$1-$2 $4:$5:00"))
    )


def parse_event_time(c: Column | str) -> Column:
    """Event time text -> ``timestamp_ntz`` (null when unreadable)."""
    c = F.col(c) if isinstance(c, str) else c
    return _iso_text(c).try_cast("timestamp_ntz")


def event_second(c: Column | str) -> Column:
    """The event time with the fraction of a second cut off (not rounded)."""
    c = F.col(c) if isinstance(c, str) else c
    iso = _iso_text(c)
    return F.when(iso.try_cast("timestamp_ntz").isNotNull(),
                  F.substring(iso, 1, 19).try_cast("timestamp_ntz"))


def hour_start(c: Column | str) -> Column:
    """Start of the clock hour of an event-time text, as ``timestamp_ntz``."""
    c = F.col(c) if isinstance(c, str) else c
    iso = _iso_text(c)
    return F.when(iso.try_cast("timestamp_ntz").isNotNull(),
                  F.concat(F.substring(iso, 1, 13), F.lit(":00:00")).try_cast("timestamp_ntz"))


_MICROS_PER_DAY = 86_400_000_000


def wall_clock_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock ``timestamp_ntz``.

    Built from the timestamp's own fields read as UTC, so the result does
    not depend on the session time zone (``timestamp_diff`` on wall-clock
    values goes through the session zone and shifts times in DST gaps).
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.unix_micros(F.make_timestamp_ltz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
                                              F.date_part(F.lit("SECOND"), c), F.lit("UTC")))


def wall_clock_from_micros(m: Column) -> Column:
    """Inverse of :func:`wall_clock_micros`, also free of the session time zone."""
    days = F.floor(m / F.lit(_MICROS_PER_DAY))
    rest = m - days * F.lit(_MICROS_PER_DAY)
    date = F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))
    return F.make_timestamp_ntz(
        F.year(date), F.month(date), F.dayofmonth(date),
        F.floor(rest / F.lit(3_600_000_000)).cast("int"),
        F.floor((rest % F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("int"),
        ((rest % F.lit(60_000_000)) / F.lit(1_000_000)).cast("decimal(8,6)"))


def wall_clock_instant(c: Column | str) -> Column:
    """A wall-clock ``timestamp_ntz`` as the instant with the same reading in UTC.

    Event-time watermarks need zoned timestamps; reading the wall clock as
    UTC keeps hour boundaries on wall-clock hours whatever the session zone.
    """
    return F.timestamp_micros(wall_clock_micros(c))


def instant_wall_clock(c: Column | str) -> Column:
    """Inverse of :func:`wall_clock_instant`."""
    c = F.col(c) if isinstance(c, str) else c
    return wall_clock_from_micros(F.unix_micros(c))
