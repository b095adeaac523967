"""Event-time parsing: wall clock as written, and the absolute instant.

Event times arrive as RFC 3339 text with ``Z``, an offset such as ``+07:00``,
fractions, or no zone at all.  Durations are measured on the wall clock as
written (zone dropped, not converted), while event order uses the absolute
instant (offset applied; zone-less text read as UTC).  Both are computed from
the text alone, so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def wall_clock(text: Column) -> Column:
    """Local date-time written in ``text`` with any zone designator dropped; null if unparseable."""
    return text.try_cast("timestamp_ntz")


def _signed(sign: Column, hours: Column, minutes: Column) -> Column:
    magnitude = hours.try_cast("int") * 60 + minutes.try_cast("int")
    return F.when(sign == "-", -magnitude).otherwise(magnitude)


def offset_minutes(text: Column) -> Column:
    """Signed UTC offset in minutes written at the end of ``text`` (``+07:00`` or ``+0700``; 0 otherwise).

    Read from the last characters only, so it costs a few substring operations.
    """
    digits = [str(d) for d in range(10)]
    colon = F.substring(text, -6, 1).isin("+", "-") & (F.substring(text, -3, 1) == ":") & \
        F.substring(text, -7, 1).isin(*digits)
    compact = F.substring(text, -5, 1).isin("+", "-") & F.substring(text, -6, 1).isin(*digits)
    return (F.when(colon, _signed(F.substring(text, -6, 1), F.substring(text, -5, 2), F.substring(text, -2, 2)))
            .when(compact, _signed(F.substring(text, -5, 1), F.substring(text, -4, 2), F.substring(text, -2, 2)))
            .otherwise(F.lit(0)))


def shift_to_utc(wall: Column, offset: Column) -> Column:
    return F.timestamp_add("MINUTE", -offset, wall)


def instant(text: Column) -> Column:
    """Absolute UTC time of ``text`` as a zone-less timestamp; null if unparseable."""
    return shift_to_utc(wall_clock(text), offset_minutes(text))


def event_times(text: Column, fallback: Column) -> tuple[Column, Column]:
    """(wall clock, instant) of ``text``; both fall back to ``fallback`` when unparseable."""
    return F.coalesce(wall_clock(text), fallback), F.coalesce(instant(text), fallback)


def date_key(ts: Column) -> Column:
    """yyyyMMdd of a timestamp as an int."""
    return F.date_format(ts, "yyyyMMdd").cast("int")


def hours_between(later: Column, earlier: Column) -> Column:
    """Fractional hours from ``earlier`` to ``later`` (negative when earlier is later)."""
    return F.timestamp_diff("MICROSECOND", earlier, later) / F.lit(3.6e9)


def round_half_up(x: Column, places: int = 2) -> Column:
    """Round halves up the same way in every engine: floor(x * 10^p + 0.5) / 10^p."""
    scale = 10 ** places
    return F.floor(x * scale + F.lit(0.5)) / F.lit(float(scale))
