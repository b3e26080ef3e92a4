"""Instant arithmetic and formatting.

Every calculation here works on epoch microseconds, so results never depend
on the session time zone: window grids, hour and day floors and the ISO text
of window bounds are all UTC by construction.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MILLI = 1_000
MICROS_PER_SECOND = 1_000_000
MINUTE = 60 * MICROS_PER_SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_micros(value: int | str | datetime) -> int:
    """Epoch microseconds of an instant given as int, ISO-8601 text or datetime.

    Text without an offset and naive datetimes are read as UTC.
    """
    if isinstance(value, bool):
        raise TypeError("an instant cannot be a bool")
    if isinstance(value, int):
        return value
    if isinstance(value, str):
        value = datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    if isinstance(value, datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=timezone.utc)
        delta = value - _EPOCH
        return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds
    raise TypeError(f"not an instant: {value!r}")


def micros_to_iso(us: int) -> str:
    """ISO-8601 UTC text of epoch microseconds, milliseconds only when non-zero."""
    seconds, rest = divmod(us, MICROS_PER_SECOND)
    text = datetime.fromtimestamp(seconds, tz=timezone.utc).strftime("%Y-%m-%dT%H:%M:%S")
    millis = rest // MICROS_PER_MILLI
    return f"{text}.{millis:03d}Z" if millis else f"{text}Z"


def micros(col: Column | str) -> Column:
    """Epoch microseconds of a timestamp column."""
    return F.unix_micros(F.col(col) if isinstance(col, str) else col)


def instant(us: int | Column) -> Column:
    """Timestamp from epoch microseconds; a literal folds to a constant that scans can push down."""
    return F.timestamp_micros(us if isinstance(us, Column) else F.lit(us))


def floor_micros(us: Column, unit: int, origin: int = 0) -> Column:
    """Largest grid point ``origin + k * unit`` at or before ``us``."""
    return us - F.pmod(us - F.lit(origin), F.lit(unit))


def iso_instant(col: Column | str) -> Column:
    """ISO-8601 UTC text of a timestamp, the way window bounds are written.

    Seconds always print; ``.SSS`` only when the milliseconds are non-zero, and
    microseconds below a millisecond are dropped (``2025-03-20T14:07:00.250Z``,
    ``2025-04-02T09:30:00Z``).
    """
    ts = F.col(col) if isinstance(col, str) else col
    # Built from epoch microseconds: a session zone with daylight saving has no text for some UTC hours.
    of_day = F.pmod(micros(ts), F.lit(DAY))
    fields = [F.floor(of_day / HOUR), F.floor(of_day % HOUR / MINUTE), F.floor(of_day % MINUTE / MICROS_PER_SECOND)]
    millis = F.floor(of_day % MICROS_PER_SECOND / MICROS_PER_MILLI)
    return F.concat(
        utc_date(ts).cast("string"),
        F.format_string("T%02d:%02d:%02d", *fields),
        F.when(millis > 0, F.format_string(".%03dZ", millis)).otherwise(F.lit("Z")),
    )


def utc_text_time(text: Column) -> Column:
    """Instant of an ISO-8601 date and time, null for any other text.

    Text without a zone is UTC whatever the session time zone. A year, a date or a time of day alone is no
    instant.
    """
    trimmed = F.trim(text)
    zoned = F.when(trimmed.rlike(r"(Z|[+-]\d\d(:?\d\d)?)$"), trimmed).otherwise(F.concat(trimmed, F.lit("Z")))
    return F.when(trimmed.rlike(r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d"), F.try_to_timestamp(zoned))


def cold_start_anchor(now: Column | str) -> Column:
    """Anchor of a run without a checkpoint: one hour before ``now``, floored to the UTC hour."""
    return instant(floor_micros(micros(now) - F.lit(HOUR), HOUR))


def utc_date(col: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(micros(col) / F.lit(DAY)).cast("int"))
