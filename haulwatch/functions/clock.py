"""Arithmetic on wall-clock times (``timestamp_ntz``).

``timestampdiff``, ``date_trunc`` and ``date_format`` convert through the session time zone and
shift times that fall in a daylight-saving gap. These helpers subtract timestamps instead.
"""

from haulwatch.functions.columns import Sql

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def minutes(count: int) -> Sql:
    """Return an interval literal of ``count`` minutes."""
    return f"INTERVAL {count} MINUTES"


def seconds_between(start: Sql, end: Sql) -> Sql:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return f"double(cast({end} - {start} AS decimal(18, 6)))"


def minutes_between(start: Sql, end: Sql) -> Sql:
    """Return the minutes from ``start`` to ``end``, including the fractional part."""
    return f"({seconds_between(start, end)} / 60)"


def period_index(ts: Sql, period_minutes: int) -> Sql:
    """Return the index of the fixed-length period containing ``ts``, counted from the epoch."""
    return f"floor(bigint({ts} - {EPOCH}) / {period_minutes * 60})"


def event_time(ts: Sql) -> Sql:
    """Truncate a wall-clock time to seconds and interpret it as a UTC instant for watermarking."""
    return f"timestamp_seconds(bigint({ts} - {EPOCH}))"


def to_wall_clock(instant: Sql) -> Sql:
    """Convert a UTC instant to wall-clock time; the inverse of :func:`event_time`."""
    return f"({EPOCH} + unix_seconds({instant}) * INTERVAL 1 SECOND)"


def week_start(date: Sql) -> Sql:
    """Return the Monday on or before ``date``."""
    return f"date_sub({date}, weekday({date}))"
