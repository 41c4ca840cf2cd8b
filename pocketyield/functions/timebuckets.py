"""Time buckets on UTC event times.

Event times are TIMESTAMP_NTZ holding UTC, so a calendar day or a tumbling
window is the same in every session time zone. Tumbling windows are aligned to
the epoch, which equals alignment to UTC midnight for every width that divides
24 hours (30 minutes, 1 hour, 1 day).
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

HALF_HOUR = "30 minutes"
HOUR = "1 hour"
DAY = "1 day"


def utc_day(ts: str | Column) -> Column:
    """UTC calendar day of a TIMESTAMP_NTZ value."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(c)


def window_start(ts: str | Column, width: str = HALF_HOUR) -> Column:
    """Start of the tumbling window ``[start, start + width)`` holding ``ts`` (keeps TIMESTAMP_NTZ)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.window(c, width).start


def epoch_seconds(ts: str) -> Column:
    """Whole seconds since 1970-01-01 of a TIMESTAMP_NTZ column, independent of the session zone."""
    return F.expr(f"timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{ts}`)")


def epoch_microseconds(ts: str) -> Column:
    """Microseconds since 1970-01-01 of a TIMESTAMP_NTZ column, independent of the session zone."""
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{ts}`)")


def seconds_between(start: str, end: str) -> Column:
    """``end - start`` in seconds as a double (microsecond precision) for TIMESTAMP_NTZ columns."""
    return F.expr(f"timestampdiff(MICROSECOND, `{start}`, `{end}`)") / F.lit(1_000_000.0)


def ntz_literal(value: dt.datetime | dt.date) -> Column:
    """A TIMESTAMP_NTZ literal holding exactly this wall-clock time.

    Built from text, so neither the Python process zone nor the session zone
    shifts it (a Python datetime literal would pass through both).
    """
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
