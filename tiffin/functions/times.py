"""Expressions over zoneless timestamps.

``date_trunc``, ``date_format`` and ``timestampdiff`` pass through the session's time zone and move
times that fall into a daylight-saving gap, so nothing here uses them on a timestamp.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time text as the source systems write it: whole seconds, and up to six digits of fraction.
_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"
_FRACTION_PATTERN = r"(\.\d{1,6})?"

# The end of validity of a dimension row that has not been superseded.
OPEN_END_TIMESTAMP = datetime(2099, 12, 31)


def literal(value: object) -> Column:
    """A literal in which a ``datetime`` stays zoneless."""
    if isinstance(value, datetime):
        return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")
    return F.lit(value)


def parse_time_sql(text: str, fraction: bool = True) -> str:
    """The SQL form of :func:`parse_time`, for rules that are declared without a session."""
    pattern = rf"\A{_TIMESTAMP_PATTERN}{_FRACTION_PATTERN if fraction else ''}\z"
    return f"CASE WHEN {text} RLIKE r'{pattern}' THEN try_cast({text} AS timestamp_ntz) END"


def parse_time(text: str, fraction: bool = True) -> Column:
    """Parse the column named ``text``; anything but an exact, real date and time gives null."""
    return F.expr(parse_time_sql(text, fraction))


def truncate_to_seconds(ts: str) -> Column:
    """Drop the fraction of a second, without rounding."""
    return F.expr(
        f"{ts} - make_dt_interval(0, 0, 0, extract(SECOND FROM {ts}) - second({ts}))"
    )


def hour_start(ts: str) -> Column:
    """The start of the hour that holds ``ts``."""
    return F.expr(
        f"cast(to_date({ts}) AS timestamp_ntz) + make_dt_interval(0, hour({ts}))"
    )


def month_start(ts: str) -> Column:
    """The first day of the month that holds a timestamp or date."""
    return F.expr(f"trunc(to_date({ts}), 'month')")


def seconds_between(start: str, end: str) -> Column:
    """The exact, signed number of seconds from ``start`` to ``end``."""
    return F.expr(f"cast({end} - {start} AS decimal(19, 6))")


def calendar_parts(ts: str) -> dict[str, Column]:
    """Year, month, day, time of day (``HH:mm:ss``) and date of a timestamp."""
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "time": F.expr(f"left(split_part(cast({ts} AS string), ' ', 2), 8)"),
        "date": F.to_date(ts),
    }


def open_ended_validity(since: str) -> dict[str, Column]:
    """Validity that starts at ``since``, to the second, and has no end yet."""
    return {
        "active_from": truncate_to_seconds(since),
        "active_to": literal(OPEN_END_TIMESTAMP),
    }


def in_trailing_window(ts: Column, as_of: Column, length: timedelta) -> Column:
    """Whether ``ts`` lies in the half-open window of ``length`` that ends at ``as_of``."""
    return (ts >= as_of - F.lit(length)) & (ts < as_of)
