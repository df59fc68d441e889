"""Small column helpers: user ids as text, calendar days, ranges and text cleanup."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_date(value) -> dt.date:
    """Accept a ``datetime.date`` or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def check_range(start, end) -> tuple[dt.date, dt.date]:
    """Validate an inclusive date range and return it as dates."""
    start, end = as_date(start), as_date(end)
    if start > end:
        raise ValueError(f"start {start} is after end {end}")
    return start, end


def ntz_literal(value) -> Column:
    """A wall-clock TIMESTAMP_NTZ literal, independent of any time zone setting.

    Built from ISO text: a Python ``datetime`` literal would be converted through
    the driver's local zone and the session zone.
    """
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def user_text(col: Column | str, data_type: T.DataType | None = None) -> Column:
    """The user id as decimal text, the key of the growth table.

    Integers and scale-0 decimals cast exactly; doubles would print in exponent
    form and lose digits above 2^53, so they are refused.
    """
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        raise TypeError("user ids must be integers, scale-0 decimals or text, not floating point")
    if isinstance(data_type, T.DecimalType) and data_type.scale != 0:
        raise TypeError("decimal user ids must have scale 0")
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def day_of(col: Column | str) -> Column:
    """Calendar day of a wall-clock timestamp (no time-zone conversion for TIMESTAMP_NTZ)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c)


def time_on_day(col: Column | str, day) -> Column:
    """``col`` falls on calendar day ``day``: [day 00:00, day+1 00:00).

    Stated as a timestamp range so that Parquet min/max statistics can skip row
    groups and files.
    """
    d = as_date(day)
    lo = dt.datetime.combine(d, dt.time())
    hi = lo + dt.timedelta(days=1)
    c = F.col(col) if isinstance(col, str) else col
    return (c >= ntz_literal(lo)) & (c < ntz_literal(hi))


def time_in_days(col: Column | str, start, end) -> Column:
    """``col`` falls on a calendar day in [start, end], as a pushable timestamp range."""
    s, e = check_range(start, end)
    lo = dt.datetime.combine(s, dt.time())
    hi = dt.datetime.combine(e, dt.time()) + dt.timedelta(days=1)
    c = F.col(col) if isinstance(col, str) else col
    return (c >= ntz_literal(lo)) & (c < ntz_literal(hi))


def day_between(col: Column | str, start, end) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return (c >= F.lit(as_date(start))) & (c <= F.lit(as_date(end)))


def trim_space(col: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def event_kind(col: Column | str) -> Column:
    """Event name compared without case and surrounding white space."""
    return F.lower(trim_space(col))


def week_start(col: Column | str) -> Column:
    """Monday of the ISO week holding the day."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(F.date_trunc("week", c))


def month_start(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "month")
