"""Strict parsing of legacy text timestamps.

Accepted: ``YYYY-MM-DD`` optionally followed by ``T`` or one space and
``hh:mm:ss``, optionally ``.`` and 1 to 6 digits, optionally ``Z``, after trimming
spaces and tabs.  The date must exist on the calendar (year 1 or later) and the clock must read
00-23 : 00-59 : 00-59.  Anything else (day-first dates, month 13, 30 February,
epoch seconds, words) is rejected.  Everything is regex plus
``try_make_timestamp_ntz``, so a bad value yields NULL instead of failing the job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layout of a legacy time string (groups: year, month, day, hour, minute, second).
ISO_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.\d{1,6})?)?Z?\z"


def trim_blanks(col: Column | str) -> Column:
    """Strip leading and trailing spaces and tabs only."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^[ \t]+|[ \t]+\z", "")


def parse_legacy_day(col: Column | str) -> Column:
    """Calendar day named by a legacy time string, or NULL when it is not valid."""
    s = trim_blanks(col)
    ok = s.rlike(ISO_TIME_PATTERN)

    def part(i: int) -> Column:
        return F.regexp_extract(s, ISO_TIME_PATTERN, i)

    def num(i: int, default: str = "0") -> Column:
        p = part(i)
        return F.when(p == "", F.lit(default)).otherwise(p).cast("int")

    ts = F.try_make_timestamp_ntz(num(1), num(2), num(3), num(4), num(5), num(6))
    # try_make_timestamp_ntz accepts second 60 as a carry-over and year 0; neither is a real date.
    clock_ok = (num(1) >= 1) & (num(4) <= 23) & (num(5) <= 59) & (num(6) <= 59)
    return F.when(ok & clock_ok, F.to_date(ts))
