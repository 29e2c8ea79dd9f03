"""Date and time parsing for text columns.

Only explicit forms are accepted, so that a value is a date exactly when it
names a real calendar date in one of them; no format is ever guessed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted text forms, after trimming surrounding spaces.
ISO_FORM = r"^(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2}))?$"   # YYYY-MM-DD[ HH:MM:SS]
YMD_SLASH_FORM = r"^(\d{4})/(\d{1,2})/(\d{1,2})$"                         # YYYY/M/D
MDY_SLASH_FORM = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"                         # M/D/YYYY


#: What ``$`` in a form allows after the last digit.
_LINE_ENDS = "\n\r\u0085\u2028\u2029"


def parse_datetime_text(c: Column) -> Column:
    """Parse text into ``timestamp_ntz``; null when it is not a real date/time.

    The forms are tried one after another; their parts are then cut out by place.
    """
    s = F.trim(c)
    iso = lambda at, size: F.substring(s, at, size).cast("int")
    by_slash = lambda n: F.translate(F.split_part(s, F.lit("/"), F.lit(n)), _LINE_ENDS, "").cast("int")
    zero = F.lit(0)

    def stamp(year: Column, month: Column, day: Column, hour=zero, minute=zero, second=zero) -> Column:
        return F.try_make_timestamp_ntz(year, month, day, hour, minute, second.cast("decimal(8,6)"))

    clock = F.length(s) >= 19
    valid_clock = (iso(12, 2) <= 23) & (iso(15, 2) <= 59) & (iso(18, 2) <= 59)
    return (F.when(s.rlike(ISO_FORM), F.when(~clock, stamp(iso(1, 4), iso(6, 2), iso(9, 2)))
                   .when(valid_clock, stamp(iso(1, 4), iso(6, 2), iso(9, 2), iso(12, 2), iso(15, 2), iso(18, 2))))
            .when(s.rlike(YMD_SLASH_FORM), stamp(by_slash(1), by_slash(2), by_slash(3)))
            .when(s.rlike(MDY_SLASH_FORM), stamp(by_slash(3), by_slash(1), by_slash(2))))


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days from start to end (a 26-hour span is 1 day)."""
    return F.timestamp_diff("DAY", start, end)


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from start to end as double, microseconds kept."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(1_000_000.0)
