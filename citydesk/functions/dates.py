"""Parsing and arithmetic for local timestamps.

Source timestamps have no time zone. `timestampdiff`, `date_trunc` and `date_format` convert such
values through the session time zone, shifting those near a daylight saving transition. The
expressions in this module avoid that shift.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    floor,
    hour,
    least,
    lit,
    make_dt_interval,
    month,
    overlay,
    pmod,
    rint,
    to_date,
    trunc,
    year,
)

from citydesk.functions.text import null_unless_matches

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1)
_ISO_TIME = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?"
_YEAR_MONTH = r"\d{4}(?:0[1-9]|1[0-2])"


def local_time(moment: date | datetime) -> Column:
    """Return a `timestamp_ntz` literal, treating a date as midnight."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def parse_local_time(text: Column | str) -> Column:
    """Parse a timestamp like `2025-03-10T13:38:00`, returning null if invalid.

    Fractional seconds are optional.
    """
    return null_unless_matches(text, _ISO_TIME).try_cast("timestamp_ntz")


def parse_year_month(text: Column | str) -> Column:
    """Parse a month like `202510` to its first day, returning null if invalid."""
    return overlay(null_unless_matches(text, _YEAR_MONTH), lit("-"), 5, 0).try_cast(
        "date"
    )


def month_start(time: Column | str) -> Column:
    return trunc(to_date(time), "month")


def month_number(time: Column | str) -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    return year(time) * 12 + month(time) - 1


def format_year_month(time: Column | str) -> Column:
    """Format the year and month, e.g. `2025-03`."""
    return date_format(to_date(time), "yyyy-MM")


def hour_start(time: Column | str) -> Column:
    return to_date(time).cast("timestamp_ntz") + make_dt_interval(hours=hour(time))


def add_weekdays(time: Column, n_weekdays: Column) -> Column:
    """Add weekdays (Monday to Friday), preserving the time of day. Requires `n_weekdays` >= 1."""
    weekday = F.weekday(to_date(time))
    weekdays_from_monday = least(weekday, lit(4)) + n_weekdays
    n_days = weekdays_from_monday + 2 * floor(weekdays_from_monday / 5) - weekday
    return time + make_dt_interval(n_days.cast("int"))


def timedelta_to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    return ((end - start).cast("decimal(18, 6)") * 1_000_000).cast("bigint")


def to_micros(time: Column) -> Column:
    return micros_between(local_time(_EPOCH), time)


def from_micros(micros: Column) -> Column:
    return local_time(_EPOCH) + lit(timedelta(microseconds=1)) * micros


def time_bucket_start(micros: Column, bucket_size: timedelta) -> Column:
    """Round epoch microseconds down to the start of their time bucket."""
    return micros - pmod(micros, lit(timedelta_to_micros(bucket_size)))


def elapsed(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the unrounded duration from `start` to `end`, measured in `unit`."""
    return micros_between(start, end) / timedelta_to_micros(unit)


def rounded_age(time: Column, as_of: Column, unit: timedelta) -> Column:
    """Return the duration from `time` to `as_of` in `unit`, rounded half-even to one decimal."""
    tenths = rint(elapsed(time, as_of, unit / 10)).cast("bigint")
    return tenths / 10
