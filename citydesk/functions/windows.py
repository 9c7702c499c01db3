"""Date windows relative to the latest record's date (the anchor) rather than the current date.

Portal data often lags by days, so a window ending today would be empty. The run date is used as a
fallback only when the anchor is null. All bounds are inclusive dates.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, date_sub, last_day, to_date, when

from citydesk.functions.dates import local_time, month_start

# Treat the previous month as incomplete through this day of the month, to allow for late data.
DATA_LAG_DAYS = 5


def clamp_anchor(anchor: Column, run_date: Column) -> Column:
    """Cap the anchor at the run date to guard against future-dated records, preserving null."""
    return when(anchor > run_date, run_date).otherwise(anchor)


def latest_day_window(anchor: Column, run_date: Column) -> tuple[Column, Column]:
    """Return bounds for the anchor date, falling back to the two days before the run date."""
    return coalesce(anchor, date_sub(run_date, 2)), coalesce(
        anchor, date_sub(run_date, 1)
    )


def trailing_days_window(
    anchor: Column, run_date: Column, days_back: int
) -> tuple[Column, Column]:
    """Return bounds for the anchor date (run date if null) and the preceding `days_back` days."""
    end = coalesce(anchor, run_date)
    return date_sub(end, days_back), end


def complete_months_end(anchor: Column, run_date: Column) -> Column:
    """Return the last day of the latest complete month, which is the month before the anchor's."""
    reference_date = coalesce(anchor, date_sub(run_date, DATA_LAG_DAYS))
    return date_sub(month_start(reference_date), 1)


def in_date_range(
    time: Column, first: date, last: date, midnight_cutoff: bool = False
) -> Column:
    """Check whether `time` is between `first` and `last`, in a form that allows predicate pushdown.

    With `midnight_cutoff`, the range ends at 00:00 on the last day instead of including all of it.
    """
    end = last if midnight_cutoff else datetime.combine(last, datetime.max.time())
    return time.between(local_time(first), local_time(end))


def is_within_month_end_cutoff(time: Column) -> Column:
    """Check whether `time` is at or before 00:00 on the last day of its month."""
    return time <= last_day(to_date(time)).cast("timestamp_ntz")
