"""Display formatting for dates, times and captions."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    dayofmonth,
    element_at,
    format_number,
    lit,
    lpad,
    month,
    replace,
    to_date,
    when,
    year,
)

from citydesk.functions.dates import month_start
from citydesk.functions.text import concat_text

# Month names for chart axes and for AP-style body text.
AXIS_MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
NEWS_MONTHS = "Jan. Feb. March April May June July Aug. Sept. Oct. Nov. Dec.".split()


def _format_month_day(day: Column | str) -> Column:
    return concat_text(element_at(lit(NEWS_MONTHS), month(day)), " ", dayofmonth(day))


def _hour_12(time: Column | str) -> Column:
    return (F.hour(time) + 11) % 12 + 1


def _zero_pad(number: Column) -> Column:
    return lpad(number.cast("string"), 2, "0")


def format_news_date(day: Column | str) -> Column:
    """Format a date in AP style, e.g. `Sept. 5, 2025`."""
    return concat_text(_format_month_day(day), ", ", year(day))


def news_datetime(time: Column | str) -> Column:
    """Format a timestamp in AP style, e.g. `Sept. 5, 2025, 12:07 a.m.`

    Times on the hour omit the minutes: `3 p.m.`, `noon` or `midnight`.
    """
    hour = F.hour(time)
    minute = F.minute(time)
    hour_12 = _hour_12(time)
    am_pm = when(hour < 12, " a.m.").otherwise(" p.m.")
    time_text = (
        when(minute != 0, concat_text(hour_12, ":", _zero_pad(minute), am_pm))
        .when(hour == 0, "midnight")
        .when(hour == 12, "noon")
        .otherwise(concat_text(hour_12, am_pm))
    )
    return concat_text(format_news_date(time), ", ", time_text)


def news_date_range(first: Column, last: Column) -> Column:
    """Like `April 3-10, 2025` or `Dec. 28 - Jan. 4, 2025`; a single day is just its date."""
    same_month_text = concat_text(
        _format_month_day(first), "-", dayofmonth(last), ", ", year(last)
    )
    end_text = format_news_date(last)
    return (
        when(first == last, end_text)
        .when(month_start(first) == month_start(last), same_month_text)
        .otherwise(concat_text(_format_month_day(first), " - ", end_text))
    )


def format_long_date(time: Column | str, short_month: bool = False) -> Column:
    """Format a date like `March 05, 2025`, or `Mar 05, 2025` with `short_month`."""
    return date_format(
        to_date(time), "MMM dd, yyyy" if short_month else "MMMM dd, yyyy"
    )


def long_datetime(time: Column | str, short_month: bool = False) -> Column:
    """Format a timestamp like `March 05, 2025 12:07 AM`."""
    am_pm = when(F.hour(time) < 12, " AM").otherwise(" PM")
    time_text = concat_text(
        _zero_pad(_hour_12(time)), ":", _zero_pad(F.minute(time)), am_pm
    )
    return concat_text(format_long_date(time, short_month), " ", time_text)


def caption(template: Column, count: Column, first: Column, last: Column) -> Column:
    """Fill `{count}` and `{date}` into a sentence: `Showing 1,234 reports from Sept. 5, 2025.`"""
    text_with_count = replace(template, lit("{count}"), format_number(count, 0))
    return replace(text_with_count, lit("{date}"), news_date_range(first, last))


def format_update_note(run_date: date) -> str:
    """Return the last-updated note displayed below every product."""
    return f"Data updated on {NEWS_MONTHS[run_date.month - 1]} {run_date.day}, {run_date.year}"
