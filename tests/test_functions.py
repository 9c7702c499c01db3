"""Test column expressions against known examples and their Python equivalents."""

import math
import sys
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_EVEN, Decimal
from functools import partial
from random import Random

import pytest
from pyspark.sql.functions import col, make_dt_interval

from citydesk.functions import (
    dates,
    geo,
    html,
    labels,
    news_style,
    numbers,
    text,
    windows,
)
from citydesk.operators.frames import create_literal_table
from citydesk.settings import MAP_BOUNDS
from tests.support import at


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function to each value or same-typed argument tuple."""

    def apply(func, values, dtype="string"):
        arguments = [
            value if isinstance(value, tuple) else (value,) for value in values
        ]
        columns = [f"argument_{i}" for i in range(len(arguments[0]))]
        df = create_literal_table(spark, arguments, dict.fromkeys(columns, dtype))
        return [row[0] for row in df.select(func(*map(col, columns))).collect()]

    return apply


@pytest.fixture
def expect(evaluate):
    def assert_examples(func, examples, dtype="string"):
        assert dict(zip(examples, evaluate(func, list(examples), dtype))) == examples

    return assert_examples


def generate_random_texts(alphabet):
    rng = Random(1)
    return ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(2000)]


def test_title_case_capitalises_after_every_non_letter(expect):
    examples = {
        "o'farrell st": "O'Farrell St",
        "3RD ST": "3Rd St",
        "N/A": "N/A",
        None: None,
    }
    expect(text.title_case, examples | {"PEÑA  él": "Peña  Él", "😀a": "😀A"})
    expect(
        text.title_case,
        {value: value.title() for value in generate_random_texts("abÉñZ 3'-/\t\n")},
    )


def test_humanize_code_capitalises_only_the_first_character(expect):
    texts = generate_random_texts("abÉñZ _3\n")
    expect(
        text.humanize_code,
        {value: value.replace("_", " ").capitalize() for value in texts},
    )


def test_strip_removes_all_unicode_whitespace(expect):
    separators = set("\x1c\x1d\x1e\x1f")
    spaces = [
        c
        for c in map(chr, range(sys.maxunicode))
        if c.isspace() and c not in separators
    ]
    expect(text.normalize_key, {f"{c}A{c}B{c}{c}": f"a{c}b" for c in spaces})
    expect(numbers.parse_measure, {f"{c}1.5{c}": 1.5 for c in spaces})
    expect(
        labels.has_street,
        {f"{c}, Town": False for c in spaces} | {" 1, Town": True, "": False},
    )


def test_short_address_capitalises_suffixes(expect):
    common = {
        "9 MAIN ST., TOWN, CA": "9 Main ST.",
        "St Ann's rd": "St Ann'S RD",
        None: None,
    }
    expect(
        labels.short_address,
        common | {"1 STOCKTON ST": "1 Stockton ST", "2 DR9": "2 Dr9"},
    )
    expect(
        partial(labels.short_address, whole_word=False),
        common | {"1 STOCKTON ST": "1 STockton ST", "5 3RD AVENUE": "5 3Rd AVEnue"},
    )


def test_compose_address_skips_missing_but_not_empty_parts(expect):
    examples = {
        ("12", "Oak", None): "12 Oak",
        ("", "Oak", "Not Available"): " Oak",
        ("", None, None): "",
        (None, "Not Available", None): "Address Unknown",
    }
    expect(labels.compose_address, examples)


def test_format_cost(expect):
    valid = {
        "1234567.5": "1,234,568",
        "2.5": "2",
        "3.5": "4",
        ".5": "0",
        "750.": "750",
        None: "0",
    }
    high_precision = {
        "2.500000000000000001": "3",
        "9007199254740993": "9,007,199,254,740,993",
    }
    invalid = dict.fromkeys(
        ["", ".", "-5", "1e3", "1,000", "1.2.3", " 9", "9\n", "٣"], "Unknown"
    )
    expect(numbers.format_cost, valid | high_precision | invalid)


def test_parsers_are_stricter_than_cast(expect):
    rejected = dict.fromkeys(
        ["NaN", "Infinity", "5d", "0x1p3", "1e999", " 5", "", None]
    )
    expect(
        numbers.parse_number, rejected | {"-4.5e+05": -450000.0, "+.5": 0.5, "7.": 7.0}
    )
    expect(
        numbers.parse_identifier,
        {"007": 7, "9" * 18: 10**18 - 1, "1" * 19: None, "-1": None},
    )
    expect(
        dates.parse_year_month,
        dict.fromkeys(["202513", "202500", "2025-1", "202510*"])
        | {"202510": date(2025, 10, 1)},
    )
    expect(
        dates.parse_local_time,
        dict.fromkeys(["2025-02-30T00:00:00", "2025-03-10", "2025-03-10T13:38:60"])
        | {"2025-03-09T02:30:00.5": at("2025-03-09 02:30:00.5")},
    )


def test_news_datetime(expect):
    examples = {
        "2025-09-05 00:00:30": "Sept. 5, 2025, midnight",
        "2025-01-05 00:07:00": "Jan. 5, 2025, 12:07 a.m.",
        "2025-03-09 02:30:00": "March 9, 2025, 2:30 a.m.",
        "2025-07-15 12:00:00": "July 15, 2025, noon",
        "2025-08-15 12:30:00": "Aug. 15, 2025, 12:30 p.m.",
        "2025-12-31 15:00:59": "Dec. 31, 2025, 3 p.m.",
        None: None,
    }
    expect(news_style.news_datetime, examples, "timestamp_ntz")


def test_news_date_range(expect):
    examples = {
        ("2025-04-03", "2025-04-10"): "April 3-10, 2025",
        ("2024-12-28", "2025-01-04"): "Dec. 28 - Jan. 4, 2025",
        ("2024-04-03", "2025-04-10"): "April 3 - April 10, 2025",
        ("2025-09-05", "2025-09-05"): "Sept. 5, 2025",
    }
    expect(news_style.news_date_range, examples, "date")


def test_timestamps_do_not_shift_across_dst_transitions(expect):
    times = [
        start + timedelta(minutes=25 * step)
        for start in (datetime(2025, 3, 9), datetime(2025, 11, 2))
        for step in range(60)
    ]

    def assert_matches(spark_func, python_func):
        expect(
            spark_func,
            {str(time): python_func(time) for time in times},
            "timestamp_ntz",
        )

    assert_matches(
        news_style.long_datetime, lambda time: time.strftime("%B %d, %Y %I:%M %p")
    )
    assert_matches(dates.hour_start, lambda time: time.replace(minute=0))
    assert_matches(
        dates.to_micros,
        lambda time: (time - datetime(1970, 1, 1)) // timedelta(microseconds=1),
    )
    assert_matches(
        lambda column: dates.from_micros(dates.to_micros(column)), lambda time: time
    )


def test_age_rounds_half_even_for_every_second_of_a_day(spark):
    start = dates.local_time(date(2025, 3, 9))
    end = start + make_dt_interval(secs=col("id"))
    ages = (
        spark.range(-600, 86400)
        .select("id", dates.rounded_age(start, end, dates.HOUR))
        .collect()
    )
    for seconds, hours in ages:
        assert hours == float(
            (Decimal(seconds) / 3600).quantize(Decimal("0.1"), ROUND_HALF_EVEN)
        )
        assert hours != 0 or math.copysign(1, hours) == 1


def test_complete_months_end_uses_anchor_or_falls_back_to_run_date(expect):
    examples = {
        ("2025-03-31", "2025-06-20"): date(2025, 2, 28),
        (None, "2025-03-05"): date(2025, 1, 31),
        (None, "2025-03-06"): date(2025, 2, 28),
    }
    expect(windows.complete_months_end, examples, "date")


def test_clamp_anchor_preserves_null(expect):
    examples = {
        ("2099-01-01", "2025-03-10"): date(2025, 3, 10),
        (None, "2025-03-10"): None,
    }
    expect(windows.clamp_anchor, examples, "date")


def test_business_activity_compares_dates_not_times(expect):
    examples = {
        ("2025-03-10 18:00:00", "2025-03-10 09:00:00"): "New Business",
        ("2025-03-09 23:59:59", "2025-03-10 00:00:00"): "Business Relocation",
        ("2025-03-11 00:00:00", "2025-03-10 00:00:00"): "Unknown",
        (None, "2025-03-10 00:00:00"): "Unknown",
    }
    expect(labels.business_activity, examples, "timestamp_ntz")


def test_escape(expect):
    expect(html.escape, {'<a href="x">&lt;': '&lt;a href="x"&gt;&amp;lt;', None: ""})


@pytest.mark.parametrize("bounds", [MAP_BOUNDS, geo.BoundingBox(-34, -33, 150, 151)])
def test_degree_offsets_bound_distance_across_bounding_box(evaluate, bounds):
    def to_metres(lat_offset, lon_offset):
        segments = [
            (latitude, 0.0, latitude + north, east)
            for latitude in (bounds.south, bounds.north)
            for north, east in ((lat_offset, 0.0), (0.0, lon_offset))
        ]

        def compute_distance(*coordinates):
            return geo.haversine_metres(
                geo.Point(*coordinates[:2]), geo.Point(*coordinates[2:])
            )

        return evaluate(compute_distance, segments, "double")

    assert all(
        100 < distance < 102 for distance in to_metres(*bounds.degrees_at_least(100))
    )
    assert all(
        98 < distance < 100 for distance in to_metres(*bounds.degrees_at_most(100))
    )
