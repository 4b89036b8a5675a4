"""Tests for column expressions against plain Python reference implementations."""

import re
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql import functions as F

from casecurve.functions.dates import (
    Period,
    arrived_between,
    is_late,
    format_midnight,
    parse_partition_date,
    week_start,
)
from casecurve.functions.rates import (
    exact_mean,
    per_million,
    reaches_rate,
    rounded_rate,
)
from tests.odd_tables import DST_GAP_TIMESTAMP
from tests.support import assert_rows_equal, day, make_df

MAX_INT64 = 2**63 - 1


def evaluate(expression, schema, rows):
    return [value for (value,) in make_df(schema, rows).select(expression).collect()]


def round_half_up(value: Fraction) -> int:
    return int(value + Fraction(1 if value > 0 else -1, 2))


def test_parse_partition_date_accepts_only_valid_dates_in_ascii_digits():
    def expected_date(*parts):
        if not re.fullmatch(r"[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}", "/".join(parts)):
            return None
        try:
            return date(*map(int, parts))
        except ValueError:
            return None

    years = [
        "2020",
        "2021",
        "0000",
        "0987",
        "20",
        "02020",
        "+202",
        "-202",
        " 202",
        "2020 ",
        "２０２０",
        "",
    ]
    month_day_values = ["1", "02", "4", "12", "13", "29", "31", "0", "00", "004"]
    month_day_values += ["+4", "-4", "4-", " 4", "4 ", "4T", "4\n", "٤", ""]
    rows = list(product(years, month_day_values, month_day_values))
    assert evaluate(
        parse_partition_date(), "year string, month string, day string", rows
    ) == [expected_date(*row) for row in rows]


def test_rounded_rate_is_exact_for_all_magnitudes_and_signs():
    def expected_rate(count, population):
        if count is None or not population:
            return None
        rate = round_half_up(Fraction(count * 10**6, population))
        return Decimal(rate) if abs(rate) < 10**10 else None

    magnitudes = [
        1,
        3,
        5,
        7,
        9_999,
        10_000,
        4_611_686_018_427,
        4_611_686_018_428,
        10**15 + 500_000_000,
        MAX_INT64,
    ]
    counts = [None, 0, *magnitudes, *(-magnitude for magnitude in magnitudes)]
    pairs = list(
        product(
            counts,
            [
                None,
                0,
                1,
                3,
                -7,
                2_000_000,
                -2_000_000,
                236_842,
                10**9 + 7,
                10**15,
                MAX_INT64,
            ],
        )
    )
    assert evaluate(
        rounded_rate("count"), "count bigint, population bigint", pairs
    ) == [expected_rate(*row) for row in pairs]


def test_exact_mean_rounds_half_away_from_zero_at_any_magnitude():
    pairs = list(
        product(
            [0, 1, -1, 1330, -1807, 461_168_601_842_739, MAX_INT64, -MAX_INT64],
            [1, 3, 7, 8, 32],
        )
    )
    expected = [
        Decimal(round_half_up(Fraction(total * 10**4, size))).scaleb(-4)
        for total, size in pairs
    ]
    assert (
        evaluate(exact_mean("total", "size"), "total bigint, size int", pairs)
        == expected
    )


def test_per_million_requires_positive_population():
    rows = [(1, 4), (1, 0), (1, -4), (1, None), (None, 4)]
    assert evaluate(per_million("count"), "count bigint, population bigint", rows) == [
        250_000,
        None,
        None,
        None,
        None,
    ]


def test_reaches_rate_is_exact_at_threshold_and_does_not_overflow():
    rows = [(10, 1_000), (10, 1_001), (MAX_INT64, MAX_INT64)]
    assert evaluate(
        reaches_rate("n", F.lit(10_000)), "n bigint, population bigint", rows
    ) == [True, False, True]


def test_consecutive_arrival_intervals_match_each_row_exactly_once():
    timestamps = [
        None,
        datetime(2020, 1, 1),
        DST_GAP_TIMESTAMP,
        datetime(2021, 3, 14, 3, 15),
        datetime(2021, 4, 1),
    ]
    df = make_df("last_update timestamp_ntz", zip(timestamps))
    assert_rows_equal(
        df.filter(arrived_between(None, DST_GAP_TIMESTAMP)), zip(timestamps[:2])
    )
    assert_rows_equal(
        df.filter(arrived_between(DST_GAP_TIMESTAMP, timestamps[4])),
        zip(timestamps[2:4]),
    )
    assert_rows_equal(
        df.filter(arrived_between(timestamps[4], None)), zip(timestamps[4:])
    )


def test_is_late_from_second_day_after_report_date():
    rows = [
        (day(0), timestamp)
        for timestamp in (None, datetime(2020, 4, 2, 23, 59), datetime(2020, 4, 3))
    ]
    assert evaluate(is_late(), "report_date date, last_update timestamp_ntz", rows) == [
        False,
        False,
        True,
    ]


def test_weeks_start_on_monday_and_dates_format_as_midnight():
    rows = [(date(2021, 1, 3),), (date(2021, 1, 4),)]
    assert evaluate(week_start(), "report_date date", rows) == [
        date(2020, 12, 28),
        date(2021, 1, 4),
    ]
    assert evaluate(format_midnight(), "report_date date", rows) == [
        "2021-01-03 00:00:00",
        "2021-01-04 00:00:00",
    ]


def test_period_lists_years_and_months_and_rejects_reversed_bounds():
    period = Period(date(2020, 11, 30), date(2021, 1, 1))
    assert period.years == ["2020", "2021"]
    assert period.months == [date(2020, 11, 1), date(2020, 12, 1), date(2021, 1, 1)]
    with pytest.raises(ValueError, match="after its end"):
        Period(day(1), day(0))
