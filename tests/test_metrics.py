"""Tests for the published metrics, using cases small enough to verify by hand. All counts are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from casecurve.columns import DATE_PARTITION_COLUMNS
from casecurve.functions.dates import PUBLICATION_PERIOD
from casecurve.operators.series import SeriesSpec
from casecurve.plans.counts import (
    filter_county_reports,
    aggregate_daily_counts,
    build_preview,
    union_slices,
)
from casecurve.plans.metrics import (
    compute_long_metrics,
    compute_published_metrics,
    regional_metrics,
    aggregate_daily_counts_for_rules,
)
from casecurve.plans.population import compute_populations_for_rules
from tests.support import (
    assert_rows_equal,
    day,
    make_df,
    get_physical_plan,
    make_report,
)

POPULATION_FIELDS = "province_state string, admin2 string, population bigint"

PUBLISHED_FIELDS = (
    "date string, numConfirmed bigint, numDeaths bigint, numRecovered bigint, "
    "admin2 string, province_state string, county string, "
    "numConfirmedPerM decimal(10,0), numDeathsPerM decimal(10,0), numRecoveredPerM decimal(10,0), "
    "dayBefore bigint, change bigint, dayBeforeDeaths bigint, changeDeaths bigint, "
    "dayBeforeRecovered bigint, changeRecovered bigint, "
    "dayBeforePerM decimal(10,0), changePerM decimal(11,0), "
    "dayBeforeDeathsPerM decimal(10,0), changeDeathsPerM decimal(11,0), "
    "dayBeforeRecoveredPerM decimal(10,0), changeRecoveredPerM decimal(11,0), "
    "movingAveragePerM decimal(15,4), movingAverageDeathsPerM decimal(15,4), movingRecoveredPerM decimal(15,4)"
)


def make_daily_sums(reports):
    return aggregate_daily_counts(
        filter_county_reports(make_df("daily_reports", reports), PUBLICATION_PERIOD)
    )


def collect_published_columns(reports, population, *columns):
    """Return the given published columns for Fairfax, each as a list ordered by date."""
    metrics = compute_published_metrics(
        make_daily_sums(reports),
        make_df(POPULATION_FIELDS, [("Virginia", "Fairfax", population)]),
    )
    rows = metrics.orderBy("date").collect()
    return [[row[column] for row in rows] for column in columns]


def make_report_series(totals):
    return [make_report(day(offset), total) for offset, total in enumerate(totals)]


def test_published_metrics_match_expected_schema(spark, odd):
    columns = regional_metrics(spark, odd.location).dtypes
    assert ", ".join(f"{name} {dtype}" for name, dtype in columns) == PUBLISHED_FIELDS


def test_worked_example_with_null_total():
    totals = [101, 204, 309, 416, None, 636, 749, 864, 981, 1100]
    columns = (
        "numConfirmedPerM",
        "dayBeforePerM",
        "changePerM",
        "change",
        "movingAveragePerM",
    )
    rates, previous_rates, rate_changes, changes, averages = collect_published_columns(
        make_report_series(totals), 236_842, *columns
    )
    assert rates == [426, 861, 1305, 1756, None, 2685, 3162, 3648, 4142, 4644]
    assert previous_rates == [None, *rates[:-1]]
    assert rate_changes == [0, 435, 444, 451, 0, 0, 477, 486, 494, 502]
    assert changes == [0, 103, 105, 107, 0, 0, 113, 115, 117, 119]
    assert averages == [
        *map(
            Decimal,
            "0 217.5 293 332.5 266 221.6667 258.1429 286.625 348.375 356.75".split(),
        )
    ]


def test_moving_average_uses_eight_row_window_regardless_of_date_gaps():
    reports = [make_report(day(i * 20), 0 if i == 0 else 840) for i in range(10)]
    assert collect_published_columns(reports, 1_000_000, "movingAveragePerM") == [
        [0, 420, 280, 210, 168, 140, 120, 105, 105, 0]
    ]


def test_rate_change_uses_rounded_rates_and_can_be_negative():
    columns = collect_published_columns(
        make_report_series([5, 6, 7, -5]),
        2_000_000,
        "numConfirmedPerM",
        "changePerM",
        "change",
    )
    assert columns == [[3, 3, 4, -3], [0, 0, 1, -7], [0, 1, 1, -12]]


def test_excludes_reports_outside_publication_period():
    dates = [date(2020, 3, 31), date(2020, 4, 1), date(2020, 12, 31), date(2021, 4, 1)]
    reports = [
        make_report(report_date, total)
        for report_date, total in zip(dates, [1, 10, 100, 1_000], strict=True)
    ]
    assert collect_published_columns(reports, 1, "dayBefore", "change") == [
        [None, 10],
        [0, 90],
    ]


def test_sums_across_sites_duplicates_and_unpadded_dates():
    reports = [
        make_report(day(0), 1),
        make_report(day(0), 1),
        make_report(day(0), 10, site="A", month="4", day="1", deaths=2),
    ]
    assert collect_published_columns(
        reports, 1, "numConfirmed", "numDeaths", "numRecovered"
    ) == [[12], [2], [None]]


@pytest.mark.parametrize("population", [0, None])
def test_county_with_zero_or_null_population_keeps_counts(population):
    columns = collect_published_columns(
        make_report_series([1, 5]),
        population,
        "change",
        "numConfirmedPerM",
        "movingAveragePerM",
    )
    assert columns == [[0, 4], [None, None], [0, 0]]


def test_metro_population_includes_city_and_excludes_same_name_in_other_states():
    census_rows = [
        ("Fairfax County", "Virginia", 1_000),
        ("FAIRFAX city", "Virginia", 20),
        ("Montgomery County", "Maryland", 1_050),
        ("Montgomery County", "Virginia", 999),
        ("Arlington County", "Texas", 999),
        *[("District of Columbia", "District of Columbia", 700)] * 2,
    ]
    assert_rows_equal(
        compute_populations_for_rules(
            make_df(
                "ctyname string, stname string, popestimate2019 bigint", census_rows
            )
        ),
        [
            ("Virginia", "Fairfax", 1_020),
            ("Maryland", "Montgomery", 1_050),
            (*census_rows[-1][:2], 1_400),
        ],
    )


def test_single_pass_metrics_match_per_county_metrics(odd):
    daily_counts = aggregate_daily_counts_for_rules(odd.reports)
    populations = compute_populations_for_rules(odd.census)
    names = ["Fairfax", "Montgomery"]
    fairfax_df, montgomery_df = (
        compute_published_metrics(
            daily_counts.filter(F.col("admin2") == name), populations
        )
        for name in names
    )
    single_pass_rows = [
        row
        for row in compute_published_metrics(daily_counts, populations).collect()
        if row.admin2 in names
    ]
    assert_rows_equal(fairfax_df.union(montgomery_df), single_pass_rows)


def test_long_metrics_accept_custom_series_base_and_window():
    populations = make_df(POPULATION_FIELDS, [("Virginia", "Fairfax", 200)])
    metrics = compute_long_metrics(
        make_daily_sums(make_report_series([10, 20, 50])),
        populations,
        ["confirmed"],
        base=100,
        rows=2,
    )
    rows = (
        metrics.orderBy("report_date")
        .select("series", "rate", "average_change", "average_rate_change")
        .collect()
    )
    assert rows == [
        ("confirmed", 5, 0, 0),
        ("confirmed", 10, 5, 2.5),
        ("confirmed", 25, 20, 10),
    ]


def test_preview_orders_by_date_then_count_descending_with_nulls_last():
    totals = {"b": 5, "B": 5, "unknown": None, "fallen": -1, "largest": 9}
    reports = [
        make_report(day(1), 99, "later"),
        *(make_report(day(0), total, name) for name, total in totals.items()),
    ]
    preview_rows = (
        build_preview(make_daily_sums(reports), rows=5)
        .select("row_order", "admin2")
        .collect()
    )
    assert preview_rows == list(
        enumerate(["largest", "B", "b", "fallen", "unknown"], start=1)
    )


def test_union_slices_matches_union_of_filters():
    df = make_df("n int", [(1,), (2,), (2,), (3,), (None,)])
    is_low, is_even = F.col("n") < 3, F.col("n") == 2
    assert_rows_equal(
        union_slices(df, [is_low, is_even, is_even]),
        df.filter(is_low).union(df.filter(is_even)).union(df.filter(is_even)),
    )


def test_series_spec_rejects_empty_keys_and_zero_length_window():
    with pytest.raises(ValueError, match="needs keys"):
        SeriesSpec(())
    with pytest.raises(ValueError, match="at least one row"):
        SeriesSpec(("key",)).with_averages(make_df("key int", []), {}, length=0)


def test_prunes_partitions_outside_publication_period(spark, tmp_path):
    reports = make_df(
        "daily_reports",
        [make_report(day(0), 1), make_report(day(-1), 2), make_report(day(365), 3)],
    )
    reports.write.parquet(
        str(tmp_path / "reports"), partitionBy=list(DATE_PARTITION_COLUMNS)
    )
    for excluded_partition in ("year=2020/month=03", "year=2021"):
        (file,) = (tmp_path / "reports" / excluded_partition).rglob("*.parquet")
        # Corrupt the file so the query fails if this partition is read.
        file.write_text("not Parquet")
    daily_counts = aggregate_daily_counts_for_rules(
        spark.read.schema(reports.schema).parquet(str(tmp_path / "reports"))
    )
    assert_rows_equal(daily_counts.select("report_date", "confirmed"), [(day(0), 1)])
    plan = get_physical_plan(daily_counts, "formatted")
    assert "EqualTo(admin2,Fairfax)" in plan
    assert "notes" not in plan
