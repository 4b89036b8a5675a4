"""Check physical plan properties that affect performance at scale but go unnoticed on small data."""

import re

import pytest

from casecurve.query_index import QUERIES
from tests.support import get_physical_plan

# Expected shuffle counts for all-county queries that do not materialize intermediate results.
ONE_PASS_QUERIES = {
    "county_daily_counts": 1,
    "calendar_moving_average": 2,
    "gap_filled_series": 2,
    "lagged_fatality_ratio": 2,
    "monotone_repair": 2,
    "stale_count_streaks": 2,
    "backlog_spikes": 2,
    "counts_as_of": 2,
    "world_province_changes": 2,
    "reporting_delays": 2,
    "approx_reporting_coverage": 2,
    "county_growth_fit": 2,
    "geography_rollup": 3,
}


def find_report_scans(plan: str) -> list[str]:
    return re.findall(r"FileScan parquet \[(.*year#.*?)\] Batched", plan)


@pytest.mark.parametrize(("name", "shuffles"), ONE_PASS_QUERIES.items())
def test_reports_are_scanned_once_and_partially_aggregated_before_first_shuffle(
    spark, sample, name, shuffles
):
    plan = get_physical_plan(QUERIES[name](spark, sample.location))
    (columns,) = find_report_scans(plan)
    assert "notes" not in columns
    assert plan.count("Exchange") == plan.count("Exchange hashpartitioning") == shuffles
    assert "partial_" in plan.rpartition("Exchange")[2]


@pytest.mark.parametrize(
    ("name", "sorts"),
    [
        ("regional_metrics", ["report_date"]),
        ("series_metrics_long", ["report_date", "block_start"]),
        ("county_peaks", ["report_date", "block_start"]),
        ("high_incidence_episodes", ["report_date", "block_start"]),
    ],
)
def test_rate_series_windows_share_one_sort_by_date(spark, sample, name, sorts):
    plan = get_physical_plan(QUERIES[name](spark, sample.location))
    assert len(find_report_scans(plan)) == 1
    assert re.findall(r"Sort \[.*, (\w+)#", plan) == sorts
    assert plan.count("Sort [") == len(sorts)
    assert "SinglePartition" not in plan


def test_regional_metrics_shuffles_reports_twice_and_census_once(spark, sample):
    plan = get_physical_plan(QUERIES["regional_metrics"](spark, sample.location))
    reports_plan, census_plan = re.split(r"FileScan parquet \[.*year#.*", plan)
    assert (reports_plan.count("Exchange"), census_plan.count("Exchange")) == (2, 1)


def test_top_counties_applies_partial_window_limit_before_shuffle_by_date(
    spark, sample
):
    plan = get_physical_plan(QUERIES["daily_top_counties"](spark, sample.location))
    assert re.search(
        r"Exchange hashpartitioning\(report_date.*\n.*WindowGroupLimit .* 10, Partial",
        plan,
    )
