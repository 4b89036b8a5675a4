"""Tests that sketch-based estimates stay within their error bounds of the exact values."""

from math import ceil, floor

import pytest

from casecurve.columns import SOURCE_KEY
from casecurve.plans.feed_checks import approx_reporting_coverage, estimate_coverage
from casecurve.plans.rollups import (
    MAP_QUANTILES,
    approx_rate_quantiles,
    estimate_rate_quantiles,
)
from casecurve.specs import load_spec_sql
from tests.support import run_sql


def assert_within_a_percent_of_rank(row, rates):
    sorted_rates, n_rates = sorted(rates), len(rates)
    assert row.counties == n_rates
    for name, quantile in MAP_QUANTILES.items():
        min_rank = max(floor((quantile - 0.01) * n_rates), 1)
        max_rank = ceil((quantile + 0.01) * n_rates)
        assert row[name] in sorted_rates[min_rank - 1 : max_rank]
    assert row.p25 <= row.p50 <= row.p75 <= row.p95


@pytest.mark.parametrize("inputs", ["odd", "larger_sample"])
def test_rate_quantiles_within_error_bound_per_date(spark, request, inputs):
    tables = request.getfixturevalue(inputs)
    exact_sql = f"SELECT report_date, list(per_million) FROM ({load_spec_sql('neighbor_rates')}) GROUP BY ALL"
    rates_by_date = dict(run_sql(exact_sql, tables).fetchall())
    rows = approx_rate_quantiles(spark, tables.location).collect()
    assert sorted(row.report_date for row in rows) == sorted(rates_by_date)
    for row in rows:
        assert_within_a_percent_of_rank(row, rates_by_date[row.report_date])


def test_rate_quantiles_when_counties_exceed_sketch_capacity(spark):
    counties = spark.range(60_000).selectExpr(
        "'Texas' AS province_state", "string(id) AS admin2", "id * id AS total"
    )
    populations = counties.selectExpr(
        "province_state", "admin2", "1000000 AS population"
    )
    (row,) = estimate_rate_quantiles(
        counties.selectExpr("*", "DATE '2020-04-01' AS report_date"), populations
    ).collect()
    assert_within_a_percent_of_rank(row, [n**2 for n in range(60_000)])


@pytest.mark.parametrize("inputs", ["odd", "larger_sample"])
def test_coverage_within_error_bound_per_period(spark, request, inputs):
    tables = request.getfixturevalue(inputs)
    start_exprs = {
        grain: f"date_trunc('{grain}', report_date)::DATE"
        for grain in ("week", "month")
    }
    exact_counts = {}
    for grain, start_expr in {**start_exprs, "all": "min(report_date)"}.items():
        select_list = (
            f"{start_expr}, sum(versions), count(DISTINCT [{', '.join(SOURCE_KEY)}])"
        )
        periods = run_sql(
            f"SELECT {select_list} FROM ({load_spec_sql('latest_report_versions')}) GROUP BY ALL",
            tables,
        )
        exact_counts |= {
            (grain, start): (n_rows, n_sources)
            for start, n_rows, n_sources in periods.fetchall()
        }
    estimates = approx_reporting_coverage(spark, tables.location).collect()
    assert sorted(row[:2] for row in estimates) == sorted(exact_counts)
    for row in estimates:
        n_rows, n_sources = exact_counts[row[:2]]
        assert row.report_rows == n_rows
        assert row.sources == pytest.approx(n_sources, rel=0.02)


def test_coverage_when_sources_exceed_sketch_capacity(spark):
    constants = {
        "country_region": "US",
        "province_state": "Texas",
        "admin2": "Harris",
        "year": "2020",
        "month": "4",
    }
    reports = spark.range(400_000).selectExpr(
        *(f"'{value}' AS {name}" for name, value in constants.items()),
        "string(id % 200000) AS site",
        "'1' AS day",
    )
    assert [row.sources for row in estimate_coverage(reports).collect()] == [
        pytest.approx(200_000, rel=0.03)
    ] * 3
