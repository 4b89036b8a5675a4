"""Test queries on small tables against hand-calculated results. Day 0 is a Wednesday."""

from datetime import date, datetime

import pytest

from casecurve.query_index import QUERIES
from tests.support import assert_rows_equal, day, make_report, write_tables

STATE = "Virginia"
D0, D1, D2, D3, D4, D5 = map(day, range(6))
MONTH_STARTS = [date(2020 + month // 12, month % 12 + 1, 1) for month in range(4, 16)]

TABLES = {
    "daily_reports": [
        make_report(D0, 100, "A"),
        make_report(D1, 130, "A"),
        make_report(D3, 120, "A"),
        make_report(D5, 1_000, "A", last_update=datetime(2020, 5, 6)),
        make_report(D0, 200, "B"),
        make_report(D1, 280, "B", last_update=None),
    ],
    "county_population": [
        ("A County", STATE, 50, None, 1_000),
        ("B County", STATE, 50, None, 4_000),
        ("C County", STATE, 50, None, 5_000),
        ("D County", STATE, 50, None, 500),
        (STATE, STATE, 40, None, 20_000),
    ],
    "county_labels": [(f"{name} County", STATE, name) for name in "ABC"],
    "area_rules": [
        ("north", STATE, substring) for substring in ("a c", "county", "zzz")
    ],
    "county_borders": [("A", STATE, "B", STATE), ("C", STATE, "B", STATE)],
    "county_merges": [("C", STATE, "B"), ("B", STATE, "A")],
    "report_revisions": [
        make_report(
            report_date,
            total,
            county,
            report_date=report_date,
            revision_id=n,
            revised_at=datetime(2020, 6, n),
            withdrawn=not total,
        )
        for n, (report_date, total, county) in enumerate(
            [(D1, 9, "A"), (D1, 110, "A"), (D5, None, "A"), (D2, 320, "B")], 1
        )
    ],
    "job_runs": [
        (1, "north", datetime(2020, 4, 1, 9, 7, 10), True, None),
        (2, "north", datetime(2020, 4, 1, 9, 7, 50), None, None),
        (3, "north", datetime(2020, 4, 2, 9, 0), True, None),
        (4, "north", datetime(2020, 5, 1, 9, 0), False, None),
        (5, "north", datetime(2020, 5, 2, 9, 0), False, None),
        (6, "south", datetime(2020, 6, 1, 0, 0), False, None),
    ],
}

# Queries that need custom daily_reports data: query name -> (input reports, expected rows).
SPECIAL_CASES = {
    "lagged_fatality_ratio": (
        [
            make_report(D0, 100, deaths=1),
            make_report(day(13), 0, deaths=2),
            make_report(day(14), 400, deaths=8),
        ],
        [
            ("Fairfax", D0, 100, 1, None, None, 0.01, None),
            ("Fairfax", day(13), 0, 2, None, None, None, None),
            ("Fairfax", day(14), 400, 8, D0, 100, 0.02, 0.08),
        ],
    ),
    "stale_count_streaks": (
        [
            make_report(day(2 * i), total)
            for i, total in enumerate([0] * 7 + [5] * 7 + [9] * 6)
        ],
        [("Fairfax", day(14), day(26), 7, 5, 4)],
    ),
    "backlog_spikes": (
        [
            make_report(day(i), total)
            for i, total in enumerate([*range(0, 140, 10), 180, 231, 170])
        ],
        [
            ("Fairfax", day(15), 51, 10.0, "spike"),
            ("Fairfax", day(16), -61, 10.0, "drop"),
        ],
    ),
    "site_completed_totals": (
        [
            make_report(D0, 5, site="East"),
            make_report(D0, 5, site="East"),
            make_report(D0, 7),
            make_report(D1, 9),
        ],
        [("Fairfax", D0, 2, 2, 12, 12), ("Fairfax", D1, 1, 2, 9, 14)],
    ),
    "unassigned_case_allocation": (
        [
            *(make_report(D0, 1, name) for name in "ABCD"),
            make_report(D0, 5, "Unassigned"),
            make_report(D1, 9, "Unassigned"),
        ],
        [
            ("A", D0, 1, 1, 2),
            ("B", D0, 1, 2, 3),
            ("C", D0, 1, 2, 3),
            ("D", D0, 1, 0, 1),
            ("Unassigned", D0, 5, -5, 0),
            ("Unassigned", D1, 9, 0, 9),
        ],
    ),
}


def run_example_query(name, tables):
    df = QUERIES[name](tables.spark, tables.location).drop(
        "country_region", "province_state", "stname"
    )
    return df.withColumns(
        {
            column: df[column].cast("string")
            for column, dtype in df.dtypes
            if "decimal" in dtype
        }
    )


@pytest.mark.parametrize("name", SPECIAL_CASES)
def test_query_with_custom_reports_returns_expected_rows(tmp_path, name):
    reports, expected = SPECIAL_CASES[name]
    assert_rows_equal(
        run_example_query(
            name, write_tables(tmp_path, **TABLES | {"daily_reports": reports})
        ),
        expected,
    )
