"""Test parameterized SQL with names and values that would break string-interpolated statements."""

import pytest

from casecurve.plans.statements import sql_area_counts
from tests.support import assert_rows_equal, day, make_report, write_tables

COUNTRY = "Côte d'Ivoire"


@pytest.fixture
def location(tmp_path):
    populations = {"Prince George's": 900, "100% Pure": 40, "1000 Lakes": 7}
    counts = [
        (0, 5, "Prince George's"),
        (0, None, "100% Pure"),
        (1, 6, "Prince George's"),
        (1, 8, "100% Pure"),
    ]
    counts += [
        (1, 1, "1000 Lakes"),
        (-1, 4, "Prince George's"),
        (365, 9, "Prince George's"),
    ]
    return write_tables(
        tmp_path,
        daily_reports=[
            make_report(day(n), total, name, country_region=COUNTRY)
            for n, total, name in counts
        ],
        county_population=[
            (f"{name} County", "Virginia", 50, None, population)
            for name, population in populations.items()
        ],
        county_labels=[(f"{name} County", "Virginia", name) for name in populations],
        area_rules=[
            ("o'hare", "Virginia", fragment)
            for fragment in ("george's", "prince", "100%", "l_kes")
        ],
    ).location


def test_apostrophes_and_wildcards_are_matched_literally(spark, location):
    assert_rows_equal(
        sql_area_counts(spark, location, COUNTRY).select(
            "row_order", "date", "numConfirmed", "county", "population"
        ),
        [
            (1, "2020-04-01 00:00:00", 5, "Prince George's - Virginia", 900),
            (2, "2020-04-01 00:00:00", None, "100% Pure - Virginia", 40),
            (3, "2020-04-02 00:00:00", 8, "100% Pure - Virginia", 40),
            (4, "2020-04-02 00:00:00", 6, "Prince George's - Virginia", 900),
        ],
    )


def test_parameters_filter_rows_without_allowing_sql_injection(spark, location):
    assert_rows_equal(
        sql_area_counts(spark, location, COUNTRY, year=2021).select(
            "area", "numConfirmed"
        ),
        [("o'hare", 9)],
    )
    assert sql_area_counts(spark, location, COUNTRY, after_month=2).count() == 5
    assert sql_area_counts(spark, location, "x' OR '{1}' = '{1}").isEmpty()
