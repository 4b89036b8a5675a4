"""Tests that aggregating in blocks of days matches a plain daily groupBy."""

from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F

from casecurve.operators.day_blocks import build_daily_series
from tests.support import assert_rows_equal, day, make_df


@pytest.mark.parametrize(
    ("aggregate", "columns"), [("sum", ["a", "b"]), ("max", ["b"]), ("sum", [])]
)
def test_daily_series_matches_group_by_with_gaps_null_values_and_null_keys(
    aggregate, columns
):
    rng = Random(4)
    keys = [None, "", "hot", "hot"]
    values = [None, None, -3, 0, 2**50]
    dates = [
        date(1969, 12, 30),
        date(1970, 1, 1),
        date(9999, 12, 31),
        *map(day, range(60)),
    ]
    df = make_df(
        "key string, report_date date, a bigint, b bigint",
        [
            (rng.choice(keys), rng.choice(dates), *rng.choices(values, k=2))
            for _ in range(300)
        ],
    )
    agg_exprs = [F.expr(f"{aggregate}({column})") for column in columns]
    expected_df = (
        df.groupBy("key", "report_date")
        .agg(F.count("*").alias("rows"), *agg_exprs)
        .drop("rows")
    )
    assert_rows_equal(build_daily_series(df, ["key"], columns, aggregate), expected_df)
