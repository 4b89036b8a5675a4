"""Test publishing, which must only register complete tables. The database is embedded in the test process."""

from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest

from casecurve.functions.dates import Period
from casecurve.jobs.publish import (
    DEMO_TARGET_SETTING,
    Publisher,
    metro_metrics_publish,
    publish_area,
    publish_counties,
    publish_metro,
)
from casecurve.scratch import SHARED_FOLDER_SETTING
from casecurve.sinks.database import SETTINGS_PREFIX, Database
from casecurve.specs import load_spec_sql
from tests.support import assert_matches_sql, assert_rows_equal, day, fail, settings

FIELDS = "report_date date, name string, rate decimal(15,4)"
ROWS = [
    (day(number), f"Doña O'Neil {number}", Decimal(number) / 8) for number in range(20)
] + [(None, None, None)]
CLOCK = datetime(2020, 4, 5, 9, 7, 10)
LATER = datetime(2020, 5, 1, 13, 20)


def test_database_requires_url_and_omits_password_from_repr(spark):
    with pytest.raises(RuntimeError, match="url"):
        Database.configured(spark)
    # The URL and password are dummy test values.
    with settings(
        {
            f"{SETTINGS_PREFIX}url": "jdbc:mysql://db.invalid/cases",
            f"{SETTINGS_PREFIX}password": "made-up",
        }
    ):
        database = Database.configured(spark)
    assert database.options == {"password": "made-up"}
    assert "made-up" not in repr(database)


def test_trial_publisher_on_cluster_requires_database_or_explicit_parquet_target(
    spark, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="jdbc.url"):
        Publisher.for_trial(spark)
    with settings({DEMO_TARGET_SETTING: "folder"}):
        assert Publisher.for_trial(spark).target.path.startswith(
            spark.conf.get(SHARED_FOLDER_SETTING)
        )


def test_publish_area_matches_all_areas_result_filtered_to_that_area(
    spark, odd, tmp_path
):
    publisher = Publisher.to_folder(spark, str(tmp_path))
    table_name = publish_area(odd, publisher, CLOCK, area="cities")
    assert table_name == "cities_moving_average_20200405_0907"
    expected_sql = f"SELECT * EXCLUDE (area) FROM ({load_spec_sql('area_metrics_publish')}) WHERE area = 'cities'"
    assert_matches_sql(publisher.target.read(table_name), expected_sql, odd)
    with pytest.raises(LookupError, match="nothing"):
        publish_area(odd, publisher, CLOCK, area="nothing")


def test_publish_counties_filters_by_period(spark, odd, tmp_path):
    publisher = Publisher.to_folder(spark, str(tmp_path))
    published_df = publisher.target.read(
        publish_counties(odd, publisher, CLOCK, Period(day(274), day(275)))
    )
    assert_rows_equal(
        published_df.select("date").distinct(),
        [("2020-12-31 00:00:00",), ("2021-01-01 00:00:00",)],
    )
