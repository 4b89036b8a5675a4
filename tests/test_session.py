"""Test that settings are passed to the SparkSession builder, without connecting to a metastore."""

import pytest
from pyspark.sql import SparkSession

from casecurve.session import build_session

# The class name is a dummy test value.
CLIENT_FACTORY = {
    "hive.metastore.client.factory.class": "com.example.CatalogClientFactory"
}


@pytest.mark.parametrize(("hive", "catalog"), [(True, "hive"), (False, None)])
def test_catalog_and_client_factory_settings_are_passed_to_builder(
    monkeypatch, hive, catalog
):
    monkeypatch.setattr(
        SparkSession.Builder, "getOrCreate", lambda builder: builder._options
    )
    options = build_session("nightly", hive=hive, settings=CLIENT_FACTORY)
    assert options.get("spark.sql.catalogImplementation") == catalog
    assert (
        options.items()
        >= {
            **CLIENT_FACTORY,
            "spark.app.name": "nightly",
            "spark.ui.enabled": "false",
        }.items()
    )
