"""Fixtures that vary partitioning and join strategy for the corpus operator tests."""

from collections.abc import Iterator

import pytest

from casecurve.operators import joins
from tests.support import settings


@pytest.fixture
def many_small_tasks() -> Iterator[None]:
    """Simulate a large cluster with more shuffle partitions than needed and tiny Arrow batches."""
    conf_overrides = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "13",
    }
    with settings(conf_overrides):
        yield


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(
    request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch
) -> None:
    """Run a test with the default broadcast threshold, then with a threshold of zero to force shuffle joins."""
    if request.param == "shuffle":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
