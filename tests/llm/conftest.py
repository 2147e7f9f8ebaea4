"""Fixtures for the training-data operator tests."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support import settings


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Prevent AQE from coalescing a test's small shuffle partitions into one."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
