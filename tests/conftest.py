"""Shared fixtures: one SparkSession for the whole run, and directories of input tables."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from presslake.operators.joins import BROADCAST_LIMIT_SETTING
from presslake.scoring.word_list import WordListScorer
from presslake.sources.tables import read_table
from tests.awkward_tables import generate_edge_case_tables
from tests.support import settings, write_tables

# Tests run many short queries, for which the JVM's optimising compiler costs more than it saves.
QUICK_START_JVM = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Xms2g"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session in a time zone with DST; results must not depend on the zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("presslake-tests")
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .config("spark.driver.memory", "3g")
        .config(
            "spark.driver.extraJavaOptions",
            f"{QUICK_START_JVM} -Dderby.system.home={base_dir}",
        )
        .config("spark.hadoop.fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(base_dir / "catalog"))
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Return a directory of realistic tables with a few thousand rows."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    """Return a directory ten times the size of ``sample``, enough to fill a sketch or forecast."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the small edge-case tables and return their directory."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write empty tables and return their directory."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def word_list(spark: SparkSession, awkward: str) -> WordListScorer:
    """Return a scorer that rates "good" and "growth" positive, and "bad" and "losses" negative."""
    return WordListScorer(read_table(spark, awkward, "sentiment_terms"))


@pytest.fixture
def nothing_is_small(spark: SparkSession) -> Iterator[None]:
    """Force every join to use the large-input strategy: no broadcast, and salted hot keys."""
    with settings(spark, {BROADCAST_LIMIT_SETTING: -1}):
        yield
