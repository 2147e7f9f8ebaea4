"""Storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from presslake.sources.files import join_path, get_fs_and_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
RELEASE_SHUFFLES_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Paths of the scratch tables written so far in the innermost ``temporary_tables`` block.
_temp_table_paths: ContextVar[list[str]] = ContextVar("temporary tables")


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="presslake-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return join_path(shared_folder(spark), "presslake", f"{purpose}-{uuid.uuid4().hex}")


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a ``new_folder`` path that is deleted on success and kept if the block raises."""
    path = new_folder(spark, purpose)
    yield path
    _delete_scratch_folder(spark, path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit. Checkpoint any results needed afterwards."""
    token = _temp_table_paths.set(table_paths := [])
    try:
        yield
    finally:
        _temp_table_paths.reset(token)
        for path in table_paths:
            _delete_scratch_folder(spark, path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame in the shared directory and truncate its lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_measure(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint the DataFrame and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return checkpoint(rows.observe(observation, *metric_columns)), observation.get


def scratch_table(rows: DataFrame, purpose: str) -> DataFrame:
    """Write the DataFrame to a new Parquet table in the shared directory and read it back.

    A checkpoint inherits the optimizer's size estimate. In iterative self-joins those estimates
    multiply until they have millions of digits and planning stalls. A table reports its actual size.

    The upstream shuffle files are never read again, so Spark is configured to clean them up
    immediately instead of waiting for the next garbage collection.
    """
    spark = rows.sparkSession
    path = new_folder(spark, purpose)
    _temp_table_paths.get([]).append(path)
    with setting(spark, RELEASE_SHUFFLES_SETTING, "true"):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of a ``with`` block.

    The cache is materialized eagerly, so joins inside the block are planned with its actual size.
    """
    rows = rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def _delete_scratch_folder(spark: SparkSession, path: str) -> None:
    """Delete ``path`` recursively. Only for ``new_folder`` paths this module has just created."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)
