"""Compaction job: rewrite the consumer's many small JSON files as a few large Parquet files."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count,
    count_distinct,
    length,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    to_date,
    xxhash64,
    zeroifnull,
)

from presslake.operators.joins import join_lookup
from presslake.schemas import BRONZE, DATE, RECORD, schema_of
from presslake.sources import files
from presslake.sources.layers import BRONZE_LAYER
from presslake.sources.scratch import checkpoint_and_measure

log = logging.getLogger(__name__)

COMPACTED = schema_of(BRONZE, load_date=DATE)
DEFAULT_FILE_BYTES = 512 * 2**20
# Small output files are packed into one task up to this many uncompressed bytes.
TASK_BYTES = 32 * 2**20

_PARTITION_COLUMNS = ("category", "load_date")
_VERIFIED = "_VERIFIED"


class CompactionError(RuntimeError):
    """Raised when the compacted output is unverified or fails verification."""


@dataclass(frozen=True)
class CompactionReport:
    """Row and partition counts of the verified output."""

    rows: int
    folders: int


def compact(
    spark: SparkSession,
    bronze_path: str,
    target_path: str,
    file_bytes: int = DEFAULT_FILE_BYTES,
) -> CompactionReport:
    """Copy bronze to Parquet partitioned by category and load date, leaving the source unchanged.

    Each partition gets one file per ``file_bytes`` of uncompressed text. Regardless of input size,
    a task handles one file plus at most ``TASK_BYTES`` of other files. The output is marked
    readable only after every partition's row count matches the source.
    """
    if file_bytes <= 0:
        raise ValueError("file_bytes must be positive")
    files.require_disjoint_paths(spark, bronze_path, target_path)
    bronze = BRONZE_LAYER.read(spark, bronze_path)
    bronze = bronze.withColumn("load_date", to_date("load_timestamp"))
    row_bytes = octet_length(concat_ws("", *RECORD.names)) + 8
    partition_stats, totals = checkpoint_and_measure(
        bronze.groupBy(*_PARTITION_COLUMNS).agg(
            count("*").alias("count"), F.sum(row_bytes).alias("bytes")
        ),
        rows=zeroifnull(F.sum("count")),
        folders=count("*"),
        bytes=zeroifnull(F.sum("bytes")),
    )
    repartitioned = _deal_into_files(
        bronze, partition_stats, totals["bytes"], file_bytes
    )
    writer = repartitioned.write.partitionBy(*_PARTITION_COLUMNS)
    writer.option("partitionOverwriteMode", "static").parquet(target_path, "overwrite")

    _verify_row_counts(
        partition_stats, spark.read.schema(COMPACTED).parquet(target_path)
    )
    files.touch(spark, files.join_path(target_path, _VERIFIED))
    log.info("compacted %d rows into %d folders", totals["rows"], totals["folders"])
    return CompactionReport(totals["rows"], totals["folders"])


def read_compacted(spark: SparkSession, path: str) -> DataFrame:
    """Read bronze rows and their ``load_date`` from a verified compacted copy."""
    if not files.exists(spark, files.join_path(path, _VERIFIED)):
        raise CompactionError(f"{path} holds no verified copy of bronze")
    return spark.read.schema(COMPACTED).parquet(path).select(*COMPACTED.names)


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Read bronze from ``path``, which may be the consumer's output or a compacted copy."""
    if files.glob_exists(spark, files.join_path(path, "category=*", "load_date=*")):
        return read_compacted(spark, path).drop("load_date")
    return BRONZE_LAYER.read(spark, path)


def summarize_partitions(compacted: DataFrame) -> DataFrame:
    """Return summary statistics for each compacted partition."""
    return compacted.groupBy(*_PARTITION_COLUMNS).agg(
        count("*").alias("row_count"),
        count_distinct("article_id").alias("id_count"),
        zeroifnull(F.sum(length("description"))).alias("description_chars"),
        F.max("load_timestamp").alias("last_loaded"),
    )


def _deal_into_files(
    bronze: DataFrame, folders: DataFrame, total_bytes: int, file_bytes: int
) -> DataFrame:
    """Repartition bronze, assigning each output file to a task by its cumulative byte offset.

    A task sorts everything it writes, and hash partitioning would give some tasks several large
    files.
    """
    parallelism = bronze.sparkSession.sparkContext.defaultParallelism
    bytes_per_task = min(TASK_BYTES, file_bytes, total_bytes // parallelism + 1)
    # Use a struct as the join key so that null categories also match.
    partition_key = struct(*_PARTITION_COLUMNS).alias("folder")
    folders = folders.select(
        partition_key,
        "count",
        "bytes",
        ceil(col("bytes") / file_bytes).alias("files"),
        (F.sum("bytes").over(Window.orderBy(*_PARTITION_COLUMNS)) - col("bytes")).alias(
            "bytes_before"
        ),
    )
    with_stats = join_lookup(
        bronze.select("*", partition_key), folders, ["folder"], counted_in="count"
    )
    file_index = pmod(
        xxhash64("article_id", "load_timestamp", spark_partition_id()), "files"
    )
    byte_offset = col("bytes_before") + file_index * (col("bytes") / col("files"))
    return (
        with_stats.select(
            *COMPACTED.names,
            (byte_offset / bytes_per_task).cast("int").alias("task_no"),
        )
        .repartitionById(total_bytes // bytes_per_task + 1, "task_no")
        .drop("task_no")
    )


def _verify_row_counts(folders: DataFrame, copy: DataFrame) -> None:
    count_diffs = (
        folders.select(*_PARTITION_COLUMNS, "count")
        .unionByName(copy.select(*_PARTITION_COLUMNS, lit(-1).alias("count")))
        .groupBy(*_PARTITION_COLUMNS)
        .agg(F.sum("count").alias("missing_rows"))
    )
    mismatch = count_diffs.filter(col("missing_rows") != 0).first()
    if mismatch:
        raise CompactionError(
            f"row counts differ after compaction: {mismatch.asDict()}"
        )
