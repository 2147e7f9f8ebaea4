"""Broadcast and salted joins to lookup tables, for large DataFrames with skewed join keys."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    to_json,
    try_divide,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

from presslake.sources.scratch import checkpoint_and_measure

BROADCAST_LIMIT_SETTING = "spark.sql.autoBroadcastJoinThreshold"

# A key is hot once it has over a quarter of the average row count of a shuffle partition.
SALTS_PER_PARTITION = 4


@dataclass(frozen=True)
class LookupTable:
    """A table with few rows per join key; ``small`` is true if it fits the broadcast threshold."""

    table: DataFrame
    small: bool

    @classmethod
    def measure(cls, table: DataFrame) -> Self:
        """Checkpoint the table to shared storage and estimate its size in the same pass.

        Spark cannot estimate the size of an aggregate, and by the time runtime statistics are
        available, it has already started shuffling the other side of the join.
        """
        table, metrics = checkpoint_and_measure(
            table, size=F.sum(_estimate_row_bytes(table.schema))
        )
        return cls(table, (metrics["size"] or 0) <= broadcast_limit(table.sparkSession))

    def join(
        self,
        rows: DataFrame,
        on: Sequence[str],
        how: str = "left",
        counted_in: str | None = None,
    ) -> DataFrame:
        """Left- or inner-join ``rows`` to the table, by broadcast if small, else ``salted_join``.

        If the table already has a column of per-key row counts, pass its name as ``counted_in``
        to save the salted join a pass over ``rows``.
        """
        if self.small:
            return rows.join(broadcast(self.table), list(on), how)
        key_counts = (
            self.table.withColumn("count", col(counted_in)) if counted_in else None
        )
        return salted_join(rows, self.table, on, how, key_counts)


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    counted_in: str | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table that is used only once. See ``LookupTable.join``."""
    return LookupTable.measure(table).join(rows, on, how, counted_in)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Shuffle-join ``rows`` to ``table``, salting hot keys to spread them across partitions.

    Only the table's rows for hot keys are replicated, once per salt. ``key_counts`` gives the
    expected rows per key in a ``count`` column; if omitted, it is computed from ``rows``. The salt
    is derived from the input partition ID, so even identical rows are spread out and a retried
    task assigns the same salts.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"only left and inner joins can be salted, not {how!r}")
    if key_counts is None:
        key_counts = rows.select(*on, lit(1).alias("count"))
    key_hash = xxhash64(*(col(key).cast(rows.schema[key].dataType) for key in on))
    hot_keys = broadcast(
        _find_hot_keys(key_counts.select(key_hash.alias("_key_hash"), "count"))
    )
    num_salts = coalesce("_lanes", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        tagged_df = df.withColumn("_key_hash", key_hash).join(
            hot_keys, "_key_hash", "left"
        )
        return tagged_df.withColumn("_lane", salt).drop("_key_hash", "_lanes")

    salted_df = add_salt(rows, spark_partition_id() % num_salts)
    replicated_df = add_salt(table, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df.hint("merge"), [*on, "_lane"], how).drop(
        "_lane"
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's auto-broadcast threshold in bytes; negative if disabled."""
    setting = spark.conf.get(BROADCAST_LIMIT_SETTING).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def _find_hot_keys(key_counts: DataFrame) -> DataFrame:
    """Return the key hashes that need more than one salt, with their salt counts.

    Each holds over ``1 / total_salts`` of the rows, so there are fewer than ``total_salts`` hot
    keys regardless of input size.
    """
    num_partitions = int(
        key_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    total_salts = SALTS_PER_PARTITION * num_partitions
    key_totals = key_counts.groupBy("_key_hash").agg(F.sum("count").alias("count"))
    row_fraction = try_divide("count", key_totals.agg(F.sum("count")).scalar())
    salt_counts = key_totals.select(
        "_key_hash", ceil(row_fraction * total_salts).alias("_lanes")
    )
    return salt_counts.filter(col("_lanes") > 1)


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the size of a row in a hash table, in bytes."""
    size = lit(16 + 8 * len(schema)).cast("long")
    for field in schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size += zeroifnull(octet_length(field.name))
        elif not isinstance(field.dataType, AtomicType):
            size += zeroifnull(octet_length(to_json(field.name)))
    return size
