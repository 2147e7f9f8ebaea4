"""Helpers for observing row counts during a write and counting several tables in one job."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StructType

# Report category for rows that match none of the named conditions.
OTHER = "other"

# ``monotonically_increasing_id`` starts each partition at a multiple of this.
_IDS_PER_PARTITION = 2**33


class RowCounter:
    """Counts rows during an existing action, avoiding a second pass over the data.

    Call ``watch`` after the plan's last shuffle. Spark may recompute an earlier stage after
    losing an executor, which would double-count the rows observed there.
    """

    def __init__(self) -> None:
        self._observation = Observation()
        self._names: list[str] = []

    def watch(
        self,
        rows: DataFrame,
        weight: Column | None = None,
        parts: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Attach an observation that sums ``weight`` overall and per condition in ``parts``."""
        weight = lit(1) if weight is None else weight
        self._names = list(parts or {})
        weight_cols = [weight, *(when(parts[name], weight) for name in self._names)]
        metrics = [
            F.sum(column).alias(str(index)) for index, column in enumerate(weight_cols)
        ]
        return rows.observe(self._observation, *metrics)

    @property
    def total(self) -> int:
        """The total row count, available once the action has finished."""
        return self._observation.get["0"] or 0

    @property
    def parts(self) -> dict[str, int]:
        """The row count per named condition, available once the action has finished."""
        metrics = self._observation.get
        return {
            name: metrics[str(index)] or 0
            for index, name in enumerate(self._names, start=1)
        }

    @property
    def breakdown(self) -> dict[str, int]:
        """``parts``, assumed mutually exclusive, with any remaining rows under ``OTHER``."""
        remaining = self.total - sum(self.parts.values())
        return self.parts | ({OTHER: remaining} if remaining else {})


class ScanCounter:
    """Counts scanned rows upstream of a shuffle, where a ``RowCounter`` may double-count.

    Each task also reports its partition ID. A duplicate ID means Spark reran a task, and only
    then does the counter fall back to a separate ``count()``.
    """

    def __init__(self, rows: DataFrame) -> None:
        self._rows = rows
        self._observation = Observation()

    def watch(self) -> DataFrame:
        """Return the observed DataFrame, for use in a single action that reads every row."""
        is_first_row = monotonically_increasing_id() % _IDS_PER_PARTITION == 0
        tagged_df = self._rows.withColumn(
            "_partition", when(is_first_row, spark_partition_id())
        )
        metrics = count("*").alias("rows"), collect_list("_partition").alias(
            "partitions"
        )
        return tagged_df.observe(self._observation, *metrics).drop("_partition")

    def total(self) -> int:
        """Return the total row count. The action must have finished with a non-empty result."""
        metrics = self._observation.get
        no_reruns = len(set(metrics["partitions"])) == len(metrics["partitions"])
        return metrics["rows"] if no_reruns else self._rows.count()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*null_cols).limit(0)


def union_all(dfs: list[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def with_literal_columns(rows: DataFrame, **labels: str) -> DataFrame:
    """Prepend a literal column for each entry in ``labels``."""
    return rows.select(*(lit(value).alias(name) for name, value in labels.items()), "*")


def sums(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in columns]
