"""Exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    exists,
    lit,
    shiftright,
    when,
)

from presslake.functions.rows import null_safe_join_condition

BUCKET_BITS = 16


def exact_percentiles(
    counts: DataFrame, by: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute nearest-rank percentiles of an integer column, one named column per percentile.

    ``counts`` has one row per group and value, with its frequency in ``count``. Spark's built-in
    exact percentiles collect a group's values in one task. This instead uses totals per bucket of
    65,536 consecutive values to locate each target rank, and sorts only those buckets.

    ``counts`` is read twice, so checkpoint it if it is expensive to compute.
    """
    counts = counts.withColumn("bucket", shiftright(value_col, BUCKET_BITS))
    group_window = Window.partitionBy(*by)
    buckets = (
        counts.groupBy(*by, "bucket")
        .agg(F.sum("count").alias("size"))
        .withColumn(
            "before", F.sum("size").over(group_window.orderBy("bucket")) - col("size")
        )
        .withColumn("total", F.sum("size").over(group_window))
    )

    def get_rank(percentile: int) -> Column:
        return call_function("div", col("total") * percentile + 99, lit(100))

    def is_in_bucket(rank: Column) -> Column:
        return (rank - col("before")).between(1, col("size"))

    target_buckets = buckets.filter(
        exists(array(*map(get_rank, percentiles.values())), is_in_bucket)
    )
    bucket_window = Window.partitionBy(*by, "bucket").orderBy(value_col)
    cumulative_count = col("before") + F.sum("count").over(bucket_window)

    def covers_percentile(percentile: int) -> Column:
        return (col("last_place") - get_rank(percentile)).between(0, col("count") - 1)

    return (
        counts.alias("counts")
        .join(
            target_buckets.alias("wanted"),
            null_safe_join_condition("counts", "wanted", [*by, "bucket"]),
        )
        .select("counts.*", "before", "total")
        .withColumn("last_place", cumulative_count)
        .groupBy(*by)
        .agg(
            *(
                F.min(when(covers_percentile(p), col(value_col))).alias(name)
                for name, p in percentiles.items()
            )
        )
    )
