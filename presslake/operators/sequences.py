"""Window operations over ordered groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    asc,
    desc,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    struct,
    unix_date,
    when,
)


def with_nearest(
    df: DataFrame,
    output_col: str,
    value: Column,
    *,
    by: Sequence[str],
    order: Sequence[str],
    block: Column,
    following: bool = False,
) -> DataFrame:
    """Add the nearest non-null ``value`` from a group's preceding (or following) rows.

    A plain ``lag`` sorts each group in one task. Here ``block`` splits each group into ranges,
    such as hours, and must be non-decreasing in ``order``. Each block is sorted independently,
    with a leading boundary row that carries over the last value from earlier blocks.

    ``df`` is read twice, so checkpoint it if it is expensive to compute.
    """
    direction, boundary_agg = (desc, min_by) if following else (asc, max_by)

    def last_non_null(window: WindowSpec) -> Column:
        preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return last("_value", ignorenulls=True).over(preceding_frame)

    tagged_df = df.withColumns({"_block": block, "_value": value, "_own": lit(True)})
    sort_key = when(isnotnull("_value"), struct(*order))
    boundary_df = (
        tagged_df.groupBy(*by, "_block")
        .agg(boundary_agg("_value", sort_key).alias("_value"))
        .withColumn(
            "_value",
            last_non_null(Window.partitionBy(*by).orderBy(direction("_block"))),
        )
        .withColumn("_own", lit(False))
    )
    block_window = Window.partitionBy(*by, "_block").orderBy(
        "_own", *map(direction, order)
    )
    return (
        tagged_df.unionByName(boundary_df, allowMissingColumns=True)
        .withColumn(output_col, last_non_null(block_window))
        .filter("_own")
        .drop("_block", "_value", "_own")
    )


def calendar_window(
    by: Sequence[str], date_col: str, start: int, end: int
) -> WindowSpec:
    """Return a range window from ``start`` to ``end`` calendar days relative to each row.

    Expects one row per group and day, so partition size is bounded by the number of days,
    regardless of how many records were aggregated.
    """
    return Window.partitionBy(*by).orderBy(unix_date(date_col)).rangeBetween(start, end)
