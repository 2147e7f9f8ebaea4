"""Top-N row selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_no``.

    Spark applies the limit inside every input task before the shuffle, so a group of any size
    shuffles at most ``limit`` rows per task.
    """
    ranked_df = df.withColumn(
        "rank_no", row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked_df.filter(col("rank_no") <= limit)


def first_row_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, by, order, 1).drop("rank_no")
