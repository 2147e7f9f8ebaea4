"""Additive partial aggregates over facts, from which all counts and means are derived.

Each row has grouping columns and the measures ``article_count``, ``score_count`` and
``score_units`` (the score sum in ten-thousandths). They can be computed from a stored fact table,
or directly from staging, which avoids materialising the fact table's fan-out duplicates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, isnull, size, struct, when

from presslake.functions.sentiment import (
    LABELS,
    SCORE_PLACES,
    label_counts,
    mean_score,
    rounded_mean_score,
)

MEASURES = ("article_count", "score_count", "score_units")


def aggregate_measures(df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the additive measures for each group."""
    # Use the widest decimal type that Spark still sums as 64-bit integers.
    score = col("sentiment_score").try_cast(f"decimal(8,{SCORE_PLACES})")
    return df.groupBy(*group_cols).agg(
        count("*").alias("article_count"),
        count(score).alias("score_count"),
        (F.sum(score) * 10**SCORE_PLACES).cast("long").alias("score_units"),
    )


def aggregate_fact_measures(staged: DataFrame, *group_cols: str) -> DataFrame:
    """Compute fact measures by source, category and ``group_cols`` in one scan of staging."""
    return apply_fanout(_aggregate_staged_measures(staged, *group_cols))


def apply_fanout(aggregates: DataFrame) -> DataFrame:
    """Scale staging measures to fact measures. The input grain must include source and category."""
    scaled_measures = {name: col(name) * col("copies") for name in MEASURES}
    weighted = aggregates.withColumn("copies", fanout_factor("source_name"))
    return weighted.withColumns(scaled_measures).drop("copies")


def fanout_factor(source_col: str) -> Column:
    """Return the number of fact rows per article, for input aggregated by source and category."""
    categories = collect_set(struct("category")).over(Window.partitionBy(source_col))
    return when(isnull(source_col), 1).otherwise(size(categories))


def aggregate_daily_trends(aggregates: DataFrame) -> DataFrame:
    """Roll up to article count, mean score and label counts per publish date and category."""
    mean = rounded_mean_score(F.sum("score_units"), F.sum("score_count"), SCORE_PLACES)
    return aggregates.groupBy("publish_date", "category").agg(
        F.sum("article_count").alias("article_count"),
        mean.alias("avg_sentiment_score"),
        *label_counts(*LABELS, weight=col("article_count")),
    )


def audit_fanout(staged: DataFrame) -> DataFrame:
    """Measure how much join fan-out inflates counts and shifts mean scores per day and category."""

    def weighted_sum(measure: str) -> Column:
        return F.sum(col(measure) * col("copies"))

    fact_mean = mean_score(weighted_sum("score_units"), weighted_sum("score_count"))
    return (
        _aggregate_staged_measures(staged, "publish_date")
        .withColumn("copies", fanout_factor("source_name"))
        .groupBy("publish_date", "category")
        .agg(
            F.sum("article_count").alias("staged_count"),
            weighted_sum("article_count").alias("fact_count"),
            (weighted_sum("article_count") / F.sum("article_count")).alias("inflation"),
            mean_score(F.sum("score_units"), F.sum("score_count")).alias(
                "staged_avg_score"
            ),
            fact_mean.alias("fact_avg_score"),
        )
    )


def _aggregate_staged_measures(staged: DataFrame, *group_cols: str) -> DataFrame:
    return aggregate_measures(
        staged.withColumnRenamed("source", "source_name"),
        "source_name",
        "category",
        *group_cols,
    )
