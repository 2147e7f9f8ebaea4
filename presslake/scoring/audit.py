"""Audits of gold-layer predictions: distribution, drift and agreement with a second scorer."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    date_add,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    percentile_approx,
    struct,
    when,
    zeroifnull,
)

from presslake.functions.sentiment import has_valid_score
from presslake.functions.times import week_start
from presslake.scoring.verdicts import Scorer, add_sentiment

SCORE_BINS = 16
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def label_distribution(gold: DataFrame) -> DataFrame:
    """Count articles per raw label, so that unexpected and null labels remain visible."""
    return gold.groupBy("sentiment_label").agg(count("*").alias("article_count"))


def build_confusion_matrix(gold: DataFrame, scorer: Scorer) -> DataFrame:
    """Build the confusion matrix of stored labels against labels predicted by ``scorer``."""
    rescored_df = add_sentiment(
        gold.select("description", col("sentiment_label").alias("stored_label")), scorer
    )
    stored_label_total = F.sum("article_count").over(Window.partitionBy("stored_label"))
    return (
        rescored_df.groupBy("stored_label", col("sentiment_label").alias("new_label"))
        .agg(count("*").alias("article_count"))
        .withColumn("stored_share", col("article_count") / stored_label_total)
    )


def score_quantiles(gold: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate score quantiles per category and label, with relative rank error ``1 / accuracy``."""
    approx_quantiles = percentile_approx(
        "sentiment_score", list(QUANTILES.values()), accuracy
    )
    return (
        gold.filter(has_valid_score())
        .groupBy("category", "sentiment_label")
        .agg(
            count("*").alias("score_count"),
            *(
                approx_quantiles[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def weekly_drift(gold: DataFrame, bins: int = SCORE_BINS) -> DataFrame:
    """Compute total variation distance between score histograms of consecutive processing weeks.

    A model change appears as a jump towards 1. Drift is null if the previous week has no scores.
    """
    score = col("sentiment_score").cast("double")
    histogram_df = (
        gold.filter(has_valid_score())
        .groupBy(
            week_start("processing_date").alias("week"),
            least(floor(score * bins), lit(bins - 1)).alias("bin"),
        )
        .agg(count("*").alias("count"), F.sum(score).alias("score_sum"))
    )
    # Emit each bin twice: for its own week and as the baseline for the following week.
    exploded_df = histogram_df.withColumn("days_on", explode(lit([0, 7])))
    is_current_week = col("days_on") == 0

    def collect_bin_counts(condition: Column) -> Column:
        return map_from_entries(collect_list(when(condition, struct("bin", "count"))))

    weekly_df = exploded_df.groupBy(
        date_add("week", "days_on").alias("week_start")
    ).agg(
        F.sum(when(is_current_week, col("count"))).alias("article_count"),
        F.sum(when(is_current_week, col("score_sum"))).alias("score_sum"),
        F.sum(when(~is_current_week, col("count"))).alias("count_before"),
        collect_bin_counts(is_current_week).alias("bins"),
        collect_bin_counts(~is_current_week).alias("bins_before"),
    )

    def compute_share_diff(
        _: Column, current_count: Column, previous_count: Column
    ) -> Column:
        current_share = zeroifnull(current_count) / col("article_count")
        return F.abs(current_share - zeroifnull(previous_count) / col("count_before"))

    share_diffs = map_values(map_zip_with("bins", "bins_before", compute_share_diff))
    return weekly_df.filter(isnotnull("article_count")).select(
        "week_start",
        "article_count",
        (col("score_sum") / col("article_count")).alias("avg_score"),
        (aggregate(share_diffs, lit(0.0), lambda acc, x: acc + x) / 2).alias("drift"),
    )
