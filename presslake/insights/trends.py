"""Time-series trends. Inputs are valid, deduplicated gold articles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_distinct,
    desc,
    explode,
    greatest,
    grouping_id,
    lit,
    sqrt,
    zeroifnull,
)

from presslake.functions.sentiment import (
    LABELS,
    NEGATIVE,
    POSITIVE,
    label_counts,
    net_sentiment,
)
from presslake.functions.text import words
from presslake.functions.times import week_start
from presslake.operators.counting import sums
from presslake.operators.ranking import top_n_per_group
from presslake.operators.sequences import calendar_window

WEEK_DAYS = 7
BASELINE_DAYS = 14
SPIKE_DEVIATIONS = 3
TRENDING_WORDS = 10

# Aggregation levels of the week/category cube, indexed by ``grouping_id``.
GRAINS = ["week_category", "week", "category", "total"]


def rolling_mood(articles: DataFrame) -> DataFrame:
    """Compute daily and trailing seven-day net sentiment per category."""
    week_window = calendar_window(["category"], "publish_date", 1 - WEEK_DAYS, 0)
    week_count = F.sum("article_count").over(week_window)
    week_net_count = F.sum(col("positive_count") - col("negative_count")).over(
        week_window
    )
    return (
        articles.groupBy("category", "publish_date")
        .agg(F.count("*").alias("article_count"), *label_counts(POSITIVE, NEGATIVE))
        .select(
            "category",
            "publish_date",
            "article_count",
            net_sentiment().alias("net_sentiment"),
            week_count.alias("week_count"),
            (week_net_count / week_count).alias("week_net_sentiment"),
        )
    )


def weekly_totals(articles: DataFrame) -> DataFrame:
    """Count articles, sources and sentiment labels by week and category, with all subtotals."""
    week = week_start("publish_date").alias("week_start")
    per_source = articles.groupBy(week, "category", "source").agg(
        F.count("*").alias("article_count"), *label_counts(*LABELS)
    )
    totals = per_source.cube("week_start", "category").agg(
        lit(GRAINS)[grouping_id()].alias("grain"),
        *sums("article_count"),
        count_distinct("source").alias("source_count"),
        *sums("positive_count", "negative_count", "neutral_count"),
    )
    return totals.select("grain", *totals.drop("grain").columns)


def volume_spikes(
    articles: DataFrame, days: int = BASELINE_DAYS, threshold: float = SPIKE_DEVIATIONS
) -> DataFrame:
    """Return category-days whose article count has a z-score above ``threshold``.

    The baseline is the category's preceding ``days`` days, with missing days counted as zero. The
    standard deviation is floored at 1 so a few articles in a low-volume category are not flagged.
    """
    baseline_window = calendar_window(["category"], "publish_date", -days, -1)
    count = col("article_count").cast("decimal(13,0)")
    total = zeroifnull(F.sum(count).over(baseline_window))
    sum_squares = zeroifnull(F.sum(count * count).over(baseline_window))
    mean = total.cast("double") / days
    stddev = sqrt(sum_squares * days - total * total) / days
    z_score = (col("article_count") - mean) / greatest(stddev, lit(1.0))
    return (
        articles.groupBy("category", "publish_date")
        .agg(F.count("*").alias("article_count"))
        .select("*", mean.alias("baseline_mean"), z_score.alias("z_score"))
        .filter(F.round("z_score", 6) > threshold)
    )


def trending_words(articles: DataFrame, size: int = TRENDING_WORDS) -> DataFrame:
    """Return each day's top title words by lift over their daily rate in the preceding week.

    ``lift`` applies add-one smoothing to both daily rates so it stays finite for new words.
    """
    prior_week_window = calendar_window(["word"], "publish_date", -WEEK_DAYS, -1)
    lift = WEEK_DAYS * (col("article_count") + 1) / (col("prior_count") + WEEK_DAYS)
    scored_words = (
        articles.select(
            "publish_date", explode(array_distinct(words("title"))).alias("word")
        )
        .groupBy("publish_date", "word")
        .agg(F.count("*").alias("article_count"))
        .withColumn(
            "prior_count", zeroifnull(F.sum("article_count").over(prior_week_window))
        )
        .withColumn("lift", lift)
    )
    top_words = top_n_per_group(
        scored_words, ["publish_date"], [desc("lift"), "word"], size
    )
    return top_words.select(
        "publish_date", "rank_no", "word", "article_count", "prior_count", "lift"
    )
