"""Outlet and author comparisons. Inputs are valid, deduplicated gold articles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    isnotnull,
    lit,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from presslake.functions.sentiment import (
    NEGATIVE,
    POSITIVE,
    has_valid_score,
    is_polar,
    label_counts,
    net_sentiment,
)
from presslake.functions.text import tidy
from presslake.functions.times import week_start
from presslake.ingest.producer import DEFAULTS
from presslake.operators.counting import sums
from presslake.operators.joins import join_lookup
from presslake.operators.ranking import top_n_per_group
from presslake.sources.scratch import checkpoint

LEADERBOARD_SIZE = 15


def scorecard(articles: DataFrame) -> DataFrame:
    """Summarize each outlet's article volume, coverage and net sentiment."""
    confidence = when(is_polar() & has_valid_score(), col("sentiment_score"))
    renamed = articles.withColumnRenamed("source", "source_name")
    daily_stats = renamed.groupBy("source_name", "category", "publish_date").agg(
        count("*").alias("article_count"),
        *label_counts(POSITIVE, NEGATIVE),
        count(confidence).alias("confidence_count"),
        F.sum(confidence).alias("confidence_sum"),
    )
    totals = daily_stats.groupBy("source_name").agg(
        *sums("article_count"),
        count_distinct("category").alias("category_count"),
        count_distinct("publish_date").alias("active_days"),
        *sums("positive_count", "negative_count", "confidence_sum", "confidence_count"),
    )
    return totals.select(
        "*",
        net_sentiment().alias("net_sentiment"),
        try_divide("confidence_sum", "confidence_count").alias("avg_confidence"),
    ).drop("confidence_sum", "confidence_count")


def weekly_league(articles: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top outlets by article count per week and category, with their prior-week rank.

    To avoid sorting the long tail, the previous rank is computed as one plus the number of outlets
    ranked higher. Each outlet is compared with at most ``size`` top outlets.
    """
    group_key = struct(week_start("publish_date").alias("week_start"), "category")
    counts = checkpoint(
        articles.filter(isnotnull("source"))
        .groupBy(group_key.alias("league"), col("source").alias("source_name"))
        .agg(count("*").alias("article_count"))
    )
    sort_key = struct((-col("article_count")).alias("deficit"), "source_name")
    top_outlets = checkpoint(top_n_per_group(counts, ["league"], [sort_key], size))
    totals = counts.groupBy("league").agg(F.sum("article_count").alias("league_count"))

    next_week_key = col("league").withField(
        "week_start", date_add("league.week_start", 7)
    )
    previous_week = counts.select(
        next_week_key.alias("league"), "source_name", sort_key.alias("standing")
    )
    returning_outlets = previous_week.join(
        top_outlets, ["league", "source_name"], "left_semi"
    )
    previous_sort_keys = previous_week.select("league", col("standing").alias("rival"))
    previous_ranks = (
        join_lookup(previous_sort_keys, returning_outlets, ["league"], "inner")
        .groupBy("league", "source_name")
        .agg(
            count_if(col("rival") <= col("standing")).cast("int").alias("previous_rank")
        )
    )
    return (
        top_outlets.join(totals, "league")
        .join(previous_ranks, ["league", "source_name"], "left")
        .select(
            "league.*",
            "rank_no",
            "source_name",
            "article_count",
            (col("article_count") / col("league_count")).alias("source_share"),
            "previous_rank",
        )
    )


def top_authors(articles: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the most published authors per category, crediting each comma-separated co-author."""
    placeholder_names = lit(["", DEFAULTS["author"]])
    names = array_except(transform(split("author", ","), tidy), placeholder_names)
    counts = (
        articles.withColumn("author_name", explode(names))
        .groupBy("category", "author_name")
        .agg(
            count("*").alias("article_count"),
            count_distinct("source").alias("source_count"),
        )
    )
    ranked = top_n_per_group(
        counts, ["category"], [desc("article_count"), "author_name"], size
    )
    return ranked.select(
        "category", "rank_no", "author_name", "article_count", "source_count"
    )
