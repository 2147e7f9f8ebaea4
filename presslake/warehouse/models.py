"""Warehouse models: a staging view, a source dimension, an article fact table and daily trends.

The dimension has one row per source *and category* but is joined on source alone. The join
therefore fans out each article to one row per category of its source, and every downstream metric
includes those duplicates. ``build_fact_articles_by_source`` is the variant without fan-out.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    count_distinct,
    explode_outer,
    isnotnull,
    lit,
    md5,
    struct,
    to_date,
    when,
)

from presslake.functions.sentiment import SCORE_TYPE
from presslake.operators.joins import join_lookup
from presslake.sources.stores import View
from presslake.warehouse.names import RAW_GOLD
from presslake.warehouse.tallies import aggregate_daily_trends, aggregate_measures

FACT_COLUMNS = (
    "article_id",
    "title",
    "description",
    "url",
    "author",
    "category",
    "word_count",
    "publish_date",
    "published_at",
    "processing_date",
    "sentiment_label",
    "sentiment_score",
    "source_key",
    "source_name",
)

STAGING = View(
    RAW_GOLD,
    (
        "md5(coalesce(url, concat(title, CAST(published_at AS STRING)))) AS article_id",
        "title",
        "description",
        "url",
        "source",
        "author",
        "category",
        "word_count",
        "published_at",
        "to_date(published_at) AS publish_date",
        "processing_date",
        "sentiment_label",
        f"try_cast(CAST(sentiment_score AS DOUBLE) AS {SCORE_TYPE}) AS sentiment_score",
    ),
    "title IS NOT NULL AND published_at IS NOT NULL",
)


def filter_valid_articles(gold: DataFrame) -> DataFrame:
    """Keep gold rows with a non-null title and publication time, and add ``publish_date``."""
    return gold.filter(STAGING.condition).withColumn(
        "publish_date", to_date("published_at")
    )


def stg_articles(gold: DataFrame) -> DataFrame:
    """Stage valid articles with a decimal score and a key stable across producer restarts."""
    return STAGING.of(gold)


def dim_sources(staged: DataFrame) -> DataFrame:
    """Return one row per source and category, with the source-level ``total_articles``."""
    per_category = staged.groupBy(
        col("source").alias("source_name"), "category"
    ).count()
    return per_category.select(
        md5("source_name").alias("source_key"),
        "source_name",
        "category",
        F.sum("count").over(Window.partitionBy("source_name")).alias("total_articles"),
    )


def count_articles_by_source(staged: DataFrame) -> DataFrame:
    """Return the article ``count`` for each non-null ``source``."""
    return staged.filter(isnotnull("source")).groupBy("source").count()


def fact_articles(staged: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each staged article once per matching dimension row, or once if it has no source.

    A source's dimension rows differ only in category, which is not selected from them. The lookup
    is reduced to one narrow row per source to stay broadcastable, and exploded after the join.
    """
    per_source = sources.groupBy(col("source_name").alias("source")).agg(
        count("*").cast("int").alias("copies"),
        F.max("total_articles").alias("total_articles"),
    )
    source_name = when(isnotnull("copies"), col("source"))
    return (
        join_lookup(staged, per_source, ["source"], counted_in="total_articles")
        .withColumns({"source_name": source_name, "source_key": md5(source_name)})
        .withColumn("copy", explode_outer(array_repeat(lit(True), col("copies"))))
        .select(*FACT_COLUMNS)
    )


def with_fanout_factor(staged: DataFrame) -> DataFrame:
    """Add ``copies``, the number of fact table rows that each staged article fans out to."""
    per_source = staged.groupBy("source").agg(
        count_distinct(struct("category")).alias("copies"), count("*").alias("articles")
    )
    weighted = join_lookup(staged, per_source, ["source"], counted_in="articles").drop(
        "articles"
    )
    return weighted.withColumn("copies", coalesce("copies", lit(1)))


def build_fact_articles_by_source(staged: DataFrame) -> DataFrame:
    """Return exactly one row per staged article, with its source's key and article count."""
    return (
        join_lookup(
            staged, count_articles_by_source(staged), ["source"], counted_in="count"
        )
        .withColumns({"source_key": md5("source"), "source_name": col("source")})
        .select(*FACT_COLUMNS, col("count").alias("source_articles"))
    )


def agg_daily_trends(facts: DataFrame) -> DataFrame:
    """Compute fact row count, mean score and label counts per publish date and category."""
    return aggregate_daily_trends(
        aggregate_measures(facts, "publish_date", "category", "sentiment_label")
    )
