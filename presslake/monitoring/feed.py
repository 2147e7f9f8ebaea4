"""Metrics for the polled feed: article counts, outages, turnover and ranking."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_position,
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from presslake.functions.rows import once
from presslake.functions.times import period_number
from presslake.ingest.feed import LISTING, is_sendable, parse_responses
from presslake.operators.sequences import with_nearest
from presslake.sources.scratch import checkpoint

RATE_LIMITED_STATUS = 429

# A producer's polls of one category form a series, which is sorted in blocks of ``_BLOCK_DURATION``.
_SERIES_KEYS = ("run_id", "category")
_ORDER_COLUMNS = ("fetched_at", "response_id")
_BLOCK_DURATION = timedelta(minutes=30)


def production_counts(responses: DataFrame) -> DataFrame:
    """Count failed polls and listed, skipped and sent articles per producer, cycle and category."""
    listed_count = zeroifnull(F.sum(array_size("articles")))
    sent_count = zeroifnull(F.sum(array_size(F.filter("articles", is_sendable))))
    return (
        parse_responses(responses, LISTING)
        .groupBy("run_id", "cycle_no", "category")
        .agg(
            count_if(isnull("articles")).alias("failed_responses"),
            listed_count.alias("listed"),
            (listed_count - sent_count).alias("skipped"),
            sent_count.alias("sent"),
        )
    )


def outages(responses: DataFrame) -> DataFrame:
    """Group consecutive failed polls into outages, keyed by the next successful poll."""
    polls = parse_responses(responses, LISTING).withColumn("failed", isnull("articles"))
    poll_key = struct(*_ORDER_COLUMNS)
    recovery = when(~col("failed"), poll_key)
    return (
        _with_nearest_in_series(polls, "recovery", recovery, following=True)
        .filter("failed")
        .groupBy(*_SERIES_KEYS, "recovery")
        .agg(
            F.min(poll_key).alias("first"),
            count("*").alias("failed_polls"),
            count_if(col("http_status") == RATE_LIMITED_STATUS).alias("rate_limited"),
        )
        .select(
            col("first.response_id").alias("first_response_id"),
            *_SERIES_KEYS,
            col("first.fetched_at").alias("started_at"),
            col("recovery.fetched_at").alias("recovered_at"),
            "failed_polls",
            "rate_limited",
        )
    )


def turnover(responses: DataFrame) -> DataFrame:
    """Count the URLs added and dropped between consecutive successful polls."""
    polls = (
        parse_responses(responses, LISTING)
        .filter(isnotnull("articles"))
        .withColumn("urls", array_distinct(F.filter("articles", is_sendable)["url"]))
    )
    previous_urls = coalesce("urls_before", array())
    return _with_nearest_in_series(polls, "urls_before", col("urls")).select(
        "response_id",
        "category",
        size("urls").cast("long").alias("url_count"),
        size(array_except("urls", previous_urls)).cast("long").alias("new_urls"),
        size(array_except(previous_urls, "urls")).cast("long").alias("dropped_urls"),
    )


def prominence(responses: DataFrame) -> DataFrame:
    """Compute each URL's best and mean position and the number of polls listing it, per category."""
    ranked_urls = transform(
        "articles", lambda article: when(is_sendable(article), article["url"])
    )
    position = array_position("urls", col("url"))
    return (
        parse_responses(responses, LISTING)
        .withColumn("urls", once(ranked_urls))
        .withColumn("url", explode(array_distinct(array_compact("urls"))))
        .groupBy("category", "url")
        .agg(
            count("*").alias("polls_listed"),
            F.min(position).cast("int").alias("best_place"),
            avg(position).alias("mean_place"),
            F.min("fetched_at").alias("first_listed"),
            F.max("fetched_at").alias("last_listed"),
        )
    )


def _with_nearest_in_series(
    polls: DataFrame, name: str, value: Column, following: bool = False
) -> DataFrame:
    return with_nearest(
        checkpoint(polls.drop("articles")),
        name,
        value,
        by=_SERIES_KEYS,
        order=_ORDER_COLUMNS,
        block=period_number(col("fetched_at"), _BLOCK_DURATION),
        following=following,
    )
