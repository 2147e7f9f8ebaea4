"""Producer job: publish polled feed articles to the raw news topic as keyed JSON messages."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    from_json,
    isnull,
    map_contains_key,
    md5,
    when,
)

from presslake.functions.times import format_iso_timestamp
from presslake.ingest.feed import ARTICLE_SOURCE, is_sendable, parse_responses
from presslake.ingest.messages import encode_records
from presslake.operators.counting import RowCounter
from presslake.schemas import CATEGORIES
from presslake.sources.topics import Topic

log = logging.getLogger(__name__)

# Default values for keys missing from the feed. Explicit nulls are preserved.
DEFAULTS = {"description": "", "author": "unknown", "publishedAt": ""}


@dataclass(frozen=True)
class PublishReport:
    """Response and message counts for one producer run."""

    responses: int
    failed_responses: int
    sent: int
    sent_per_category: dict[str, int]


def build_article_records(parsed: DataFrame) -> DataFrame:
    """Build one nine-field record per sendable article in the output of ``parse_responses``.

    The article ID is the MD5 of the URL, so it is deterministic across producers and restarts and
    the cleaner can deduplicate on it.
    """
    article = col("article")

    def get_or_default(key: str) -> Column:
        return when(map_contains_key(article, key), article[key]).otherwise(
            DEFAULTS[key]
        )

    return parsed.withColumn(
        "article", explode(F.filter("articles", is_sendable))
    ).select(
        md5(article["url"]).alias("article_id"),
        article["title"].alias("title"),
        get_or_default("description").alias("description"),
        article["url"].alias("url"),
        from_json(article["source"], ARTICLE_SOURCE)["name"].alias("source"),
        "category",
        get_or_default("author").alias("author"),
        get_or_default("publishedAt").alias("published_at"),
        format_iso_timestamp(col("fetched_at")).alias("ingested_at"),
    )


def publish(
    responses: DataFrame, topic: Topic, categories: Sequence[str] = CATEGORIES
) -> PublishReport:
    """Publish all sendable articles in one pass without a shuffle. Failed polls are only counted.

    The report breaks message counts down by ``categories`` and groups all others together.
    """
    polls, messages = RowCounter(), RowCounter()
    parsed = polls.watch(
        parse_responses(responses), parts={"failed": isnull("articles")}
    )
    records = messages.watch(
        build_article_records(parsed),
        parts={name: col("category") == name for name in categories},
    )
    topic.publish(encode_records(records))
    report = PublishReport(
        polls.total, polls.parts["failed"], messages.total, messages.breakdown
    )
    if report.failed_responses:
        log.warning("%d of %d polls failed", report.failed_responses, report.responses)
    log.info("sent %d messages: %s", report.sent, report.sent_per_category)
    return report
