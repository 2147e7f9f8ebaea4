"""Recover the missing publication timestamps that exclude silver articles from the marts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    isnull,
    lit,
    nullif,
    regexp_extract,
    when,
    zeroifnull,
)

from presslake.functions.text import tidy
from presslake.functions.times import interval, parse_published
from presslake.refine.silver import get_latest_records_with_counts, is_valid

# Alternative ISO 8601 formats sent by outlets. Groups: date, time, offset sign, hours and minutes.
LENIENT_TIMESTAMP_PATTERN = (
    r"\A\s*([1-9]\d{3}-\d\d-\d\d)"
    r"(?:[T ](\d\d:\d\d:\d\d)(?:\.\d+)?"
    r"(?:Z|([+-])([01]\d):([0-5]\d))?)?\s*\z"
)


def recover_published(bronze: DataFrame) -> DataFrame:
    """Return a best-effort timestamp and the ``method`` used for each undated silver article.

    ``other_format`` timestamps are truncated to seconds and converted to UTC, and ``date_only``
    values default to midnight. Otherwise, fall back to the earliest load time (``first_load``).
    """

    def extract_group(index: int) -> Column:
        return nullif(
            regexp_extract("published_at", LENIENT_TIMESTAMP_PATTERN, index), lit("")
        )

    date_part, time_part, sign, hours, minutes = map(extract_group, range(1, 6))
    offset_minutes = concat(sign, hours).cast("int") * 60 + concat(sign, minutes).cast(
        "int"
    )
    local_timestamp = concat_ws(" ", date_part, time_part).try_cast("timestamp_ntz")
    method = (
        when(isnull("stated"), "first_load")
        .when(time_part.isNull(), "date_only")
        .otherwise("other_format")
    )
    return (
        get_latest_records_with_counts(
            bronze, F.min("load_timestamp").alias("first_loaded")
        )
        .filter(is_valid() & parse_published("published_at").isNull())
        .withColumn(
            "stated",
            local_timestamp
            - zeroifnull(offset_minutes) * interval(timedelta(minutes=1)),
        )
        .select(
            "article_id",
            tidy("source").alias("source"),
            col("published_at").alias("published_text"),
            method.alias("method"),
            coalesce("stated", "first_loaded").alias("recovered_at"),
        )
    )
