"""Bronze-to-silver cleaning job: reduce raw records to one valid, normalised row per article."""

import logging
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    isnotnull,
    lit,
    octet_length,
    replace,
    trim,
)

from presslake.functions.rows import DedupOrder
from presslake.functions.text import (
    empty_to_null,
    is_non_empty,
    has_min_title_length,
    tidy,
    normalize_category,
)
from presslake.functions.times import parse_published
from presslake.operators.counting import ScanCounter
from presslake.operators.ranking import first_row_per_group
from presslake.schemas import SILVER
from presslake.sources.layers import SILVER_LAYER

log = logging.getLogger(__name__)

# Keep the latest record. The other fields are tie-breakers that make deduplication deterministic.
LATEST_RECORD = DedupOrder(
    "ingested_at",
    ("title", "description", "url", "source", "category", "author", "published_at"),
)
LATEST_CONTENT = DedupOrder("ingested_at", ("title", "description"))
LATEST_LISTING = DedupOrder(
    "ingested_at", ("title", "description", "source", "category")
)

WORD_COUNT_WITHOUT_DESCRIPTION = -1


@dataclass(frozen=True)
class CleanReport:
    """Counts of bronze rows read and silver rows written by the cleaning job."""

    rows_read: int
    rows_written: int


def utc_today() -> date:
    """Return the current UTC date, used as the default run date."""
    return datetime.now(UTC).date()


def is_valid() -> Column:
    """Return whether a raw record passes silver validation."""
    return has_min_title_length("title") & isnotnull("url")


def get_latest_records(df: DataFrame) -> DataFrame:
    """Return the latest raw record for each article ID, whether or not it is valid."""
    return first_row_per_group(
        _nullify_empty_category(df), ["article_id"], LATEST_RECORD.order()
    )


def get_latest_records_with_counts(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest record per article ID with a ``deliveries`` count and any ``aggregates``.

    Selects the same records as ``get_latest_records`` and also supports streaming DataFrames.
    """
    return (
        _nullify_empty_category(df)
        .withColumn("copy", LATEST_RECORD.key())
        .groupBy("article_id")
        .agg(F.min("copy").alias("copy"), count("*").alias("deliveries"), *aggregates)
        .select("*", *LATEST_RECORD.values("copy"))
        .drop("copy")
    )


def normalise(df: DataFrame, run_date: date) -> DataFrame:
    """Convert raw fields to the silver format, preserving all rows and other columns."""
    space_count = octet_length("description") - octet_length(
        replace("description", lit(" "))
    )
    return df.withColumns(
        {
            "title": trim("title"),
            "source": tidy("source"),
            "category": normalize_category("category"),
            "published_at": parse_published("published_at"),
            "word_count": coalesce(
                space_count + 1, lit(WORD_COUNT_WITHOUT_DESCRIPTION)
            ),
            "processing_date": lit(run_date.isoformat()).cast("date"),
        }
    )


def clean(bronze: DataFrame, run_date: date) -> DataFrame:
    """Deduplicate, validate and normalise bronze records into silver rows.

    Deduplication runs first, so an article is dropped if its latest record is invalid.
    """
    return normalise(get_latest_records(bronze).filter(is_valid()), run_date).select(
        *SILVER.names
    )


def run_cleaner(bronze: DataFrame, silver_path: str, run_date: date) -> CleanReport:
    """Rebuild the silver layer in one scan and one shuffle, counting bronze rows during the scan."""
    scan_counter = ScanCounter(bronze)
    rows_written = SILVER_LAYER.overwrite(
        clean(scan_counter.watch(), run_date), silver_path
    )
    # Spark may prune the stages upstream of an empty result, which discards their row counts.
    rows_read = scan_counter.total() if rows_written else bronze.count()
    log.info("cleaned %d bronze rows into %d silver rows", rows_read, rows_written)
    return CleanReport(rows_read, rows_written)


def filter_valid_url_and_title(bronze: DataFrame) -> DataFrame:
    """Return records with a non-empty URL and a title that meets the minimum length."""
    return bronze.filter(is_non_empty("url") & has_min_title_length("title"))


def best_copy_per_url(bronze: DataFrame) -> DataFrame:
    """Return the latest valid record for each URL, regardless of article ID.

    Invalid records are filtered out before deduplication, so they never supersede a valid one.
    """
    return (
        filter_valid_url_and_title(bronze)
        .withColumn("copy", LATEST_LISTING.key())
        .groupBy("url")
        .agg(
            F.min("copy").alias("copy"),
            count("*").alias("deliveries"),
            F.min("load_timestamp").alias("first_loaded"),
            F.max("load_timestamp").alias("last_loaded"),
        )
        .select(
            "url",
            trim("copy.title").alias("title"),
            "copy.description",
            tidy("copy.source").alias("source"),
            tidy("copy.category").alias("category"),
            "deliveries",
            "first_loaded",
            "last_loaded",
        )
    )


def _nullify_empty_category(df: DataFrame) -> DataFrame:
    # Bronze reads an empty category as null. Match that so records from the topic rank the same.
    return df.withColumn("category", empty_to_null("category"))
