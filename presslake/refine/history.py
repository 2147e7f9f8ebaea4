"""Article revision history as a type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    to_date,
    when,
)

from presslake.functions.rows import fingerprint
from presslake.operators.ranking import first_row_per_group
from presslake.refine.silver import LATEST_CONTENT, filter_valid_url_and_title
from presslake.scoring.verdicts import Scorer, add_sentiment
from presslake.sources.scratch import checkpoint
from presslake.sources.stores import Store, TableName

REVISIONS = TableName("analytics", "article_revisions")


def build_revision_history(bronze: DataFrame) -> DataFrame:
    """Return one row per URL and version. Reverting to earlier content creates a new version.

    A placeholder URL can heavily skew bronze, so no task sorts all records for a URL. Changes are
    detected within each day, then linked across days using one narrow row per URL and day.
    """
    changes = _find_intraday_changes(bronze)
    return (
        changes.join(_link_adjacent_days(changes), ["url", "day"])
        .filter((col("run_no") > 1) | ~col("continues"))
        .select(
            "url",
            (col("run_no") + col("version_offset")).cast("int").alias("version_no"),
            "title",
            "description",
            "valid_from",
            coalesce("next_in_day", "next_after_day").alias("valid_to"),
        )
    )


def store_revision_history(bronze: DataFrame, warehouse: Store) -> int:
    """Overwrite the warehouse's revisions table and return its row count."""
    return warehouse.write(build_revision_history(bronze), REVISIONS)


def find_sentiment_changes(revisions: DataFrame, scorer: Scorer) -> DataFrame:
    """Return the versions whose sentiment label differs from the previous version's.

    These articles would have stale sentiment if scored only once. Articles that were never revised
    are filtered out before scoring.
    """
    revised = revisions.filter((col("version_no") > 1) | isnotnull("valid_to"))
    scored = checkpoint(
        add_sentiment(revised, scorer).selectExpr(
            "url", "version_no", "valid_from", "sentiment_label AS new_label"
        )
    )
    previous = scored.selectExpr(
        "url", "version_no + 1 AS version_no", "new_label AS old_label"
    )
    return (
        scored.join(previous, ["url", "version_no"])
        .filter(col("new_label") != col("old_label"))
        .select("url", "version_no", "valid_from", "old_label", "new_label")
    )


def _find_intraday_changes(bronze: DataFrame) -> DataFrame:
    """Return the first row per URL and day, plus each later row that changes the content."""
    deduplicated = (
        first_row_per_group(
            filter_valid_url_and_title(bronze),
            ["url", "load_timestamp"],
            LATEST_CONTENT.order(),
        )
        .select(
            "url", col("load_timestamp").alias("valid_from"), "title", "description"
        )
        .withColumn("day", to_date("valid_from"))
        # Filter explicitly so both sides of the later join get the same plan and reuse shuffles.
        .filter(isnotnull("day"))
    )
    intraday_window = Window.partitionBy("url", "day").orderBy("valid_from")
    content = struct("title", "description")
    return (
        deduplicated.withColumn(
            "repeated", content.eqNullSafe(lag(content).over(intraday_window))
        )
        .filter(~col("repeated"))
        .select(
            *deduplicated.columns,
            row_number().over(intraday_window).alias("run_no"),
            lead("valid_from").over(intraday_window).alias("next_in_day"),
        )
    )


def _link_adjacent_days(changes: DataFrame) -> DataFrame:
    """Return one row per URL and day for linking versions across days.

    Each row has a flag for whether the day starts with the previous observed day's content, the
    day's version offset, and the time of the first change on a later day.
    """
    content_hash = fingerprint(["title", "description"])
    daily_summary = changes.groupBy("url", "day").agg(
        count("*").alias("runs"),
        min_by(content_hash, "run_no").alias("opening"),
        max_by(content_hash, "run_no").alias("closing"),
        F.min("valid_from").alias("first_start"),
        F.min("next_in_day").alias("second_start"),
    )
    window_asc = Window.partitionBy("url").orderBy("day")
    window_desc = Window.partitionBy("url").orderBy(desc("day"))
    new_version_count = col("runs") - col("continues").cast("int")
    first_change_at = when(col("continues"), col("second_start")).otherwise(
        col("first_start")
    )
    return daily_summary.withColumn(
        "continues", col("opening").eqNullSafe(lag("closing").over(window_asc))
    ).select(
        "url",
        "day",
        "continues",
        (F.sum(new_version_count).over(window_asc) - col("runs")).alias(
            "version_offset"
        ),
        F.min(first_change_at)
        .over(window_desc.rowsBetween(Window.unboundedPreceding, -1))
        .alias("next_after_day"),
    )
