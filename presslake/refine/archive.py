"""Archive of each article's current content and sentiment, keyed by URL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull, lit, struct, trim, when

from presslake.operators.merging import INSERT, KEEP, merge_action
from presslake.operators.ranking import first_row_per_group
from presslake.refine.silver import LATEST_CONTENT, is_valid
from presslake.schemas import BOOLEAN, SENTIMENT, TEXT, schema_of
from presslake.scoring.verdicts import Scorer, add_sentiment
from presslake.sources.keyed_table import JUST_CHANGED, KeyedTable
from presslake.sources.scratch import cached

_CONTENT_SCHEMA = schema_of(
    url=TEXT, merge_action=TEXT, title=TEXT, description=TEXT, needs_scoring=BOOLEAN
)
ARCHIVE = schema_of(_CONTENT_SCHEMA, SENTIMENT)


class UrlArchive:
    """A table with one row per URL. Sentiment is preserved until the description changes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, ARCHIVE, ["url"])

    def load(self, gold: DataFrame) -> None:
        """Load the most recently processed gold row for each URL."""
        latest = first_row_per_group(
            gold.filter(isnotnull("url")),
            ["url"],
            [desc("processing_date"), "article_id"],
        )
        self.table.commit(
            latest.withColumns(
                {"merge_action": lit(INSERT), "needs_scoring": lit(False)}
            )
        )

    def merge(self, bronze: DataFrame) -> None:
        """Upsert new and changed articles by URL. Merging the same rows again is a no-op."""
        latest = first_row_per_group(
            bronze.filter(is_valid()), ["url"], LATEST_CONTENT.order()
        )
        normalized = latest.select("url", trim("title").alias("title"), "description")
        is_matched = isnotnull("held")
        same_description = is_matched & col("description").eqNullSafe(
            col("held.description")
        )
        is_unchanged = same_description & col("title").eqNullSafe(col("held.title"))
        reusable_row = when(same_description, col("held"))
        with cached(normalized) as incoming:
            existing = self.table.lookup(incoming).select(
                "url", struct("*").alias("held")
            )
            merged = incoming.join(existing, "url", "left").select(
                *incoming.columns,
                merge_action(is_matched, lit(True), is_unchanged).alias("merge_action"),
                (~same_description | col("held.needs_scoring")).alias("needs_scoring"),
                *(reusable_row[name].alias(name) for name in SENTIMENT.names),
            )
            self.table.commit(merged.filter(col("merge_action") != KEEP))

    def score_pending(self, scorer: Scorer) -> None:
        """Score the rows that earlier merges flagged with ``needs_scoring``."""
        scored = add_sentiment(self.table.read().filter("needs_scoring"), scorer)
        self.table.commit(scored.withColumn("needs_scoring", lit(False)))

    def read(self) -> DataFrame:
        """Return every row with its merge action from the latest commit."""
        action = when(col(JUST_CHANGED), col("merge_action")).otherwise(KEEP)
        return (
            self.table.read_marked()
            .withColumn("merge_action", action)
            .drop(JUST_CHANGED)
        )
