"""Incremental merges from bronze into silver that produce the same rows as a full rebuild."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, when

from presslake.functions.rows import null_safe_join_condition
from presslake.operators.merging import DELETE, KEEP, merge_action
from presslake.refine.silver import (
    LATEST_RECORD,
    is_valid,
    get_latest_records,
    normalise,
)
from presslake.schemas import BOOLEAN, SILVER, TEXT, schema_of
from presslake.sources.intake import IncrementalInput
from presslake.sources.keyed_table import JUST_CHANGED, KeyedTable
from presslake.sources.layers import BRONZE_LAYER, SILVER_LAYER
from presslake.sources.scratch import cached

# Raw values that cleaning alters or drops, stored so that later records can be ranked against them.
_RAW_SCHEMA = schema_of(
    ingested_at=TEXT, title=TEXT, source=TEXT, category=TEXT, published_at=TEXT
)
_STORED_SCHEMA = schema_of(SILVER, raw=_RAW_SCHEMA, live=BOOLEAN, merge_action=TEXT)


class MergedSilver:
    """A silver table that supports inserts, updates and deletes.

    It stores the latest record for each article ID. If that record is invalid, it is kept as a
    soft-deleted row so that an older, late-arriving valid record cannot restore the article.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, _STORED_SCHEMA, ["article_id"])

    def read(self) -> DataFrame:
        """Return the current silver rows, excluding soft-deleted ones."""
        return self.table.read().filter("live").select(*SILVER.names)

    def last_merge(self) -> DataFrame:
        """Return current rows and newly deleted IDs with their action from the last ``merge``."""
        action = when(col(JUST_CHANGED), col("merge_action")).when(col("live"), KEEP)
        value_columns = [
            when(col("live"), col(name)).alias(name) for name in SILVER.names[1:]
        ]
        return (
            self.table.read_marked()
            .filter(col("live") | (action == DELETE))
            .select(action.alias("merge_action"), "article_id", *value_columns)
        )

    def merge(
        self, bronze: DataFrame, run_date: date, position: int | None = None
    ) -> None:
        """Merge bronze rows into silver. The merge is idempotent and order-independent."""
        latest = get_latest_records(bronze)
        if self.table.position() is None:
            self.store_winners(latest, run_date, position)
            return
        with cached(_to_stored_rows(latest, run_date)) as incoming:
            self.table.commit(
                _select_upserts(incoming, self.table.lookup(incoming)), position
            )

    def merge_from_layer(self, bronze_path: str, run_date: date) -> None:
        """Read and ``merge`` only the bronze files that no earlier run has processed.

        The changes and the list of processed files are committed atomically, so an interrupted
        run is safe to retry.
        """
        batch = IncrementalInput.begin(self.table, BRONZE_LAYER, bronze_path)
        self.merge(batch.rows, run_date, batch.position)

    def store_winners(
        self, records: DataFrame, run_date: date, position: int | None
    ) -> None:
        """Upsert raw records known to supersede all earlier ones, without reading the table."""
        self.table.commit(_to_stored_rows(records, run_date), position)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Read silver from ``path``, whether it is fully rebuilt or incrementally merged."""
    merged = MergedSilver(spark, path)
    return (
        SILVER_LAYER.read(spark, path)
        if merged.table.position() is None
        else merged.read()
    )


def _to_stored_rows(records: DataFrame, run_date: date) -> DataFrame:
    flagged = records.withColumns(
        {"raw": struct(*_RAW_SCHEMA.names), "live": is_valid()}
    )
    action = merge_action(lit(False), col("live"), lit(False))
    return (
        normalise(flagged, run_date)
        .withColumn("merge_action", action)
        .select(*_STORED_SCHEMA.names)
    )


def _with_rank(stored: DataFrame) -> DataFrame:
    row_struct = struct("*").alias("row")
    raw = stored.select(
        "article_id", row_struct, "description", "url", "author", "raw.*"
    )
    return raw.select("article_id", "row", LATEST_RECORD.key().alias("rank"))


def _select_upserts(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return incoming rows that are new or supersede the existing row, with their merge action."""
    new_values = struct([f"new.row.{name}" for name in SILVER.names])
    old_values = struct([f"old.row.{name}" for name in SILVER.names])
    action = merge_action(
        col("old.row.live").eqNullSafe(True),
        col("new.row.live"),
        new_values == old_values,
    )
    return (
        _with_rank(incoming)
        .alias("new")
        .join(
            _with_rank(existing).alias("old"),
            null_safe_join_condition("new", "old", ["article_id"]),
            "left",
        )
        .filter(isnull("old.rank") | (col("new.rank") < col("old.rank")))
        .select(col("new.row").withField("merge_action", action).alias("row"))
        .select("row.*")
    )
