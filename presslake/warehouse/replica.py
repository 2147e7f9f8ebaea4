"""Sync jobs: copy warehouse tables to the replica that serves the dashboard."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, struct

from presslake.functions.rows import content_checksums, null_safe_join_condition
from presslake.operators.counting import RowCounter, with_literal_columns, union_all
from presslake.operators.merging import KEEP, merge_action
from presslake.sources.scratch import checkpoint, scratch_table
from presslake.sources.stores import Store, TableName
from presslake.warehouse import names

log = logging.getLogger(__name__)

SERVED_TABLES = (
    names.RAW_GOLD,
    names.DIM_SOURCES,
    names.FACT_ARTICLES,
    names.DAILY_TRENDS,
)


class SyncError(RuntimeError):
    """The replica differs from the warehouse after a sync."""


def sync_tables(
    warehouse: Store, replica: Store, tables: Sequence[TableName] = SERVED_TABLES
) -> DataFrame:
    """Overwrite each table in the replica, and return its ``source_rows`` and ``replica_rows``.

    Source rows are counted during the write and replica rows after it. The counts must match.
    """
    _require_separate_replica(warehouse, replica)
    count_dfs = []
    for table in tables:
        counter = RowCounter()
        replica.write(counter.watch(warehouse.read(table)), table)
        log.info("copied %d rows of %s", counter.total, table)
        source_rows = lit(counter.total).cast("long").alias("source_rows")
        count_df = replica.count(table).select(
            source_rows, col("row_count").alias("replica_rows")
        )
        count_dfs.append(
            with_literal_columns(
                count_df, schema_name=table.schema, table_name=table.name
            )
        )
    row_counts = checkpoint(union_all(count_dfs))
    if mismatches := row_counts.filter("source_rows != replica_rows").collect():
        raise SyncError(f"row counts differ after the sync: {mismatches}")
    return row_counts


def differences(
    source_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    report_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the keys where source and target differ, with the ``sync_action`` to reconcile each.

    A key may have multiple rows, including duplicates. Only keys and checksums are shuffled. The
    ``wanted`` (source) and ``held`` (target) structs contain the minimum of each column in
    ``report_cols``, and are null where the key is missing from that side.
    """

    def checksum_by_key(df: DataFrame, side: str) -> DataFrame:
        checksums = struct(*content_checksums(source_df.columns)).alias("content")
        min_values = (F.min(name).alias(name) for name in report_cols)
        return df.groupBy(struct(*keys).alias("key")).agg(
            struct(checksums, *min_values).alias(side)
        )

    action = merge_action(
        isnotnull("held"), isnotnull("wanted"), expr("held.content = wanted.content")
    )
    return (
        checksum_by_key(source_df, "wanted")
        .join(checksum_by_key(target_df, "held"), "key", "full")
        .select("key.*", action.alias("sync_action"), "wanted", "held")
        .filter(col("sync_action") != KEEP)
    )


def sync_changes(
    warehouse: Store,
    replica: Store,
    table: TableName,
    keys: Sequence[str],
    report_cols: Sequence[str] = (),
) -> DataFrame:
    """Sync only the rows of changed keys to the replica, and return the ``differences``.

    The table must already exist in the replica. Changes are verified by comparing table checksums.
    """
    _require_separate_replica(warehouse, replica)
    source_df = warehouse.read(table)
    diff_df = scratch_table(
        differences(source_df, replica.read(table), keys, report_cols), "differences"
    )
    if not diff_df.isEmpty():
        changed_keys = diff_df.select(*keys)
        join_condition = null_safe_join_condition("row", "change", keys)
        changed_rows = source_df.alias("row").join(
            changed_keys.alias("change"), join_condition, "left_semi"
        )
        replica.replace_keys(table, changed_keys, changed_rows)
        checksums = content_checksums(source_df.columns)
        if (
            source_df.agg(*checksums).first()
            != replica.read(table).agg(*checksums).first()
        ):
            raise SyncError(f"{table} still differs from the warehouse's")
    return diff_df


def _require_separate_replica(warehouse: Store, replica: Store) -> None:
    if replica == warehouse:
        raise ValueError("the replica must lie apart from the warehouse")
