"""Upserts and deletes on plain Parquet that write only changed rows instead of the whole table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit
from pyspark.sql.types import StructType

from presslake.functions.rows import null_safe_join_condition
from presslake.operators.counting import create_empty_df
from presslake.operators.ranking import first_row_per_group
from presslake.schemas import BOOLEAN, LONG, schema_of
from presslake.sources import files

REMOVED = "removed"
JUST_CHANGED = "just_changed"

# Commit markers are sharded into directories of this size, so finding the latest avoids a full listing.
MARKERS_PER_SHELF = 500


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as numbered Parquet commit directories.

    A row is current unless a later commit contains its key. A commit is visible only once its
    marker file exists, so a failed write leaves the table unchanged. The marker also records a
    ``position`` in the writer's input, which makes batch replays idempotent.

    To limit read amplification, every ``fold``-th commit compacts the commits since the previous
    compaction, every ``fold``-th compaction merges those in turn, and so on. Assumes a single writer.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    fold: int = 8

    def position(self) -> int | None:
        """Return the input position of the last commit, or None if there are no commits."""
        return self._last_commit()[1]

    def has_applied(self, position: int) -> bool:
        """Return whether the last commit was made at ``position``. Raise for an earlier position."""
        last_position = self.position()
        if last_position is not None and position < last_position:
            raise ValueError(
                f"{self.path} is at position {last_position}, past {position}; "
                "it belongs to another input or checkpoint"
            )
        return position == last_position

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later commits."""
        return self.read_marked().drop(JUST_CHANGED)

    def read_marked(self) -> DataFrame:
        """Return the current rows, with ``just_changed`` true for those the last commit upserted."""
        number, _ = self._last_commit()
        commits = self._live_commits(number)
        rows = self._load(commits).filter(~col(REMOVED))
        if len(commits) > 1:
            # An anti join on the keys allows predicate pushdown; a window would block it.
            newer_keys_df = self._load(commits[:-1]).select(*self.keys, "commit_no")
            is_superseded = null_safe_join_condition("row", "new", self.keys) & expr(
                "row.commit_no < new.commit_no"
            )
            rows = rows.alias("row").join(
                newer_keys_df.alias("new"), is_superseded, "left_anti"
            )
        return rows.select(
            *self.schema.names, (col("commit_no") == number).alias(JUST_CHANGED)
        )

    def read_within(self, condition: Column) -> DataFrame:
        """Return the current rows matching ``condition``, pushing it down to skip other files.

        No update or delete may make a row stop matching, or its stale version would be returned.
        """
        return self._current(lambda df: df.filter(condition))

    def lookup(
        self,
        keys_df: DataFrame,
        on: Sequence[str] | None = None,
        condition: Column | None = None,
    ) -> DataFrame:
        """Return the current rows matching ``keys_df`` on the key, or on the immutable columns ``on``.

        ``condition`` is a pushdown filter that all those rows satisfy, as in ``read_within``.
        """
        keys_df, join_condition = keys_df.alias("wanted"), null_safe_join_condition(
            "row", "wanted", on or self.keys
        )
        condition = lit(True) if condition is None else condition
        return self._current(
            lambda df: df.filter(condition)
            .alias("row")
            .join(keys_df, join_condition, "left_semi")
        )

    def commit(self, changes_df: DataFrame, position: int | None = None) -> None:
        """Upsert ``changes_df`` (one row per key), deleting rows whose optional ``removed`` is true.

        This is a no-op if the table is already at ``position``.
        """
        if position is not None and self.has_applied(position):
            return
        last_number, last_position = self._last_commit()
        number = last_number + 1
        rows = changes_df.select(
            *(col(column.name).cast(column.dataType) for column in self.schema),
            (col(REMOVED) if REMOVED in changes_df.columns else lit(False)).alias(
                REMOVED
            ),
            lit(number).cast("long").alias("commit_no"),
        )
        live_commits = self._live_commits(number)
        if to_compact := [
            commit
            for commit in self._live_commits(last_number)
            if commit not in live_commits
        ]:
            rows = self._newest(rows.unionByName(self._load(to_compact)))
        if live_commits == [number]:
            rows = rows.filter(~col(REMOVED))
        rows.write.parquet(self._folder(number), "overwrite")
        marker = (
            f"{number:010d}_{(last_position or 0) if position is None else position}"
        )
        files.touch(
            self.spark,
            files.join_path(self._markers(number // MARKERS_PER_SHELF), marker),
        )

    def superseded_folders(self) -> list[str]:
        """List commit directories superseded by compaction, which a retention policy may expire."""
        number, _ = self._last_commit()
        live_commits = set(self._live_commits(number))
        return [
            self._folder(commit)
            for commit in range(1, number)
            if commit not in live_commits
        ]

    def _folder(self, number: int) -> str:
        return files.join_path(self.path, f"commit-{number:010d}")

    def _markers(self, shard: int) -> str:
        return files.join_path(self.path, "_commits", f"{shard:08d}")

    def _last_commit(self) -> tuple[int, int | None]:
        """Return the last commit's number and position, skipping shards left empty by a crash."""
        last_shard = int(
            files.get_last_entry_name(
                self.spark, files.join_path(self.path, "_commits")
            )
            or -1
        )
        for shard in range(last_shard, -1, -1):
            if marker := files.get_last_entry_name(self.spark, self._markers(shard)):
                number, position = marker.split("_")
                return int(number), int(position)
        return 0, None

    def _live_commits(self, number: int) -> list[int]:
        """Return the commits that make up the table as of commit ``number``, newest first."""
        commits, span = [], 1
        while number:
            while number % (span * self.fold) == 0:
                span *= self.fold
            commits.append(number)
            number -= span
        return commits

    def _load(self, commits: list[int]) -> DataFrame:
        storage_schema = schema_of(self.schema, removed=BOOLEAN, commit_no=LONG)
        if not commits:
            return create_empty_df(self.spark, storage_schema)
        return self.spark.read.schema(storage_schema).parquet(
            *map(self._folder, commits)
        )

    def _current(self, narrow: Callable[[DataFrame], DataFrame]) -> DataFrame:
        commits = self._live_commits(self._last_commit()[0])
        filtered_df = narrow(self._load(commits))
        latest_df = self._newest(filtered_df) if len(commits) > 1 else filtered_df
        return latest_df.filter(~col(REMOVED)).select(*self.schema.names)

    def _newest(self, rows: DataFrame) -> DataFrame:
        return first_row_per_group(rows, self.keys, [desc("commit_no")])
