"""Crash-safe overwrites of a table with rows derived from that same table.

The new rows are first staged in the shared directory, and their location is recorded in a journal.
Only then is the table overwritten. If the overwrite is interrupted, the next run finds the journal
entry and writes the staged rows again. Until then, other readers and writers raise an error.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from presslake.sources import files
from presslake.sources.scratch import temporary_folder

_DONE_SUFFIX = ".done"


class UnfinishedRewriteError(RuntimeError):
    """A job was interrupted while rewriting a table and must be rerun before the table is used."""


@dataclass(frozen=True)
class Rewrite:
    """A table rewrite performed by ``job``, with its journal stored next to ``path``.

    ``write`` receives the staged rows and the rewrite's sequence number. It must be idempotent.
    """

    spark: SparkSession
    path: str
    job: str
    write: Callable[[DataFrame, int], object]

    def finish(self) -> None:
        """Complete a rewrite that this job left unfinished, if there is one."""
        if (entry := _read_pending_entry(self.spark, self.path)) and entry[
            "job"
        ] == self.job:
            self._apply(self.spark.read.parquet(entry["staged"]), entry["number"])

    def run(self, df: DataFrame) -> None:
        """Stage ``df``, which may be read from the table itself, then write it to the table."""
        require_no_pending_rewrite(self.spark, self.path)
        last_entry_name = (
            files.get_last_entry_name(self.spark, _journal_path(self.path)) or "0"
        )
        seq_num = int(last_entry_name.removesuffix(_DONE_SUFFIX)) + 1
        with temporary_folder(self.spark, "staged") as staging_path:
            df.write.parquet(staging_path, compression="zstd")
            entry = json.dumps(
                {"job": self.job, "number": seq_num, "staged": staging_path}
            )
            files.write_new_atomically(
                self.spark, _entry_path(self.path, seq_num), entry.encode()
            )
            self._apply(
                self.spark.read.schema(df.schema).parquet(staging_path), seq_num
            )

    def _apply(self, staged_df: DataFrame, seq_num: int) -> None:
        self.write(staged_df, seq_num)
        files.touch(self.spark, _entry_path(self.path, seq_num) + _DONE_SUFFIX)


def require_no_pending_rewrite(spark: SparkSession, path: str) -> None:
    """Raise ``UnfinishedRewriteError`` if the table has a pending rewrite."""
    if entry := _read_pending_entry(spark, path):
        raise UnfinishedRewriteError(
            f"a {entry['job']} of {path} was cut short; run it again"
        )


def was_rewritten(spark: SparkSession, path: str) -> bool:
    """Return whether any job has ever run a journaled rewrite of the table."""
    return files.exists(spark, _journal_path(path))


def _journal_path(path: str) -> str:
    # Stored next to the table, since an overwrite deletes everything in the table directory.
    return f"{files.join_path(path)}.rewrites"


def _entry_path(path: str, seq_num: int) -> str:
    return files.join_path(_journal_path(path), f"{seq_num:010d}")


def _read_pending_entry(spark: SparkSession, path: str) -> dict | None:
    last_entry_name = files.get_last_entry_name(spark, _journal_path(path))
    if last_entry_name is None or last_entry_name.endswith(_DONE_SUFFIX):
        return None
    return json.loads(
        files.read_text(spark, files.join_path(_journal_path(path), last_entry_name))
    )
