"""Shared helpers for document operators: isolate input columns and join findings back.

A document table has an integer ``doc_id`` and a ``text`` column. Both are nullable, ids need not
be unique, and additional columns are allowed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from presslake.operators.joins import LookupTable

ROW_KEY_TYPE = "struct<doc_id: long, text_hash: long>"


class Documents:
    """Documents with their extra columns renamed to avoid collisions with intermediate columns."""

    def __init__(self, docs: DataFrame):
        self._given = docs.columns
        self._working = [f"_input_{i}" for i in range(len(self._given))]
        for name in ("doc_id", "text"):
            if name not in self._given:
                raise ValueError(
                    f"documents need a column {name}, but have {self._given}"
                )
            self._working[self._given.index(name)] = name
        self.rows = docs.toDF(*self._working).withColumns(
            {"doc_id": col("doc_id").cast("long"), "text": col("text").cast("string")}
        )

    def restore(self, df: DataFrame, *result_cols: str) -> DataFrame:
        """Restore input column names and append ``result_cols``, dropping same-named inputs."""
        input_cols = [
            col(internal_name).alias(name)
            for internal_name, name in zip(self._working, self._given)
            if name.lower() not in result_cols
        ]
        return df.select(*input_cols, *result_cols)


def row_key() -> Column:
    """Build a key from ``doc_id`` and the text hash to distinguish rows with null or duplicate ids.

    The key is stable across task retries. Its type matches that of a stored key, so a join adds no
    cast that would hide its partitioning.
    """
    return struct("doc_id", xxhash64("text")).cast(ROW_KEY_TYPE).alias("row_key")


def join_findings(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Join documents to a narrow table with at most one row per ``row_key``.

    Findings are broadcast if their measured size is small, which avoids shuffling the texts.
    Otherwise a shuffle hash join is used, so the texts are never sorted or spilled.
    Documents already partitioned by ``row_key`` are not shuffled again.
    """
    lookup = LookupTable.measure(findings)
    strategy = "broadcast" if lookup.small else "shuffle_hash"
    keyed_df = docs if "row_key" in docs.columns else docs.select("*", row_key())
    return keyed_df.join(lookup.table.hint(strategy), "row_key", how)
