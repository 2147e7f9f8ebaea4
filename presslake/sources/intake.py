"""Track which files of a layer an incremental job has processed.

Files are identified by name, which Spark never reuses. Tracking does not use timestamps, so it does
not matter when a file was written, when it became visible, or what dates its rows contain.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from presslake.sources import files
from presslake.sources.keyed_table import KeyedTable
from presslake.sources.layers import Layer


@dataclass(frozen=True)
class IncrementalInput:
    """The ``rows`` from files not yet ingested into a table, to be committed at ``position``.

    If a previously ingested file is missing, ``rebuilt`` is true and ``rows`` is the entire layer.
    """

    rows: DataFrame
    position: int
    rebuilt: bool

    @classmethod
    def begin(cls, table: KeyedTable, layer: Layer, path: str) -> Self:
        """Start an incremental load, saving a file manifest that takes effect on commit."""
        spark = table.spark
        last_position = table.position() or 0
        current_files, processed_files = layer.files(spark, path), set()
        if files.exists(spark, _manifest_path(table, last_position)):
            processed_files = set(
                files.read_text(spark, _manifest_path(table, last_position)).split("\n")
            ) - {""}
        files.write_text(
            spark, _manifest_path(table, last_position + 1), "\n".join(current_files)
        )
        rebuilt = not processed_files.issubset(current_files)
        pending_files = [
            name for name in current_files if rebuilt or name not in processed_files
        ]
        return cls(
            layer.read_files(spark, path, pending_files), last_position + 1, rebuilt
        )


def _manifest_path(table: KeyedTable, position: int) -> str:
    return files.join_path(table.path, "_inputs", f"{position:010d}")
