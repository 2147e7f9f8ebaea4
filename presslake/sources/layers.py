"""The lake's bronze, silver and gold layers, each partitioned by category."""

import re
import uuid
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, field, replace
from typing import Self
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from presslake import schemas
from presslake.operators.counting import RowCounter, create_empty_df
from presslake.sources import files
from presslake.sources.rewrites import (
    Rewrite,
    require_no_pending_rewrite,
    was_rewritten,
)
from presslake.sources.scratch import setting

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

MAX_ROWS_PER_FILE = 2_000_000
# Gzip files are not splittable, so each is limited to about one task's worth of rows.
MAX_ROWS_PER_GZIP_FILE = 250_000
MAX_OPEN_JSON_FILES = 64


@dataclass(frozen=True)
class Layer:
    """The schema and file format of a layer. An empty category reads back as null.

    Writers never repartition by category. Its low cardinality would send the whole layer to a few
    tasks; instead every task writes a file for each category it holds.

    If ``grows`` is true, each category may be subpartitioned by batch. Rewriting a batch replaces
    it, so multiple jobs can each append their rows exactly once.
    """

    schema: StructType
    file_format: str
    write_options: dict[str, str] = field(default_factory=dict)
    grows: bool = False
    rows_per_file: int = MAX_ROWS_PER_FILE

    def gzipped(self) -> Self:
        """Return a copy that writes gzip files. Readers accept a mix of plain and gzip files."""
        options = self.write_options | {"compression": "gzip"}
        return replace(
            self, write_options=options, rows_per_file=MAX_ROWS_PER_GZIP_FILE
        )

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read all rows of the layer stored at ``path``."""
        require_no_pending_rewrite(spark, path)
        return spark.read.load(path, self.file_format, self.schema).select(
            *self.schema.names
        )

    def files(self, spark: SparkSession, path: str) -> list[str]:
        """List the files that ``read`` would open, relative to ``path``."""
        root = files.strip_scheme_and_authority(spark, path)
        file_paths = (
            unquote(urlsplit(uri).path) for uri in self.read(spark, path).inputFiles()
        )
        return sorted(
            file_path.removeprefix(root).lstrip("/") for file_path in file_paths
        )

    def read_files(
        self, spark: SparkSession, path: str, names: Sequence[str]
    ) -> DataFrame:
        """Read a subset of the layer's ``files`` without listing or opening any others."""
        if not names:
            return create_empty_df(spark, self.schema)
        patterns = [
            files.join_path(path, re.sub(r"[][{}*?\\]", r"\\\g<0>", name))
            for name in names
        ]
        df = spark.read.load(patterns, self.file_format, self.schema, basePath=path)
        return df.select(*self.schema.names)

    def overwrite(self, df: DataFrame, path: str) -> int:
        """Overwrite the whole layer and return the number of rows written."""
        require_no_pending_rewrite(df.sparkSession, path)
        return self._write(df, path, "static")

    def overwrite_categories(self, df: DataFrame, path: str) -> int:
        """Overwrite only the category partitions present in ``df``.

        The old files remain until the new ones are complete, so ``df`` may be read from them.
        """
        return self._write(df, path, "dynamic")

    def append(self, df: DataFrame, path: str) -> int:
        """Append to the layer and return the number of rows written."""
        require_no_pending_rewrite(df.sparkSession, path)
        partition_by_batch = self.is_in_batches(df.sparkSession, path)
        return self._write(
            df, path, None, uuid.uuid4().hex if partition_by_batch else None
        )

    def write_batch(self, df: DataFrame, path: str, batch_name: str) -> int:
        """Write a named batch, replacing rows previously written under that name."""
        return self._write(df, path, "dynamic", batch_name)

    def is_in_batches(self, spark: SparkSession, path: str) -> bool:
        """Return whether new rows must be partitioned by batch to match the existing layout."""
        batch_glob = files.join_path(path, "category=*", "batch=*")
        return self.grows and (
            was_rewritten(spark, path) or files.glob_exists(spark, batch_glob)
        )

    def removal(self, spark: SparkSession, path: str) -> Rewrite:
        """Return a ``Rewrite`` that deletes rows by overwriting the layer with those retained."""

        def write(retained_df: DataFrame, _: int) -> int:
            return self._write(
                retained_df, path, "static", "kept" if self.grows else None
            )

        return Rewrite(spark, path, "removal", write)

    def stream_writer(self, df: DataFrame, path: str) -> DataStreamWriter:
        """Return a stream writer that appends each row exactly once."""
        return (
            df.select(*self.schema.names)
            .writeStream.format(self.file_format)
            .partitionBy("category")
            .options(
                path=path, maxRecordsPerFile=self.rows_per_file, **self.write_options
            )
        )

    def _write(
        self,
        df: DataFrame,
        path: str,
        overwrite_mode: str | None,
        batch_name: str | None = None,
    ) -> int:
        batch_columns = {} if batch_name is None else {"batch": lit(batch_name)}
        counter = RowCounter()
        with self._without_sorting(df.sparkSession):
            counter.watch(
                df.select(*self.schema.names).withColumns(batch_columns)
            ).write.save(
                path,
                self.file_format,
                "overwrite" if overwrite_mode else "append",
                partitionBy=["category", *batch_columns],
                maxRecordsPerFile=self.rows_per_file,
                partitionOverwriteMode=overwrite_mode or "static",
                **self.write_options,
            )
        return counter.total

    def _without_sorting(self, spark: SparkSession) -> AbstractContextManager:
        """Enable concurrent JSON file writers, one per category, to avoid a sort and spill.

        Each open Parquet file buffers a whole row group, so sorting is safer for that format.
        """
        if self.file_format != "json":
            return nullcontext()
        return setting(spark, OPEN_FILES_SETTING, str(MAX_OPEN_JSON_FILES))


BRONZE_LAYER = Layer(
    schemas.BRONZE,
    "json",
    {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
    grows=True,
)
# The same files, plus the per-message metadata added by quarantine jobs. JSON omits null fields.
TRACED_BRONZE_LAYER = replace(BRONZE_LAYER, schema=schemas.TRACED_BRONZE)
SILVER_LAYER = Layer(schemas.SILVER, "parquet")
GOLD_LAYER = Layer(schemas.GOLD, "parquet")
