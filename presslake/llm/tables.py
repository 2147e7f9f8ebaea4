"""Read corpus tables from a directory with one Parquet file or subdirectory per table."""

import os

from pyspark.sql import DataFrame, SparkSession

from presslake.sources.files import join_path, get_size_bytes
from presslake.sources.tables import table_path

# Typical size of a Parquet row group, which cannot be split across tasks.
UNSPLIT_BYTES = 128 << 20


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``pages``, ``conversations`` or ``benchmark`` with all its columns.

    Text is far more expensive to process than to read, so a table too small for Spark to split is
    repartitioned if it would leave most cores idle. Larger tables are never shuffled for this.
    """
    path = table_path(corpus_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    if (
        len(df.inputFiles()) < parallelism / 2
        and get_size_bytes(spark, path) <= UNSPLIT_BYTES
    ):
        return df.repartition(parallelism)
    return df


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer file's path. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return join_path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
