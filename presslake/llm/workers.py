"""Run this package's Python code on executors that do not have it installed."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

import presslake
from presslake.sources.files import qualify_path, write_new_atomically
from presslake.sources.scratch import new_folder

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def map_batches(
    rows: DataFrame,
    step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str | pa.Schema,
) -> DataFrame:
    """Apply ``step`` with ``mapInArrow``, shipping this package first so executors can import it."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(
        step, schema if isinstance(schema, str) else from_arrow_schema(schema)
    )


def ship_package(spark: SparkSession) -> None:
    """Distribute the package's sources to all current and future executors, once per application."""
    package_dir = Path(presslake.__file__).parent
    # If the package is not a directory, it was loaded from an archive that Spark already distributed.
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.write(module, module.relative_to(package_dir.parent))
    path = new_folder(spark, "sources") + ".zip"
    write_new_atomically(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(qualify_path(spark, path))
    _shipped_contexts.add(spark.sparkContext)
