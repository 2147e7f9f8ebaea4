"""Helpers for building small inputs and comparing results."""

import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from presslake.sources.tables import TABLE_SCHEMAS, table_path


def make_arrow_table(rows: Sequence[Mapping | tuple], schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Sequence[Mapping | tuple], schema: StructType | str
) -> DataFrame:
    """Build a DataFrame from rows and a StructType or DDL schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_bronze_row(**overrides: object) -> dict:
    """Build a valid synthetic bronze row with the given field overrides."""
    return {
        "article_id": "1",
        "title": "A title that is long enough",
        "description": "good growth",
        "url": "https://news.example/1",
        "source": "wire",
        "category": "health",
        "published_at": "2025-03-10T08:00:00Z",
        "ingested_at": "2025-03-10T09:00:00",
        "load_timestamp": datetime(2025, 3, 10, 9, 2),
        **overrides,
    }


def article(**overrides: object) -> dict:
    """Build a valid synthetic gold row with the given field overrides."""
    gold_defaults = {
        "published_at": datetime(2025, 3, 10, 8),
        "word_count": 2,
        "processing_date": date(2025, 3, 11),
        "sentiment_label": "POSITIVE",
        "sentiment_score": 0.75,
    }
    return make_bronze_row(**gold_defaults | overrides)


def write_tables(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            table_path(str(folder), name),
        )
    return str(folder)


def create_embedded_database() -> str:
    """Return the JDBC URL of a new in-memory Derby database in the test JVM (no server needed)."""
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over a folder of input tables."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(table_path(folder, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_values(df: DataFrame, column: Column | str) -> list:
    """Collect a column or column expression into a list, preserving row order."""
    return df.select(column).toArrow().column(0).to_pylist()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, comparing floats last to tolerate rounding errors."""
    table = result.toArrow() if isinstance(result, DataFrame) else result

    def sort_key(row: tuple) -> tuple:
        non_floats = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that rows match in any order, counting duplicates and allowing float summation error."""

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row)
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as DuckDB's result for ``sql``."""
    actual = df.toArrow()
    expected = run_sql(folder, sql)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_bytes_read(spark: SparkSession) -> int:
    """Return the total bytes a local session has read from files, excluding shuffle reads."""
    filesystem_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return sum(stats.getBytesRead() for stats in filesystem_stats)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration within a ``with`` block."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
