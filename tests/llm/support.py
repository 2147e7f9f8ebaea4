"""Helpers and small synthetic corpora for the training-data operator tests."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import make_arrow_table, make_df

DOCUMENT_SCHEMA = "doc_id long, text string"
BENCHMARK_ITEM_SCHEMA = "item_id long, text string"

# Column names that the operators use internally, plus some that are error-prone in any plan.
CLASHING_NAMES = (
    "row_key",
    "kept",
    "n_words",
    "line",
    "position",
    "count",
    "dropped",
    "score",
    "ids",
    "node",
    "set_key",
    "spans",
    "start",
    "item_id",
    "component_id",
    "_input_0",
    "_lane",
    "a.b",
    "Labels",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "one",
    "Ünï cödé 😀 ΟΔΟΣ İstanbul \u212aelvin no\u00a0break e\u0301 \u2028 \x85 \x1c end",
    "nul\x00inside and a back\\slash",
    "carriage\r\nreturns\r\ncarriage\r\n",
)


def words(seed: int, count: int) -> list[str]:
    """Generate random words that are almost always distinct."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzéß"
    return ["".join(rng.choices(letters, k=rng.randint(3, 11))) for _ in range(count)]


def random_sentence(seed: int, word_count: int) -> str:
    """Generate a sentence of random words."""
    return " ".join(words(seed, word_count)) + "."


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows."""
    return make_df(spark, list(rows), DOCUMENT_SCHEMA)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add each missing column in ``CLASHING_NAMES``, with its name as a literal value."""
    missing_columns = [name for name in CLASHING_NAMES if name not in df.columns]
    return df.select("*", *(lit(name).alias(name) for name in missing_columns))


def assert_preserves_columns(df: DataFrame) -> None:
    """Assert that a filter over ``with_clashing_columns`` passed every column through unchanged."""
    assert df.columns == ["doc_id", "text", *CLASHING_NAMES]
    assert {tuple(row[2:]) for row in df.collect()} == {CLASHING_NAMES}


def index_by_id(df: DataFrame) -> dict:
    """Collect the rows into a dict keyed by the first column."""
    return {row[0]: row for row in df.collect()}


def write_table(
    data_dir: Path,
    table_name: str,
    rows: Sequence[tuple],
    schema: str = DOCUMENT_SCHEMA,
) -> str:
    """Write a corpus table as Parquet and return its directory."""
    pq.write_table(
        make_arrow_table(rows, StructType.fromDDL(schema)),
        data_dir / f"{table_name}.parquet",
    )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a corpus table as row tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(data_dir: str, table_name: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over one corpus table."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_jvm_only(df: DataFrame) -> None:
    """Assert that no operator in the physical plan runs Python."""
    plan = get_physical_plan(df)
    assert not any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
