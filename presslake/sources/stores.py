"""Table storage backends for the warehouse and its replica: file system, Spark catalog or JDBC."""

import json
import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import asdict, dataclass, field
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, lit, percentile, unix_date
from pyspark.sql.types import (
    DateType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from presslake.functions.rows import null_safe_join_condition
from presslake.operators.counting import RowCounter
from presslake.sources.files import join_path, read_text, write_text
from presslake.sources.scratch import checkpoint

_CATALOG_PREFIX = "catalog:"
_DATETIME_TYPES = DateType | TimestampNTZType | TimestampType


@dataclass(frozen=True)
class TableName:
    """A table's schema and name. Both are plain identifiers, as they end up in SQL and paths."""

    schema: str
    name: str

    def __post_init__(self) -> None:
        for part in (self.schema, self.name):
            if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", part):
                raise ValueError(f"{part!r} is not a plain identifier")

    @classmethod
    def parse(cls, qualified_name: str) -> "TableName":
        """Parse a table name of the form ``schema.name``."""
        schema, _, name = qualified_name.partition(".")
        return cls(schema, name)

    def __str__(self) -> str:
        return f"{self.schema}.{self.name}"


@dataclass(frozen=True)
class View:
    """A view that selects ``columns`` from a table filtered by ``condition``, both in Spark SQL."""

    table: TableName
    columns: Sequence[str]
    condition: str

    def of(self, df: DataFrame) -> DataFrame:
        """Apply the view's filter and projection to ``df``."""
        return df.filter(self.condition).selectExpr(*self.columns)


class Store(ABC):
    """A storage backend for named tables."""

    spark: SparkSession

    @abstractmethod
    def read(self, table: TableName) -> DataFrame:
        """Read all rows of a table."""

    def count(self, table: TableName) -> DataFrame:
        """Return a single row with the table's ``row_count``, without loading the table's data."""
        return self.read(table).agg(_row_count())

    def write(self, df: DataFrame, table: TableName, mode: str = "overwrite") -> int:
        """Write a table, creating its schema if needed, and return the number of rows written."""
        if mode not in ("overwrite", "append", "error"):
            raise ValueError(f"mode must be overwrite, append or error, not {mode!r}")
        counter = RowCounter()
        self._save(counter.watch(df), table, mode)
        return counter.total

    def replace_keys(self, table: TableName, keys_df: DataFrame, df: DataFrame) -> None:
        """Delete the rows whose key is in ``keys_df`` and insert ``df``.

        Parquet files are immutable, so the unchanged rows are rewritten along with the new ones.
        """
        join_condition = null_safe_join_condition("held", "changed", keys_df.columns)
        unchanged_df = (
            self.read(table)
            .alias("held")
            .join(keys_df.alias("changed"), join_condition, "left_anti")
        )
        self._save(checkpoint(unchanged_df.unionByName(df)), table, "overwrite")

    def create_view(self, name: TableName, view: View) -> None:
        """Create a persistent view. It is not materialized, so it reflects reloads of its table."""
        self._save_definition(name, json.dumps(asdict(view)))

    def read_view(self, name: TableName) -> DataFrame:
        """Read the current rows of a view."""
        definition = json.loads(self._load_definition(name))
        view = View(**definition | {"table": TableName(**definition["table"])})
        return view.of(self.read(view.table))

    @abstractmethod
    def _save(self, df: DataFrame, table: TableName, mode: str) -> None: ...

    def _save_definition(self, name: TableName, definition: str) -> None:
        one_row_df = self.spark.range(1, numPartitions=1)
        self._save(
            one_row_df.select(lit(definition).alias("view_definition")),
            name,
            "overwrite",
        )

    def _load_definition(self, name: TableName) -> str:
        return self.read(name).first().view_definition


@dataclass(frozen=True)
class FolderStore(Store):
    """Parquet tables at ``root/schema/name``.

    ``external`` tables, such as the lake's gold layer, are read in place and never written.
    """

    spark: SparkSession
    root: str
    external: Mapping[TableName, DataFrame] = field(default_factory=dict)

    def read(self, table: TableName) -> DataFrame:
        if table in self.external:
            return self.external[table]
        return self.spark.read.parquet(join_path(self.root, table.schema, table.name))

    def count(self, table: TableName) -> DataFrame:
        if table in self.external:
            return super().count(table)
        # Passing an empty schema avoids a schema inference job.
        reader = self.spark.read.schema(StructType())
        return reader.parquet(join_path(self.root, table.schema, table.name)).agg(
            _row_count()
        )

    def _save(self, df: DataFrame, table: TableName, mode: str) -> None:
        if table in self.external:
            raise ValueError(f"{table} is an external table")
        df.write.parquet(join_path(self.root, table.schema, table.name), mode)

    def _save_definition(self, name: TableName, definition: str) -> None:
        write_text(
            self.spark,
            join_path(self.root, name.schema, f"{name.name}.view"),
            definition,
        )

    def _load_definition(self, name: TableName) -> str:
        return read_text(
            self.spark, join_path(self.root, name.schema, f"{name.name}.view")
        )


@dataclass(frozen=True)
class CatalogStore(Store):
    """Tables and views in Spark's catalog.

    ``prefix`` is prepended to each schema name, e.g. ``lake.`` or ``replica_``. New schemas are
    stored under ``root`` if it is set, otherwise in Spark's warehouse directory.
    """

    spark: SparkSession
    prefix: str = ""
    root: str | None = None

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9_.]*", self.prefix):
            raise ValueError(f"{self.prefix!r} is not the start of a plain identifier")

    def read(self, table: TableName) -> DataFrame:
        name = f"{self.prefix}{table}"
        # The cached file listing is stale if another session has overwritten the table.
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def create_view(self, name: TableName, view: View) -> None:
        self._create_schema(name.schema)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.prefix}{name} AS SELECT {', '.join(view.columns)} "
            f"FROM {self.prefix}{view.table} WHERE {view.condition}"
        )

    def read_view(self, name: TableName) -> DataFrame:
        return self.read(name)

    def _save(self, df: DataFrame, table: TableName, mode: str) -> None:
        self._create_schema(table.schema)
        df.write.saveAsTable(f"{self.prefix}{table}", mode=mode)

    def _create_schema(self, schema: str) -> None:
        statement = f"CREATE SCHEMA IF NOT EXISTS {self.prefix}{schema}"
        if self.root:
            self.spark.sql(
                f"{statement} LOCATION :folder",
                {"folder": join_path(self.root, schema)},
            )
        else:
            self.spark.sql(statement)


@dataclass(frozen=True)
class JdbcStore(Store):
    """Tables in a relational database, read and written by up to ``connections`` tasks.

    ``properties`` are JDBC options such as ``user`` and ``password``.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16
    batch_rows: int = 10_000

    def read(self, table: TableName) -> DataFrame:
        """Read a table, partitioned by date range if it has a date or timestamp column."""
        name = self._quoted(table.schema, table.name)
        unpartitioned_df = self._load(dbtable=name)
        date_columns = [
            column.name
            for column in unpartitioned_df.schema
            if isinstance(column.dataType, _DATETIME_TYPES)
        ]
        predicates = (
            self._day_ranges(name, date_columns[0])
            if date_columns and self.connections > 1
            else []
        )
        if not predicates:
            return unpartitioned_df
        return self.spark.read.jdbc(
            self.url, name, predicates=predicates, properties=self._options()
        )

    def count(self, table: TableName) -> DataFrame:
        name = self._quoted(table.schema, table.name)
        count_df = self._load(query=f"SELECT COUNT(*) AS n FROM {name}")
        return count_df.select(col("n").cast("long").alias("row_count"))

    def replace_keys(self, table: TableName, keys_df: DataFrame, df: DataFrame) -> None:
        """Write the changes to two staging tables, then apply them in a single transaction."""
        keys_table, rows_table = (
            TableName(table.schema, f"changes_{uuid.uuid4().hex}") for _ in range(2)
        )
        self._save(keys_df, keys_table, "overwrite")
        self._save(df, rows_table, "overwrite")
        target, keys_table, rows_table = (
            self._quoted(t.schema, t.name) for t in (table, keys_table, rows_table)
        )
        columns = ", ".join(map(self._quoted, df.columns))
        delete_condition = f"EXISTS (SELECT 1 FROM {keys_table} WHERE {self._same_key(target, keys_table, keys_df)})"
        with closing(self._connect()) as connection, closing(
            connection.createStatement()
        ) as statement:
            connection.setAutoCommit(False)
            try:
                statement.executeUpdate(
                    f"DELETE FROM {target} WHERE {delete_condition}"
                )
                statement.executeUpdate(
                    f"INSERT INTO {target} ({columns}) SELECT {columns} FROM {rows_table}"
                )
                statement.executeUpdate(f"DROP TABLE {keys_table}")
                statement.executeUpdate(f"DROP TABLE {rows_table}")
                connection.commit()
            finally:
                connection.rollback()

    def _same_key(self, left: str, right: str, keys_df: DataFrame) -> str:
        """Build a SQL join condition, null-safe only where needed since that prevents hash joins."""
        has_nulls = keys_df.agg(
            *(bool_or(isnull(name)) for name in keys_df.columns)
        ).first()
        conditions = []
        for column, has_null in zip(keys_df.schema, has_nulls):
            left_key, right_key = (
                f"{table}.{self._quoted(column.name)}" for table in (left, right)
            )
            both_null = (
                f" OR {left_key} IS NULL AND {right_key} IS NULL" if has_null else ""
            )
            if isinstance(column.dataType, StringType) and self.url.startswith(
                "jdbc:derby"
            ):
                # Spark stores strings in Derby as CLOBs, which cannot be compared.
                left_key, right_key = (
                    f"CAST({key} AS VARCHAR(32672))" for key in (left_key, right_key)
                )
            conditions.append(f"({left_key} = {right_key}{both_null})")
        return " AND ".join(conditions)

    def _save(self, df: DataFrame, table: TableName, mode: str) -> None:
        # Checkpoint first, so that the connection limit does not cap upstream parallelism
        # and the existing table is not dropped before the new rows are ready.
        checkpointed_df = checkpoint(df)
        self._create_schema(table.schema)
        name = self._quoted(table.schema, table.name)
        checkpointed_df.write.save(
            format="jdbc", mode=mode, **self._options(dbtable=name)
        )

    def _day_ranges(self, table: str, column: str) -> list[str]:
        """Build date range predicates that split a table into partitions with similar row counts.

        Spark's built-in JDBC partitioning uses equal-width ranges, so a few articles from years
        ago would skew nearly all rows into the last partition.
        """
        date_expr = f"CAST({self._quoted(column)} AS DATE)"
        daily_counts_df = self._load(
            query=f"SELECT d, COUNT(*) AS n FROM (SELECT {date_expr} AS d FROM {table}) t GROUP BY d"
        )
        fractions = [i / self.connections for i in range(1, self.connections)]
        quantiles = percentile(unix_date("d"), fractions, col("n").cast("long"))
        epoch_days = sorted(
            {int(day) for day in daily_counts_df.agg(quantiles).first()[0] or []}
        )
        bounds = [f"'{date(1970, 1, 1) + timedelta(day)}'" for day in epoch_days]
        if not bounds:
            return []
        inner_ranges = [
            f"{date_expr} >= {start} AND {date_expr} < {end}"
            for start, end in pairwise(bounds)
        ]
        return [
            f"{date_expr} IS NULL OR {date_expr} < {bounds[0]}",
            *inner_ranges,
            f"{date_expr} >= {bounds[-1]}",
        ]

    def _options(self, **options: str) -> dict[str, str]:
        return {
            "url": self.url,
            "numPartitions": str(self.connections),
            "batchsize": str(self.batch_rows),
            "fetchsize": str(self.batch_rows),
            "preferTimestampNTZ": "true",
            **self.properties,
            **options,
        }

    def _load(self, **options: str) -> DataFrame:
        return self.spark.read.load(format="jdbc", **self._options(**options))

    def _dialect(self):
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _quoted(self, *names: str) -> str:
        return ".".join(map(self._dialect().quoteIdentifier, names))

    def _connect(self):
        # Use Spark's connection factory, which also finds JDBC drivers added with --jars.
        jvm = self.spark._jvm
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            jvm.PythonUtils.toScalaMap(self._options(dbtable="unused"))
        )
        return self._dialect().createConnectionFactory(options).apply(-1)

    def _create_schema(self, schema: str) -> None:
        with closing(self._connect()) as connection:
            with closing(connection.getMetaData().getSchemas()) as existing_schemas:
                while existing_schemas.next():
                    if existing_schemas.getString(1) == schema:
                        return
            with closing(connection.createStatement()) as statement:
                statement.executeUpdate(f"CREATE SCHEMA {self._quoted(schema)}")


def open_store(
    spark: SparkSession, location: str, properties: Mapping[str, str] | None = None
) -> Store:
    """Return the store for ``location``: a ``jdbc:`` URL, ``catalog:[prefix]`` or a directory."""
    if location.startswith("jdbc:"):
        return JdbcStore(spark, location, properties or {})
    if location.startswith(_CATALOG_PREFIX):
        return CatalogStore(spark, location.removeprefix(_CATALOG_PREFIX))
    return FolderStore(spark, location)


def _row_count() -> Column:
    return F.count("*").alias("row_count")
