"""Declarative column-level data quality tests for any model. A suite runs in a single scan."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from presslake.functions.sentiment import LABELS


@dataclass(frozen=True)
class ColumnTest:
    """A test that fails for values matching ``suspect`` in more than ``allowed_rows`` rows."""

    name: str
    column: str
    suspect: Callable[[Column], Column]
    allowed_rows: int = 0


def not_null(column: str) -> ColumnTest:
    """Build a test that reports one failure per row with a null value."""
    return ColumnTest("not_null", column, isnull)


def unique(column: str) -> ColumnTest:
    """Build a test that reports one failure per duplicated non-null value."""
    return ColumnTest("unique", column, isnotnull, allowed_rows=1)


def accepted_values(column: str, values: Sequence[object]) -> ColumnTest:
    """Build a test that reports one failure per distinct non-null value not in ``values``."""

    def is_invalid(value: Column) -> Column:
        return value.isNotNull() & ~value.isin(*values)

    return ColumnTest("accepted_values", column, is_invalid)


STAGING_TESTS = (
    not_null("article_id"),
    unique("article_id"),
    not_null("title"),
    not_null("published_at"),
    accepted_values("sentiment_label", LABELS),
)


def find_failing_values(
    df: DataFrame, tests: Sequence[ColumnTest], *extra_aggs: Column
) -> DataFrame:
    """Return one row per test and ``bad_value``, with its ``row_count`` and any ``extra_aggs``."""
    candidates = [
        when(
            test.suspect(col(test.column)),
            struct(
                lit(index).alias("test_no"),
                col(test.column).cast("string").alias("bad_value"),
            ),
        )
        for index, test in enumerate(tests)
    ]
    return (
        df.select("*", inline(array(*candidates)))
        .filter(isnotnull("test_no"))
        .groupBy("test_no", "bad_value")
        .agg(count("*").alias("row_count"), *extra_aggs)
        .withColumns(
            {
                "test_name": lit([test.name for test in tests])[col("test_no")],
                "column_name": lit([test.column for test in tests])[col("test_no")],
            }
        )
        .filter(
            col("row_count")
            > lit([test.allowed_rows for test in tests])[col("test_no")]
        )
    )


def run_tests(df: DataFrame, tests: Sequence[ColumnTest]) -> DataFrame:
    """Return one row per test with its number of ``failures`` and whether it ``passed``."""
    weight = when(isnull("bad_value"), col("row_count")).otherwise(1)
    results = [
        struct(
            lit(test.name).alias("test_name"),
            lit(test.column).alias("column_name"),
            zeroifnull(F.sum(when(col("test_no") == index, weight))).alias("failures"),
        )
        for index, test in enumerate(tests)
    ]
    return (
        find_failing_values(df, tests)
        .agg(array(*results).alias("results"))
        .select(inline("results"))
        .withColumn("passed", col("failures") == 0)
    )


def find_staging_failures(staged: DataFrame) -> DataFrame:
    """Return the values that fail staging tests, with their first and last processing dates."""
    run_dates = F.min("processing_date").alias("first_run"), F.max(
        "processing_date"
    ).alias("last_run")
    return find_failing_values(staged, STAGING_TESTS, *run_dates).select(
        "test_name", "bad_value", "row_count", "first_run", "last_run"
    )
