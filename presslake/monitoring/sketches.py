"""Approximate bronze metrics using sketches, which shuffle kilobytes instead of raw values."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    to_date,
    when,
    xxhash64,
    zeroifnull,
)

from presslake.functions.text import is_non_empty, tidy, words
from presslake.operators.sequences import calendar_window
from presslake.sources.stores import TableName

URL_SKETCHES = TableName("analytics", "daily_url_sketches")

# 2^14 HyperLogLog registers take at most 16 KiB and give a standard error of 0.8%.
REGISTER_BITS = 14

# Per-task word sketches are merged into this many groups before the final merge.
MERGE_GROUPS = 256


def distinct_counts(bronze: DataFrame) -> DataFrame:
    """Estimate distinct URL, source and author counts per category and overall."""
    columns = {"url": col("url"), "source": tidy("source"), "author": col("author")}
    sketches = bronze.groupBy(tidy("category").alias("category")).agg(
        count("*").alias("deliveries"),
        *(_hll_sketch(column).alias(name) for name, column in columns.items()),
    )
    per_category = sketches.select(
        lit("category").alias("grain"),
        "category",
        "deliveries",
        *(hll_sketch_estimate(name).alias(f"{name}_estimate") for name in columns),
    )
    overall = sketches.agg(
        lit("total").alias("grain"),
        zeroifnull(F.sum("deliveries")).alias("deliveries"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(f"{name}_estimate")
            for name in columns
        ),
    )
    return per_category.unionByName(overall, allowMissingColumns=True)


def daily_url_sketches(bronze: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of URLs, ``urls``, for each source and load date."""
    return (
        bronze.filter(is_non_empty("url"))
        .groupBy(
            tidy("source").alias("source"), to_date("load_timestamp").alias("load_date")
        )
        .agg(_hll_sketch(col("url")).alias("urls"))
    )


def rolling_distinct_urls(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct URLs per source from ``daily_url_sketches``."""
    week_window = calendar_window(["source"], "load_date", -6, 0)
    return sketches.select(
        "source",
        "load_date",
        hll_sketch_estimate("urls").alias("day_urls"),
        hll_sketch_estimate(hll_union_agg("urls").over(week_window)).alias("week_urls"),
    )


def frequent_title_words(bronze: DataFrame, share: float = 0.002) -> DataFrame:
    """Return all title words with a frequency of at least ``share``, and none below half of it.

    A frequent-items sketch with k counters has an error of at most 3.5/k of the total count. It is
    sized to keep the error under ``share / 8``, and the reporting threshold is ``0.75 * share``.
    """
    num_counters = lit(math.ceil(3.5 * 8 / share))
    top_k = lit(math.ceil(2 / share))
    partial_sketches = (
        bronze.select(explode(words("title")).alias("word"))
        .groupBy(spark_partition_id() % MERGE_GROUPS)
        .agg(
            count("*").alias("words"),
            call_function("approx_top_k_accumulate", col("word"), num_counters).alias(
                "sketch"
            ),
        )
    )
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        F.sum("words").alias("total_words"),
        call_function("approx_top_k_combine", col("sketch"), num_counters).alias(
            "sketch"
        ),
    )
    return (
        merged_sketch.select(
            inline(call_function("approx_top_k_estimate", col("sketch"), top_k)),
            "total_words",
        )
        .toDF("word", "count_estimate", "total_words")
        .filter(col("count_estimate") >= 0.75 * share * col("total_words"))
    )


def _hll_sketch(column: Column) -> Column:
    # Hash the values first, because the sketch ignores empty strings.
    return hll_sketch_agg(when(column.isNotNull(), xxhash64(column)), REGISTER_BITS)
