"""Exact data quality audits of the bronze layer: profiling, ingest latency and rows dropped in cleaning."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    collect_set,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    struct,
    to_date,
    when,
    zeroifnull,
)

from presslake.functions.rows import DedupOrder, fingerprint
from presslake.functions.text import (
    has_content,
    is_non_empty,
    has_min_title_length,
    tidy,
    normalize_category,
)
from presslake.functions.times import (
    epoch_micros,
    matches_published_format,
    parse_published,
    period_number,
)
from presslake.operators.counting import sums
from presslake.operators.percentiles import exact_percentiles
from presslake.refine.silver import get_latest_records_with_counts, is_valid
from presslake.schemas import BRONZE, RECORD
from presslake.sources.scratch import checkpoint
from presslake.warehouse.tallies import fanout_factor

DELAY_PERCENTILES = {"p50_seconds": 50, "p95_seconds": 95, "p99_seconds": 99}
FUNNEL_STAGES = ("bronze", "deduplicated", "titled", "silver", "staged", "facts")

# The part of the silver deduplication order that determines whether the retained record is valid.
_DEDUP_PREFERENCE = DedupOrder("ingested_at", ("title", "description", "url"))


def column_profile(bronze: DataFrame) -> DataFrame:
    """Compute null, blank and distinct counts and the maximum length of each text field in one scan."""
    value, row_count = col("value"), col("count")
    unpivoted = bronze.unpivot([], RECORD.names, "column_name", "value")
    per_value = unpivoted.groupBy("column_name", "value")
    # A null placeholder with a zero count ensures each column has a row even if bronze is empty.
    placeholders = bronze.sparkSession.range(1).select(
        explode(lit(RECORD.names)).alias("column_name"), lit(0).alias("count")
    )
    return (
        per_value.count()
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(value.isNull(), row_count)).alias("null_count"),
            F.sum(when(~has_content(value), row_count).otherwise(0)).alias(
                "blank_count"
            ),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_chars"),
        )
    )


def row_funnel(bronze: DataFrame) -> DataFrame:
    """Count the rows at each stage from bronze to the fact table, without building the tables."""
    is_staged = is_valid() & parse_published("published_at").isNotNull()
    per_source = (
        get_latest_records_with_counts(bronze)
        .withColumn("is_staged", is_staged)
        .groupBy(
            when(col("is_staged"), tidy("source")).alias("source"),
            when(col("is_staged"), normalize_category("category")).alias("category"),
        )
        .agg(
            F.sum("deliveries").alias("bronze"),
            count("*").alias("deduplicated"),
            count_if(has_min_title_length("title")).alias("titled"),
            count_if(is_valid()).alias("silver"),
            count_if("is_staged").alias("staged"),
        )
        .withColumn("facts", col("staged") * fanout_factor("source"))
    )
    counts = array([zeroifnull(F.sum(stage)) for stage in FUNNEL_STAGES])
    totals = per_source.agg(counts.alias("counts"))
    index = col("index")
    return totals.select(
        "counts", posexplode("counts").alias("index", "row_count")
    ).select(
        (index + 1).alias("stage_no"),
        get(lit(list(FUNNEL_STAGES)), index).alias("stage"),
        "row_count",
        (col("row_count") - get("counts", index - 1)).alias("row_change"),
    )


def unstable_ids(bronze: DataFrame) -> DataFrame:
    """Find URLs that arrived with multiple article IDs and therefore evade deduplication."""
    per_id = (
        bronze.filter(isnotnull("url") & isnotnull("article_id"))
        .groupBy("url", "article_id")
        .agg(
            count("*").alias("deliveries"),
            F.min("load_timestamp").alias("first_loaded"),
            (-epoch_micros(F.max("load_timestamp"))).alias("age"),
        )
    )
    return (
        per_id.groupBy("url")
        .agg(
            count("*").alias("id_count"),
            *sums("deliveries"),
            F.min(struct("first_loaded", "article_id"))["article_id"].alias("first_id"),
            F.min(struct("age", "article_id"))["article_id"].alias("last_id"),
        )
        .filter(col("id_count") > 1)
    )


def lost_to_dedup(bronze: DataFrame) -> DataFrame:
    """Find IDs that are missing from silver because deduplication kept an invalid record over a valid one."""
    reason = (
        when(isnull("title"), "null_title")
        .when(~has_min_title_length("title"), "short_title")
        .otherwise("null_url")
    )
    return (
        bronze.select(
            "article_id",
            _DEDUP_PREFERENCE.key().alias("copy"),
            is_valid().alias("valid"),
        )
        .groupBy("article_id")
        .agg(
            F.min("copy").alias("copy"),
            count("*").alias("deliveries"),
            count_if("valid").alias("valid_deliveries"),
        )
        .select("*", "copy.title", "copy.url")
        .filter(~is_valid() & (col("valid_deliveries") > 0))
        .select("article_id", reason.alias("reason"), "deliveries", "valid_deliveries")
    )


def published_format_audit(bronze: DataFrame) -> DataFrame:
    """Count each source's parseable publication timestamps, and its parse failures by reason."""
    parse_status = (
        when(~is_non_empty("published_at"), "missing")
        .when(parse_published("published_at").isNotNull(), "parsed")
        .when(matches_published_format("published_at"), "impossible")
        .otherwise("other_format")
    )
    counts = [
        count_if(col("verdict") == status).alias(f"{status}_count")
        for status in ("parsed", "missing", "impossible", "other_format")
    ]
    return (
        bronze.select(tidy("source").alias("source"), parse_status.alias("verdict"))
        .groupBy("source")
        .agg(count("*").alias("deliveries"), *counts)
        .withColumn("parsed_share", col("parsed_count") / col("deliveries"))
    )


def ingest_delays(bronze: DataFrame) -> DataFrame:
    """Compute exact daily percentiles of the delay from publication to first load, in seconds."""
    one_second = timedelta(seconds=1)
    loaded_at = col("first.load_timestamp")
    published_at = col("first.published_at")
    delays = checkpoint(
        bronze.withColumn("published_at", parse_published("published_at"))
        .filter(is_non_empty("url") & isnotnull("published_at"))
        .groupBy("url")
        .agg(F.min(struct("load_timestamp", "published_at")).alias("first"))
        .groupBy(
            to_date(loaded_at).alias("load_date"),
            (
                period_number(loaded_at, one_second)
                - period_number(published_at, one_second)
            ).alias("delay"),
        )
        .count()
    )
    per_day = delays.groupBy("load_date").agg(
        F.sum("count").alias("article_count"),
        F.sum(when(col("delay") < 0, col("count")).otherwise(0)).alias("future_dated"),
    )
    percentiles = exact_percentiles(delays, ["load_date"], "delay", DELAY_PERCENTILES)
    return per_day.join(percentiles, "load_date")


def redelivery_rates(bronze: DataFrame) -> DataFrame:
    """Count new URLs, redeliveries of known URLs and exact duplicate rows per load date."""
    with_load_date = bronze.withColumn("load_date", to_date("load_timestamp"))
    new_urls = (
        with_load_date.filter(is_non_empty("url"))
        .groupBy("url")
        .agg(F.min("load_date").alias("load_date"))
        .groupBy("load_date")
        .agg(count("*").alias("new_urls"))
    )
    per_day = (
        with_load_date.groupBy(
            "load_date", is_non_empty("url").alias("has_url"), fingerprint(BRONZE.names)
        )
        .count()
        .groupBy("load_date")
        .agg(
            F.sum("count").alias("deliveries"),
            F.sum(when(col("has_url"), 0).otherwise(col("count"))).alias("without_url"),
            F.sum(col("count") - 1).alias("exact_repeats"),
        )
    )
    new_url_count = zeroifnull("new_urls")
    return per_day.join(new_urls, "load_date", "left").select(
        "load_date",
        "deliveries",
        "without_url",
        new_url_count.alias("new_urls"),
        (col("deliveries") - col("without_url") - new_url_count).alias("redeliveries"),
        "exact_repeats",
    )


def category_overlap(bronze: DataFrame) -> DataFrame:
    """Compute the shared URL count and Jaccard similarity for each pair of overlapping categories.

    URLs are first counted by their set of categories. Pairs are generated only within those few
    distinct sets, never per URL or per delivery.
    """
    category_sets = checkpoint(
        bronze.select("url", normalize_category("category").alias("category"))
        .filter(is_non_empty("url") & isnotnull("category"))
        .groupBy("url")
        .agg(array_sort(collect_set("category")).alias("categories"))
        .groupBy("categories")
        .count()
    )
    exploded = category_sets.withColumn("category_a", explode("categories"))
    url_counts = exploded.groupBy("category_a").agg(F.sum("count").alias("urls_a"))
    later_categories = F.filter(
        "categories", lambda category: category > col("category_a")
    )
    union_size = col("urls_a") + col("urls_b") - col("shared_urls")
    return (
        exploded.withColumn("category_b", explode(later_categories))
        .groupBy("category_a", "category_b")
        .agg(F.sum("count").alias("shared_urls"))
        .join(url_counts, "category_a")
        .join(url_counts.toDF("category_b", "urls_b"), "category_b")
        .select("category_a", "category_b", "urls_a", "urls_b", "shared_urls")
        .withColumn("jaccard", col("shared_urls") / union_size)
    )
