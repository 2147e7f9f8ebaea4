"""Erasure job: delete one outlet's articles from every layer, the warehouse and the marts."""

import hashlib
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    isnotnull,
    isnull,
    lit,
    md5,
    struct,
    to_json,
    when,
)

from presslake.functions.text import is_non_empty, tidy
from presslake.operators.counting import (
    with_literal_columns,
    create_empty_df,
    sums,
    union_all,
)
from presslake.operators.joins import LookupTable, salted_join
from presslake.plans.daily import Site
from presslake.refine.merged_silver import MergedSilver
from presslake.sources.files import join_path, exists, touch
from presslake.sources.layers import GOLD_LAYER, SILVER_LAYER, TRACED_BRONZE_LAYER
from presslake.sources.rewrites import Rewrite
from presslake.sources.scratch import checkpoint, scratch_table, temporary_tables
from presslake.warehouse.build import build_models
from presslake.warehouse.loader import load_gold
from presslake.warehouse.names import DAILY_TRENDS, DIM_SOURCES, FACT_ARTICLES, RAW_GOLD

# The aggregate marts, each with the column that forms its row key together with category.
_AGGREGATE_TABLE_KEYS = {DIM_SOURCES: "source_name", DAILY_TRENDS: "publish_date"}

_CATEGORY_KEYS = ("layer", "category")
_URL_KEYS = ("url_md5", "is_theirs")


@dataclass(frozen=True)
class _ArticleTable:
    """An article table, with its reader and the rewrite used to delete rows from it."""

    name: str
    read: Callable[[], DataFrame]
    removal: Rewrite


def erase_outlet(spark: SparkSession, site: Site, outlet: str) -> DataFrame:
    """Delete an outlet's rows, rebuild the marts, and report row counts per layer and category.

    Sources are lowercased and trimmed before matching. A row without a source is also deleted if
    its URL matches one of the outlet's rows in any table. The URL hashes and pre-erasure counts
    are persisted in ``site.control`` until the job ends, so an interrupted run can be retried and
    will delete and report the same rows. Stop the consumer first, and sync the replica afterwards.

    The remaining bronze rows are written as gzipped JSON. Uncompressed, they would be larger than
    all other writes combined.
    """
    if MergedSilver(spark, site.silver).table.position() is not None:
        raise ValueError(
            "merged silver keeps earlier versions; rebuild it with the cleaner first"
        )
    tables = _get_article_tables(spark, site)
    for table in tables:
        table.removal.finish()

    request_id = hashlib.md5(outlet.strip(" ").lower().encode()).hexdigest()
    state_path = join_path(site.control, "erasure", request_id)
    table_dfs = {table.name: table.read() for table in tables}
    with temporary_tables(spark):
        counts, outlet_urls, sourceless_urls = _compute_pre_erasure_stats(
            site, table_dfs, outlet
        )
        if not exists(spark, join_path(state_path, "_counted")):
            _build_audit_snapshot(site, counts).write.parquet(
                join_path(state_path, "before"), "overwrite"
            )
            touch(spark, join_path(state_path, "_counted"))
        outlet_urls.write.parquet(join_path(state_path, "urls"), "append")

        # Only URLs that also appear on rows without a source matter. Either side may be large.
        saved_urls = spark.read.schema(outlet_urls.schema).parquet(
            join_path(state_path, "urls")
        )
        matched_urls = sourceless_urls.join(
            saved_urls.hint("merge"), "url_md5", "left_semi"
        )
        erased_urls = LookupTable.measure(
            matched_urls.select("url_md5", lit(True).alias("is_erased"))
        )
        for table in tables:
            table.removal.run(
                _exclude_outlet_rows(
                    table_dfs[table.name], outlet, erased_urls, sourceless_urls
                )
            )
    build_models(site.warehouse)

    remaining_dfs = {table.name: table.read() for table in tables}
    after = _build_audit_snapshot(
        site, _count_rows_by_category(remaining_dfs | _read_fact_tables(site))
    )
    report = checkpoint(
        _build_erasure_report(
            spark.read.parquet(join_path(state_path, "before")), after
        )
    )
    create_empty_df(spark, saved_urls.schema).write.parquet(state_path, "overwrite")
    return report


def find_largest_outlet(bronze: DataFrame) -> str | None:
    """Return the outlet with the most rows, breaking ties by name."""
    counts = (
        bronze.groupBy(tidy("source").alias("outlet"))
        .count()
        .filter(is_non_empty("outlet"))
    )
    top_row = counts.orderBy(desc("count"), "outlet").first()
    return top_row and top_row.outlet


def _get_article_tables(spark: SparkSession, site: Site) -> list[_ArticleTable]:
    layers = (
        ("bronze", TRACED_BRONZE_LAYER.gzipped(), site.bronze),
        ("silver", SILVER_LAYER, site.silver),
        ("gold", GOLD_LAYER, site.gold),
    )
    warehouse_rewrite = Rewrite(
        spark,
        join_path(site.control, RAW_GOLD.name),
        "removal",
        lambda df, _: load_gold(df, site.warehouse),
    )
    return [
        *(
            _ArticleTable(
                name, partial(layer.read, spark, path), layer.removal(spark, path)
            )
            for name, layer, path in layers
        ),
        _ArticleTable(
            RAW_GOLD.name, partial(site.warehouse.read, RAW_GOLD), warehouse_rewrite
        ),
    ]


def _read_fact_tables(site: Site) -> dict[str, DataFrame]:
    return {FACT_ARTICLES.name: site.warehouse.read(FACT_ARTICLES)}


def _matches_outlet(outlet: str) -> Column:
    return is_non_empty(tidy("source")) & (tidy("source") == tidy(lit(outlet)))


def _has_url_without_source() -> Column:
    """Match rows that have no source but have a URL that may link them to one."""
    return ~is_non_empty(tidy("source")) & is_non_empty("url")


def _url_hash(condition: Column) -> Column:
    return when(condition, md5("url")).alias("url_md5")


def _union_layers(
    table_dfs: Mapping[str, DataFrame], *columns: Column | str
) -> DataFrame:
    return union_all(
        [
            with_literal_columns(df.select(*columns), layer=name)
            for name, df in table_dfs.items()
        ]
    )


def _count_rows_by_category(table_dfs: Mapping[str, DataFrame]) -> DataFrame:
    return _union_layers(table_dfs, "category").groupBy(*_CATEGORY_KEYS).count()


def _compute_pre_erasure_stats(
    site: Site, table_dfs: Mapping[str, DataFrame], outlet: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Compute the statistics needed before deleting rows, scanning each table once.

    Return the ``count`` per layer and category, the outlet's URL hashes, and the ``count`` of rows
    without a source per URL hash.
    """
    is_outlet_row = _matches_outlet(outlet)
    url_hash = _url_hash(
        (is_outlet_row & is_non_empty("url")) | _has_url_without_source()
    )
    grouped_counts = (
        _union_layers(table_dfs, "category", url_hash, is_outlet_row.alias("is_theirs"))
        .groupingSets([_CATEGORY_KEYS, _URL_KEYS], *_CATEGORY_KEYS, *_URL_KEYS)
        .count()
    )
    stats = scratch_table(grouped_counts, "erasure")
    category_counts = stats.filter(isnotnull("layer")).select(*_CATEGORY_KEYS, "count")
    url_counts = stats.filter(isnotnull("url_md5"))
    return (
        category_counts.unionByName(_count_rows_by_category(_read_fact_tables(site))),
        url_counts.filter("is_theirs").select("url_md5"),
        url_counts.filter("NOT is_theirs").select("url_md5", "count"),
    )


def _exclude_outlet_rows(
    df: DataFrame, outlet: str, erased_urls: LookupTable, sourceless_urls: DataFrame
) -> DataFrame:
    """Filter out the outlet's rows, matching by URL where the source is missing.

    If ``erased_urls`` can be broadcast, this takes one scan and no shuffle. Otherwise a second
    scan selects the rows that need the URL lookup, and only those are shuffled.
    """
    needs_lookup = _has_url_without_source()
    candidates = df.filter(~_matches_outlet(outlet)).select(
        "*", _url_hash(needs_lookup)
    )
    if erased_urls.small:
        flagged = erased_urls.join(candidates, ["url_md5"])
    else:
        flagged = salted_join(
            candidates.filter(needs_lookup),
            erased_urls.table,
            ["url_md5"],
            key_counts=sourceless_urls,
        ).unionByName(candidates.filter(~needs_lookup), allowMissingColumns=True)
    return flagged.filter(isnull("is_erased")).select(*df.columns)


def _build_audit_snapshot(site: Site, counts: DataFrame) -> DataFrame:
    """Union ``counts`` per layer and category with each aggregate row's key and values as JSON."""
    dfs = [with_literal_columns(counts, key="", figures="")]
    for table, key_column in _AGGREGATE_TABLE_KEYS.items():
        serialized = site.warehouse.read(table).select(
            "category",
            lit(1).alias("count"),
            to_json(struct(key_column)).alias("key"),
            to_json(struct("*")).alias("figures"),
        )
        dfs.append(with_literal_columns(serialized, layer=table.name))
    return union_all(dfs)


def _build_erasure_report(before: DataFrame, after: DataFrame) -> DataFrame:
    snapshots = before.withColumnRenamed("count", "rows_before").unionByName(
        after.withColumnRenamed("count", "rows_after"), allowMissingColumns=True
    )
    rows_changed = (
        (F.min("figures") != F.max("figures")).cast("long").alias("rows_changed")
    )
    return (
        snapshots.fillna(0)
        .groupBy("layer", "category", "key")
        .agg(*sums("rows_before", "rows_after"), rows_changed)
        .groupBy("layer", "category")
        .agg(
            *sums("rows_before"),
            F.sum(col("rows_before") - col("rows_after")).alias("rows_removed"),
            *sums("rows_changed", "rows_after"),
        )
    )
