"""Tests for warehouse loading, models, data quality checks and replica sync."""

from datetime import date, datetime
from decimal import Decimal
from hashlib import md5

import pytest
from pyspark.sql.functions import col

from presslake.schemas import GOLD
from presslake.sources.layers import GOLD_LAYER
from presslake.sources.stores import FolderStore, JdbcStore, TableName, open_store
from presslake.sources.tables import read_table
from presslake.warehouse import build, models, names, quality, queries, replica, sql
from presslake.warehouse.loader import aggregate_daily_sentiment, load_gold
from presslake.warehouse.running import DailySummary, IncrementalTrends
from tests.support import (
    article,
    assert_matches_sql,
    assert_same_rows,
    create_embedded_database,
    make_df,
    collect_sorted_rows,
    collect_values,
)


@pytest.fixture
def gold(spark, awkward):
    return read_table(spark, awkward, "scored_articles")


@pytest.fixture
def warehouse(spark, tmp_path):
    return FolderStore(spark, str(tmp_path / "warehouse"))


def test_staging_generates_surrogate_keys_and_casts_scores(spark):
    fractional_ts = datetime(2025, 3, 9, 2, 30, 0, 120_000)
    rows = [
        article(url="é", sentiment_score=0.99995),
        article(
            url=None, title="T", published_at=fractional_ts, sentiment_score=0.03125
        ),
        article(url=None, title="", sentiment_score=100.0),
        article(title=None),
        article(published_at=None),
    ]
    staged_df = models.stg_articles(make_df(spark, rows, GOLD))
    natural_keys = ["é", "T2025-03-09 02:30:00.12", "2025-03-10 08:00:00"]
    assert collect_values(staged_df, "article_id") == [
        md5(key.encode()).hexdigest() for key in natural_keys
    ]
    assert collect_values(staged_df, "sentiment_score") == [
        Decimal("0.9999"),
        Decimal("0.0313"),
        None,
    ]


def test_fact_articles_fan_out_per_source_category(spark):
    source_categories = [
        ("wide", "health"),
        ("wide", "science"),
        ("wide", None),
        ("narrow", "health"),
    ]
    source_categories += [(None, "health"), (None, "science")]
    rows = [
        article(source=source, category=category)
        for source, category in source_categories
    ]
    staged_df = models.stg_articles(make_df(spark, rows, GOLD))
    facts_df = models.fact_articles(staged_df, models.dim_sources(staged_df))
    assert dict(collect_sorted_rows(facts_df.groupBy("source_name").count())) == {
        "wide": 9,
        "narrow": 1,
        None: 2,
    }
    assert models.build_fact_articles_by_source(staged_df).count() == len(rows)


def test_daily_trends_are_sorted_by_date_desc_then_category_nulls_last(spark, awkward):
    trends = queries.agg_daily_trends(spark, awkward).collect()
    sort_keys = [
        (-row.publish_date.toordinal(), row.category is None, row.category)
        for row in trends
    ]
    assert sort_keys == sorted(sort_keys)


def test_load_gold_supports_overwrite_and_append(spark, warehouse):
    gold_df = make_df(spark, [article()], GOLD)
    for mode, expected_count in (("overwrite", 1), ("overwrite", 1), ("append", 2)):
        assert load_gold(gold_df, warehouse, mode) == {
            names.RAW_GOLD: 1,
            names.DAILY_SENTIMENT: 1,
        }
        assert warehouse.read(names.RAW_GOLD).count() == expected_count
        assert collect_values(
            warehouse.read(names.DAILY_SENTIMENT), "article_count"
        ) == [expected_count]


def test_daily_summary_handles_backfills_repeated_dates_and_replays(spark, tmp_path):
    gold_path = str(tmp_path / "gold")
    summary = DailySummary(spark, str(tmp_path / "sums"))
    for count, day in enumerate((11, 13, 12, 13), start=1):
        GOLD_LAYER.append(
            make_df(spark, [article(processing_date=date(2025, 3, day))], GOLD),
            gold_path,
        )
        summary.merge(gold_path)
        assert collect_sorted_rows(
            summary.read().select("added_count", "article_count")
        ) == [(1, count)]
    summary.merge(gold_path)
    assert collect_sorted_rows(
        summary.read().select("merge_action", "article_count")
    ) == [("keep", 4)]


def test_daily_summary_is_recomputed_after_gold_overwrite(spark, gold, tmp_path):
    gold_path = str(tmp_path / "gold")
    summary = DailySummary(spark, str(tmp_path / "sums"))
    for df in (gold, gold.filter(col("processing_date") < date(2025, 2, 1))):
        GOLD_LAYER.overwrite(df, gold_path)
        summary.merge(gold_path)
    expected_df = aggregate_daily_sentiment(GOLD_LAYER.read(spark, gold_path))
    assert_same_rows(summary.read().drop("merge_action", "added_count"), expected_df)


def test_new_source_category_fans_out_historical_trend_counts(spark, tmp_path):
    gold_path = str(tmp_path / "gold")
    trends = IncrementalTrends(spark, str(tmp_path / "sums"))
    new_category_row = article(category="science", processing_date=date(2025, 3, 12))
    for row, expected in (
        (article(), {"health": 1}),
        (new_category_row, {"health": 2, "science": 2}),
    ):
        GOLD_LAYER.append(make_df(spark, [row], GOLD), gold_path)
        trends.merge(gold_path)
        assert (
            dict(collect_sorted_rows(trends.read().select("category", "article_count")))
            == expected
        )


@pytest.mark.parametrize("kind", ["folder", "catalog", "jdbc"])
def test_staging_view_persists_across_sessions_and_reflects_reloads(
    spark, tmp_path, kind
):
    locations = {
        "folder": str(tmp_path),
        "catalog": "catalog:view_",
        "jdbc": create_embedded_database(),
    }
    warehouse = open_store(spark, locations[kind])
    new_session_store = open_store(spark.newSession(), locations[kind])
    warehouse.write(make_df(spark, [article()], GOLD), names.RAW_GOLD)
    build.build_models(warehouse, build.MODELS[:1])
    assert new_session_store.read_view(names.STAGING_VIEW).count() == 1
    reloaded_df = make_df(
        spark, [article(url="a"), article(url=None), article(title=None)], GOLD
    )
    warehouse.write(reloaded_df, names.RAW_GOLD)
    assert_same_rows(
        new_session_store.read_view(names.STAGING_VIEW),
        models.stg_articles(reloaded_df),
    )


def test_write_to_external_table_is_rejected(gold):
    with pytest.raises(ValueError, match="external"):
        load_gold(gold, queries.create_warehouse(gold))


def test_marts_are_built_in_one_database_and_synced_to_another(spark, awkward, gold):
    warehouse, replica_store = (
        JdbcStore(spark, create_embedded_database(), connections=2) for _ in range(2)
    )
    replica_store.write(spark.range(3).toDF("stale"), names.FACT_ARTICLES)
    load_gold(gold, warehouse)
    failed_tests = build.build_and_check(warehouse)
    assert {test.test_name for test in failed_tests} == {"unique", "accepted_values"}
    assert_matches_sql(
        replica.sync_tables(warehouse, replica_store), awkward, sql.SYNCED_TABLE_SIZES
    )
    assert_matches_sql(
        replica_store.read(names.DIM_SOURCES), awkward, sql.SOURCE_DIMENSION
    )
    assert_matches_sql(
        replica_store.read(names.FACT_ARTICLES), awkward, sql.ARTICLE_FACTS
    )
    assert_matches_sql(
        replica_store.read(names.DAILY_TRENDS), awkward, sql.DAILY_TRENDS
    )


def test_model_failure_skips_only_downstream_models(spark, warehouse):
    failing, child, grandchild, independent = (
        TableName("trial", name) for name in "abcd"
    )
    models_to_build = [
        build.Model(failing, (), lambda: spark.range(1).select("missing")),
        build.Model(child, (failing,), lambda df: df),
        build.Model(grandchild, (child,), lambda df: df),
        build.Model(independent, (), lambda: spark.range(2)),
    ]
    with pytest.raises(build.BuildError) as exc_info:
        build.build_models(warehouse, models_to_build)
    assert (list(exc_info.value.failed), exc_info.value.skipped) == (
        [failing],
        [child, grandchild],
    )
    assert warehouse.read(independent).count() == 2


def test_column_tests_work_on_any_model(spark):
    model_df = make_df(
        spark, [(1,), (1,), (1,), (2,), (3,), (3,), (None,), (None,)], "size int"
    )
    tests = [
        quality.not_null("size"),
        quality.unique("size"),
        quality.accepted_values("size", [1, 2]),
        quality.accepted_values("size", [1, 2, 3]),
    ]
    results = quality.run_tests(model_df, tests).collect()
    assert [(row.failures, row.passed) for row in results] == [
        (2, False),
        (2, False),
        (1, False),
        (0, True),
    ]


def test_sync_fails_on_row_count_mismatch(spark, warehouse, tmp_path):
    class RowDroppingStore(FolderStore):
        def write(self, df, table):
            return super().write(df.limit(1), table)

    warehouse.write(spark.range(2), names.RAW_GOLD)
    with pytest.raises(replica.SyncError, match="row counts differ"):
        replica.sync_tables(
            warehouse,
            RowDroppingStore(spark, str(tmp_path / "leaky")),
            [names.RAW_GOLD],
        )


@pytest.mark.parametrize("kind", ["folder", "catalog", "jdbc"])
def test_incremental_sync_sends_only_changed_keys_and_is_idempotent(
    spark, warehouse, kind
):
    locations = {"folder": f"{warehouse.root}-copy", "catalog": "catalog:served_"}
    replica_store = open_store(spark, locations.get(kind) or create_embedded_database())
    schema = "key string, left string, right string"
    unchanged = ("same", None, "x")
    duplicate = ("twin", "x", "x")
    target_df = make_df(
        spark,
        [unchanged, duplicate, duplicate, ("gone", "x", "x"), (None, "x", None)],
        schema,
    )
    source_df = make_df(
        spark,
        [unchanged, *[duplicate] * 4, ("new", None, None), (None, None, "x")],
        schema,
    )
    replica_store.write(target_df, names.RAW_GOLD)
    warehouse.write(source_df, names.RAW_GOLD)
    for expected_actions in (
        {"gone": "delete", "new": "insert", None: "update", "twin": "update"},
        {},
    ):
        changes_df = replica.sync_changes(
            warehouse, replica_store, names.RAW_GOLD, ["key"]
        )
        assert (
            dict(collect_sorted_rows(changes_df.select("key", "sync_action")))
            == expected_actions
        )
        assert_same_rows(replica_store.read(names.RAW_GOLD), source_df)


def test_incremental_sync_fails_when_changes_are_not_applied(
    spark, warehouse, tmp_path, monkeypatch
):
    replica_store = FolderStore(spark, str(tmp_path / "served"))
    replica_store.write(spark.range(2), names.RAW_GOLD)
    warehouse.write(spark.range(1, 3), names.RAW_GOLD)
    monkeypatch.setattr(FolderStore, "replace_keys", lambda *_: None)
    with pytest.raises(replica.SyncError, match="still differs"):
        replica.sync_changes(warehouse, replica_store, names.RAW_GOLD, ["id"])
