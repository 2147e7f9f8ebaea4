"""Tests for in-place layer rewrites (expiry, replay and erasure), including crash recovery."""

import gzip
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import hour

from presslake.operators.joins import BROADCAST_LIMIT_SETTING
from presslake.plans.daily import Site
from presslake.plans.erasure import erase_outlet
from presslake.refine.merged_silver import MergedSilver
from presslake.refine.retention import expire, apply_retention
from presslake.refine.silver import clean
from presslake.refine.sql import RETAINED_BRONZE
from presslake.schemas import BRONZE, GOLD, SILVER
from presslake.sources.files import get_size_bytes
from presslake.sources.layers import BRONZE_LAYER, GOLD_LAYER, SILVER_LAYER, Layer
from presslake.sources.rewrites import UnfinishedRewriteError
from presslake.sources.stores import FolderStore
from presslake.sources.tables import read_table, table_path
from presslake.sources.topics import EARLIEST, FolderTopic
from presslake.streaming import quarantine
from presslake.streaming.consumer import Consumer
from presslake.streaming.landing import ingest_to_bronze
from presslake.streaming.sql import MESSAGE_OUTCOMES
from presslake.warehouse.build import build_models
from presslake.warehouse.loader import load_gold
from presslake.warehouse.names import FACT_ARTICLES, RAW_GOLD
from tests.support import (
    article,
    assert_matches_sql,
    assert_same_rows,
    get_bytes_read,
    make_bronze_row,
    make_df,
    collect_sorted_rows,
    settings,
    collect_values,
)

CUT_OFF = datetime(2025, 3, 17)
TODAY = date(2025, 4, 3)


@contextmanager
def dying_halfway_through_a_write():
    """Simulate a crash by making the first layer write store one row and then raise OSError."""
    original_write = Layer._write

    def write_one_row_and_fail(layer, df, *args):
        original_write(layer, df.limit(1), *args)
        raise OSError("the machine was lost")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="machine was lost"
    ):
        patch.setattr(Layer, "_write", write_one_row_and_fail)
        yield


def read_gzip_files(layer_path):
    """Return the concatenated, decompressed contents of a layer's gzip files."""
    return b"".join(
        gzip.decompress(file.read_bytes())
        for file in Path(layer_path).rglob("*.json.gz")
    )


def test_interrupted_expiry_completes_on_rerun_without_data_loss(
    spark, awkward, tmp_path
):
    bronze_path = str(tmp_path / "bronze")
    BRONZE_LAYER.append(read_table(spark, awkward, "bronze_articles"), bronze_path)
    with dying_halfway_through_a_write():
        expire(spark, bronze_path, datetime(2025, 3, 12))
    with pytest.raises(UnfinishedRewriteError, match="run it again"):
        BRONZE_LAYER.read(spark, bronze_path)
    for _ in range(2):
        expire(spark, bronze_path, CUT_OFF)
        assert_matches_sql(
            BRONZE_LAYER.read(spark, bronze_path), awkward, RETAINED_BRONZE
        )
    line_count = sum(
        file.read_bytes().count(b"\n") for file in Path(bronze_path).rglob("*.json")
    )
    assert line_count == BRONZE_LAYER.read(spark, bronze_path).count()


def test_bronze_writes_and_rewrites_use_concurrent_writers_to_avoid_sort(
    spark, tmp_path, monkeypatch
):
    bronze_path = str(tmp_path / "bronze")
    original_save = DataFrameWriter.save
    writer_limits = []
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"

    def save_spy(writer, *args, **kwargs):
        writer_limits.append(int(spark.conf.get(conf_key)))
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", save_spy)
    input_df = make_df(
        spark, [make_bronze_row(category=f"list {n % 70}") for n in range(140)], BRONZE
    )
    BRONZE_LAYER.append(input_df.coalesce(1), bronze_path)
    BRONZE_LAYER.removal(spark, bronze_path).run(BRONZE_LAYER.read(spark, bronze_path))
    assert writer_limits == [64, 64] and spark.conf.get(conf_key) == "0"
    assert_same_rows(BRONZE_LAYER.read(spark, bronze_path), input_df)


def test_expiry_does_not_change_silver_with_late_arriving_rows(spark, awkward):
    bronze = read_table(spark, awkward, "bronze_articles").replace("", None, "category")
    is_late = F.hash("title", "description") % 3 == 0
    retained_df = apply_retention(bronze.filter(~is_late), CUT_OFF).unionByName(
        bronze.filter(is_late)
    )
    assert retained_df.count() < bronze.count()
    assert_same_rows(clean(retained_df, TODAY), clean(bronze, TODAY))


def test_consumer_and_merges_resume_after_expiry(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    bronze_path = f"{tmp_path}/bronze"
    consumer = Consumer(spark, topic, f"{tmp_path}/offsets", start=EARLIEST, drain=True)
    silver = MergedSilver(spark, f"{tmp_path}/silver")

    def ingest_and_merge(article_ids):
        template = '{"article_id": "%s", "title": "A made-up headline", "url": "u"}'
        messages = [
            (None, (template % article_id).encode()) for article_id in article_ids
        ]
        topic.publish(make_df(spark, messages, "msg_key binary, msg_value binary"))
        ingest_to_bronze(consumer, bronze_path).awaitTermination()
        silver.merge_from_layer(bronze_path, TODAY)

    ingest_and_merge("aab")
    expire(spark, bronze_path, datetime.max)
    ingest_and_merge("bc")
    BRONZE_LAYER.append(
        make_df(spark, [make_bronze_row(article_id="d")], BRONZE), bronze_path
    )
    assert sorted(
        collect_values(BRONZE_LAYER.read(spark, bronze_path), "article_id")
    ) == list("abbcd")
    assert sorted(collect_values(silver.read(), "article_id")) == list("abc")


def test_incremental_replay_moves_each_message_exactly_once_after_crash(
    spark, awkward, tmp_path
):
    topic = FolderTopic(table_path(awkward, "topic_messages"))
    output_paths = f"{tmp_path}/bronze", f"{tmp_path}/quarantine"
    consumer = Consumer(spark, topic, f"{tmp_path}/offsets", start=EARLIEST, drain=True)
    quarantine.ingest_with_quarantine(consumer, *output_paths).awaitTermination()
    corrections = read_table(spark, awkward, "message_corrections")
    with dying_halfway_through_a_write():
        quarantine.replay(corrections.filter(hour("submitted_at") == 0), *output_paths)
    for _ in range(2):
        quarantine.replay(corrections, *output_paths)
        assert_matches_sql(
            quarantine.read_message_outcomes(spark, *output_paths),
            awkward,
            MESSAGE_OUTCOMES,
        )
    quarantined_df = quarantine.read_quarantine(spark, output_paths[1]).drop("reason")
    assert quarantined_df.exceptAll(topic.read(spark)).isEmpty()


@pytest.fixture
def site(spark, tmp_path):
    stores = (
        FolderStore(spark, f"{tmp_path}/{name}") for name in ("warehouse", "replica")
    )
    return Site.under(f"{tmp_path}/lake", *stores)


def populate_site(spark, site, bronze_rows, gold_rows):
    BRONZE_LAYER.append(make_df(spark, bronze_rows, BRONZE), site.bronze)
    SILVER_LAYER.overwrite(make_df(spark, gold_rows, SILVER), site.silver)
    GOLD_LAYER.overwrite(make_df(spark, gold_rows, GOLD), site.gold)
    load_gold(GOLD_LAYER.read(spark, site.gold), site.warehouse)
    build_models(site.warehouse)


@pytest.mark.parametrize("broadcast_limit, scans", [("1k", 2), (-1, 3)])
def test_erasure_collects_counts_and_urls_in_single_scan(
    spark, site, broadcast_limit, scans
):
    # Long descriptions make uncompressed bronze dominate the bytes read.
    # Its URLs exceed the broadcast limit.
    bronze_rows = [
        make_bronze_row(url=str(n), description="x" * 100_000) for n in range(100)
    ]
    populate_site(
        spark, site, [*bronze_rows, make_bronze_row(source=None, url="0")], [article()]
    )
    bronze_bytes = get_size_bytes(spark, site.bronze)
    bytes_before = get_bytes_read(spark)
    with settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
        erase_outlet(spark, site, "wire")
    assert round((get_bytes_read(spark) - bytes_before) / bronze_bytes) == scans
    assert BRONZE_LAYER.read(spark, site.bronze).isEmpty()


@pytest.mark.parametrize("broadcast_limit", ["10m", -1])
def test_erasure_counts_duplicates_and_does_not_match_blank_urls(
    spark, site, broadcast_limit
):
    rows_to_erase = [
        {"source": " WIRE ", "url": "theirs"},
        {"source": "wire", "url": None},
        {"source": "wire", "url": "", "category": ""},
        {"source": None, "url": "theirs", "category": None},
        {"source": "  ", "url": "theirs"},
    ] * 2
    rows_to_keep = [
        {"source": "other", "url": "theirs"},
        {"source": None, "url": "Theirs"},
        {"source": "", "url": ""},
        {"source": None, "url": None, "category": None},
    ] * 3
    rows = rows_to_erase + rows_to_keep
    populate_site(
        spark,
        site,
        [make_bronze_row(**row) for row in rows],
        [article(**row) for row in rows],
    )
    with settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
        report = collect_sorted_rows(erase_outlet(spark, site, "Wire"))

    expected_articles = [article(**row) for row in rows_to_keep]
    layers = {
        "bronze": (
            BRONZE_LAYER.read(spark, site.bronze),
            [make_bronze_row(**row) for row in rows_to_keep],
        ),
        "silver": (SILVER_LAYER.read(spark, site.silver), expected_articles),
        "gold": (GOLD_LAYER.read(spark, site.gold), expected_articles),
        RAW_GOLD.name: (site.warehouse.read(RAW_GOLD), expected_articles),
    }
    for layer, (actual_df, expected_rows) in layers.items():
        assert_same_rows(actual_df, make_df(spark, expected_rows, actual_df.schema))
        counts = {row[1]: row[2:] for row in report if row[0] == layer}
        assert counts == {"health": (15, 6, 0, 9), None: (7, 4, 0, 3)}


def test_interrupted_erasure_still_matches_urls_attributed_only_in_bronze(spark, site):
    bronze_rows = [
        make_bronze_row(source=" The WIRE", url="theirs"),
        make_bronze_row(source="other", url="theirs"),
    ]
    bronze_rows.append(make_bronze_row(source=None, url=None))
    gold_rows = [
        article(source=None, url="theirs"),
        article(source=" ", url="unrelated"),
    ]
    BRONZE_LAYER.append(make_df(spark, bronze_rows, BRONZE), site.bronze)
    SILVER_LAYER.overwrite(make_df(spark, gold_rows[:1], SILVER), site.silver)
    GOLD_LAYER.overwrite(make_df(spark, gold_rows, GOLD), site.gold)
    load_gold(make_df(spark, gold_rows, GOLD), site.warehouse)
    build_models(site.warehouse)

    with dying_halfway_through_a_write():
        erase_outlet(spark, site, "the wire")
    report = erase_outlet(spark, site, "The Wire")
    assert set(
        collect_values(report.filter("layer != 'agg_daily_trends'"), "rows_removed")
    ) == {1}
    assert set(collect_values(BRONZE_LAYER.read(spark, site.bronze), "source")) == {
        "other",
        None,
    }
    assert not any(
        b"WIRE" in file.read_bytes() for file in Path(site.bronze).rglob("*.json")
    )
    assert b"other" in read_gzip_files(site.bronze) and b"WIRE" not in read_gzip_files(
        site.bronze
    )
    assert list(Path(site.silver).rglob("*.parquet")) == []
    for df in (GOLD_LAYER.read(spark, site.gold), site.warehouse.read(FACT_ARTICLES)):
        assert collect_values(df, "url") == ["unrelated"]


def test_erasure_compresses_bronze_without_breaking_consumer_or_cleaner(
    spark, site, tmp_path
):
    topic = FolderTopic(f"{tmp_path}/topic")
    consumer = Consumer(spark, topic, f"{tmp_path}/offsets", start=EARLIEST, drain=True)

    def publish_and_ingest(source_by_id):
        template = '{"article_id": "%d", "title": "A made-up headline", "url": "u", "source": "%s"}'
        messages = [
            (None, (template % fields).encode()) for fields in source_by_id.items()
        ]
        topic.publish(make_df(spark, messages, "msg_key binary, msg_value binary"))
        ingest_to_bronze(consumer, site.bronze).awaitTermination()

    def get_bronze_size_bytes():
        return sum(file.stat().st_size for file in Path(site.bronze).rglob("part-*"))

    publish_and_ingest({n: "wire" if n < 100 else "other" for n in range(1000)})
    SILVER_LAYER.overwrite(
        clean(BRONZE_LAYER.read(spark, site.bronze), TODAY), site.silver
    )
    GOLD_LAYER.overwrite(make_df(spark, [article()], GOLD), site.gold)
    load_gold(make_df(spark, [article()], GOLD), site.warehouse)
    build_models(site.warehouse)

    size_before = get_bronze_size_bytes()
    erase_outlet(spark, site, "wire")
    assert get_bronze_size_bytes() < size_before / 4
    publish_and_ingest({1000: "other"})
    silver = clean(BRONZE_LAYER.read(spark, site.bronze), TODAY)
    assert sorted(map(int, collect_values(silver, "article_id"))) == list(
        range(100, 1001)
    )


def test_erasure_rejects_versioned_silver(spark, site):
    MergedSilver(spark, site.silver).merge(
        make_df(spark, [make_bronze_row()], BRONZE), TODAY
    )
    with pytest.raises(ValueError, match="earlier versions"):
        erase_outlet(spark, site, "wire")
