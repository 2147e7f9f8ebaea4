"""Round-trip tests for layers, tables, stores and topics."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import MagicMock, call

import pytest
from pyspark.sql.functions import col, spark_partition_id

from presslake.schemas import BRONZE, GOLD, INT, MESSAGE, TEXT, schema_of
from presslake.sources import files, keyed_table, scratch, topics
from presslake.sources.keyed_table import KeyedTable
from presslake.sources.layers import BRONZE_LAYER, GOLD_LAYER
from presslake.sources.stores import JdbcStore, TableName, open_store
from presslake.sources.tables import read_table
from presslake.sources.topics import LATEST, FolderTopic, KafkaTopic, open_topic
from presslake.warehouse.names import RAW_GOLD
from tests.support import (
    article,
    assert_same_rows,
    make_bronze_row,
    create_embedded_database,
    make_df,
    collect_sorted_rows,
    collect_values,
)

COUNTER_SCHEMA = schema_of(key=TEXT, value=INT)
CHANGE_SCHEMA = "key string, value int, removed boolean"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), COUNTER_SCHEMA, ["key"], fold=3)


@pytest.mark.parametrize(
    "categories", [[], [None], ["01"], ["A", "a", " a ", "a/b=c%", "é"]]
)
def test_bronze_preserves_categories_null_columns_and_microseconds(
    spark, tmp_path, categories
):
    loaded_at = datetime(2025, 3, 9, 2, 30, 0, 1)
    rows = [
        make_bronze_row(category=name, author=None, load_timestamp=loaded_at)
        for name in categories
    ]
    bronze_df = make_df(spark, rows, BRONZE)
    assert BRONZE_LAYER.append(bronze_df, str(tmp_path)) == len(rows)
    assert_same_rows(BRONZE_LAYER.read(spark, str(tmp_path)), bronze_df)


def test_layer_overwrite_removes_stale_categories(spark, tmp_path):
    for category in ("health", "science"):
        GOLD_LAYER.overwrite(
            make_df(spark, [article(category=category)], GOLD), str(tmp_path)
        )
    assert collect_values(GOLD_LAYER.read(spark, str(tmp_path)), "category") == [
        "science"
    ]


def test_keyed_table_applies_upserts_and_deletes_across_compactions(spark, table):
    rng, expected = random.Random(4), {}
    assert collect_sorted_rows(table.read()) == []
    for commit_index in range(11):
        changes = [
            (key, commit_index, rng.random() < 0.3)
            for key in rng.sample([None, *"abcde"], 3)
        ]
        table.commit(make_df(spark, changes, CHANGE_SCHEMA))
        for key, value, removed in changes:
            expected[key] = value
            if removed:
                del expected[key]
        assert sorted(collect_sorted_rows(table.read()), key=repr) == sorted(
            expected.items(), key=repr
        )
    assert_same_rows(
        table.lookup(make_df(spark, [(None,), *"abcde"], "key string")), table.read()
    )
    key_filter = col("key") < "d"
    assert_same_rows(table.read_within(key_filter), table.read().filter(key_filter))
    active = {Path(file).parent.name for file in table.read().inputFiles()}
    superseded = {Path(folder).name for folder in table.superseded_folders()}
    assert (len(active), len(superseded), active & superseded) == (3, 8, set())


def test_latest_commit_is_found_across_marker_directories(spark, table, monkeypatch):
    monkeypatch.setattr(keyed_table, "MARKERS_PER_SHELF", 2)
    for position in range(3):
        table.commit(make_df(spark, [("a", position)], COUNTER_SCHEMA), position)
    Path(table.path, "_commits", "00000002").mkdir()
    assert (collect_sorted_rows(table.read()), table.position()) == ([("a", 2)], 2)


def test_commit_is_idempotent_and_rejects_earlier_positions(spark, table):
    table.commit(make_df(spark, [("a", 1)], COUNTER_SCHEMA), position=5)
    table.commit(make_df(spark, [("a", 2)], COUNTER_SCHEMA), position=5)
    assert (collect_sorted_rows(table.read()), table.position()) == ([("a", 1)], 5)
    with pytest.raises(ValueError, match="another input or checkpoint"):
        table.commit(make_df(spark, [("a", 3)], COUNTER_SCHEMA), position=4)


def test_failure_before_commit_marker_leaves_table_unchanged(spark, table, monkeypatch):
    table.commit(make_df(spark, [("a", 1)], COUNTER_SCHEMA), position=0)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "touch", MagicMock(side_effect=OSError))
        table.commit(
            make_df(spark, [("a", 2), ("lost", 2)], COUNTER_SCHEMA), position=1
        )
    assert (collect_sorted_rows(table.read()), table.position()) == ([("a", 1)], 0)
    table.commit(make_df(spark, [("b", 3)], COUNTER_SCHEMA), position=1)
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 3)]


@pytest.mark.parametrize("kind", ["folder", "catalog", "jdbc"])
def test_store_preserves_types_nulls_and_long_strings(spark, awkward, tmp_path, kind):
    locations = {
        "folder": str(tmp_path),
        "catalog": "catalog:trial_",
        "jdbc": create_embedded_database(),
    }
    store = open_store(spark, locations[kind])
    long_text_df = make_df(spark, [article(description="é" * 40_000)], GOLD)
    gold_df = read_table(spark, awkward, "scored_articles").unionByName(long_text_df)
    assert store.write(gold_df.limit(0), RAW_GOLD) == 0
    assert store.read(RAW_GOLD).isEmpty()
    assert store.write(long_text_df, RAW_GOLD, "append") == 1
    assert store.write(gold_df, RAW_GOLD) == gold_df.count()
    assert store.read(RAW_GOLD).dtypes == gold_df.dtypes
    assert_same_rows(store.read(RAW_GOLD), gold_df)


def test_jdbc_read_partitions_are_balanced_despite_timestamp_outliers(spark):
    recent_timestamps = [
        datetime(2025, 1, 1) + timedelta(hours=6 * step) for step in range(160)
    ]
    rows = [
        article(published_at=ts)
        for ts in (None, datetime(1999, 1, 1), *recent_timestamps)
    ]
    store = JdbcStore(spark, create_embedded_database(), connections=4)
    store.write(make_df(spark, rows, GOLD), RAW_GOLD)
    partition_sizes = collect_values(
        store.read(RAW_GOLD).groupBy(spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == len(rows)
    assert max(partition_sizes) < len(rows) / 3


@pytest.mark.parametrize("name", ["no_schema", "a.b.c", "a.b;drop", "../up.b"])
def test_invalid_table_names_are_rejected(name):
    with pytest.raises(ValueError, match="plain identifier"):
        TableName.parse(name)


def test_repr_does_not_expose_credentials(spark):
    # Dummy password, used only in this test.
    credentials = {"password": "made-up"}
    assert "made-up" not in repr(
        JdbcStore(spark, "jdbc:x://host?password=made-up", credentials)
    )
    assert "made-up" not in repr(KafkaTopic("host:9092", options=credentials))


def test_folder_topic_assigns_unique_offsets_per_partition(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    messages_df = make_df(
        spark, [(b"key", b"value")] * 20, "msg_key binary, msg_value binary"
    )
    topic.publish(messages_df)
    topic.publish(messages_df)
    assert (
        topic.read(spark).select("msg_partition", "msg_offset").distinct().count() == 40
    )


def test_kafka_topic_subscribes_and_renames_connector_columns(spark):
    session = MagicMock()
    options = session.readStream.format.return_value.options
    options.return_value.load.return_value = make_df(
        spark,
        [(b"k", b"v", 2, 7, datetime(2025, 3, 9, 2, 30, tzinfo=UTC))],
        "key binary, value binary, partition int, offset long, timestamp timestamp",
    )
    messages_df = open_topic("kafka://a:1,b:2/news", {"minPartitions": "9"}).stream(
        session, LATEST
    )
    session.readStream.format.assert_called_once_with("kafka")
    expected = {
        "kafka.bootstrap.servers": "a:1,b:2",
        "subscribe": "news",
        "startingOffsets": "latest",
        "minPartitions": "9",
    }
    assert expected.items() <= options.call_args.kwargs.items()
    assert messages_df.schema.simpleString() == MESSAGE.simpleString()
    assert collect_sorted_rows(messages_df) == [
        (2, 7, datetime(2025, 3, 9, 2, 30), b"k", b"v")
    ]


def test_kafka_topic_publishes_checkpointed_keys_and_values(spark, monkeypatch):
    monkeypatch.setattr(topics, "checkpoint", mock_checkpoint := MagicMock())
    messages_df = make_df(
        spark, [(b"v", b"k", 1)], "msg_value binary, msg_key binary, other int"
    )
    open_topic("kafka://a:1/news", {"kafka.acks": "all"}).publish(messages_df)
    assert mock_checkpoint.call_args.args[0].toArrow().to_pylist() == [
        {"key": b"k", "value": b"v"}
    ]
    options = {"kafka.bootstrap.servers": "a:1", "topic": "news", "kafka.acks": "all"}
    expected_write = call.format("kafka").options(**options).mode("append").save()
    assert mock_checkpoint.return_value.write.mock_calls == expected_write.call_list()


def test_read_bytes_enforces_size_limit(spark, tmp_path):
    path = str(tmp_path / "file")
    files.write_new_atomically(spark, path, b"four")
    assert files.read_bytes(spark, path, limit=4) == b"four"
    with pytest.raises(ValueError, match="larger than 3"):
        files.read_bytes(spark, path, limit=3)


def test_scratch_folders_are_unique_and_under_configured_path(spark):
    shared_path = spark.conf.get(scratch.SHARED_FOLDER_SETTING)
    assert scratch.new_folder(spark, "trial").startswith(shared_path)
    assert scratch.new_folder(spark, "trial") != scratch.new_folder(spark, "trial")


def test_temporary_tables_removes_only_tables_created_in_context(spark):
    outer_df = scratch.scratch_table(spark.range(2), "lasting")
    with scratch.temporary_tables(spark):
        temp_df = scratch.scratch_table(outer_df, "passing")
        result_df = scratch.checkpoint(temp_df)
    assert not any(files.exists(spark, file) for file in temp_df.inputFiles())
    assert (
        collect_sorted_rows(result_df) == collect_sorted_rows(outer_df) == [(0,), (1,)]
    )


def test_checkpoint_survives_input_overwrite_and_executor_data_loss(spark, tmp_path):
    spark.range(100).write.parquet(str(tmp_path), "overwrite")
    counts_df = scratch.checkpoint(
        spark.read.parquet(str(tmp_path)).groupBy(col("id") % 2).count()
    )
    spark.range(0).write.parquet(str(tmp_path), "overwrite")
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert collect_sorted_rows(counts_df) == [(0, 50), (1, 50)]


def test_shared_folder_is_required_on_cluster():
    session = MagicMock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.shared_folder(session)
