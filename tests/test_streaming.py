"""Tests that streaming results are independent of batching, ordering, restarts and replays."""

import json
from collections.abc import Callable
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import concat, isnull, lit, octet_length, translate
from pyspark.sql.streaming import StreamingQuery

from presslake.ingest.sql import READABLE_MESSAGES
from presslake.refine.merged_silver import MergedSilver
from presslake.refine.queries import RUN_DATE
from presslake.refine.sql import cleaned
from presslake.schemas import BRONZE, MESSAGE, MESSAGE_POSITION, RECORD, SENTIMENT
from presslake.scoring.word_list import MAX_INLINE_TERMS, WordListScorer
from presslake.sources.layers import BRONZE_LAYER
from presslake.sources.tables import read_table, table_path
from presslake.sources.topics import EARLIEST, LATEST, FolderTopic
from presslake.streaming import landing, queries, refining, sql
from presslake.streaming.consumer import Consumer
from presslake.streaming.counts import IngestRates, LiveTrends, ServedCounts
from presslake.streaming.quarantine import ingest_with_quarantine, read_quarantine
from presslake.streaming.reprints import ReprintAlerts
from presslake.streaming.stays import HeadlineSessions
from presslake.warehouse.queries import read_valid_articles
from tests.awkward_tables import JSON_INJECTION_PAYLOADS
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    make_bronze_row,
    make_df,
    collect_sorted_rows,
    run_sql,
    settings,
    collect_values,
)

Job = Callable[[Consumer], StreamingQuery]

NOON = datetime(2025, 3, 25, 12)


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


@pytest.fixture
def consumer(spark, tmp_path):
    (tmp_path / "topic").mkdir()
    topic = FolderTopic(str(tmp_path / "topic"))
    return Consumer(
        spark, topic, str(tmp_path / "checkpoint"), start=EARLIEST, drain=True
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def run_roughly(consumer, awkward):
    """Feed a job the edge-case messages out of order, over three runs with one simulated crash."""
    messages = pq.read_table(table_path(awkward, "topic_messages"))

    def run_with_restarts(job: Job) -> None:
        for run_index in range(3):
            publish_messages(consumer, messages[run_index::3])
            job(consumer).awaitTermination()
            if run_index == 1:
                delete_last_commit(consumer)

    return run_with_restarts


def publish_messages(consumer: Consumer, messages: pa.Table | list[dict]) -> None:
    folder = Path(consumer.topic.path)
    table = (
        messages
        if isinstance(messages, pa.Table)
        else make_arrow_table(messages, MESSAGE)
    )
    pq.write_table(table, folder / "_incomplete")
    (folder / "_incomplete").rename(folder / f"{len(list(folder.iterdir()))}.parquet")


def delete_last_commit(consumer: Consumer) -> None:
    """Delete the last checkpoint commit to simulate a crash just after the batch was written."""
    commits_path = Path(consumer.checkpoint, "commits")
    last_batch_id = max(int(file.name) for file in commits_path.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_path / name).unlink(missing_ok=True)


def make_message(offset: int, delay: timedelta = timedelta(), **fields: str) -> dict:
    """Build a test message with an append time of ``NOON`` plus ``delay``."""
    record = {"title": "The same headline", "url": "https://news.example/1", **fields}
    value = json.dumps(record).encode()
    return dict(
        msg_partition=0, msg_offset=offset, appended_at=NOON + delay, msg_value=value
    )


def test_bronze_ingests_each_message_exactly_once(
    spark, awkward, run_roughly, consumer, output
):
    run_roughly(lambda consumer: landing.ingest_to_bronze(consumer, output))
    landing.ingest_to_bronze(consumer, output).awaitTermination()
    bronze_df = BRONZE_LAYER.read(spark, output)
    assert bronze_df.filter(isnull("load_timestamp")).isEmpty()
    assert_matches_sql(bronze_df.drop("load_timestamp"), awkward, sql.LANDED_RECORDS)


@pytest.mark.parametrize("tables", ["sample", "empty"])
def test_topic_replay_ingests_to_bronze(spark, request, tables):
    folder = request.getfixturevalue(tables)
    bronze_df = queries.stream_messages_to_bronze(spark, folder)
    assert_matches_sql(bronze_df.drop("load_timestamp"), folder, sql.LANDED_RECORDS)


def test_each_message_is_accepted_or_quarantined(
    spark, awkward, run_roughly, output, tmp_path
):
    bronze_path = str(tmp_path / "bronze")
    run_roughly(lambda consumer: ingest_with_quarantine(consumer, bronze_path, output))
    rejected_df = read_quarantine(spark, output)
    actual_df = rejected_df.select(
        *MESSAGE_POSITION.names, "reason", octet_length("msg_value")
    )
    assert_same_rows(actual_df, run_sql(awkward, sql.QUARANTINED_MESSAGES))
    messages_df = read_table(spark, awkward, "topic_messages")
    assert rejected_df.drop("reason").exceptAll(messages_df).isEmpty()
    assert (
        BRONZE_LAYER.read(spark, bronze_path).count() + rejected_df.count()
        == messages_df.count()
    )


def test_json_injection_payloads_are_treated_as_malformed(
    spark, consumer, output, tmp_path
):
    payloads = [text.encode() for text in JSON_INJECTION_PAYLOADS]
    publish_messages(
        consumer,
        [make_message(n) | {"msg_value": value} for n, value in enumerate(payloads)],
    )
    landing.ingest_to_bronze(consumer, output).awaitTermination()
    bronze_df = BRONZE_LAYER.read(spark, output).select(*RECORD.names)
    assert collect_sorted_rows(bronze_df) == [(None,) * 9] * len(
        JSON_INJECTION_PAYLOADS
    )
    new_consumer = replace(consumer, checkpoint=f"{tmp_path}/another")
    ingest_with_quarantine(
        new_consumer, f"{tmp_path}/bronze", f"{tmp_path}/rejected"
    ).awaitTermination()
    reasons = collect_values(read_quarantine(spark, f"{tmp_path}/rejected"), "reason")
    assert reasons == ["malformed"] * len(JSON_INJECTION_PAYLOADS)


def test_query_uses_rocksdb_state_store_without_changing_session_config(
    spark, consumer, output
):
    publish_messages(consumer, [make_message(0, article_id="1")])
    refining.upsert_silver(consumer, MergedSilver(spark, output)).awaitTermination()
    assert (
        "RocksDBStateStoreProvider"
        in Path(consumer.checkpoint, "offsets", "0").read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_new_checkpoint_does_not_overwrite_earlier_batches(
    spark, consumer, output, tmp_path
):
    publish_messages(consumer, [make_message(0, article_id="1")])
    for checkpoint in ("first", "second"):
        new_consumer = replace(consumer, checkpoint=str(tmp_path / checkpoint))
        ingest_with_quarantine(
            new_consumer, output, f"{tmp_path}/rejected"
        ).awaitTermination()
    assert BRONZE_LAYER.read(spark, output).count() == 2


def test_batch_writes_reject_path_with_file_sink_log(consumer, output):
    publish_messages(consumer, [make_message(0, article_id="1")])
    landing.ingest_to_bronze(consumer, output).awaitTermination()
    with pytest.raises(ValueError, match="hide"):
        ingest_with_quarantine(consumer, output, f"{output}-rejected")


def test_file_sink_log_never_hides_existing_rows(spark, consumer, output):
    publish_messages(consumer, [make_message(0, article_id="1")])
    ingest_with_quarantine(consumer, output, f"{output}-rejected").awaitTermination()
    publish_messages(consumer, [make_message(1, article_id="2")])
    landing.ingest_to_bronze(consumer, output).awaitTermination()
    assert sorted(collect_values(BRONZE_LAYER.read(spark, output), "article_id")) == [
        "1",
        "2",
    ]
    BRONZE_LAYER.append(make_df(spark, [make_bronze_row()], BRONZE), f"{output}-plain")
    with pytest.raises(ValueError, match="hide"):
        landing.ingest_to_bronze(consumer, f"{output}-plain")


def assert_one_message_per_id(deduplicated_df, folder):
    columns = ["article_id", *MESSAGE_POSITION.names, "title", "url"]
    input_sql = f"SELECT {', '.join(columns)} FROM ({READABLE_MESSAGES}) WHERE article_id IS NOT NULL"
    actual = collect_sorted_rows(deduplicated_df.select(columns))
    candidates = set(collect_sorted_rows(run_sql(folder, input_sql)))
    assert set(actual) <= candidates
    assert sorted(row[0] for row in actual) == sorted({row[0] for row in candidates})


def test_deduplicates_by_id_across_restarts(spark, awkward, run_roughly, output):
    run_roughly(lambda consumer: landing.write_deduplicated_stream(consumer, output))
    assert_one_message_per_id(spark.read.parquet(output), awkward)


@pytest.mark.parametrize("tables", ["sample", "empty"])
def test_topic_replay_deduplicates_by_id(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_one_message_per_id(queries.stream_dedup_articles(spark, folder), folder)


def test_hot_key_duplicates_are_dropped_before_shuffle(consumer, output):
    publish_messages(
        consumer, [make_message(offset, article_id="hot") for offset in range(1_000)]
    )
    query = landing.write_deduplicated_stream(consumer, output)
    query.awaitTermination()
    (state,) = query.recentProgress[0].stateOperators
    assert (state.numRowsUpdated, state.customMetrics["numDroppedDuplicateRows"]) == (
        1,
        0,
    )


def test_deduplication_state_expires_after_ttl(spark, consumer, output):
    for offset, article_id in enumerate("aba"):
        publish_messages(consumer, [make_message(offset, article_id=article_id)])
        ttl = timedelta(milliseconds=1)
        landing.write_deduplicated_stream(consumer, output, ttl).awaitTermination()
    assert sorted(collect_values(spark.read.parquet(output), "article_id")) == [
        "a",
        "a",
        "b",
    ]


def test_streaming_silver_matches_batch_cleaning(spark, awkward, run_roughly, output):
    silver = MergedSilver(spark, output)
    run_roughly(lambda consumer: refining.upsert_silver(consumer, silver, RUN_DATE))
    assert_matches_sql(silver.read(), awkward, sql.STREAMED_SILVER)


def test_silver_merges_streamed_bronze_incrementally(
    spark, awkward, run_roughly, output, tmp_path
):
    silver = MergedSilver(spark, str(tmp_path / "silver"))

    def ingest_and_merge(consumer: Consumer) -> StreamingQuery:
        query = landing.ingest_to_bronze(consumer, output)
        query.awaitTermination()
        silver.merge_from_layer(output, RUN_DATE)
        return query

    run_roughly(ingest_and_merge)
    assert_matches_sql(silver.read(), awkward, cleaned(sql.LANDED_RECORDS))


def test_articles_are_scored_once(spark, awkward, run_roughly, output, word_list):
    run_roughly(lambda consumer: refining.score_stream(consumer, output, word_list))
    columns = [*MESSAGE_POSITION.names, "article_id", *SENTIMENT.names]
    assert_matches_sql(
        spark.read.parquet(output).select(columns), awkward, sql.SCORED_MESSAGES
    )


def test_messages_are_tagged_once(spark, awkward, run_roughly, output):
    articles_df = read_valid_articles(spark, awkward)
    run_roughly(
        lambda consumer: refining.tag_with_source(consumer, output, articles_df)
    )
    assert_matches_sql(
        refining.read_tagged_messages(spark, output), awkward, sql.TAGGED_MESSAGES
    )


def test_live_trends_count_each_article_once(
    spark, awkward, run_roughly, output, word_list
):
    trends = LiveTrends(spark, output)
    run_roughly(lambda consumer: trends.start(consumer, word_list))
    assert_matches_sql(trends.read(), awkward, sql.LIVE_TRENDS)


def test_scoring_streams_support_word_list_above_inline_limit(
    spark, awkward, consumer, output
):
    unused_term = translate(concat(lit("zz"), "id"), "0123456789", "abcdefghij")
    padding_df = spark.range(MAX_INLINE_TERMS).select(
        unused_term.alias("term"), lit(1).alias("weight")
    )
    scorer = WordListScorer(
        read_table(spark, awkward, "sentiment_terms").unionByName(padding_df)
    )
    publish_messages(consumer, pq.read_table(table_path(awkward, "topic_messages")))
    refining.score_stream(consumer, output, scorer).awaitTermination()
    columns = [*MESSAGE_POSITION.names, "article_id", *SENTIMENT.names]
    assert_matches_sql(
        spark.read.parquet(output).select(columns), awkward, sql.SCORED_MESSAGES
    )
    trends = LiveTrends(spark, f"{output}-trends")
    trends.start(
        replace(consumer, checkpoint=f"{output}-offsets"), scorer
    ).awaitTermination()
    assert_matches_sql(trends.read(), awkward, sql.LIVE_TRENDS)


def test_history_is_not_loaded_into_state_store(spark, consumer, output):
    history_df = make_df(
        spark, [make_bronze_row(url=str(i)) for i in range(100)], BRONZE
    )
    group_fields = {
        name: make_bronze_row()[name] for name in ("category", "published_at")
    }
    publish_messages(
        consumer,
        [
            make_message(0, url="7", **group_fields),
            make_message(1, url="new", **group_fields),
        ],
    )
    counts = ServedCounts(spark, output)
    query = counts.start(consumer, history_df)
    query.awaitTermination()
    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [2]
    assert collect_sorted_rows(counts.read().select("batch_urls", "stream_urls")) == [
        (100, 1)
    ]


def test_history_is_counted_once_from_initial_snapshot(
    spark, awkward, run_roughly, output
):
    counts = ServedCounts(spark, output)
    history_df = read_table(spark, awkward, "bronze_articles")
    history_per_run = iter([history_df, history_df, history_df.limit(0)])
    run_roughly(lambda consumer: counts.start(consumer, next(history_per_run)))
    assert_matches_sql(counts.read(), awkward, sql.SERVED_COUNTS)


@pytest.mark.parametrize(
    "kind, statement",
    [
        pytest.param(IngestRates, sql.INGEST_RATES, id="rates"),
        pytest.param(HeadlineSessions, sql.HEADLINE_SESSIONS, id="stays"),
        pytest.param(ReprintAlerts, sql.REPRINT_ALERTS, id="reprints"),
    ],
)
def test_late_messages_are_included(
    spark, awkward, run_roughly, output, kind, statement
):
    table = kind(spark, output)
    run_roughly(table.start)
    assert_matches_sql(table.read(), awkward, statement)


def test_late_message_merges_two_sessions(spark, consumer, output):
    sessions = HeadlineSessions(spark, output)
    half_hour = timedelta(minutes=30)
    for offsets, expected in (([0, 2], [1, 1]), ([1], [3])):
        publish_messages(
            consumer, [make_message(offset, offset * half_hour) for offset in offsets]
        )
        sessions.start(consumer).awaitTermination()
        assert collect_values(sessions.read(), "message_count") == expected


def test_late_original_reclassifies_earlier_arrival_as_reprint(spark, consumer, output):
    alerts = ReprintAlerts(spark, output)
    reprint = make_message(1, timedelta(hours=6), source="copier")
    original = make_message(0, source="wire")
    for message, expected in ((reprint, []), (original, ["copier"])):
        publish_messages(consumer, [message])
        alerts.start(consumer).awaitTermination()
        assert collect_values(alerts.read(), "source") == expected


def test_batch_reaggregates_only_affected_headlines_and_periods(
    spark, consumer, output, monkeypatch
):
    alerts = ReprintAlerts(spark, output)
    reaggregated_offsets = []
    original_method = ReprintAlerts._witnesses

    def record_offsets(self, occurrences_df):
        reaggregated_offsets.append(
            sorted(collect_values(occurrences_df, "msg_offset"))
        )
        return original_method(self, occurrences_df)

    monkeypatch.setattr(ReprintAlerts, "_witnesses", record_offsets)
    first_batch = [make_message(day, timedelta(day), source="wire") for day in range(3)]
    first_batch.append(make_message(3, title="Another headline", source="wire"))
    for batch in (
        first_batch,
        [make_message(10 + day, timedelta(day), source="copier") for day in (0, 2)],
    ):
        publish_messages(consumer, batch)
        alerts.start(consumer).awaitTermination()
    assert reaggregated_offsets[1] == [0, 2, 10, 12]


@pytest.mark.parametrize("kind", [HeadlineSessions, ReprintAlerts])
def test_batch_skips_row_groups_from_earlier_days(spark, consumer, output, kind):
    for day in (0, 2):
        # Deliberately corrupt the stored row data, leaving the Parquet footers intact.
        for file in Path(output).rglob("*.parquet"):
            content = file.read_bytes()
            footer_size = pq.read_metadata(file).serialized_size + 8
            file.write_bytes(content[-footer_size:].rjust(len(content), b"\xff"))
        publish_messages(
            consumer, [make_message(day, timedelta(days=day), source="wire")]
        )
        kind(spark, output).start(consumer).awaitTermination()
    assert kind(spark, output).table.position() == 1
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        kind(spark, output).table.read().collect()


def test_starting_from_latest_offset_still_counts_history(spark, consumer, output):
    counts = ServedCounts(spark, output)
    history_df = make_df(spark, [make_bronze_row()], BRONZE)
    group_fields = {
        name: make_bronze_row()[name] for name in ("category", "published_at")
    }
    for offset, url in enumerate(["in the backlog", "live"]):
        publish_messages(consumer, [make_message(offset, url=url, **group_fields)])
        counts.start(replace(consumer, start=LATEST), history_df).awaitTermination()
    assert collect_sorted_rows(counts.read().select("batch_urls", "stream_urls")) == [
        (1, 1)
    ]


def test_consumer_starts_from_latest_offset_and_resumes_from_checkpoint(
    spark, consumer, output
):
    live_consumer = replace(
        consumer, start=LATEST, interval="100 milliseconds", drain=False
    )
    publish_messages(
        live_consumer, [make_message(0, article_id="before the first start")]
    )
    query = landing.ingest_to_bronze(live_consumer, output)
    try:
        publish_messages(live_consumer, [make_message(1, article_id="while running")])
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    publish_messages(live_consumer, [make_message(2, article_id="while down")])
    landing.ingest_to_bronze(
        replace(live_consumer, drain=True), output
    ).awaitTermination()
    ingested_ids = collect_values(BRONZE_LAYER.read(spark, output), "article_id")
    assert sorted(ingested_ids) == ["while down", "while running"]
