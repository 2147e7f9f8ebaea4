"""Streaming aggregations over the topic. Each job updates its table once per micro-batch.

Late messages are always counted, so none of these jobs sets a watermark. State is kept in Spark's
state store, and the cost of a batch does not grow with the amount of data already processed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    isnotnull,
    octet_length,
    to_date,
    window,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from presslake.functions.rows import FINGERPRINT, fingerprint
from presslake.functions.sentiment import LABELS, label_counts
from presslake.functions.text import is_non_empty, normalize_category
from presslake.functions.times import to_instant, to_utc_ntz, parse_published
from presslake.ingest.messages import decode_messages
from presslake.operators.counting import sums
from presslake.operators.repeats import drop_duplicates_within_batches
from presslake.refine.silver import is_valid
from presslake.schemas import DATE, DOUBLE, LONG, TEXT, TIMESTAMP, schema_of
from presslake.scoring.verdicts import Scorer, add_sentiment
from presslake.sources import files
from presslake.sources.keyed_table import KeyedTable
from presslake.sources.scratch import (
    cached,
    checkpoint,
    scratch_table,
    temporary_tables,
)
from presslake.streaming.consumer import Consumer, table_writer

_DAILY_KEY_SCHEMA = schema_of(publish_date=DATE, category=TEXT)

_TREND_SUMS_SCHEMA = schema_of(
    _DAILY_KEY_SCHEMA,
    article_count=LONG,
    score_sum=DOUBLE,
    positive_count=LONG,
    negative_count=LONG,
    neutral_count=LONG,
)
RATE = schema_of(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    message_count=LONG,
    unreadable_count=LONG,
    total_bytes=LONG,
)


class LiveTrends:
    """Article and sentiment label counts per publication date and category."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(
            spark, path, _TREND_SUMS_SCHEMA, _DAILY_KEY_SCHEMA.names
        )

    def start(self, consumer: Consumer, scorer: Scorer) -> StreamingQuery:
        """Score and count articles, deduplicated by a fingerprint kept in the state store.

        Each batch is scored as a static DataFrame, so any scorer the enricher supports works here.
        """

        def update_trends(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df) as articles:
                daily_groups = add_sentiment(articles, scorer).groupBy(
                    *_DAILY_KEY_SCHEMA.names
                )
                batch_sums = daily_groups.agg(
                    count("*").alias("article_count"),
                    F.sum("sentiment_score").alias("score_sum"),
                    *label_counts(*LABELS),
                )
                _add_sums(self.table, batch_sums, batch_id)

        def build_writer(messages: DataFrame) -> DataStreamWriter:
            valid_df = decode_messages(messages).filter(is_valid())
            fingerprinted_df = _with_fingerprint(valid_df, "url", "description").drop(
                "url"
            )
            return table_writer(
                _deduplicate_by_fingerprint(fingerprinted_df), self.table, update_trends
            )

        return consumer.run(build_writer)

    def read(self) -> DataFrame:
        """Return the trends as of the latest batch."""
        averages = self.table.read().withColumn(
            "score_sum", expr("score_sum / article_count")
        )
        return averages.withColumnRenamed("score_sum", "avg_sentiment_score")


class IngestRates:
    """Message volume and unreadable message counts over sliding windows."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, RATE, ["window_start"])

    def start(
        self,
        consumer: Consumer,
        window_duration: str = "30 minutes",
        slide_duration: str = "5 minutes",
    ) -> StreamingQuery:
        """Upsert the windows affected by each batch. The state is one small row per window."""

        def build_writer(messages: DataFrame) -> DataStreamWriter:
            rates = (
                decode_messages(messages, "article_id")
                .select(
                    to_instant(col("appended_at")).alias("time"),
                    "readable",
                    zeroifnull(octet_length("msg_value")).alias("bytes"),
                )
                .groupBy(window("time", window_duration, slide_duration))
                .agg(
                    count("*").alias("message_count"),
                    count_if(~col("readable")).alias("unreadable_count"),
                    F.sum("bytes").alias("total_bytes"),
                )
                .withColumn("window_start", to_utc_ntz(col("window.start")))
                .withColumn("window_end", to_utc_ntz(col("window.end")))
            )
            return table_writer(rates, self.table)

        return consumer.run(build_writer)

    def read(self) -> DataFrame:
        """Return all non-empty windows, including those still open."""
        return self.table.read()


class ServedCounts:
    """Distinct URL counts per publication date and category, across history and the live stream."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = _counts_table(spark, path, "stream_urls")
        self._history_counts = _counts_table(spark, path, "batch_urls")
        self._history_path = files.join_path(path, "history")

    def start(self, consumer: Consumer, history: DataFrame) -> StreamingQuery:
        """Backfill counts from the bronze ``history`` on the first start, then add only new URLs.

        Historical URLs are stored in a table sorted by date and never enter the state store. Each
        batch looks up only URLs not yet seen on the stream, and scans only their dates.
        """
        history_urls = self._stored_history(history)

        def update_counts(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_tables(consumer.spark):
                urls = scratch_table(batch_df, "urls")
                publish_dates = urls.agg(collect_set("publish_date")).first()[0]
                pruned_history = history_urls.filter(
                    col("publish_date").isin(publish_dates)
                )
                existing_urls = pruned_history.join(
                    urls, FINGERPRINT.names, "left_semi"
                )
                new_urls = urls.join(existing_urls, FINGERPRINT.names, "left_anti")
                _add_sums(self.table, _count_per_day(new_urls, "stream_urls"), batch_id)

        def build_writer(messages: DataFrame) -> DataStreamWriter:
            stream_urls = _daily_urls(
                decode_messages(messages, "url", "category", "published_at")
            )
            return table_writer(
                _deduplicate_by_fingerprint(stream_urls), self.table, update_counts
            )

        return consumer.run(build_writer)

    def read(self) -> DataFrame:
        """Return the historical, streaming and total counts as of the latest batch."""
        combined_df = self._history_counts.read().unionByName(
            self.table.read(), allowMissingColumns=True
        )
        counts = (
            combined_df.fillna(0)
            .groupBy(*_DAILY_KEY_SCHEMA.names)
            .agg(*sums("batch_urls", "stream_urls"))
        )
        return counts.withColumn("total_urls", col("batch_urls") + col("stream_urls"))

    def _stored_history(self, history: DataFrame) -> DataFrame:
        """Return the snapshot of distinct daily URLs in ``history``, written on the first start."""
        spark = self.table.spark
        is_first_start = self._history_counts.position() is None
        if is_first_start:
            urls = (
                _daily_urls(history)
                .distinct()
                .repartitionByRange("publish_date", "high")
            )
            urls.sortWithinPartitions("publish_date").write.parquet(
                self._history_path, "overwrite"
            )
        snapshot = spark.read.schema(schema_of(_DAILY_KEY_SCHEMA, FINGERPRINT)).parquet(
            self._history_path
        )
        if is_first_start:
            self._history_counts.commit(_count_per_day(snapshot, "batch_urls"))
        return snapshot


def _counts_table(spark: SparkSession, path: str, count_col: str) -> KeyedTable:
    return KeyedTable(
        spark,
        files.join_path(path, count_col),
        schema_of(_DAILY_KEY_SCHEMA, **{count_col: LONG}),
        _DAILY_KEY_SCHEMA.names,
    )


def _count_per_day(urls: DataFrame, count_col: str) -> DataFrame:
    return urls.groupBy(*_DAILY_KEY_SCHEMA.names).agg(count("*").alias(count_col))


def _add_sums(table: KeyedTable, batch_sums: DataFrame, batch_id: int) -> None:
    """Add a batch's sums per date and category to the table's running totals."""
    batch_sums = checkpoint(batch_sums)
    measures = [name for name in table.schema.names if name not in table.keys]
    totals = (
        batch_sums.unionByName(table.lookup(batch_sums))
        .groupBy(*table.keys)
        .agg(*sums(*measures))
    )
    table.commit(totals, batch_id)


def _deduplicate_by_fingerprint(df: DataFrame) -> DataFrame:
    return drop_duplicates_within_batches(df, *FINGERPRINT.names).dropDuplicates(
        FINGERPRINT.names
    )


def _with_fingerprint(records: DataFrame, *columns: str) -> DataFrame:
    """Select and fingerprint the date, normalized category and ``columns`` of rows with a valid date."""
    publish_date = to_date(parse_published("published_at")).alias("publish_date")
    normalized_df = records.select(
        publish_date, normalize_category("category").alias("category"), *columns
    )
    return (
        normalized_df.filter(isnotnull("publish_date"))
        .withColumn("identity", fingerprint(normalized_df.columns))
        .select(*normalized_df.columns, "identity.*")
    )


def _daily_urls(records: DataFrame) -> DataFrame:
    return _with_fingerprint(records.filter(is_non_empty("url")), "url").drop("url")
