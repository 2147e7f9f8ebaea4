"""Streaming jobs that append messages to file storage, with or without deduplication."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, isnotnull
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from presslake.functions.times import to_utc_ntz
from presslake.ingest.messages import decode_messages
from presslake.operators.repeats import drop_duplicates_within_batches
from presslake.schemas import MESSAGE_POSITION, RECORD, schema_of
from presslake.sources import files
from presslake.sources.layers import BRONZE_LAYER
from presslake.sources.rewrites import require_no_pending_rewrite
from presslake.streaming.consumer import Consumer

FIRST_DELIVERY = schema_of(MESSAGE_POSITION, RECORD)

DEFAULT_DEDUP_WINDOW = timedelta(days=30)


def to_bronze_rows(messages: DataFrame) -> DataFrame:
    """Decode messages and add the batch's UTC time as ``load_timestamp``."""
    now = to_utc_ntz(current_timestamp())
    return decode_messages(messages).withColumn("load_timestamp", now)


def ingest_to_bronze(consumer: Consumer, bronze_path: str) -> StreamingQuery:
    """Append exactly one bronze row per message. An unreadable message produces a row of nulls.

    Uses Spark's file sink while the consumer is the layer's only writer. The sink's metadata log
    does not survive a rewrite, so after one, each batch is written to its own directories.
    """
    spark = consumer.spark
    require_no_pending_rewrite(spark, bronze_path)
    has_sink_log = _has_file_sink_log(spark, bronze_path)
    uses_batch_layout = not has_sink_log and BRONZE_LAYER.is_in_batches(
        spark, bronze_path
    )
    if not has_sink_log and not uses_batch_layout and _has_rows(spark, bronze_path):
        raise ValueError(
            f"{bronze_path} holds rows that this job's file log would hide"
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        require_no_pending_rewrite(spark, bronze_path)
        BRONZE_LAYER.write_batch(batch_df, bronze_path, consumer.batch_name(batch_id))

    def build_writer(messages: DataFrame) -> DataStreamWriter:
        if uses_batch_layout:
            return to_bronze_rows(messages).writeStream.foreachBatch(write_batch)
        return BRONZE_LAYER.stream_writer(to_bronze_rows(messages), bronze_path)

    return consumer.run(build_writer)


def require_batch_layout(spark: SparkSession, bronze_path: str) -> None:
    """Ensure the bronze directory exists, raising if its layout would hide named batches."""
    require_no_pending_rewrite(spark, bronze_path)
    if _has_file_sink_log(spark, bronze_path):
        raise ValueError(
            f"{bronze_path} has a file log, which would hide these batches"
        )
    if _has_rows(spark, bronze_path) and not BRONZE_LAYER.is_in_batches(
        spark, bronze_path
    ):
        raise ValueError(f"{bronze_path} holds rows that folders of batches would hide")
    files.make_folder(spark, bronze_path)


def write_deduplicated_stream(
    consumer: Consumer, path: str, dedup_window: timedelta = DEFAULT_DEDUP_WINDOW
) -> StreamingQuery:
    """Append one message per article ID, dropping duplicates that arrive within ``dedup_window``.

    The window uses processing time. An event-time watermark would drop an article's only message
    if it arrived late enough.
    """

    def build_writer(messages: DataFrame) -> DataStreamWriter:
        decoded_df = decode_messages(messages).select(*FIRST_DELIVERY.names)
        return (
            drop_duplicates_within_batches(
                decoded_df.filter(isnotnull("article_id")), "article_id"
            )
            .withColumn("read_at", current_timestamp())
            .withWatermark("read_at", f"{dedup_window.total_seconds():f} seconds")
            .dropDuplicatesWithinWatermark(["article_id"])
            .drop("read_at")
            .writeStream.format("parquet")
            .option("path", path)
        )

    return consumer.run(build_writer)


def _has_rows(spark: SparkSession, path: str) -> bool:
    return files.glob_exists(spark, files.join_path(path, "*=*"))


def _has_file_sink_log(spark: SparkSession, path: str) -> bool:
    """Check for a file sink metadata log. If one exists, readers see only the files it lists."""
    return files.exists(spark, files.join_path(path, "_spark_metadata"))
