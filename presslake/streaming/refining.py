"""Streaming versions of the batch jobs that clean, score and tag articles."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, md5, zeroifnull
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from presslake.functions.text import tidy
from presslake.ingest.messages import decode_messages, decode_readable_messages
from presslake.operators.joins import LookupTable
from presslake.refine.merged_silver import MergedSilver
from presslake.refine.silver import get_latest_records_with_counts, is_valid, utc_today
from presslake.schemas import (
    BOOLEAN,
    LONG,
    MESSAGE_POSITION,
    RECORD,
    SENTIMENT,
    TEXT,
    schema_of,
)
from presslake.scoring.verdicts import Scorer, add_sentiment
from presslake.sources.files import make_folder
from presslake.streaming.consumer import Consumer, table_writer
from presslake.warehouse.models import count_articles_by_source

SCORED_MESSAGE_SCHEMA = schema_of(MESSAGE_POSITION, RECORD, SENTIMENT)
TAGGED_MESSAGE_SCHEMA = schema_of(
    MESSAGE_POSITION,
    source_name=TEXT,
    source_key=TEXT,
    known_articles=LONG,
    new_source=BOOLEAN,
)


def upsert_silver(
    consumer: Consumer, silver: MergedSilver, run_date: date | None = None
) -> StreamingQuery:
    """Upsert into ``silver`` so it matches the batch cleaning job's output for all messages so far.

    The latest record per ID is kept in Spark's state store, so a batch writes only the affected IDs
    and never reads the table. An arbitrarily late record can still replace the current one, so state
    never expires. If ``run_date`` is omitted, each batch uses the current UTC date.
    """

    def upsert_batch(latest_records: DataFrame, batch_id: int) -> None:
        silver.store_winners(latest_records, run_date or utc_today(), batch_id)

    def build_writer(messages: DataFrame) -> DataStreamWriter:
        return table_writer(
            get_latest_records_with_counts(decode_readable_messages(messages)),
            silver.table,
            upsert_batch,
        )

    return consumer.run(build_writer)


def score_stream(consumer: Consumer, path: str, scorer: Scorer) -> StreamingQuery:
    """Append every valid article with its sentiment, without deduplicating.

    Each batch is scored as a static DataFrame, so any scorer the enricher supports works here.
    """

    def score_batch(messages: DataFrame, batch_id: int) -> None:
        scored_df = add_sentiment(decode_messages(messages).filter(is_valid()), scorer)
        batch_path = consumer.batch_folder(path, batch_id)
        scored_df.select(*SCORED_MESSAGE_SCHEMA.names).write.parquet(
            batch_path, "overwrite"
        )

    make_folder(consumer.spark, path)
    return consumer.run(lambda messages: messages.writeStream.foreachBatch(score_batch))


def tag_with_source(
    consumer: Consumer, path: str, staged_articles: DataFrame
) -> StreamingQuery:
    """Append each readable message's source, with that source's count in ``staged_articles``.

    The counts are computed once at startup. The join runs per batch so that, if the lookup table is
    too large to broadcast, it is salted on the current batch's skewed keys.
    """
    source_lookup = LookupTable.measure(
        count_articles_by_source(staged_articles).withColumnRenamed(
            "source", "source_name"
        )
    )

    def tag_batch(messages: DataFrame, batch_id: int) -> None:
        decoded_df = decode_readable_messages(messages, "source").withColumn(
            "source_name", tidy("source")
        )
        tagged_df = source_lookup.join(decoded_df, ["source_name"]).select(
            *MESSAGE_POSITION.names,
            "source_name",
            md5("source_name").alias("source_key"),
            zeroifnull("count").alias("known_articles"),
            (isnotnull("source_name") & isnull("count")).alias("new_source"),
        )
        tagged_df.write.parquet(consumer.batch_folder(path, batch_id), "overwrite")

    make_folder(consumer.spark, path)
    return consumer.run(lambda messages: messages.writeStream.foreachBatch(tag_batch))


def read_tagged_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read the messages written so far by ``tag_with_source``."""
    return (
        spark.read.schema(TAGGED_MESSAGE_SCHEMA)
        .parquet(path)
        .select(*TAGGED_MESSAGE_SCHEMA.names)
    )
