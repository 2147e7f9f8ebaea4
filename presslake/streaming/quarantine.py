"""Quarantine invalid messages with their raw payloads, and replay them once corrected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from presslake.functions.text import is_non_empty, has_min_title_length
from presslake.operators.ranking import first_row_per_group
from presslake.schemas import MESSAGE, MESSAGE_POSITION, RECORD, TEXT, schema_of
from presslake.sources import files
from presslake.sources.layers import TRACED_BRONZE_LAYER
from presslake.sources.rewrites import Rewrite, require_no_pending_rewrite
from presslake.sources.scratch import cached
from presslake.streaming.consumer import Consumer
from presslake.streaming.landing import to_bronze_rows, require_batch_layout

QUARANTINED = schema_of(MESSAGE, reason=TEXT)


def validate_messages(messages: DataFrame) -> DataFrame:
    """Convert messages to bronze rows with a rejection ``reason``, which is null for valid rows."""
    reason = (
        when(~is_non_empty("msg_value"), "empty")
        .when(~col("readable"), "malformed")
        .when(isnull("url"), "no_url")
        .when(isnull("article_id"), "no_id")
        .when(~has_min_title_length("title"), "bad_title")
    )
    return to_bronze_rows(messages).withColumn("reason", reason)


def ingest_with_quarantine(
    consumer: Consumer, bronze_path: str, quarantine_path: str
) -> StreamingQuery:
    """Append valid articles to bronze and quarantine all other messages.

    A single query writes both outputs, so each message ends up in exactly one. Both outputs record
    the message's partition and offset.
    """
    null_correction_id = lit(None).cast("long")

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        require_no_pending_rewrite(consumer.spark, bronze_path)
        with cached(batch_df) as messages:
            accepted_df = messages.filter(isnull("reason")).withColumn(
                "correction_id", null_correction_id
            )
            TRACED_BRONZE_LAYER.write_batch(
                accepted_df, bronze_path, consumer.batch_name(batch_id)
            )
            rejected_df = messages.filter(isnotnull("reason")).select(
                *QUARANTINED.names
            )
            rejected_df.write.parquet(
                consumer.batch_folder(quarantine_path, batch_id), "overwrite"
            )

    require_batch_layout(consumer.spark, bronze_path)
    files.make_folder(consumer.spark, quarantine_path)
    return consumer.run(
        lambda messages: validate_messages(messages).writeStream.foreachBatch(
            route_batch
        )
    )


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw quarantined messages, each with its rejection ``reason``."""
    return spark.read.schema(QUARANTINED).parquet(path).select(*QUARANTINED.names)


def replay(corrections: DataFrame, bronze_path: str, quarantine_path: str) -> None:
    """Move each quarantined message to bronze using its earliest valid correction, if any.

    The bronze and quarantine outputs are staged as one table, so an interrupted run is safe to
    retry. Drain and stop the consumer before calling this.
    """
    spark = corrections.sparkSession
    is_corrected = isnotnull("correction_id")

    def write_outputs(staged_df: DataFrame, rewrite_id: int) -> None:
        TRACED_BRONZE_LAYER.write_batch(
            staged_df.filter(is_corrected), bronze_path, f"replay-{rewrite_id}"
        )
        uncorrected_df = staged_df.filter(~is_corrected).select(
            *QUARANTINED.names, lit("kept").alias("batch")
        )
        writer = uncorrected_df.write.partitionBy("batch").option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(quarantine_path, "overwrite")

    rewrite = Rewrite(spark, bronze_path, "replay", write_outputs)
    rewrite.finish()
    require_batch_layout(spark, bronze_path)
    position_cols = MESSAGE_POSITION.names
    valid_corrections = (
        validate_messages(corrections.withColumnRenamed("corrected_value", "msg_value"))
        .filter(isnull("reason"))
        .select(
            *position_cols,
            "submitted_at",
            "correction_id",
            *RECORD.names,
            "load_timestamp",
        )
    )
    earliest_corrections = first_row_per_group(
        valid_corrections, position_cols, ["submitted_at", "correction_id"]
    )
    rewrite.run(
        read_quarantine(spark, quarantine_path).join(
            earliest_corrections, position_cols, "left"
        )
    )


def read_message_outcomes(
    spark: SparkSession, bronze_path: str, quarantine_path: str
) -> DataFrame:
    """Return all messages from both outputs, labeled ``accepted``, ``replayed`` or ``quarantined``."""
    outcome = when(isnull("correction_id"), "accepted").otherwise("replayed")
    bronze_df = TRACED_BRONZE_LAYER.read(spark, bronze_path).withColumn(
        "outcome", outcome
    )
    quarantined_df = read_quarantine(spark, quarantine_path).withColumn(
        "outcome", lit("quarantined")
    )
    return bronze_df.unionByName(quarantined_df, allowMissingColumns=True).select(
        *MESSAGE_POSITION.names, "outcome", "reason", "correction_id", *RECORD.names
    )
