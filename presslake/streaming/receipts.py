"""Audit trail of the offsets read by each consumer run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from presslake.schemas import INT, MESSAGE_POSITION, schema_of
from presslake.streaming.consumer import Consumer

RECEIPT = schema_of(MESSAGE_POSITION, run_no=INT)


def record_receipts(consumer: Consumer, path: str, run_no: int) -> StreamingQuery:
    """Append the partition, offset and run number of every message, including unreadable ones."""

    def build_writer(messages: DataFrame) -> DataStreamWriter:
        receipts = messages.select(*MESSAGE_POSITION.names, lit(run_no).alias("run_no"))
        return receipts.writeStream.format("parquet").option("path", path)

    return consumer.run(build_writer)


def get_consumed_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Return the message count and offset range for each run and partition."""
    return (
        spark.read.schema(RECEIPT)
        .parquet(path)
        .groupBy("run_no", "msg_partition")
        .agg(
            count("*").alias("message_count"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
    )
