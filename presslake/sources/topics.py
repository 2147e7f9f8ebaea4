"""The raw news topic, backed by Kafka or by a directory of Parquet files."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    monotonically_increasing_id,
    spark_partition_id,
)

from presslake import schemas
from presslake.functions.times import to_utc_ntz
from presslake.sources import files
from presslake.sources.scratch import checkpoint

EARLIEST = "earliest"
LATEST = "latest"
DEFAULT_TOPIC = "raw_news"

# Micro-batch size limits, which bound how much of a backlog a hot key can send to one task.
BATCH_MESSAGES = 20_000_000
BATCH_BYTES = 2 * 2**30

# ``monotonically_increasing_id`` stores the row number within a partition in its low 33 bits.
_IDS_PER_TASK = 2**33


class Topic(Protocol):
    """A log of keyed messages, read as rows of ``schemas.MESSAGE``."""

    def publish(self, messages: DataFrame) -> None:
        """Append rows of ``msg_key`` and ``msg_value``."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""

    def stream(self, spark: SparkSession, start: str) -> DataFrame:
        """Read the topic as a stream. ``start`` applies only if there is no checkpoint."""

    def fast_forward(self, spark: SparkSession) -> DataFrame | None:
        """Return an empty stream that skips the backlog, or None if ``stream`` supports ``latest``."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector; ``options`` are passed through to it."""

    servers: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, messages: DataFrame) -> None:
        records = messages.select(
            col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        # Published messages cannot be rolled back, so materialize them all before sending any.
        writer = (
            checkpoint(records)
            .write.format("kafka")
            .options(**self._options(topic=self.name))
        )
        writer.mode("append").save()

    def read(self, spark: SparkSession) -> DataFrame:
        options = self._options(subscribe=self.name)
        return self._messages(spark.read.format("kafka").options(**options).load())

    def stream(self, spark: SparkSession, start: str) -> DataFrame:
        options = self._options(
            subscribe=self.name,
            startingOffsets=start,
            maxOffsetsPerTrigger=str(BATCH_MESSAGES),
        )
        return self._messages(
            spark.readStream.format("kafka").options(**options).load()
        )

    def fast_forward(self, spark: SparkSession) -> None:
        return None

    def _options(self, **options: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **options, **self.options}

    @staticmethod
    def _messages(records: DataFrame) -> DataFrame:
        return records.select(
            col("partition").cast("long").alias("msg_partition"),
            col("offset").alias("msg_offset"),
            to_utc_ntz(col("timestamp")).alias("appended_at"),
            col("key").alias("msg_key"),
            col("value").alias("msg_value"),
        )


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic, for replaying an archive or passing messages without a broker.

    ``options``, such as ``maxFilesPerTrigger``, are passed to the file stream source.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame) -> None:
        """Append without a shuffle. Each task is a topic partition, starting after the max offset."""
        spark = messages.sparkSession
        next_offset = 0
        if files.exists(spark, self.path):
            next_offset = self.read(spark).agg(F.max("msg_offset") + 1).first()[0] or 0
        messages.select(
            spark_partition_id().cast("long").alias("msg_partition"),
            (monotonically_increasing_id() % _IDS_PER_TASK + next_offset).alias(
                "msg_offset"
            ),
            to_utc_ntz(current_timestamp()).alias("appended_at"),
            "msg_key",
            "msg_value",
        ).write.mode("append").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(schemas.MESSAGE).parquet(self.path)

    def stream(self, spark: SparkSession, start: str) -> DataFrame:
        # The file stream source rejects a path to a single file, but accepts a glob matching it.
        parent, slash, name = self.path.rstrip("/").rpartition("/")
        pattern = f"{parent}{slash}{{{name}}}"
        rate_limit = (
            {}
            if "maxFilesPerTrigger" in self.options
            else {"maxBytesPerTrigger": BATCH_BYTES}
        )
        options = {**rate_limit, **self.options}
        return (
            spark.readStream.schema(schemas.MESSAGE).options(**options).parquet(pattern)
        )

    def fast_forward(self, spark: SparkSession) -> DataFrame:
        # Filtering on file metadata marks the files as processed without opening them.
        return self.stream(spark, EARLIEST).filter(col("_metadata.file_size") < 0)


def open_topic(location: str, options: Mapping[str, str] | None = None) -> Topic:
    """Return the topic for ``location``: ``kafka://host:port[,host:port]/name`` or a directory."""
    url = urlsplit(location)
    if url.scheme == "kafka":
        return KafkaTopic(
            url.netloc, url.path.strip("/") or DEFAULT_TOPIC, options or {}
        )
    return FolderTopic(location, options or {})
