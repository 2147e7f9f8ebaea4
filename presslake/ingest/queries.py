"""Run the producer on the input tables in ``sf_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from presslake.ingest.feed import read_responses
from presslake.ingest.messages import decode_messages
from presslake.ingest.producer import publish
from presslake.schemas import RECORD
from presslake.sources.scratch import new_folder
from presslake.sources.tables import table_path
from presslake.sources.topics import FolderTopic


def read_feed_responses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``feed_responses`` table from ``input_dir``."""
    return read_responses(spark, table_path(input_dir, "feed_responses"))


def publish_feed_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the polled responses to a new topic and return the decoded messages."""
    topic = FolderTopic(new_folder(spark, "topic"))
    publish(read_feed_responses(spark, sf_dir), topic)
    return decode_messages(topic.read(spark)).select(
        col("msg_key").cast("string"), *RECORD.names
    )
