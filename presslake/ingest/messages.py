"""Message serialization for the raw news topic. Supports both batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, struct, to_json
from pyspark.sql.types import StructType

from presslake.functions.json import parse_json_object, decode_utf8
from presslake.functions.rows import once
from presslake.schemas import RECORD


def encode_records(records: DataFrame) -> DataFrame:
    """Serialize records as UTF-8 JSON messages keyed by article ID, preserving null fields."""
    value = to_json(struct(*RECORD.names), {"ignoreNullFields": "false"})
    return records.select(
        col("article_id").cast("binary").alias("msg_key"),
        value.cast("binary").alias("msg_value"),
    )


def decode_messages(messages: DataFrame, *fields: str) -> DataFrame:
    """Add the requested record fields (all nine by default) and a ``readable`` flag.

    A value that is not exactly one well-formed UTF-8 JSON object is flagged as unreadable and
    yields null fields. Non-string field values are returned as JSON text.
    """
    schema = StructType([RECORD[name] for name in fields]) if fields else RECORD
    record = parse_json_object(decode_utf8(col("msg_value")), schema)
    return messages.withColumn("record", once(record)).select(
        *messages.columns, "record.*", isnotnull("record").alias("readable")
    )


def decode_readable_messages(messages: DataFrame, *fields: str) -> DataFrame:
    """Apply ``decode_messages`` and drop malformed messages."""
    return decode_messages(messages, *fields).filter("readable").drop("readable")
