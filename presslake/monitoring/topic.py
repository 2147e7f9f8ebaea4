"""Checks on the raw news topic: offset gaps and schema drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    inline,
    isnotnull,
    reverse,
    shiftright,
    to_date,
)

from presslake.functions.json import json_field_types, decode_utf8
from presslake.functions.rows import once
from presslake.operators.joins import join_lookup
from presslake.operators.sequences import with_nearest
from presslake.schemas import RECORD
from presslake.sources.scratch import checkpoint

OFFSET_BLOCK_BITS = 16


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the ranges of offsets missing between messages in each topic partition.

    A topic has few partitions, so offsets are sorted in blocks rather than one partition per task.
    """
    offset = col("msg_offset")
    prev_offset = col("offset_before")
    offsets_df = with_nearest(
        messages.select("msg_partition", "msg_offset", "appended_at"),
        "offset_before",
        offset,
        by=["msg_partition"],
        order=["msg_offset"],
        block=shiftright(offset, OFFSET_BLOCK_BITS),
    )
    return offsets_df.filter(offset > prev_offset + 1).select(
        "msg_partition",
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - prev_offset - 1).alias("missing_count"),
        col("appended_at").alias("resumed_at"),
    )


def schema_drift(messages: DataFrame) -> DataFrame:
    """Report the daily frequency of each field and JSON type in parseable messages.

    Messages are pre-aggregated by schema, since each day has only a few distinct schemas. If a
    message has a duplicate field, its last value is used.
    """
    schema_counts = checkpoint(
        messages.withColumn(
            "fields", once(json_field_types(decode_utf8(col("msg_value"))))
        )
        .filter(isnotnull("fields"))
        .groupBy(to_date("appended_at").alias("message_date"), "fields")
        .count()
    )
    reversed_names = reverse(col("fields.field_name"))
    deduplicated_fields = F.filter(
        reverse("fields"),
        lambda field, index: array_position(reversed_names, field["field_name"])
        == index + 1,
    )
    field_counts = (
        schema_counts.select("message_date", "count", inline(deduplicated_fields))
        .groupBy("message_date", "field_name", "json_type")
        .agg(F.sum("count").alias("message_count"))
    )
    daily_counts = schema_counts.groupBy("message_date").agg(
        F.sum("count").alias("day_count")
    )
    return join_lookup(field_counts, daily_counts, ["message_date"]).select(
        "message_date",
        "field_name",
        "json_type",
        col("field_name").isin(RECORD.names).alias("declared"),
        "message_count",
        (col("message_count") / col("day_count")).alias("day_share"),
    )
