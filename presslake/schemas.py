"""Explicit schemas for the input tables and lake layers.

Schema inference is never used: it requires an extra pass over the data, drops all-null columns,
parses a category such as ``01`` as a number and fails on an empty directory.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BYTES = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
FLOAT = FloatType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()


def schema_of(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by nullable ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# Headline categories polled by the producers.
CATEGORIES = ("technology", "business", "science", "health", "entertainment")

FEED_RESPONSE = schema_of(
    response_id=LONG,
    run_id=LONG,
    cycle_no=INT,
    category=TEXT,
    fetched_at=TIMESTAMP,
    http_status=INT,
    body=TEXT,
)

MESSAGE_POSITION = schema_of(msg_partition=LONG, msg_offset=LONG)
MESSAGE = schema_of(
    MESSAGE_POSITION, appended_at=TIMESTAMP, msg_key=BYTES, msg_value=BYTES
)
CORRECTION = schema_of(
    schema_of(correction_id=LONG),
    MESSAGE_POSITION,
    submitted_at=TIMESTAMP,
    corrected_value=BYTES,
)

_ARTICLE = schema_of(
    article_id=TEXT,
    title=TEXT,
    description=TEXT,
    url=TEXT,
    source=TEXT,
    category=TEXT,
    author=TEXT,
)

RECORD = schema_of(_ARTICLE, published_at=TEXT, ingested_at=TEXT)
BRONZE = schema_of(RECORD, load_timestamp=TIMESTAMP)
TRACED_BRONZE = schema_of(BRONZE, MESSAGE_POSITION, reason=TEXT, correction_id=LONG)
SILVER = schema_of(
    _ARTICLE, published_at=TIMESTAMP, word_count=INT, processing_date=DATE
)
SENTIMENT = schema_of(sentiment_label=TEXT, sentiment_score=FLOAT)
GOLD = schema_of(SILVER, SENTIMENT)

SENTIMENT_TERM = schema_of(term=TEXT, weight=INT)

EXPLORER_FILTER = schema_of(
    filter_id=LONG,
    categories=ArrayType(TEXT),
    sentiment_labels=ArrayType(TEXT),
    search_text=TEXT,
)
