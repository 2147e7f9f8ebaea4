"""Input tables, stored in a directory with one Parquet file or subdirectory per table."""

from pyspark.sql import DataFrame, SparkSession

from presslake import schemas
from presslake.sources.files import join_path

TABLE_SCHEMAS = {
    "feed_responses": schemas.FEED_RESPONSE,
    "topic_messages": schemas.MESSAGE,
    "message_corrections": schemas.CORRECTION,
    "bronze_articles": schemas.BRONZE,
    "scored_articles": schemas.GOLD,
    "sentiment_terms": schemas.SENTIMENT_TERM,
    "explorer_filters": schemas.EXPLORER_FILTER,
}


def table_path(input_dir: str, name: str) -> str:
    """Return the path of a table in the input directory."""
    return join_path(input_dir, f"{name}.parquet")


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(input_dir, name))
