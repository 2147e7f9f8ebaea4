"""Read and parse responses polled from the headline feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, from_json, transform, when
from pyspark.sql.types import ArrayType, MapType, StructType

from presslake.functions.json import parse_json_object
from presslake.functions.rows import once
from presslake.functions.text import is_non_empty
from presslake.schemas import FEED_RESPONSE, TEXT, schema_of

FIRST_ERROR_STATUS = 400

# Minimal schema needed to check whether an article can be sent.
LISTING = schema_of(title=TEXT, url=TEXT)

# Full article schema. Unlike a struct, a map distinguishes an explicit null from a missing key.
ARTICLE = MapType(TEXT, TEXT)
ARTICLE_SOURCE = schema_of(name=TEXT)


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read the responses that the pollers stored as Parquet.

    Successive polls are nearly identical and compress about 30x, so a file too small for Spark to
    split can hold a lot of JSON. The input is repartitioned if it would leave most cores idle.
    """
    responses = spark.read.schema(FEED_RESPONSE).parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    if responses.rdd.getNumPartitions() < parallelism / 2:
        return responses.repartition(parallelism, "response_id")
    return responses


def parse_responses(
    responses: DataFrame, article: StructType | MapType = ARTICLE
) -> DataFrame:
    """Replace each ``body`` with a parsed ``articles`` array, which is null if the poll failed.

    A poll failed if it has no status, an error status, or a body that is not a JSON object. An
    object without an articles array yields an empty array. Only bodies that do not match the
    declared schema are parsed more than once.
    """
    body = when(col("http_status") < FIRST_ERROR_STATUS, col("body"))
    typed_articles = parse_json_object(body, schema_of(articles=ArrayType(article)))[
        "articles"
    ]
    fallback_articles = transform(
        parse_json_object(body, schema_of(articles=ArrayType(TEXT)))["articles"],
        lambda element: from_json(element, article),
    )
    empty_array = when(
        parse_json_object(body, schema_of(articles=TEXT)).isNotNull(), array()
    )
    articles = coalesce(typed_articles, fallback_articles, empty_array)
    return responses.withColumn("articles", once(articles)).drop("body")


def is_sendable(article: Column) -> Column:
    """Check whether an article has the non-empty title and URL required for publishing."""
    return is_non_empty(article["title"]) & is_non_empty(article["url"])
