"""Headline syndication: reprints, story clusters and source influence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, struct

from presslake.functions.sentiment import NEGATIVE, POSITIVE, label_counts
from presslake.functions.text import headline, is_non_empty
from presslake.operators.components import connected_components
from presslake.operators.counting import sums
from presslake.operators.joins import join_lookup
from presslake.operators.linear import solve_linear
from presslake.sources.scratch import checkpoint

DAMPING = 0.85


def reprints(articles: DataFrame) -> DataFrame:
    """Return headlines shared by multiple sources, with their first source and sentiment counts."""
    return _find_shared_headlines(_aggregate_outlet_headlines(articles))


def story_groups(bronze: DataFrame) -> DataFrame:
    """Group URLs into stories, the connected components of the shared-headline graph.

    Each story is identified by its minimum URL.
    """
    url_headlines = checkpoint(
        bronze.filter(is_non_empty("url"))
        .select(col("url").alias("node"), headline("title").alias("group"))
        .distinct()
    )
    components = checkpoint(
        connected_components(url_headlines.filter(isnotnull("group")))
    )
    stories = components.groupBy("component").agg(
        F.min("node").alias("story_url"), count("*").alias("story_size")
    )
    return (
        url_headlines.select("node")
        .distinct()
        .join(
            join_lookup(components, stories, ["component"], counted_in="story_size"),
            "node",
            "left",
        )
        .select(
            col("node").alias("url"),
            coalesce("story_url", "node").alias("story_url"),
            coalesce("story_size", lit(1)).alias("story_size"),
        )
    )


def influence(articles: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Compute PageRank over sources, treating each reprint as an edge to the original source.

    Dangling nodes (sources that reprint nothing) distribute their rank uniformly, as teleportation
    does. Both terms only scale the solution, so they are omitted and the ranks are normalized to
    sum to one.
    """
    source_headlines = checkpoint(_aggregate_outlet_headlines(articles))
    origins = _find_shared_headlines(source_headlines).select(
        "headline", col("first_source").alias("target")
    )
    reprint_counts = checkpoint(
        join_lookup(source_headlines, origins, ["headline"], "inner")
        .filter(col("source") != col("target"))
        .groupBy(col("source").alias("node"), "target")
        .count()
    )
    out_degrees = reprint_counts.groupBy("node").agg(F.sum("count").alias("outgoing"))
    edges = join_lookup(
        reprint_counts, out_degrees, ["node"], counted_in="outgoing"
    ).select(
        "node", "target", (damping * col("count") / col("outgoing")).alias("weight")
    )
    sources = (
        source_headlines.select(col("source").alias("node"), lit(0).alias("count"))
        .unionByName(reprint_counts.select(col("target").alias("node"), "count"))
        .groupBy("node")
        .agg(F.sum("count").alias("times_reprinted"))
    )
    equations = sources.selectExpr("node", "1 AS diagonal", "1 AS constant")
    ranks = solve_linear(equations, checkpoint(edges))
    return sources.join(ranks, "node").select(
        col("node").alias("source_name"),
        "times_reprinted",
        (col("value") / ranks.agg(F.sum("value")).scalar()).alias("influence"),
    )


def _aggregate_outlet_headlines(articles: DataFrame) -> DataFrame:
    """Aggregate articles by source and headline. Titles too short to match get a null headline."""
    return (
        articles.filter(isnotnull("source"))
        .groupBy(headline("title").alias("headline"), "source")
        .agg(
            count("*").alias("article_count"),
            F.min("published_at").alias("first_published"),
            F.max("published_at").alias("last_published"),
            *label_counts(POSITIVE, NEGATIVE),
        )
    )


def _find_shared_headlines(source_headlines: DataFrame) -> DataFrame:
    return (
        source_headlines.groupBy("headline")
        .agg(
            count("headline").alias("source_count"),
            *sums("article_count"),
            F.min(struct("first_published", "source"))["source"].alias("first_source"),
            F.min("first_published").alias("first_published"),
            F.max("last_published").alias("last_published"),
            *sums("positive_count", "negative_count"),
        )
        .filter(col("source_count") > 1)
    )
