"""Per-source sentiment bias, controlling for category and publish date.

Positive sentiment is modeled as the overall positive share plus a source effect and a category-day
effect. Ridge regression shrinks effects estimated from few articles towards zero.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct

from presslake.functions.sentiment import POSITIVE, is_polar, label_counts
from presslake.operators.counting import sums
from presslake.operators.joins import join_lookup
from presslake.operators.linear import solve_linear
from presslake.sources.scratch import checkpoint_and_measure

SHRINKAGE = 10.0


def tone_effects(articles: DataFrame, shrinkage: float = SHRINKAGE) -> DataFrame:
    """Return each source's positive share, both raw and adjusted for category-day effects.

    Given the category-day effects, the optimal source effect is the shrunken mean of its residuals.
    Only the category-day effects need to be solved for, regardless of the number of sources.
    """
    cells, metrics = checkpoint_and_measure(
        articles.filter(isnotnull("source") & is_polar())
        .groupBy("source", struct("category", "publish_date").alias("node"))
        .agg(F.count("*").alias("article_count"), *label_counts(POSITIVE)),
        share=F.sum("positive_count") / F.sum("article_count"),
    )
    overall_share = lit(metrics["share"]).cast("double")
    count = col("article_count")
    residual = col("positive_count") - overall_share * count
    explained = count * col("value")

    def attribute_to_source(amount: Column) -> Column:
        # Window partitions stay small: a source has at most one row per category and day.
        source_window = Window.partitionBy("source")
        return (
            count
            * F.sum(amount).over(source_window)
            / (F.sum(count).over(source_window) + shrinkage)
        )

    equations = (
        cells.withColumn("constant", residual - attribute_to_source(residual))
        .groupBy("node")
        .agg((F.sum(count) + shrinkage).alias("diagonal"), *sums("constant"))
    )
    inflow = attribute_to_source(explained).alias("inflow")
    category_day_effects = solve_linear(
        equations, cells, lambda df: df.select("node", inflow)
    )
    source_effect = F.sum(residual - explained) / (F.sum(count) + shrinkage)
    return (
        join_lookup(cells, category_day_effects, ["node"])
        .groupBy(col("source").alias("source_name"))
        .agg(
            *sums("article_count"),
            (F.sum("positive_count") / F.sum(count)).alias("positive_share"),
            (overall_share + source_effect).alias("adjusted_share"),
        )
    )
