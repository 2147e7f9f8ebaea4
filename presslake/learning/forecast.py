"""Daily article count forecasts per category, using weekly seasonality and a damped trend."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    percentile,
    pmod,
    sequence,
    sqrt,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from presslake.operators.joins import join_lookup
from presslake.sources.scratch import checkpoint

HORIZON_DAYS = 14

# Half-life of the exponential decay used to weight the full history.
HALF_LIFE_DAYS = 14.0

# Fraction of the fitted slope applied to the forecast.
TREND_DAMPING = 0.6

# A day this many Poisson standard deviations from the median gets half weight, so spikes do not
# carry into the forecast.
OUTLIER_DEVIATIONS = 2.5


def forecast_volume(
    gold: DataFrame,
    start_date: date,
    horizon: int = HORIZON_DAYS,
    half_life: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Return forecast and actual counts for ``horizon`` days starting at ``start_date``.

    The fit uses all history before ``start_date`` and nothing later. Weekday factors are pooled
    across categories to stabilize them for small ones; level and slope are fitted per category.
    """
    recency = when(col("day_no") < 0, F.pow(2, col("day_no") / half_life))
    date_spine = checkpoint(
        _build_date_spine(gold, start_date, horizon).withColumn("recency", recency)
    )
    daily_counts = join_lookup(date_spine, _weekday_factors(date_spine), ["weekday"])

    category_window = Window.partitionBy("category")
    median = _recency_weighted_median("adjusted").over(category_window)
    scaled_residual = (col("adjusted") - median) / (
        OUTLIER_DEVIATIONS * sqrt(median + 1)
    )
    daily_counts = daily_counts.withColumn(
        "adjusted", try_divide("known_count", "factor")
    ).withColumn("weight", col("recency") / (1 + scaled_residual**4))

    def weighted_mean(value: Column) -> Column:
        weighted_sum = F.sum(value * col("weight")).over(category_window)
        return zeroifnull(
            try_divide(weighted_sum, F.sum("weight").over(category_window))
        )

    day = col("day_no").cast("double")
    count = col("adjusted")
    day_variance = F.round(weighted_mean(day * day) - weighted_mean(day) ** 2, 6)
    slope = zeroifnull(
        try_divide(
            weighted_mean(day * count) - weighted_mean(day) * weighted_mean(count),
            day_variance,
        )
    )
    level = greatest(
        weighted_mean(count) + TREND_DAMPING * slope * (day - weighted_mean(day)),
        lit(0.0),
    )
    forecast = level * coalesce("factor", lit(1.0))
    return (
        daily_counts.withColumn("forecast_count", forecast)
        .filter(col("day_no") >= 0)
        .select(
            "category",
            date_add(lit(start_date), "day_no").alias("forecast_date"),
            col("count").alias("actual_count"),
            "forecast_count",
        )
    )


def _build_date_spine(gold: DataFrame, start_date: date, horizon: int) -> DataFrame:
    """Build one row per category and day, from its first article to the end of the horizon.

    ``known_count`` is only set for days before ``start_date``.
    """
    day_no = datediff(to_date("published_at"), lit(start_date)).alias("day_no")
    valid_articles = gold.dropna(subset=["category", "published_at"])
    counts = checkpoint(valid_articles.groupBy("category", day_no).count())
    count = zeroifnull("count")
    return (
        counts.groupBy("category")
        .agg(F.min("day_no").alias("start"))
        .filter(col("start") < 0)
        .withColumn("day_no", explode(sequence("start", lit(horizon - 1))))
        .join(counts, ["category", "day_no"], "left")
        .select(
            "category",
            "day_no",
            pmod("day_no", lit(7)).alias("weekday"),
            count.alias("count"),
            when(col("day_no") < 0, count).alias("known_count"),
        )
    )


def _weekday_factors(date_spine: DataFrame) -> DataFrame:
    """Compute seasonal factors: each weekday's typical volume relative to the weekly mean."""
    volumes = (
        date_spine.groupBy("category", "weekday")
        .agg(_recency_weighted_median("known_count").alias("volume"))
        .groupBy("weekday")
        .agg(F.sum("volume").alias("volume"))
    )
    factor = try_divide("volume", volumes.agg(avg("volume")).scalar())
    return volumes.select("weekday", factor.alias("factor"))


def _recency_weighted_median(column: str) -> Column:
    """Return the median weighted by ``recency``, scaled and rounded up to nonzero integers."""
    return percentile(column, 0.5, zeroifnull(ceil(col("recency") * 2**30)))
