"""Sentiment labels, scores and their aggregates.

A score is the confidence in its label, not a signed polarity: a confident NEGATIVE raises the mean
score. Reports that need polarity use the label counts.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    nullifzero,
    signum,
    try_divide,
    when,
)

POSITIVE = "POSITIVE"
NEGATIVE = "NEGATIVE"
NEUTRAL = "NEUTRAL"
LABELS = (POSITIVE, NEGATIVE, NEUTRAL)

SCORE_PLACES = 4
SCORE_TYPE = f"decimal(6,{SCORE_PLACES})"


def is_polar() -> Column:
    """Check whether the sentiment label is POSITIVE or NEGATIVE."""
    return col("sentiment_label").isin(POSITIVE, NEGATIVE)


def has_valid_score() -> Column:
    """Check whether the sentiment score is between 0 and 1, inclusive."""
    return col("sentiment_score").between(0, 1)


def label_counts(*labels: str, weight: Column | int = 1) -> list[Column]:
    """Return a count aggregate per label, such as ``positive_count``, weighted by ``weight``."""
    return [
        F.sum(when(col("sentiment_label") == label, weight).otherwise(0)).alias(
            f"{label.lower()}_count"
        )
        for label in labels
    ]


def net_sentiment() -> Column:
    """Compute the positive count minus the negative count as a share of all articles."""
    return (col("positive_count") - col("negative_count")) / col("article_count")


def mean_score(scaled_sum: Column, score_count: Column) -> Column:
    """Compute the mean score from a sum in integer ten-thousandths; null if there are no scores."""
    return try_divide(scaled_sum, score_count) / 10**SCORE_PLACES


def rounded_mean_score(scaled_sum: Column, score_count: Column, places: int) -> Column:
    """Round ``mean_score`` half up, using integer arithmetic to avoid float error on ties."""
    divisor = nullifzero(score_count).cast("decimal(20,0)") * 10 ** (
        SCORE_PLACES - places
    )
    doubled_sum = F.abs(scaled_sum).cast("decimal(20,0)") * 2
    rounded = call_function("div", doubled_sum + divisor, divisor * 2)
    return signum(scaled_sum) * rounded / 10**places
