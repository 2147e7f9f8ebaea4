"""The scorer interface, model input preparation and fallbacks for missing predictions."""

import hashlib
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, left, lit, octet_length, when

from presslake.functions.sentiment import NEUTRAL
from presslake.functions.text import has_content
from presslake.schemas import FLOAT, TEXT, schema_of

# Descriptions are truncated to this length before scoring, regardless of the model.
MODEL_INPUT_CHARS = 512
MIN_TEXT_CHARS = 5
NEUTRAL_SCORE = 0.5

PREDICTION = schema_of(label=TEXT, score=FLOAT)

GUARDED = "guarded"
FAILED = "failed"
SCORED = "scored"


class Scorer(Protocol):
    """Interface for predicting the sentiment of a batch of texts."""

    @property
    def identity(self) -> str | None:
        """A path-safe ID that changes whenever predictions could change, or None if unknown."""

    def judge(self, df: DataFrame) -> DataFrame:
        """Add a ``verdict`` struct for each ``model_text``; it may be null if there is no prediction."""


def compute_scorer_id(scorer_type: str, *contents: str | bytes) -> str:
    """Compute a scorer ID by hashing everything that determines its predictions."""
    encoded_parts = (
        part.encode() if isinstance(part, str) else part for part in contents
    )
    digests = b"".join(hashlib.sha256(part).digest() for part in encoded_parts)
    return f"{scorer_type}-{hashlib.sha256(digests).hexdigest()[:32]}"


def is_scorable(col_name: str) -> Column:
    """Return whether a description is non-null and long enough to score."""
    return isnotnull(col_name) & has_content(col_name, MIN_TEXT_CHARS)


def model_input(col_name: str) -> Column:
    """Truncate a description to ``MODEL_INPUT_CHARS`` characters."""
    # Most descriptions are short, so check the byte length first to avoid counting characters.
    is_within_limit = octet_length(col_name) <= MODEL_INPUT_CHARS
    return when(is_within_limit, col(col_name)).otherwise(
        left(col_name, lit(MODEL_INPUT_CHARS))
    )


def scorable_text(col_name: str) -> Column:
    """Return ``model_input``, or null if the description is not scorable."""
    return when(is_scorable(col_name), model_input(col_name))


def add_predictions(df: DataFrame, scorer: Scorer, text: Column) -> DataFrame:
    """Score ``text`` and set the ``sentiment_label``, ``sentiment_score`` and ``outcome`` columns.

    The outcome is ``guarded`` for null text and ``failed`` when the scorer returns no prediction.
    Both fall back to NEUTRAL.
    """
    scored_df = scorer.judge(df.withColumn("model_text", text))
    outcome = (
        when(isnull("model_text"), GUARDED)
        .when(isnull("verdict.label"), FAILED)
        .otherwise(SCORED)
    )
    is_scored = outcome == SCORED
    score = when(is_scored, col("verdict.score")).otherwise(NEUTRAL_SCORE)
    return scored_df.withColumns(
        {
            "sentiment_label": when(is_scored, col("verdict.label")).otherwise(NEUTRAL),
            "sentiment_score": score.cast("float"),
            "outcome": outcome,
        }
    ).drop("model_text", "verdict")


def add_sentiment(articles_df: DataFrame, scorer: Scorer) -> DataFrame:
    """Apply ``add_predictions`` to article descriptions. Blank ones are not sent to the model."""
    return add_predictions(articles_df, scorer, scorable_text("description"))
