"""A lightweight sentiment scorer, distilled from the expensive model's labels in the gold table."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, isnotnull, lit

from presslake.functions.sentiment import NEGATIVE, POSITIVE, is_polar
from presslake.learning.classifier import (
    TextClassifier,
    get_present_labels,
    empty_predictions,
)
from presslake.scoring.verdicts import PREDICTION, is_scorable, model_input
from presslake.sources.scratch import checkpoint_and_measure

log = logging.getLogger(__name__)

POLAR_LABELS = [NEGATIVE, POSITIVE]


class UntrainedScorer:
    """Fallback scorer for when there is no training data. Its null predictions become NEUTRAL."""

    identity = "untrained"

    def judge(self, df: DataFrame) -> DataFrame:
        """Add a null ``verdict`` column."""
        return df.withColumn("verdict", lit(None).cast(PREDICTION))


def train_sentiment_model(gold: DataFrame, model_path: str) -> TextClassifier | None:
    """Train on positive and negative articles, save the model, and return the reloaded copy.

    Returns None without saving if either label is missing.
    """
    train_df = gold.filter(isnotnull("description")).select(
        model_input("description").alias("text"), col("sentiment_label").alias("label")
    )
    if get_present_labels(train_df, POLAR_LABELS) != POLAR_LABELS:
        log.warning(
            "no sentiment model was trained: it needs examples of both %s", POLAR_LABELS
        )
        return None
    TextClassifier.train(train_df, POLAR_LABELS).save(model_path)
    return TextClassifier.load(model_path)


def evaluate_on_later_runs(
    gold: DataFrame, holdout_start: date, model_path: str
) -> DataFrame:
    """Train on runs before ``holdout_start``, predict on the rest, and log the accuracy.

    A time-based split matches production, where articles are newer than the training data.
    """
    valid_articles = gold.filter(is_polar() & is_scorable("description"))
    is_train = col("processing_date") < holdout_start
    test_df = valid_articles.filter(~is_train)
    model = train_sentiment_model(valid_articles.filter(is_train), model_path)
    predictions = (
        model.predict(test_df, model_input("description"))
        if model
        else empty_predictions(test_df)
    )
    results, metrics = checkpoint_and_measure(
        predictions.select(
            "article_id",
            col("sentiment_label").alias("stored_label"),
            col("predicted").alias("predicted_label"),
            "confidence",
        ),
        articles=count("*"),
        accuracy=avg((col("stored_label") == col("predicted_label")).cast("int")),
    )
    log.info(
        "accuracy on %d later articles: %s", metrics["articles"], metrics["accuracy"]
    )
    return results
