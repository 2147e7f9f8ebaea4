"""Category classification from article text, to impute missing labels and flag suspect ones."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from presslake.functions.text import full_text
from presslake.learning.classifier import (
    TextClassifier,
    get_present_labels,
    empty_predictions,
)
from presslake.schemas import CATEGORIES


def classify_categories(
    gold: DataFrame, holdout_start: date, model_path: str
) -> DataFrame:
    """Train on pre-holdout articles with a known category, save the model and classify the rest."""
    has_known_category = isnotnull("category") & col("category").isin(*CATEGORIES)
    is_train = has_known_category & (col("processing_date") < holdout_start)
    train_df = gold.filter(is_train).select(
        full_text().alias("text"), col("category").alias("label")
    )
    inference_df = gold.filter(~is_train)
    predictions = empty_predictions(inference_df)
    if present_labels := get_present_labels(train_df, CATEGORIES):
        model = TextClassifier.train(train_df, present_labels)
        model.save(model_path)
        predictions = model.predict(inference_df, full_text())
    return predictions.select(
        "article_id",
        col("category").alias("stored_category"),
        col("predicted").alias("predicted_category"),
        "confidence",
    )
