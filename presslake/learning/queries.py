"""Machine learning jobs that read their input tables from the ``sf_dir`` directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from presslake.learning.categories import classify_categories
from presslake.learning.forecast import forecast_volume
from presslake.learning.sentiment import (
    UntrainedScorer,
    evaluate_on_later_runs,
    train_sentiment_model,
)
from presslake.learning.topics import daily_topics
from presslake.refine.queries import clean_and_enrich
from presslake.scoring.verdicts import is_scorable
from presslake.sources.scratch import new_folder
from presslake.sources.tables import read_table

# Models are trained on data before this date and evaluated on the rest.
HOLDOUT_START = date(2025, 2, 17)


def train_sentiment_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on stored sentiment labels and return predicted and stored labels for the holdout."""
    gold = read_table(spark, sf_dir, "scored_articles")
    return evaluate_on_later_runs(
        gold, HOLDOUT_START, new_folder(spark, "sentiment-model")
    )


def enrich_with_trained_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build gold with a model trained on the archive, and return each article's sentiment."""
    archive = read_table(spark, sf_dir, "scored_articles")
    model = train_sentiment_model(archive, new_folder(spark, "sentiment-model"))
    bronze = read_table(spark, sf_dir, "bronze_articles")
    gold = clean_and_enrich(bronze, model or UntrainedScorer())
    is_unscorable = ~is_scorable("description")
    return gold.select(
        "article_id",
        is_unscorable.alias("guarded"),
        "sentiment_label",
        "sentiment_score",
    )


def classify_article_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the category of every article that the model was not trained on."""
    gold = read_table(spark, sf_dir, "scored_articles")
    return classify_categories(gold, HOLDOUT_START, new_folder(spark, "category-model"))


def forecast_daily_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return two weeks of forecast and actual daily counts per category."""
    return forecast_volume(read_table(spark, sf_dir, "scored_articles"), HOLDOUT_START)


def discover_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find recurring topics in titles and descriptions, with top words and daily sentiment."""
    return daily_topics(read_table(spark, sf_dir, "scored_articles"))
