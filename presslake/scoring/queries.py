"""Scoring and audit queries over the input tables in ``sf_dir``."""

from pyspark.sql import DataFrame, SparkSession

from presslake.scoring import audit
from presslake.scoring.reuse import PredictionCache
from presslake.scoring.supplied import term_weight_scorer
from presslake.scoring.verdicts import add_sentiment
from presslake.scoring.word_list import WordListScorer
from presslake.sources.scratch import new_folder
from presslake.sources.tables import read_table


def score_new_descriptions_only(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each distinct bronze description, reusing archived predictions where available."""
    scorer = WordListScorer(read_table(spark, sf_dir, "sentiment_terms"))
    archive_df = read_table(spark, sf_dir, "scored_articles")
    cache = PredictionCache(spark, new_folder(spark, "verdicts"), scorer, archive_df)
    return cache.resolve(read_table(spark, sf_dir, "bronze_articles"))


def score_with_supplied_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every archived description with a Python model and report each outcome."""
    scorer = term_weight_scorer(read_table(spark, sf_dir, "sentiment_terms"))
    scored_df = add_sentiment(read_table(spark, sf_dir, "scored_articles"), scorer)
    return scored_df.select(
        "article_id", "outcome", "sentiment_label", "sentiment_score"
    )


def gold_label_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count scored articles per sentiment label."""
    return audit.label_distribution(read_table(spark, sf_dir, "scored_articles"))


def scorer_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the word list scorer's labels with the stored labels."""
    scorer = WordListScorer(read_table(spark, sf_dir, "sentiment_terms"))
    return audit.build_confusion_matrix(
        read_table(spark, sf_dir, "scored_articles"), scorer
    )


def approx_score_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate quantiles of model confidence per category and label."""
    return audit.score_quantiles(read_table(spark, sf_dir, "scored_articles"))


def score_drift_weekly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure week-over-week drift in model confidence to detect model changes."""
    return audit.weekly_drift(read_table(spark, sf_dir, "scored_articles"))
