"""Run the editorial analyses on the input tables in ``sf_dir``."""

from pyspark.sql import DataFrame, SparkSession

from presslake.insights import outlets, stories, tone, trends
from presslake.sources.tables import read_table
from presslake.warehouse.queries import read_valid_articles


def source_sentiment_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare outlets by article volume, coverage and net sentiment."""
    return outlets.scorecard(read_valid_articles(spark, sf_dir))


def weekly_top_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 15 outlets by article count per category and week, with prior-week ranks."""
    return outlets.weekly_league(read_valid_articles(spark, sf_dir))


def top_authors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 15 most published authors per category."""
    return outlets.top_authors(read_valid_articles(spark, sf_dir))


def source_tone_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each outlet's positive sentiment bias, controlling for category and date."""
    return tone.tone_effects(read_valid_articles(spark, sf_dir))


def rolling_net_sentiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily and seven-day rolling net sentiment per category."""
    return trends.rolling_mood(read_valid_articles(spark, sf_dir))


def weekly_trend_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute weekly counts with subtotals per week and per category, and a grand total."""
    return trends.weekly_totals(read_valid_articles(spark, sf_dir))


def category_volume_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect days on which a category has unusually high article volume."""
    return trends.volume_spikes(read_valid_articles(spark, sf_dir))


def trending_title_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each day's top ten title words by lift over the previous seven days."""
    return trends.trending_words(read_valid_articles(spark, sf_dir))


def reprinted_headlines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find headlines published by multiple outlets, with the first source and sentiment counts."""
    return stories.reprints(read_valid_articles(spark, sf_dir))


def story_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster bronze articles into stories linked by reprinted and rewritten headlines."""
    return stories.story_groups(read_table(spark, sf_dir, "bronze_articles"))


def source_influence_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank outlets by how often they are reprinted, weighted by each reprinter's influence."""
    return stories.influence(read_valid_articles(spark, sf_dir))
