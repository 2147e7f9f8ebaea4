"""Entry points that run the data lake batch jobs on the input tables in ``sf_dir``.

Each writes to a new directory under the session's shared directory and returns its output.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from presslake.refine import compaction, history, retention
from presslake.refine.archive import UrlArchive
from presslake.refine.gold import rescore_category, run_enricher
from presslake.refine.merged_silver import MergedSilver
from presslake.refine.recovery import recover_published
from presslake.refine.silver import best_copy_per_url, clean, run_cleaner
from presslake.scoring.verdicts import Scorer
from presslake.scoring.word_list import WordListScorer
from presslake.sources.layers import BRONZE_LAYER, GOLD_LAYER, SILVER_LAYER
from presslake.sources.scratch import new_folder
from presslake.sources.stores import FolderStore
from presslake.sources.tables import read_table

# The run date is fixed so that the same input always produces the same output.
RUN_DATE = date(2025, 4, 3)


def write_bronze(bronze: DataFrame) -> str:
    """Write rows in the consumer's format (JSON partitioned by category) and return the path."""
    path = new_folder(bronze.sparkSession, "bronze")
    BRONZE_LAYER.append(bronze, path)
    return path


def clean_and_enrich(
    bronze: DataFrame, scorer: Scorer, run_date: date = RUN_DATE
) -> DataFrame:
    """Clean and enrich bronze into new silver and gold layers, and return gold."""
    spark = bronze.sparkSession
    silver_path = new_folder(spark, "silver")
    gold_path = new_folder(spark, "gold")
    SILVER_LAYER.overwrite(clean(bronze, run_date), silver_path)
    run_enricher(SILVER_LAYER.read(spark, silver_path), gold_path, scorer)
    return GOLD_LAYER.read(spark, gold_path)


def clean_bronze_to_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate, validate and normalize bronze; return silver."""
    bronze_path = write_bronze(read_table(spark, sf_dir, "bronze_articles"))
    silver_path = new_folder(spark, "silver")
    run_cleaner(BRONZE_LAYER.read(spark, bronze_path), silver_path, RUN_DATE)
    return SILVER_LAYER.read(spark, silver_path)


def enrich_silver_to_gold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every silver article with the word list; return gold."""
    scorer = WordListScorer(read_table(spark, sf_dir, "sentiment_terms"))
    return clean_and_enrich(read_table(spark, sf_dir, "bronze_articles"), scorer)


def merge_new_bronze_into_silver(
    spark: SparkSession,
    sf_dir: str,
    *,
    first_run_at: datetime = datetime(2025, 3, 13, 6)
) -> DataFrame:
    """Build silver as of ``first_run_at``, merge later loads, and return rows and merge actions."""
    bronze = read_table(spark, sf_dir, "bronze_articles")
    is_initial_load = col("load_timestamp") < lit(first_run_at.isoformat()).cast(
        "timestamp_ntz"
    )
    bronze_path = new_folder(spark, "bronze")
    silver = MergedSilver(spark, new_folder(spark, "silver"))
    for batch_filter in (is_initial_load, ~is_initial_load):
        BRONZE_LAYER.append(bronze.filter(batch_filter), bronze_path)
        silver.merge_from_layer(bronze_path, RUN_DATE)
    return silver.last_merge()


def upsert_articles_by_url(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert bronze records into the scored archive and flag the articles that need scoring."""
    return _build_merged_archive(spark, sf_dir).read()


def score_pending_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert bronze records into the archive, score pending rows, and return sentiment per URL."""
    archive = _build_merged_archive(spark, sf_dir)
    archive.score_pending(WordListScorer(read_table(spark, sf_dir, "sentiment_terms")))
    return archive.read().select("url", "sentiment_label", "sentiment_score")


def rescore_one_category(
    spark: SparkSession, sf_dir: str, *, category: str = "health"
) -> DataFrame:
    """Write scored articles to gold, rescore one category, and return every article's sentiment."""
    gold_path = new_folder(spark, "gold")
    GOLD_LAYER.overwrite(read_table(spark, sf_dir, "scored_articles"), gold_path)
    scorer = WordListScorer(read_table(spark, sf_dir, "sentiment_terms"))
    rescore_category(spark, gold_path, category, scorer)
    gold = GOLD_LAYER.read(spark, gold_path)
    return gold.select("article_id", "category", "sentiment_label", "sentiment_score")


def dedup_articles_by_url(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate bronze by URL, keeping the highest-ranked record."""
    return best_copy_per_url(read_table(spark, sf_dir, "bronze_articles"))


def article_revision_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return every version of each article with its validity period."""
    warehouse = FolderStore(spark, new_folder(spark, "warehouse"))
    history.store_revision_history(
        read_table(spark, sf_dir, "bronze_articles"), warehouse
    )
    return warehouse.read(history.REVISIONS)


def revision_tone_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the revisions that changed an article's sentiment label."""
    scorer = WordListScorer(read_table(spark, sf_dir, "sentiment_terms"))
    return history.find_sentiment_changes(
        article_revision_history(spark, sf_dir), scorer
    )


def recover_published_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recover publication timestamps for the silver articles where parsing failed."""
    return recover_published(read_table(spark, sf_dir, "bronze_articles"))


def compact_bronze(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact a bronze layer with several files per category and summarize each new partition."""
    bronze = read_table(spark, sf_dir, "bronze_articles")
    num_partitions = max(spark.sparkContext.defaultParallelism, 4)
    if len(bronze.inputFiles()) < num_partitions:
        bronze = bronze.repartition(num_partitions, "load_timestamp")
    target_path = new_folder(spark, "compacted")
    compaction.compact(spark, write_bronze(bronze), target_path)
    return compaction.summarize_partitions(
        compaction.read_compacted(spark, target_path)
    )


def expire_bronze(
    spark: SparkSession, sf_dir: str, *, cut_off: datetime = datetime(2025, 3, 17)
) -> DataFrame:
    """Delete superseded records loaded before ``cut_off`` and return the remaining rows."""
    bronze_path = write_bronze(read_table(spark, sf_dir, "bronze_articles"))
    retention.expire(spark, bronze_path, cut_off)
    return BRONZE_LAYER.read(spark, bronze_path)


def _build_merged_archive(spark: SparkSession, sf_dir: str) -> UrlArchive:
    archive = UrlArchive(spark, new_folder(spark, "archive"))
    archive.load(read_table(spark, sf_dir, "scored_articles"))
    archive.merge(read_table(spark, sf_dir, "bronze_articles"))
    return archive
