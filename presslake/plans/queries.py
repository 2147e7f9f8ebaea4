"""Pipeline entry points. Each reads the input tables in ``sf_dir`` and writes to a new ``Site``."""

from pyspark.sql import DataFrame, SparkSession

from presslake.functions.text import empty_to_null
from presslake.ingest.queries import read_feed_responses
from presslake.plans.daily import Site, refresh
from presslake.plans.end_to_end import run_pipeline
from presslake.plans.erasure import find_largest_outlet, erase_outlet
from presslake.refine.queries import RUN_DATE
from presslake.refine.silver import clean
from presslake.scoring.word_list import WordListScorer
from presslake.sources.layers import BRONZE_LAYER, GOLD_LAYER, SILVER_LAYER
from presslake.sources.scratch import new_folder
from presslake.sources.stores import FolderStore, Store
from presslake.sources.tables import read_table
from presslake.sources.topics import FolderTopic
from presslake.warehouse.build import build_models
from presslake.warehouse.names import DAILY_TRENDS, RAW_GOLD
from presslake.warehouse.queries import create_warehouse


def daily_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Populate bronze and the warehouse, run the daily job, and return its journal."""
    site = _create_site(create_warehouse(read_table(spark, sf_dir, "scored_articles")))
    BRONZE_LAYER.append(read_table(spark, sf_dir, "bronze_articles"), site.bronze)
    build_models(site.warehouse)
    scorer = WordListScorer(read_table(spark, sf_dir, "sentiment_terms"))
    return refresh(spark, site, scorer, RUN_DATE)


def feed_to_daily_trends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full pipeline on the feed responses and return the replica's daily trends."""
    site = _create_site(FolderStore(spark, new_folder(spark, "warehouse")))
    topic = FolderTopic(new_folder(spark, "topic"))
    scorer = WordListScorer(read_table(spark, sf_dir, "sentiment_terms"))
    run_pipeline(read_feed_responses(spark, sf_dir), topic, site, scorer, RUN_DATE)
    return site.replica.read(DAILY_TRENDS)


def erase_source(
    spark: SparkSession, sf_dir: str, *, outlet: str | None = None
) -> DataFrame:
    """Populate all layers and marts, erase an outlet (default: largest), and return the report."""
    site = _create_site(FolderStore(spark, new_folder(spark, "warehouse")))
    bronze = read_table(spark, sf_dir, "bronze_articles")
    gold = read_table(spark, sf_dir, "scored_articles")
    BRONZE_LAYER.gzipped().append(bronze, site.bronze)
    SILVER_LAYER.overwrite(clean(bronze, RUN_DATE), site.silver)
    GOLD_LAYER.overwrite(gold, site.gold)
    site.warehouse.write(
        gold.withColumn("category", empty_to_null("category")), RAW_GOLD
    )
    build_models(site.warehouse)
    return erase_outlet(spark, site, outlet or find_largest_outlet(bronze) or "")


def _create_site(warehouse: Store) -> Site:
    spark = warehouse.spark
    replica = FolderStore(spark, new_folder(spark, "replica"))
    return Site.under(new_folder(spark, "lake"), warehouse, replica)
