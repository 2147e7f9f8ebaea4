"""Warehouse table names: loaded tables are in the ``public`` schema, models in ``analytics``."""

from presslake.sources.stores import TableName

MART_SCHEMA = "analytics"

RAW_GOLD = TableName("public", "raw_gold_articles")
DAILY_SENTIMENT = TableName("public", "stg_daily_sentiment")

STAGING_VIEW = TableName(MART_SCHEMA, "stg_articles")
DIM_SOURCES = TableName(MART_SCHEMA, "dim_sources")
FACT_ARTICLES = TableName(MART_SCHEMA, "fact_articles")
DAILY_TRENDS = TableName(MART_SCHEMA, "agg_daily_trends")
TEST_FAILURES = TableName(MART_SCHEMA, "staging_test_failures")
