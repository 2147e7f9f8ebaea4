"""Read the data marts from the dashboard's serving store."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when
from pyspark.sql.types import StringType

from presslake.dashboard import explorer, panels
from presslake.dashboard.explorer import Choices
from presslake.operators.counting import union_all
from presslake.sources.scratch import checkpoint
from presslake.sources.stores import Store, TableName
from presslake.warehouse.names import DAILY_TRENDS, DIM_SOURCES, FACT_ARTICLES
from presslake.warehouse.tallies import aggregate_measures

# The measure column that the dashboard uses from each mart.
MEASURES = {
    FACT_ARTICLES: "sentiment_score",
    DAILY_TRENDS: "avg_sentiment_score",
    DIM_SOURCES: "total_articles",
}

_METRIC_COLUMN_TYPES = {
    "item": "string",
    "category": "string",
    "publish_date": "date",
    "figure": "double",
}

# Validate strings first, since a plain cast would also accept "NaN", "1d" and "0x1p3".
_DECIMAL_NUMBER = r"\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def read_mart(store: Store, table: TableName) -> DataFrame:
    """Read a mart and cast its measure column to double. Non-numeric values become null."""
    df = store.read(table)
    measure_name = MEASURES[table]
    measure: Column = col(measure_name)
    if isinstance(df.schema[measure_name].dataType, StringType):
        measure = when(measure.rlike(_DECIMAL_NUMBER), measure)
    return df.withColumn(measure_name, measure.try_cast("double"))


def conversion_report(store: Store) -> DataFrame:
    """Return each mart's row count, count of null or non-numeric measures, and measure sum."""
    return union_all(
        [
            read_mart(store, table).agg(
                lit(table.name).alias("table_name"),
                count("*").alias("row_count"),
                count_if(isnull(measure)).alias("unconverted_count"),
                F.sum(measure).alias("measure_sum"),
            )
            for table, measure in MEASURES.items()
        ]
    )


def build_dashboard_panels(
    store: Store, categories: Choices = None, labels: Choices = None
) -> dict[str, DataFrame]:
    """Build all panels for one page load, keyed by name. The filters affect only the explorer.

    The fact table is scanned once for all aggregates and once more for the explorer table.
    """
    facts = read_mart(store, FACT_ARTICLES)
    aggregates = checkpoint(
        aggregate_measures(facts, "source_name", "category", "sentiment_label")
    )
    return {
        "kpis": panels.kpis(aggregates),
        "sentiment_distribution": panels.sentiment_distribution(aggregates),
        "category_distribution": panels.category_distribution(aggregates),
        "trend_series": panels.trend_series(read_mart(store, DAILY_TRENDS)),
        "top_sources": panels.top_sources(read_mart(store, DIM_SOURCES)),
        "explorer_options": explorer.options(aggregates),
        "explorer_showing": explorer.count_shown_and_total(
            aggregates,
            explorer.matches_filter(categories, labels),
            col("article_count"),
        ),
        "explorer_table": explorer.explore(facts, categories, labels),
    }


def extract_page_metrics(page: Mapping[str, DataFrame]) -> DataFrame:
    """Flatten the output of ``build_dashboard_panels`` into one row per metric."""

    def select_metrics(panel: str, df: DataFrame, **columns: str) -> DataFrame:
        typed_columns = (
            (col(columns[name]) if name in columns else lit(None))
            .cast(data_type)
            .alias(name)
            for name, data_type in _METRIC_COLUMN_TYPES.items()
        )
        return df.select(lit(panel).alias("panel"), *typed_columns)

    def unpivot_metrics(panel: str, df: DataFrame) -> DataFrame:
        return select_metrics(
            panel, df.unpivot([], None, "name", "value"), item="name", figure="value"
        )

    sentiments = page["sentiment_distribution"]
    categories = page["category_distribution"]
    trend_keys = dict(category="category", publish_date="publish_date")
    source_keys = dict(category="category", item="source_name")
    return union_all(
        [
            unpivot_metrics("kpi", page["kpis"]),
            select_metrics(
                "sentiment", sentiments, item="sentiment", figure="article_count"
            ),
            select_metrics(
                "category", categories, category="category", figure="article_count"
            ),
            select_metrics(
                "trend",
                page["trend_series"],
                **trend_keys,
                figure="avg_sentiment_score"
            ),
            select_metrics(
                "source", page["top_sources"], **source_keys, figure="total_articles"
            ),
            unpivot_metrics("explorer", page["explorer_showing"]),
        ]
    )
