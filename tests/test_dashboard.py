"""Tests for serving the dashboard from stored marts with user-selected filters."""

import pytest

from presslake.dashboard import explorer, serving, sql
from presslake.sources.stores import FolderStore
from presslake.sources.tables import read_table
from presslake.warehouse.build import build_models
from presslake.warehouse.names import DAILY_TRENDS, DIM_SOURCES, FACT_ARTICLES
from presslake.warehouse.queries import create_warehouse
from tests.support import (
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    run_sql,
    collect_values,
)


@pytest.fixture(scope="module")
def marts(spark, awkward):
    warehouse = create_warehouse(read_table(spark, awkward, "scored_articles"))
    build_models(warehouse)
    return warehouse


def test_panels_from_stored_marts_match_reference_sql(awkward, marts):
    sql_by_panel = {
        "kpis": sql.SUMMARY_KPIS,
        "sentiment_distribution": sql.SENTIMENT_DISTRIBUTION,
        "category_distribution": sql.CATEGORY_DISTRIBUTION,
        "trend_series": sql.TREND_SERIES,
        "top_sources": sql.TOP_SOURCES,
        "explorer_options": sql.EXPLORER_OPTIONS,
        "explorer_showing": f"""
            SELECT count(*), (SELECT total_articles FROM ({sql.SUMMARY_KPIS}))
            FROM ({sql.EXPLORER_TABLE})""",
        "explorer_table": sql.EXPLORER_TABLE,
    }
    panels = serving.build_dashboard_panels(
        marts, ["technology", "health"], ["POSITIVE", "NEUTRAL"]
    )
    assert panels.keys() == sql_by_panel.keys()
    for name, reference_sql in sql_by_panel.items():
        assert_same_rows(panels[name], run_sql(awkward, reference_sql))


@pytest.mark.parametrize(
    "choices, condition",
    [
        ({}, "true"),
        ({"categories": []}, "false"),
        ({"categories": ["health", None]}, "category = 'health' OR category IS NULL"),
        (
            {"labels": [None], "search": "5% D"},
            "sentiment_label IS NULL AND title LIKE '%5_ d%'",
        ),
    ],
)
def test_explorer_filters_facts_and_sorts_newest_first(marts, choices, condition):
    facts = serving.read_mart(marts, FACT_ARTICLES)
    dates = collect_values(explorer.explore(facts, **choices), "publish_date")
    assert dates == sorted(
        collect_values(facts.filter(condition), "publish_date"), reverse=True
    )


def test_non_numeric_text_becomes_null_without_dropping_rows(spark, tmp_path):
    valid_cases = {"12": 12.0, " -1.5e2 ": -150.0, ".5": 0.5}
    cases = valid_cases | dict.fromkeys(["n/a", "", "NaN", "1d", "0x1p3", "1,5", None])
    store = FolderStore(spark, str(tmp_path))
    df = make_df(
        spark, [(text, text) for text in cases], "text string, total_articles string"
    )
    store.write(df, DIM_SOURCES)
    assert dict(serving.read_mart(store, DIM_SOURCES).collect()) == cases


def test_conversion_report_counts_non_numeric_values(spark, tmp_path):
    store = FolderStore(spark, str(tmp_path))
    values_by_table = {
        FACT_ARTICLES: ["0.5", "0.25", "n/a"],
        DAILY_TRENDS: [None, ""],
        DIM_SOURCES: [],
    }
    for table, values in values_by_table.items():
        schema = f"{serving.MEASURES[table]} string"
        store.write(make_df(spark, [(value,) for value in values], schema), table)
    assert collect_sorted_rows(serving.conversion_report(store)) == [
        ("agg_daily_trends", 2, 2, None),
        ("dim_sources", 0, 0, None),
        ("fact_articles", 3, 1, 0.75),
    ]
