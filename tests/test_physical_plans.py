"""Physical plan checks for performance regressions that would only show up on large inputs."""

import re
from datetime import date
from unittest.mock import MagicMock

import pytest
from pyspark.sql.functions import col

from presslake.dashboard import queries as dashboard
from presslake.ingest.messages import decode_messages
from presslake.refine.history import build_revision_history
from presslake.refine.silver import (
    clean,
    get_latest_records_with_counts,
    is_valid,
    run_cleaner,
)
from presslake.scoring.supplied import term_weight_scorer
from presslake.scoring.verdicts import add_sentiment
from presslake.sources.layers import GOLD_LAYER, Layer
from presslake.sources.tables import read_table
from presslake.warehouse import models
from presslake.warehouse.queries import read_staged
from tests.support import get_executed_plan, settings

SHUFFLE = "Exchange hashpartitioning"


@pytest.fixture
def bronze(spark, awkward):
    return read_table(spark, awkward, "bronze_articles")


@pytest.fixture
def gold(spark, awkward):
    return read_table(spark, awkward, "scored_articles")


def test_deduplication_reduces_rows_before_single_shuffle(bronze):
    _, before_shuffle = get_executed_plan(clean(bronze, date(2025, 4, 3))).split(
        SHUFFLE
    )
    assert "WindowGroupLimit" in before_shuffle
    _, before_shuffle = get_executed_plan(get_latest_records_with_counts(bronze)).split(
        SHUFFLE
    )
    assert "partial_min" in before_shuffle


def test_cleaner_avoids_sort_aggregate(bronze, monkeypatch):
    monkeypatch.setattr(Layer, "overwrite", mock_write := MagicMock(return_value=0))
    run_cleaner(bronze, "unused", date(2025, 4, 3))
    assert "SortAggregate" not in get_executed_plan(mock_write.call_args.args[0])


def test_cleaner_row_count_preserves_group_limit_and_column_pruning(
    bronze, monkeypatch
):
    monkeypatch.setattr(Layer, "overwrite", mock_write := MagicMock(return_value=0))
    run_cleaner(bronze, "unused", date(2025, 4, 3))
    _, before_shuffle = get_executed_plan(mock_write.call_args.args[0]).split(SHUFFLE)
    assert (
        "WindowGroupLimit" in before_shuffle and "load_timestamp" not in before_shuffle
    )


def test_revision_history_join_reuses_single_scan(bronze):
    assert get_executed_plan(build_revision_history(bronze)).count("FileScan") == 1


def test_message_json_is_parsed_once_with_downstream_filters(spark, awkward):
    valid_df = decode_messages(read_table(spark, awkward, "topic_messages")).filter(
        is_valid()
    )
    assert get_executed_plan(valid_df).count("from_json") == 1


def test_word_list_scorer_tokenizes_once_without_shuffle_or_python_udf(gold, word_list):
    plan = get_executed_plan(add_sentiment(gold, word_list))
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("regexp_extract_all") == 1


def test_python_model_runs_as_single_arrow_udf(spark, awkward, gold):
    scorer = term_weight_scorer(read_table(spark, awkward, "sentiment_terms"))
    plan = get_executed_plan(
        add_sentiment(gold, scorer).filter(col("sentiment_score") > 0.5)
    )
    assert re.findall(r"\w+EvalPython", plan) == ["ArrowEvalPython"]


@pytest.mark.parametrize(
    "panel",
    [dashboard.dashboard_kpis, dashboard.sentiment_trend_series, dashboard.top_sources],
)
def test_panel_uses_single_pruned_scan_without_join(spark, awkward, panel):
    plan = get_executed_plan(panel(spark, awkward))
    (columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert "description" not in columns and "url" not in columns
    assert "PushedFilters: [IsNotNull(title), IsNotNull(published_at)]" in plan
    assert "Join" not in plan


def test_fact_join_avoids_shuffle_for_small_dimension(spark, awkward):
    staged = read_staged(spark, awkward)
    assert SHUFFLE not in get_executed_plan(
        models.fact_articles(staged, models.dim_sources(staged))
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_fact_join_is_salted_for_large_dimension(spark, awkward):
    staged = read_staged(spark, awkward)
    plan = get_executed_plan(models.fact_articles(staged, models.dim_sources(staged)))
    assert re.search(r"SortMergeJoin \[source#\d+, _lane", plan)


def test_fact_lookup_has_one_row_per_source(spark, awkward, monkeypatch):
    staged = read_staged(spark, awkward)
    join_spy = MagicMock(wraps=models.join_lookup)
    monkeypatch.setattr(models, "join_lookup", join_spy)
    models.fact_articles(staged, models.dim_sources(staged))
    assert (
        join_spy.call_args.args[1].count() == staged.select("source").distinct().count()
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_explorer_filters_are_pushed_down_through_salted_join(spark, awkward):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_executed_plan(dashboard.article_explorer(spark, awkward))
    assert re.search(r"PushedFilters: .*In\(category.*In\(sentiment_label", plan)


@pytest.mark.parametrize(
    "query", [dashboard.explorer_search, dashboard.explorer_shown_of_total]
)
def test_saved_filters_use_equi_join(spark, awkward, query):
    assert not re.search(
        "NestedLoop|Cartesian", get_executed_plan(query(spark, awkward))
    )


def test_category_filter_prunes_partitions(spark, gold, tmp_path):
    GOLD_LAYER.overwrite(gold, str(tmp_path))
    health_df = GOLD_LAYER.read(spark, str(tmp_path)).filter(
        col("category") == "health"
    )
    assert re.search(r"PartitionFilters: \[[^]]*= health", get_executed_plan(health_df))
