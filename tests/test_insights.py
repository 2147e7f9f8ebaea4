"""Tests for influence rank and tone effects against dense-matrix reference solutions."""

import numpy as np
import pytest

from presslake.functions.sql import normalize_text
from presslake.insights import queries
from presslake.warehouse.sql import VALID_ARTICLES
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["sample", "awkward"])
def tables(request):
    return request.getfixturevalue(request.param)


def index_by_source(df) -> dict:
    return {source: metrics for source, *metrics in collect_sorted_rows(df)}


def test_influence_rank_matches_pagerank_fixed_point(spark, tables):
    publications_sql = f"""
        SELECT DISTINCT source, {normalize_text("title")} AS headline,
               first(source) OVER (PARTITION BY headline ORDER BY published_at, source)
        FROM ({VALID_ARTICLES}) WHERE source IS NOT NULL"""
    rows = collect_sorted_rows(run_sql(tables, publications_sql))
    sources = sorted({source for source, *_ in rows})
    adjacency = np.zeros((len(sources), len(sources)))
    for source, headline, origin in rows:
        if len(headline) > 10 and source != origin:
            adjacency[sources.index(source), sources.index(origin)] += 1
    transition_matrix = np.where(adjacency.any(axis=1, keepdims=True), adjacency, 1)
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    ranks = np.full(len(sources), 1 / len(sources))
    for _ in range(300):
        ranks = 0.85 * ranks @ transition_matrix + 0.15 / len(sources)

    assert index_by_source(queries.source_influence_rank(spark, tables)) == {
        source: [reprints, pytest.approx(rank, rel=1e-7)]
        for source, reprints, rank in zip(sources, adjacency.sum(axis=0), ranks)
    }


def test_tone_effects_match_ridge_regression(spark, tables):
    training_sql = f"""
        SELECT source, category, publish_date, sentiment_label = 'POSITIVE' FROM ({VALID_ARTICLES})
        WHERE source IS NOT NULL AND sentiment_label IN ('POSITIVE', 'NEGATIVE')"""
    rows = collect_sorted_rows(run_sql(tables, training_sql))
    sources = list({row[0] for row in rows})
    category_days = list({row[1:3] for row in rows})
    source_one_hot = np.eye(len(sources))[[sources.index(row[0]) for row in rows]]
    design = np.hstack(
        [
            source_one_hot,
            np.eye(len(category_days))[[category_days.index(row[1:3]) for row in rows]],
        ]
    )
    is_positive = np.array([row[3] for row in rows], float)
    regularized_gram = design.T @ design + 10 * np.eye(design.shape[1])
    effects = np.linalg.solve(
        regularized_gram, design.T @ (is_positive - is_positive.mean())
    )

    assert index_by_source(queries.source_tone_effects(spark, tables)) == {
        source: pytest.approx(
            [mask.sum(), is_positive[mask].mean(), is_positive.mean() + effect],
            abs=1e-8,
        )
        for source, mask, effect in zip(sources, source_one_hot.T == 1, effects)
    }


@pytest.mark.parametrize(
    "query", [queries.source_influence_rank, queries.source_tone_effects]
)
def test_empty_input_returns_no_rows(spark, empty, query):
    assert collect_sorted_rows(query(spark, empty)) == []
