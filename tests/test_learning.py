"""Tests for the ML jobs, covering holdout accuracy and target leakage."""

import random
from datetime import date, datetime, timedelta
from statistics import mean
from string import ascii_lowercase

import pytest
from pyspark.sql.functions import to_date

from presslake.learning import queries
from presslake.learning.categories import classify_categories
from presslake.learning.forecast import forecast_volume
from presslake.learning.queries import HOLDOUT_START
from presslake.learning.sentiment import evaluate_on_later_runs
from presslake.learning.topics import NO_TOPIC, daily_topics
from presslake.refine.sql import SILVER_ARTICLES
from presslake.schemas import CATEGORIES, GOLD
from presslake.sources.tables import read_table
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    article,
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    run_sql,
    collect_values,
    write_tables,
)

EARLY = dict(processing_date=date(2025, 1, 1))


def test_sentiment_classifier_is_accurate_on_holdout(spark, sample):
    rows = queries.train_sentiment_classifier(spark, sample).collect()
    assert mean(row.predicted_label == row.stored_label for row in rows) > 0.75
    assert all(0.5 <= row.confidence <= 1 for row in rows)


def test_prediction_ignores_case_stored_label_and_text_after_512_characters(
    spark, tmp_path
):
    rows = [
        article(description="very good news", **EARLY),
        article(description="not good news", sentiment_label="NEGATIVE", **EARLY),
        article(description="not good"),
        article(description="NOT GOOD", sentiment_label="NEGATIVE"),
        article(description="not good".ljust(512) + "very good news"),
        article(description=" bad "),
        article(sentiment_label="NEUTRAL"),
    ]
    predictions = evaluate_on_later_runs(
        make_df(spark, rows, GOLD), HOLDOUT_START, f"{tmp_path}/model"
    )
    first, *others = collect_sorted_rows(
        predictions.select("predicted_label", "confidence")
    )
    assert first[0] == "NEGATIVE"
    assert others == [first, first]


def test_trained_model_enrichment_agrees_with_archived_labels(spark, sample):
    labels_sql = f"""
        SELECT silver.article_id, list(DISTINCT sentiment_label) FROM ({SILVER_ARTICLES}) AS silver
        JOIN scored_articles USING (description)
        WHERE sentiment_label IN ('POSITIVE', 'NEGATIVE') GROUP BY ALL"""
    labels = dict(collect_sorted_rows(run_sql(sample, labels_sql)))
    rows = queries.enrich_with_trained_model(spark, sample).collect()
    scored = [row for row in rows if not row.guarded]
    assert len(rows) == len(run_sql(sample, SILVER_ARTICLES))
    assert {row[2:] for row in rows if row.guarded} == {("NEUTRAL", 0.5)}
    assert all(
        row.sentiment_label != "NEUTRAL" and row.sentiment_score >= 0.5
        for row in scored
    )
    labeled_rows = [row for row in scored if row.article_id in labels]
    assert (
        mean(row.sentiment_label in labels[row.article_id] for row in labeled_rows)
        > 0.75
    )


def test_single_class_training_data_falls_back_to_neutral(spark, tmp_path):
    rows_by_table = {
        **generate_edge_case_tables(),
        "scored_articles": [article(**EARLY), article(article_id="2")],
    }
    tables = write_tables(tmp_path, **rows_by_table)
    assert queries.train_sentiment_classifier(spark, tables).isEmpty()
    predictions = queries.enrich_with_trained_model(spark, tables).drop(
        "article_id", "guarded"
    )
    assert set(collect_sorted_rows(predictions)) == {("NEUTRAL", 0.5)}


def test_category_classifier_is_accurate_on_holdout(spark, sample):
    rows = queries.classify_article_category(spark, sample).collect()
    labeled_rows = [row for row in rows if row.stored_category in CATEGORIES]
    assert (
        mean(row.predicted_category == row.stored_category for row in labeled_rows)
        > 0.75
    )
    assert all(0 <= row.confidence <= 1 for row in rows)


@pytest.mark.parametrize("trained_on", [[], ["health"], ["health", "business"]])
def test_only_categories_seen_in_training_are_predicted(spark, tmp_path, trained_on):
    rows = [article(category=name, **EARLY) for name in trained_on]
    rows += [article(category=None, **EARLY), article(category="Health", **EARLY)]
    rows += [article(title=None, description=None)]
    predictions = classify_categories(
        make_df(spark, rows, GOLD), HOLDOUT_START, f"{tmp_path}/model"
    )
    predicted_categories = collect_values(predictions, "predicted_category")
    assert len(predicted_categories) == (3 if trained_on else 0)
    assert set(predicted_categories) <= set(trained_on)


def test_forecast_beats_four_week_mean_baseline(spark, large_sample):
    baseline_sql = f"""
        SELECT category, count(*) FILTER (published_at >= DATE '{HOLDOUT_START}' - 28) / 28
        FROM scored_articles WHERE published_at < DATE '{HOLDOUT_START}' AND category IS NOT NULL
        GROUP BY category"""
    baseline = dict(collect_sorted_rows(run_sql(large_sample, baseline_sql)))
    rows = queries.forecast_daily_volume(spark, large_sample).collect()
    assert len(rows) == 14 * len(baseline)
    mae = mean(abs(row.forecast_count - row.actual_count) for row in rows)
    assert mae < mean(abs(baseline[row.category] - row.actual_count) for row in rows)


def test_forecast_is_bounded_and_ignores_holdout_data(spark, awkward):
    gold = read_table(spark, awkward, "scored_articles")
    train_df = gold.filter(to_date("published_at") < HOLDOUT_START)
    forecast = forecast_volume(gold, HOLDOUT_START).drop("actual_count")
    assert_same_rows(
        forecast, forecast_volume(train_df, HOLDOUT_START).drop("actual_count")
    )
    assert all(0 <= count < 600 for count in collect_values(forecast, "forecast_count"))


def test_oldest_training_day_affects_forecast(spark):
    def forecast_total(oldest_count):
        day_offsets = [*range(90), *[90] * oldest_count]
        days = [datetime(2025, 2, 16) - timedelta(offset) for offset in day_offsets]
        gold = make_df(spark, [article(published_at=day) for day in days], GOLD)
        return sum(
            collect_values(forecast_volume(gold, HOLDOUT_START), "forecast_count")
        )

    assert 1e-6 < abs(forecast_total(1) - forecast_total(3)) < 0.1


def test_forecast_captures_weekly_seasonality(spark):
    days = [datetime(2025, 1, 6) + timedelta(offset) for offset in range(56)]
    rows = [article(published_at=day) for day in days for _ in range(day.weekday())]
    for row in forecast_volume(make_df(spark, rows, GOLD), HOLDOUT_START).collect():
        assert (
            row.actual_count
            == row.forecast_date.weekday()
            == pytest.approx(row.forecast_count)
        )


def test_recovers_synthetic_topics_with_keywords_and_sentiment(spark):
    synthetic_topics = {
        "clinic nurse surgery ward": ("health", "POSITIVE"),
        "dose outbreak vaccine virus": ("health", "NEGATIVE"),
        "comet orbit planet rocket": ("science", "POSITIVE"),
        "drought flood glacier storm": ("science", "NEGATIVE"),
    }
    rng = random.Random(5)
    filler_words = "the a of new report says today".split()
    rows = [
        article(
            title=" ".join(rng.sample(filler_words, 4)),
            description=" ".join(rng.sample(keywords.split(), 3)),
            category=category,
            sentiment_label=label,
        )
        for keywords, (category, label) in synthetic_topics.items()
        for _ in range(100)
    ]
    topics = daily_topics(
        make_df(spark, [*rows, article(title=None, description=None)], GOLD)
    )
    actual = {
        " ".join(sorted(row.leading_words.split())): (
            row.article_count,
            row.net_sentiment,
        )
        for row in topics.collect()
    }
    polarity = {"POSITIVE": 1, "NEGATIVE": -1}
    expected = {
        keywords: (100, polarity[label])
        for keywords, (_, label) in synthetic_topics.items()
    }
    assert actual == expected | {"": (1, 1)}


def test_recovers_thirty_topics_of_sixty_words_within_one_category(spark):
    rng = random.Random(6)
    filler_words = "the a of new report says today".split()
    vocabularies = [
        ["".join(rng.choices(ascii_lowercase, k=9)) for _ in range(60)]
        for _ in range(30)
    ]
    rows = [
        article(
            title=" ".join(rng.sample(filler_words, 3) + rng.sample(vocab, 3)),
            description=" ".join(rng.sample(vocab, 8)),
        )
        for topic_id, vocab in enumerate(vocabularies)
        for _ in range(40 + 4 * topic_id)
    ]
    topic_by_word = {
        word: topic_id for topic_id, vocab in enumerate(vocabularies) for word in vocab
    }
    actual = sorted(
        (
            *{topic_by_word[word] for word in topic.leading_words.split()},
            topic.article_count,
        )
        for topic in daily_topics(make_df(spark, rows, GOLD)).collect()
    )
    # A feature hash collision between two words can assign an article to the wrong topic.
    assert actual == [
        (topic_id, pytest.approx(40 + 4 * topic_id, rel=0.1)) for topic_id in range(30)
    ]


def test_single_category_is_split_into_distinct_topics(spark, large_sample):
    gold = read_table(spark, large_sample, "scored_articles").filter(
        "category = 'technology'"
    )
    topics = dict(
        collect_sorted_rows(
            daily_topics(gold).select("leading_words", "topic_articles")
        )
    )
    assert topics.get("", 0) < gold.count() / 100
    keyword_sets = [
        {"app", "compiler"},
        {"circuit", "chip"},
        {"laptop", "tablet"},
        {"login", "router"},
    ]
    for keywords in keyword_sets:
        (words,) = (words.split() for words in topics if keywords & set(words.split()))
        assert [other for other in keyword_sets if other & set(words)] == [keywords]


def test_topics_are_finer_than_categories_and_cover_every_article(spark, sample):
    topics = queries.discover_topics(spark, sample)
    topic_sizes = dict(
        collect_sorted_rows(topics.groupBy("topic_no").sum("article_count"))
    )
    article_count = read_table(spark, sample, "scored_articles").count()
    assert sum(topic_sizes.values()) == article_count
    assert len(topic_sizes) > 2 * len(CATEGORIES)
    assert topic_sizes.get(NO_TOPIC, 0) < article_count / 10


@pytest.mark.parametrize(
    "query", [queries.forecast_daily_volume, queries.discover_topics]
)
def test_empty_input_returns_no_rows(spark, empty, query):
    assert collect_sorted_rows(query(spark, empty)) == []
