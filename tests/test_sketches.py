"""Check that approximate reports match the exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from datetime import datetime

import pytest
from pyspark.sql.functions import col, expr, lit, translate, when

from presslake.functions.sql import normalize_text, words
from presslake.monitoring import queries, sketches
from presslake.scoring.audit import QUANTILES
from presslake.scoring.queries import approx_score_quantiles
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["large_sample", "awkward", "empty"])
def tables(request):
    return request.getfixturevalue(request.param)


def index_by_two_keys(result) -> dict:
    return {row[:2]: row[2:] for row in collect_sorted_rows(result)}


def near(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_distinct_counts(spark, tables):
    exact_sql = f"""
        SELECT if(grouping(list) = 0, 'category', 'total'), list, count(*), count(DISTINCT url),
               count(DISTINCT {normalize_text("source")}), count(DISTINCT author)
        FROM (SELECT *, {normalize_text("category")} AS list FROM bronze_articles) GROUP BY ROLLUP (list)"""
    assert index_by_two_keys(queries.approx_distinct_counts(spark, tables)) == {
        key: (row_count, *map(near, distinct_counts))
        for key, (row_count, *distinct_counts) in index_by_two_keys(
            run_sql(tables, exact_sql)
        ).items()
    }


def test_rolling_distinct_urls(spark, tables):
    exact_sql = f"""
        SELECT DISTINCT outlet, day, count(*) OVER (PARTITION BY outlet, day),
               count(DISTINCT url) OVER (
                   PARTITION BY outlet ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING)
        FROM (SELECT DISTINCT {normalize_text("source")} AS outlet, load_timestamp::DATE AS day, url
              FROM bronze_articles WHERE url <> '')"""
    assert index_by_two_keys(queries.approx_rolling_distinct_urls(spark, tables)) == {
        key: near(counts)
        for key, counts in index_by_two_keys(run_sql(tables, exact_sql)).items()
    }


def assert_frequent_words(result, exact: dict[str, int]) -> None:
    total = sum(exact.values())
    reported_rows = collect_sorted_rows(result)
    frequent_words = {word for word, count in exact.items() if count >= 0.002 * total}
    assert frequent_words <= {word for word, *_ in reported_rows}
    for word, estimate, total_words in reported_rows:
        assert exact[word] >= 0.001 * total >= abs(estimate - exact[word])
        assert total_words == total


def test_frequent_words(spark, tables):
    exact_sql = f"""
        SELECT word, count(*) FROM (SELECT unnest({words("title")}) AS word FROM bronze_articles)
        GROUP BY word"""
    result = queries.approx_frequent_title_words(spark, tables)
    assert_frequent_words(result, dict(collect_sorted_rows(run_sql(tables, exact_sql))))


def test_words_at_frequency_threshold_are_found_in_high_cardinality_input(spark):
    word_id = when(col("id") % 500 < 20, col("id") % 500).otherwise(col("id"))
    word = translate(word_id.cast("string"), "0123456789", "abcdefghij")
    titles = spark.range(0, 200_000, numPartitions=4).select(word.alias("title"))
    exact_counts = dict(collect_sorted_rows(titles.groupBy("title").count()))
    assert_frequent_words(sketches.frequent_title_words(titles), exact_counts)


def test_daily_url_sketch_size_is_bounded(spark):
    load_ts = lit(datetime(2025, 3, 10, 12)).alias("load_timestamp")
    bronze = spark.range(500_000).select(
        expr("string(id) AS url"), expr("'a' source"), load_ts
    )
    assert len(sketches.daily_url_sketches(bronze).first().urls) < 17 * 2**10


def test_score_quantiles(spark, tables):
    exact_sql = """
        SELECT category, sentiment_label, list(sentiment_score ORDER BY sentiment_score)
        FROM scored_articles WHERE sentiment_score BETWEEN 0 AND 1 GROUP BY ALL"""
    scores_by_group = index_by_two_keys(run_sql(tables, exact_sql))
    actual = index_by_two_keys(approx_score_quantiles(spark, tables))
    assert actual.keys() == scores_by_group.keys()
    for key, (count, *quantiles) in actual.items():
        (scores,) = scores_by_group[key]
        assert count == len(scores)
        assert quantiles == sorted(quantiles)
        for probability, score in zip(QUANTILES.values(), quantiles, strict=True):
            assert score in scores
            assert bisect_left(scores, score) <= (probability + 0.01) * count + 1
            assert bisect_right(scores, score) >= (probability - 0.01) * count - 1
