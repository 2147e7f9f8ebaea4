"""Tests for sentiment scorers: model inputs, error isolation and prediction caching."""

import math
from datetime import date

import pytest
from pyspark.errors import PythonException

from presslake.schemas import BRONZE, GOLD, SENTIMENT_TERM
from presslake.scoring.models import NetworkModel, predict_with_error_isolation
from presslake.scoring.reuse import PredictionCache
from presslake.scoring.supplied import ModelScorer, network_scorer
from presslake.scoring.verdicts import add_sentiment
from presslake.scoring.word_list import WordListScorer
from presslake.sources.tables import read_table
from tests.support import (
    article,
    assert_same_rows,
    make_bronze_row,
    make_df,
    collect_sorted_rows,
)
from tests.tiny_network import export_network


def verdicts(spark, scorer, descriptions):
    """Return the (outcome, label, score) tuple for each description, in order."""
    input_df = make_df(spark, [(text,) for text in descriptions], "description string")
    scored_df = add_sentiment(input_df, scorer).select(
        "outcome", "sentiment_label", "sentiment_score"
    )
    return [tuple(row) for row in scored_df.collect()]


def make_echo_scorer(text_counter):
    """Build a scorer whose model returns each input text as its label and raises on "poison"."""

    def echo(texts):
        text_counter.add(len(texts))
        if "poison" in texts:
            raise RuntimeError("cannot read this")
        return [(text, 1.0) for text in texts]

    return ModelScorer(lambda: echo, batch_size=1, identity="echo")


def test_word_list_score_is_confidence_not_polarity(spark, word_list):
    texts = [
        "GOOD growth, good; bad",
        "losses",
        "good bad",
        "goodness, a report",
        "\n bad \t",
    ]
    assert verdicts(spark, word_list, texts) == [
        ("scored", "POSITIVE", 0.75),
        ("scored", "NEGATIVE", 1.0),
        ("scored", "NEUTRAL", 0.5),
        ("scored", "NEUTRAL", 0.5),
        ("guarded", "NEUTRAL", 0.5),
    ]


def test_word_list_join_fallback_matches_inline_scoring(spark, awkward, word_list):
    join_scorer = WordListScorer(
        read_table(spark, awkward, "sentiment_terms"), max_inline_terms=2
    )
    bronze = read_table(spark, awkward, "bronze_articles")
    assert_same_rows(
        add_sentiment(bronze, join_scorer), add_sentiment(bronze, word_list)
    )


def test_scorer_skips_short_texts_and_truncates_to_512_chars_without_trimming(spark):
    text_counter = spark.sparkContext.accumulator(0)
    texts = [None, "", " four ", " five! ", "poison", "🎬" * 600]
    assert verdicts(spark, make_echo_scorer(text_counter), texts) == [
        *[("guarded", "NEUTRAL", 0.5)] * 3,
        ("scored", " five! ", 1.0),
        ("failed", "NEUTRAL", 0.5),
        ("scored", "🎬" * 512, 1.0),
    ]
    assert text_counter.value == 3


@pytest.mark.parametrize(
    "answer", [[], [("POSITIVE", float("nan"))], [(None, 1.0)], ["label"]]
)
def test_invalid_prediction_does_not_affect_rest_of_batch(answer):
    def model(texts):
        outputs = (answer if text == "c" else [("POSITIVE", 0.9)] for text in texts)
        return [prediction for output in outputs for prediction in output]

    assert predict_with_error_isolation(model, list("abcde")) == dict.fromkeys(
        "abde", ("POSITIVE", 0.9)
    )


def test_model_load_error_fails_job(spark):
    def load_model():
        raise FileNotFoundError("no weights")

    with pytest.raises(PythonException, match="no weights"):
        verdicts(spark, ModelScorer(load_model), ["any text"])


def test_cache_scores_only_new_and_failed_texts(spark, tmp_path):
    texts = ["archived", "badly archived", "fresh", "fresh", "poison", None]
    bronze = make_df(
        spark, [make_bronze_row(description=text) for text in texts], BRONZE
    )
    older_prediction = dict(
        sentiment_label="NEGATIVE", processing_date=date(2025, 1, 1)
    )
    archive_rows = [
        article(description="archived"),
        article(description="archived", **older_prediction),
        article(description="badly archived", sentiment_score=100.0),
    ]
    for is_second_run, expected_calls in ((False, 3), (True, 1)):
        text_counter = spark.sparkContext.accumulator(0)
        cache = PredictionCache(
            spark,
            str(tmp_path),
            make_echo_scorer(text_counter),
            make_df(spark, archive_rows, GOLD),
        )
        resolved_df = cache.resolve(bronze)
        assert dict(
            collect_sorted_rows(resolved_df.select("sentiment_label", "reused"))
        ) == {
            "POSITIVE": True,
            "badly archived": is_second_run,
            "fresh": is_second_run,
            "NEUTRAL": False,
        }
        assert text_counter.value == expected_calls


def test_cache_matches_model_and_scores_each_text_once(spark, tmp_path):
    text_counter = spark.sparkContext.accumulator(0)
    unused_counter = spark.sparkContext.accumulator(0)
    cache = PredictionCache(spark, str(tmp_path), make_echo_scorer(text_counter))
    for texts in (["first", "first", None, "poison"], ["first", "second"]):
        expected = verdicts(spark, make_echo_scorer(unused_counter), texts)
        assert sorted(verdicts(spark, cache, texts)) == sorted(expected)
    assert text_counter.value == 3


def test_cache_rescores_and_writes_only_when_scorer_changes(spark, tmp_path):
    def score_and_list_files(weight):
        scorer = WordListScorer(make_df(spark, [("growth", weight)], SENTIMENT_TERM))
        ((_, label, _),) = verdicts(
            spark, PredictionCache(spark, str(tmp_path), scorer), ["growth"]
        )
        return label, set(tmp_path.rglob("*"))

    first_run = score_and_list_files(1)
    assert first_run[0] == "POSITIVE" and score_and_list_files(1) == first_run
    assert score_and_list_files(-1)[0] == "NEGATIVE"
    with pytest.raises(ValueError, match="identity"):
        PredictionCache(spark, str(tmp_path), ModelScorer(list))


def test_network_scorer_masks_padding_and_falls_back_on_error(spark, tmp_path):
    scorer = network_scorer(spark, export_network({"good": 1, "bad": -2}, tmp_path))
    texts = [
        "Bad news",
        "good, and good again, for a much longer time",
        "poison pill",
        "bad",
    ]
    expected_confidence = pytest.approx(1 / (1 + math.exp(-2)))
    assert verdicts(spark, scorer, texts) == [
        ("scored", "NEGATIVE", expected_confidence),
        ("scored", "POSITIVE", expected_confidence),
        ("failed", "NEUTRAL", 0.5),
        ("guarded", "NEUTRAL", 0.5),
    ]


def test_network_model_truncates_to_512_tokens_and_pads_shorter_texts(tmp_path):
    export_network({"good": 1, "bad": -2}, tmp_path)
    model = NetworkModel(
        *((tmp_path / name).read_bytes() for name in NetworkModel.FILES)
    )
    texts = [f"good {'x ' * n_filler_tokens}bad" for n_filler_tokens in (0, 509, 510)]
    assert [label for label, _ in model(texts)] == ["NEGATIVE", "NEGATIVE", "POSITIVE"]
