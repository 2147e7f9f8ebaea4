"""Tests for the messages the producer publishes and the report it returns."""

import json
from datetime import datetime
from hashlib import md5

from presslake.ingest.producer import PublishReport, publish
from presslake.schemas import FEED_RESPONSE
from presslake.sources.topics import FolderTopic
from tests.awkward_tables import JSON_INJECTION_PAYLOADS
from tests.support import make_df, collect_sorted_rows


def response(*articles: dict | None, **overrides: object) -> dict:
    """Build a feed response row, defaulting to a successful poll of the health category."""
    body = json.dumps({"articles": articles})
    defaults = dict(
        category="health",
        fetched_at=datetime(2025, 4, 1, 6),
        http_status=200,
        body=body,
    )
    return defaults | overrides


def test_defaults_missing_fields_and_preserves_explicit_nulls(spark, tmp_path):
    nulls = dict.fromkeys(["description", "author", "publishedAt", "source"])
    poll = response(
        {"title": " T ", "url": "absent"}, {"title": " T ", "url": "null", **nulls}
    )
    topic = FolderTopic(str(tmp_path / "topic"))
    publish(make_df(spark, [poll], FEED_RESPONSE), topic)

    def message(url: str, **fields: str | None) -> tuple[bytes, dict]:
        key = md5(url.encode()).hexdigest()
        common = dict(
            title=" T ",
            source=None,
            category="health",
            ingested_at="2025-04-01T06:00:00",
        )
        return key.encode(), dict(article_id=key, url=url, **common, **fields)

    published = collect_sorted_rows(topic.read(spark).select("msg_key", "msg_value"))
    assert {key: json.loads(value) for key, value in published} == dict(
        [
            message("absent", description="", author="unknown", published_at=""),
            message("null", description=None, author=None, published_at=None),
        ]
    )


def test_reports_failed_polls_and_continues_publishing(spark, tmp_path):
    article = {"title": "T", "url": "u"}
    polls = [
        response(article, http_status=429),
        response(article, http_status=None),
        response(body="<html>"),
        response(),
        response(article, None, article, {"title": "", "url": "u"}),
        response(article, category="science"),
    ]
    topic = FolderTopic(str(tmp_path / "topic"))
    report = publish(
        make_df(spark, polls, FEED_RESPONSE), topic, ["health", "science", "business"]
    )
    assert report == PublishReport(6, 3, 3, {"health": 2, "science": 1, "business": 0})
    report = publish(make_df(spark, polls, FEED_RESPONSE), topic, ["science"])
    assert report.sent_per_category == {"science": 1, "other": 2}


def test_json_body_with_trailing_content_publishes_no_messages(spark, tmp_path):
    articles_json = '"articles":[{"title":"T","url":"u"}]'
    polls = [
        response(body=text.replace('"url":"u"', articles_json))
        for text in JSON_INJECTION_PAYLOADS
    ]
    report = publish(
        make_df(spark, polls, FEED_RESPONSE), FolderTopic(str(tmp_path / "topic")), []
    )
    assert report == PublishReport(len(polls), len(polls), 0, {})
