"""Small input tables of edge cases: ties, nulls, boundary values and malformed JSON.

All articles, outlets, people and corrupted messages here are synthetic. Values are sampled
from short lists with a fixed seed, so that keys collide and ties are common.
"""

import json
import random
from datetime import date, datetime, timedelta

TITLES = [
    None,
    "",
    " " * 12,
    "ten chars!",
    "eleven char",
    "  ten chars!",
    "Café talk🎬",
    "Good growth for the port",
    "  GOOD GROWTH FOR THE PORT ",
    "Bad losses at the port, 5% down",
    "Naïve plan meets a good end",
    "\tTab before this headline",
    "Ｗide letters sort before 🎬",
    "🎬 sorts after wide letters",
    "1234567890 42",
]
DESCRIPTIONS = [
    None,
    "",
    " good ",
    "\n bad \v\f",
    "good!",
    "good  GOOD bad ",
    "A naïve plan brings losses, not growth.",
    "good bad",
    "nothing listed here",
    "a plain report",
    "good2bad_good-growth",
    "とちちうさ good かけとさか",
    'line one\nline two\r  bad "quoted" \\ \x01',
    "🎬" * 508 + "good bad bad",
    "🎬" * 508 + "goodness",
]
SOURCES = [
    None,
    "",
    " ",
    "Wire One",
    " WIRE ONE ",
    "wire one",
    "Daily Two",
    "Überblatt",
    "Solo",
]
CATEGORIES = [None, "", " ", "health", "HEALTH", " health ", "technology", "science"]
CATEGORIES += ["01", "a/b=c%"]
AUTHORS = [
    None,
    "",
    "unknown",
    " Unknown",
    "Ann Lee",
    "ann lee, Bo Ek",
    "Bo Ek,bo ek, ,",
    "Cy",
]
URLS = [None, "", " ", *(f"https://news.example/{number}" for number in range(14))]
PUBLISHED_TIMESTAMPS = [
    None,
    "",
    "yesterday",
    "2025-03-09T02:30:00Z",
    "2025-03-09T23:59:59Z",
    "2025-03-10T00:00:00Z",
    "2025-03-12T08:00:00Z",
    "2025-03-12T08:00:01Z",
    "2024-02-29T12:00:00Z",
    "1969-12-31T23:59:59Z",
    "2999-01-01T00:00:00Z",
    "2025-02-30T08:00:00Z",
    "2025-03-01T24:00:00Z",
    "2025-03-01T23:59:60Z",
    "0000-01-01T00:00:00Z",
    "2025-03-01T10:00:00.123Z",
    "2025-03-01T10:00:00+01:00",
    "2025-03-01T10:00:00Z\n",
    " 2025-03-01T10:00:00Z",
    "２０２５-03-01T10:00:00Z",
]
INGESTED_TIMESTAMPS = [
    None,
    "",
    "2025-03-12T10:00:00",
    "2025-03-12T10:00:00.000001",
    "2025-03-13T09:00:00",
]
INGESTED_TIMESTAMPS += ["é"]
LABELS = [
    None,
    "MIXED",
    "positive",
    "NEGATIVE ",
    "NEUTRAL",
    *["POSITIVE", "NEGATIVE"] * 3,
]
SCORES = [
    None,
    0.0,
    0.03125,
    0.5,
    0.5625,
    0.7,
    0.7001,
    0.99995,
    0.12345,
    1.0,
    100.0,
    -0.25,
    7.5,
]

MALFORMED_JSON = [
    "",
    " ",
    "null",
    "42",
    '"text"',
    "[]",
    '[{"title": "inside an array", "url": "u"}]',
    '{"title": "cut off here',
    '{"title": "followed by junk", "url": "u"} junk',
    '{"title": "one of two objects"}{"url": "u"}',
    '{"title": "one of two objects"},{"url": "u"}',
    "{'title': 'in single quotes', 'url': 'u'}",
    "<html>Gateway trouble</html>",
]

# Crafted to close or reopen a JSON envelope that a parser might wrap them in.
JSON_INJECTION_PAYLOADS = [
    '{"url":"u"}],"x":[',
    '{"url":"u"}],"closed":true}',
    '{"url":"u"},"x":null',
    '{"url":"u"}},"x":{"y":null',
    '{"url":"u"}}}',
    '{},"value":{"url":"u"}',
    '{"url":"u"',
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    tables = {
        "feed_responses": _generate_responses(rng),
        "topic_messages": _messages(rng),
        "bronze_articles": _generate_bronze_rows(rng),
        "scored_articles": _generate_scored_rows(rng),
        "sentiment_terms": _terms(),
        "explorer_filters": _generate_filters(),
    }
    return tables | {
        "message_corrections": _generate_corrections(rng, tables["topic_messages"])
    }


def _generate_record(rng: random.Random) -> dict:
    return {
        "article_id": rng.choice([None, "", *map(str, range(-5, 70))]),
        "title": rng.choice(TITLES),
        "description": rng.choice(DESCRIPTIONS),
        "url": rng.choice(URLS),
        "source": rng.choice(SOURCES),
        "category": rng.choice(CATEGORIES),
        "author": rng.choice(AUTHORS),
        "published_at": rng.choice(
            PUBLISHED_TIMESTAMPS + PUBLISHED_TIMESTAMPS[3:7] * 4
        ),
        "ingested_at": rng.choice(INGESTED_TIMESTAMPS),
    }


def _generate_records(rng: random.Random, count: int) -> list[dict]:
    """Generate records, half of them copies with one field resampled to hit every tie-breaker."""
    records = [_generate_record(rng) for _ in range(count // 2)]
    for _ in range(count // 2):
        field, value = rng.choice(list(_generate_record(rng).items()))
        records.append({**rng.choice(records), field: value})
    return records


def _generate_bronze_rows(rng: random.Random) -> list[dict]:
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 0, 999_999),
        datetime(2025, 3, 13, 5, 59, 59, 999_999),
    ]
    timestamps += [
        datetime(2025, 3, 10) + timedelta(hours=6 * step) for step in range(0, 40, 1)
    ]
    rows = [
        {**record, "load_timestamp": rng.choice(timestamps)}
        for record in _generate_records(rng, 400)
    ]
    recurring_record = {
        **_generate_record(rng),
        "url": "https://news.example/steady",
        "title": "One of two wordings",
    }
    for timestamp in timestamps:
        rows.append(
            {
                **recurring_record,
                "description": rng.choice("aaaaab"),
                "load_timestamp": timestamp,
            }
        )
    rows += [{"load_timestamp": timestamps[0]}] * 2
    return rows + rng.sample(rows, 20)


def _messages(rng: random.Random) -> list[dict]:
    payloads = [
        None,
        b"\xff\xfe not text",
        b'{"title": "bad byte \xff inside", "url": "u"}',
        b"{}",
    ]
    payloads += [text.encode() for text in MALFORMED_JSON]
    payloads += [
        b' {"article_id": 7, "title": ["a list", "of two"], "url": true,'
        b' "source": {"b": 1, "a": null}} ',
        b'{"article_id": "x", "Title": "wrong case of key", "url": "u", "extra": {"k": 1, "k": 2}}',
        b'{"article_id": "y", "title": "{not an object}", "url": "12",'
        b' "extra": "a", "extra": -1.5}',
    ]
    for record in _generate_records(rng, 360):
        if rng.random() < 0.2:
            record = {
                name: value for name, value in record.items() if rng.random() < 0.8
            }
        payloads.append(json.dumps(record, ensure_ascii=rng.random() < 0.5).encode())
    rng.shuffle(payloads)
    offsets = [0, 65_530, 2**40]
    rows = []
    for payload in payloads:
        partition = rng.randrange(3)
        offsets[partition] += rng.choice([1] * 12 + [2, 5, 200_000])
        # Half-hour steps put messages exactly on window, session and reprint boundaries.
        time_of_day = timedelta(
            minutes=30 * rng.randrange(24), microseconds=rng.choice([0, 0, 0, 1])
        )
        day = datetime(2025, 3, rng.choice([9, 25, 26, 27, 28]))
        rows.append(
            {
                "msg_partition": partition,
                "msg_offset": offsets[partition],
                "appended_at": day + time_of_day,
                "msg_value": payload,
            }
        )
    return rows


def _generate_corrections(rng: random.Random, messages: list[dict]) -> list[dict]:
    """Generate corrections for a sample of messages and for one nonexistent message.

    Corrected values are copied from random messages, so they may be malformed too.
    """
    targets = [*rng.sample(messages, 150), {"msg_partition": 9, "msg_offset": 9}]
    return [
        {
            **rng.choice(targets),
            "correction_id": 500 - i,
            "submitted_at": datetime(2025, 4, 1, rng.randrange(3)),
            "corrected_value": rng.choice(messages)["msg_value"],
        }
        for i in range(400)
    ]


def _generate_api_article(rng: random.Random) -> object:
    if rng.random() < 0.08:
        return rng.choice([None, None, 42, "text", [], {}])
    article = {
        "source": rng.choice(
            [None, "flat", {}, *({"id": 1, "name": name} for name in SOURCES)]
        ),
        "title": rng.choice([*TITLES, 123456789012]),
        "description": rng.choice([*DESCRIPTIONS, 7]),
        "url": rng.choice(URLS),
        "author": rng.choice([*AUTHORS, ["Ann Lee", "Bo Ek"], {"name": "Cy", "id": 3}]),
        "publishedAt": rng.choice(PUBLISHED_TIMESTAMPS + PUBLISHED_TIMESTAMPS[3:7] * 8),
    }
    return {key: value for key, value in article.items() if rng.random() < 0.9}


def _generate_responses(rng: random.Random) -> list[dict]:
    invalid_bodies = [
        None,
        *MALFORMED_JSON,
        "{}",
        '{"articles": null}',
        '{"articles": "none"}',
    ]
    invalid_bodies += ['{"articles": {"title": "not in an array", "url": "u"}}']
    valid_bodies = [
        json.dumps(
            {
                "status": "ok",
                "articles": [
                    _generate_api_article(rng) for _ in range(rng.randrange(8))
                ],
            }
        )
        for _ in range(90)
    ]
    bodies = rng.sample(
        invalid_bodies + valid_bodies, len(invalid_bodies + valid_bodies)
    )
    return [
        {
            "response_id": 1000 - i,
            "run_id": rng.randrange(2),
            "cycle_no": rng.randrange(1, 9),
            "category": rng.choice(["health", "science", " Sport"]),
            "fetched_at": datetime(2025, 3, 9, rng.randrange(14), 30)
            + timedelta(microseconds=rng.choice([0, 0, 120_000])),
            "http_status": rng.choice([200] * 8 + [399, 400, 429, 429, None]),
            "body": body,
        }
        for i, body in enumerate(bodies)
    ]


def _generate_scored_rows(rng: random.Random) -> list[dict]:
    timestamps = [
        None,
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(2025, 3, 9, 2, 30, 0, 120_000),
    ]
    timestamps += [
        datetime(2025, 2, 1) + timedelta(hours=36 * step) for step in range(14)
    ]
    timestamps += [datetime(2025, 2, 19, 12)] * 5
    rows = [
        {
            **record,
            "article_id": str(i - 40),
            "published_at": rng.choice(timestamps),
            "word_count": rng.choice([None, -1, 3]),
            "processing_date": date(2025, 2, 17)
            + timedelta(rng.choice([-30, -8, -1, 0, 6, 7])),
            "sentiment_label": rng.choice(LABELS),
            "sentiment_score": rng.choice(SCORES),
        }
        for i, record in enumerate(_generate_records(rng, 600))
    ]
    for row in rows[400:]:
        row.update(
            source=f"outlet {rng.randrange(30)}", category=rng.choice([None, "health"])
        )
    return rows


def _terms() -> list[dict]:
    weights = {
        "bad": -2,
        "good": 3,
        "growth": 1,
        "it's": 1,
        "losses": -1,
        "naïve": -2,
        "report": 0,
    }
    return [{"term": term, "weight": weight} for term, weight in weights.items()]


def _generate_filters() -> list[dict]:
    filters = [
        (None, None, None),
        ([], None, None),
        (["health", None, "health"], None, ""),
        (None, [None], "PORT"),
        (["any", "null", ""], ["POSITIVE", "NEGATIVE "], None),
        (["technology"], ["POSITIVE"], " good "),
        (None, None, "%"),
        (None, None, ".*"),
        (None, None, "NAÏVE plan plan"),
        (None, None, "nowhere to be found"),
    ]
    return [
        dict(
            filter_id=i,
            categories=categories,
            sentiment_labels=labels,
            search_text=text,
        )
        for i, (categories, labels, text) in enumerate(filters)
    ]
