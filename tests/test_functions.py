"""Tests for shared column expressions against values computed by hand or in plain Python."""

from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

from pyspark.sql.functions import col

from presslake.functions import times
from presslake.functions.json import json_field_types, parse_json_object, decode_utf8
from presslake.functions.rows import DedupOrder, fingerprint
from presslake.functions.sentiment import rounded_mean_score
from presslake.functions.text import has_content, headline, words
from presslake.schemas import TEXT, schema_of
from tests.awkward_tables import JSON_INJECTION_PAYLOADS, MALFORMED_JSON
from tests.support import make_df, collect_values

VALUE = "value"

# This wall-clock time does not exist in the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)


def assert_maps(spark, expression, data_type, cases):
    """Assert that the expression maps each key of ``cases`` to its expected value.

    The keys are supplied in a ``value`` column of type ``data_type``.
    """
    input_df = make_df(spark, [(case,) for case in cases], f"{VALUE} {data_type}")
    assert dict(zip(cases, collect_values(input_df, expression))) == cases


def test_parse_json_object_requires_single_well_formed_object(spark):
    cases = dict.fromkeys([None, *MALFORMED_JSON, *JSON_INJECTION_PAYLOADS]) | {
        "{}": {"title": None},
        ' {"title": "a", "other": [1]}\n': {"title": "a"},
        '{"Title": "a"}': {"title": None},
        '{"title": [1, {"b": null}]}': {"title": '[1,{"b":null}]'},
    }
    assert_maps(
        spark, parse_json_object(col(VALUE), schema_of(title=TEXT)), "string", cases
    )


def test_decode_utf8_returns_null_for_invalid_bytes(spark):
    cases = {"é".encode(): "é", b"\xe9": None, b"": "", None: None}
    assert_maps(spark, decode_utf8(col(VALUE)), "binary", cases)


def test_json_field_types_treats_quoted_json_as_string(spark):
    cases = {
        r'{"a": "[1]", "b": "true", "c": "\"", "d": ""}': ["string"] * 4,
        '{"a": [1], "b": true, "c": -1e3}': ["array", "boolean", "number"],
        '{"a": null, "a": {}}': ["null", "object"],
        "[]": None,
    }
    assert_maps(spark, json_field_types(col(VALUE))["json_type"], "string", cases)


def test_words_tokenizes_letter_sequences_in_any_script(spark):
    cases = {
        "It's 5%UP, naïve_plan": ["it", "s", "up", "naïve", "plan"],
        "Привет とち": ["привет", "とち"],
        "İki": ["İki".lower()],
        "42": [],
        None: None,
    }
    assert_maps(spark, words(VALUE), "string", cases)


def test_has_content_checks_length_after_stripping_ascii_whitespace(spark):
    texts = [
        "".join(chars) for n in range(6) for chars in product("🎬 \v\xa0", repeat=n)
    ]
    for min_length in (1, 3):
        cases = {text: len(text.strip(" \v")) >= min_length for text in texts}
        assert_maps(spark, has_content(VALUE, min_length), "string", cases)


def test_headline_length_is_checked_after_trimming(spark):
    cases = {
        " Eleven Char ": "eleven char",
        "  ten chars!": None,
        "\tten chars!": "\tten chars!",
    }
    assert_maps(spark, headline(VALUE), "string", cases)


def test_parse_published_requires_valid_timestamp_in_exact_format(spark):
    rejected = [
        "",
        "2025-02-29T00:00:00Z",
        "2025-03-01T24:00:00Z",
        "0000-01-01T00:00:00Z",
    ]
    rejected += [
        "2025-03-01T10:00:00",
        "2025-03-01T10:00:00.5Z",
        "2025-03-01T10:00:00Z\n",
    ]
    cases = dict.fromkeys(rejected) | {
        "2024-02-29T23:59:59Z": datetime(2024, 2, 29, 23, 59, 59),
        "2025-03-09T02:30:00Z": DST_GAP_TIMESTAMP,
    }
    assert_maps(spark, times.parse_published(VALUE), "string", cases)


def test_time_arithmetic_ignores_session_time_zone(spark):
    timestamps = [
        DST_GAP_TIMESTAMP,
        datetime(1969, 12, 31, 23, 59, 59, 120_000),
        datetime(9999, 1, 1),
    ]
    ts_col, hour = col(VALUE), timedelta(hours=1)
    for expression, reference_fn in (
        (times.format_iso_timestamp(ts_col), datetime.isoformat),
        (times.to_utc_ntz(times.to_instant(ts_col)), lambda ts: ts),
        (
            times.period_number(ts_col, hour),
            lambda ts: (ts - datetime(1970, 1, 1)) // hour,
        ),
    ):
        cases = {ts: reference_fn(ts) for ts in timestamps}
        assert_maps(spark, expression, "timestamp_ntz", cases)


def test_means_round_half_up_exactly(spark):
    totals = [
        (14_001, 2),
        (-14_001, 2),
        (10_010, 2),
        (20_009, 4),
        (9 * 10**16 + 5 * 10**12, 10**13),
    ]
    totals_df = make_df(spark, [*totals, (None, 0)], "units long, scores long")
    for scale in (3, 4):
        step = Decimal(10) ** -scale
        expected = [
            (Decimal(units) / n / 10_000).quantize(step, ROUND_HALF_UP)
            for units, n in totals
        ]
        mean = rounded_mean_score(col("units"), col("scores"), scale)
        assert collect_values(totals_df, mean) == [*map(float, expected), None]


def test_fingerprint_distinguishes_nulls_and_column_boundaries(spark):
    pairs = make_df(
        spark, list(product([None, "", "a", "aa"], repeat=2)), "x string, y string"
    )
    assert pairs.select(fingerprint(["x", "y"])).distinct().count() == 16


def test_dedup_order_and_key_sort_by_code_point_with_nulls_last(spark):
    texts = ["", "\0", "a", "a\0", "ab", "é", "Ｗ", "🎬"]
    expected = list(product([*reversed(texts), None], [*texts, None]))
    df = make_df(spark, expected[::-1], "seen string, title string")
    dedup_order = DedupOrder("seen", ("title",))
    for sort_cols in (dedup_order.order(), [dedup_order.key()]):
        assert [tuple(row) for row in df.orderBy(*sort_cols).collect()] == expected
