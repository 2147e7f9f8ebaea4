"""Quality filtering: remove non-prose lines, then evaluate each document by how much was removed.

Everything is computed per row with built-in functions, so there is no shuffle.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    btrim,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    octet_length,
    pmod,
    regexp_count,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from presslake.llm.documents import Documents
from presslake.llm.expressions import (
    WHITE_SPACE,
    WORD,
    let,
    null_to_empty,
    total,
    with_fields,
    extract_words,
)

LINE_RULES = ("navigation", "boilerplate", "punctuation")
REPEAT_WINDOW = 3
_START_BITS = 31

SYMBOL = r"[#*$%&|<>]"
NOISY_PUNCTUATION = r"[#*$%&|<>!?^~={}]"
MENU_SEPARATOR = r"[|»›·•]| [>/] "
UP_TO_LAST_SENTENCE_END = r"(?s)^.*(?:[.!?…][\"'”’»)\]]*+(?!\S)|[。！？؟।])"

# Link and button labels, matched only against a whole line.
NAVIGATION_LABELS = (
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "search",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)

# Phrases from common website notices, such as cookie banners and legal footers.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "use of cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality rules."""

    # A line is a menu if it splits into three or more items of at most this average length.
    max_menu_item_chars: int = 30
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    # Longer lines are treated as prose that merely mentions a boilerplate phrase.
    max_notice_chars: int = 200
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_noisy_percent: int = 10
    max_unfinished_percent: int = 50

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_percent: int = 30


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, ``clean_text`` and the pass/fail flag ``kept`` to each document.

    These metrics use the original text, with words delimited by ASCII whitespace:
    ``n_words``; ``word_chars``; ``n_symbols``; ``n_dup_lines``, the non-blank lines that duplicate
    an earlier line; and ``n_repeat_words``, the words covered by a repeated word trigram.
    ``base_failed`` flags text that is too short or too repetitive, regardless of the line rules.

    A failing line is counted under the first rule it fails (``n_navigation_lines``,
    ``n_boilerplate_lines``, ``n_punctuation_lines``) and excluded from ``clean_text``. Blank lines
    are preserved. A document is also rejected if ``lost_chars`` exceeds ``max_lost_percent`` of
    its length.

    Rows are evaluated independently, so duplicate rows and null ids are preserved. Null text is
    treated as empty: its counts are 0 and it is rejected. Output columns overwrite input columns
    of the same name.
    """
    documents = Documents(docs)
    evaluated = _judge(documents.rows, rules)
    return documents.restore(evaluated, *evaluated.columns[len(docs.columns) :])


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with cleaned text and other columns intact."""
    documents = Documents(docs)
    passed = _judge(documents.rows, rules).filter("kept")
    return documents.restore(passed.withColumn("text", col("clean_text")))


def _judge(df: DataFrame, rules: QualityRules) -> DataFrame:
    text = null_to_empty("text")
    with_metrics = with_fields(
        df, let(extract_words(text), lambda words: _text_metrics(text, words))
    )
    verdicts = transform(
        split(text, "\n"),
        lambda line: struct(
            line.alias("line"), _failed_rule(line, rules).alias("rule")
        ),
    )
    cleaned = with_fields(with_metrics, let(verdicts, _summarize_cleaning))
    base_failed = (col("n_words") < rules.min_words) | _exceeds_percent(
        col("n_repeat_words"), rules.max_repeat_percent, col("n_words")
    )
    exceeds_max_loss = _exceeds_percent(
        col("lost_chars"), rules.max_lost_percent, length(text)
    )
    return cleaned.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~exceeds_max_loss}
    )


def _text_metrics(text: Column, words: Column) -> Column:
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    metrics = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(SYMBOL)),
        "n_dup_lines": let(
            non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
        ),
        "n_repeat_words": let(_repeated_window_starts(words), _covered_words),
    }
    return struct(*(value.cast("long").alias(name) for name, value in metrics.items()))


def _repeated_window_starts(words: Column) -> Column:
    """Return the sorted start positions of word windows that occur more than once.

    Integers sort much faster than strings, so each window is first hashed, with its start position
    packed into the low bits. Only windows with a duplicate hash are then compared as strings.
    """

    def pack_hash_and_start(_: Column, start: Column) -> Column:
        window = (get(words, start + offset) for offset in range(REPEAT_WINDOW))
        return shiftleft(xxhash64(*window), _START_BITS) + start

    def build_window_struct(start: Column) -> Column:
        text = concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW))
        return struct(text.alias("text"), start.alias("start"))

    packed_hashes = transform(words, pack_hash_and_start)
    candidates = _filter_duplicate_keys(
        packed_hashes, lambda x: shiftright(x, _START_BITS)
    )
    starts = transform(candidates, lambda x: pmod(x, lit(2**_START_BITS)).cast("int"))
    repeated = _filter_duplicate_keys(
        transform(starts, build_window_struct), lambda window: window["text"]
    )
    return sort_array(repeated["start"])


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items with a duplicate key. Sorting the items must also order them by key."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(get(sorted_items, i - 1)))
            | (key(item) == key(get(sorted_items, i + 1))),
        )

    return let(sort_array(items), filter_adjacent_duplicates)


def _covered_words(starts: Column) -> Column:
    """Count the words covered by the windows, without double-counting overlaps."""
    return total(
        transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
    )


def _failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the first rule in ``LINE_RULES`` that the line fails, or null if it passes."""
    return let(
        btrim(line, lit(WHITE_SPACE)),
        lambda trimmed: when(trimmed == "", None)
        .when(_is_navigation(trimmed, rules), "navigation")
        .when(_is_boilerplate(trimmed, rules), "boilerplate")
        .when(_is_badly_punctuated(trimmed, rules), "punctuation"),
    )


def _is_navigation(line: Column, rules: QualityRules) -> Column:
    is_menu = let(
        regexp_count(line, lit(MENU_SEPARATOR)).cast("long") + 1,
        lambda n_items: (n_items >= 3)
        & (length(line) <= n_items * rules.max_menu_item_chars),
    )
    is_label = (octet_length(line) <= rules.max_menu_item_chars) & line.rlike(
        rf"(?i)^\W*{_alternation_pattern(rules.navigation_labels)}\W*$"
    )
    return is_menu | is_label


def _is_boilerplate(line: Column, rules: QualityRules) -> Column:
    notice_pattern = rf"(?i)^©|\b{_alternation_pattern(rules.boilerplate_phrases)}\b"
    return (length(line) <= rules.max_notice_chars) & line.rlike(notice_pattern)


def _is_badly_punctuated(line: Column, rules: QualityRules) -> Column:
    """Check for too much noisy punctuation, or too much text after the last sentence terminator."""
    is_noisy = let(
        regexp_count(line, lit(NOISY_PUNCTUATION)),
        lambda n_marks: (n_marks >= 3)
        & _exceeds_percent(n_marks, rules.max_noisy_percent, length(line)),
    )
    trailing_chars = length(regexp_replace(line, UP_TO_LAST_SENTENCE_END, ""))
    return is_noisy | (
        ~line.endswith(".")
        & _exceeds_percent(trailing_chars, rules.max_unfinished_percent, length(line))
    )


def _summarize_cleaning(verdicts: Column) -> Column:
    def get_lines_by_rule(rule: str | None) -> Column:
        return F.filter(verdicts, lambda verdict: verdict["rule"].eqNullSafe(rule))[
            "line"
        ]

    failed_lines = F.filter(verdicts, lambda verdict: verdict["rule"].isNotNull())[
        "line"
    ]
    return struct(
        *(
            size(get_lines_by_rule(rule)).cast("long").alias(f"n_{rule}_lines")
            for rule in LINE_RULES
        ),
        total(transform(failed_lines, lambda line: length(line))).alias("lost_chars"),
        array_join(get_lines_by_rule(None), "\n").alias("clean_text"),
    )


def _alternation_pattern(phrases: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases))})" if phrases else "(?!)"


def _exceeds_percent(part: Column, percent: int, whole: Column) -> Column:
    return part.cast("long") * 100 > whole.cast("long") * percent
