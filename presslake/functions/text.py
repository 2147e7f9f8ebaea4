"""Text normalization, validation and tokenization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    isnotnull,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_like,
    transform,
    trim,
    when,
)

WORD_PATTERN = r"\p{L}+"
MIN_TITLE_CHARS = 11


def tidy(text: Column | str) -> Column:
    """Normalize text for comparison by lowercasing it and trimming leading and trailing spaces."""
    return lower(trim(text))


def empty_to_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def normalize_category(category: Column | str) -> Column:
    """Normalize a category. Empty becomes null, since partition paths cannot distinguish them."""
    return empty_to_null(tidy(category))


def is_non_empty(text: Column | str) -> Column:
    """Check whether the text is neither null nor empty."""
    return isnotnull(text) & (octet_length(text) > 0)


def has_content(text: Column | str, min_chars: int = 1) -> Column:
    """Check whether at least ``min_chars`` characters remain after trimming whitespace.

    The regex stops as soon as the minimum is reached, whereas trimming would scan the whole text.
    """
    return regexp_like(text, lit(rf"(?s)\A\s*+.{{{min_chars - 1}}}\s*+\S"))


def has_min_title_length(title: Column | str) -> Column:
    """Check whether the untrimmed title meets the minimum length that excludes generic titles."""
    return isnotnull(title) & (length(title) >= MIN_TITLE_CHARS)


def headline(title: Column | str) -> Column:
    """Normalize a title for matching across outlets; null if too short to be meaningful."""
    normalized = tidy(title)
    return when(length(normalized) >= MIN_TITLE_CHARS, normalized)


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase sequences of Unicode letters, preserving order and duplicates.

    Tokenization comes first because lowercasing can produce combining marks, which are not letters.
    """
    return transform(
        regexp_extract_all(text, lit(WORD_PATTERN), 0), lambda token: lower(token)
    )


def full_text() -> Column:
    """Concatenate an article's title and description, skipping nulls."""
    return concat_ws(" ", "title", "description")
