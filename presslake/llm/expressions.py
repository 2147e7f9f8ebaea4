"""Column expressions shared by the text operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    inline,
    lit,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text: Column, pattern: str = WORD) -> Column:
    """Return all matches of the pattern, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def indexes(items: Column) -> Column:
    """Return the zero-based indices of an array. Unlike ``sequence``, the result can be empty."""
    return F.slice(sequence(lit(0), size(items)), 1, size(items))


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    An expression referenced inside a higher-order array function is otherwise re-evaluated for
    every element, which makes the cost quadratic in the text length.
    """
    return transform(array(value), lambda x: body(x))[0]


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns, evaluating it once per row.

    The optimizer inlines a projected expression into every filter on it, but not generator output.
    """
    return df.select("*", inline(array(struct_col)))
