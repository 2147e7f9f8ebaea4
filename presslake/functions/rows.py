"""Row-level expressions for ordering, hashing, joining and controlling evaluation."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    desc_nulls_last,
    explode,
    isnull,
    lit,
    struct,
    translate,
    xxhash64,
)

from presslake.schemas import LONG, schema_of

FINGERPRINT = schema_of(high=LONG, low=LONG)

_HEX_DIGITS = "0123456789ABCDEF"


def once(expr: Column) -> Column:
    """Evaluate an expensive expression only once per row. Use the result as a top-level column.

    Predicate pushdown inlines a column's expression into every downstream filter that references
    it, which would parse the same JSON repeatedly. Such filters cannot be pushed below a generator.
    """
    return explode(array(expr))


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a 128-bit hash to shuffle in place of a wide row. Null positions affect the hash."""
    hash_inputs = [expr for name in columns for expr in (isnull(name), col(name))]
    return struct(
        xxhash64(lit(1), *hash_inputs).alias("high"),
        xxhash64(lit(2), *hash_inputs).alias("low"),
    )


def content_checksums(columns: Sequence[str]) -> list[Column]:
    """Return count and checksum aggregates for comparing groups as multisets of rows."""
    hashes = (
        fingerprint(columns)[field].cast("decimal(20,0)") for field in FINGERPRINT.names
    )
    checksums = (
        F.sum(hash_col).alias(name) for hash_col, name in zip(hashes, FINGERPRINT.names)
    )
    return [count("*").alias("rows"), *checksums]


def null_safe_join_condition(left: str, right: str, keys: Sequence[str]) -> Column:
    """Build a null-safe equi-join condition between two aliased DataFrames."""
    conditions = (
        col(f"{left}.{key}").eqNullSafe(col(f"{right}.{key}")) for key in keys
    )
    return reduce(and_, conditions)


@dataclass(frozen=True)
class DedupOrder:
    """Deduplication sort order: ``greatest`` text descending, ``least`` ascending, nulls last."""

    greatest: str
    least: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        """The sort columns, in order of precedence."""
        return (self.greatest, *self.least)

    def order(self) -> list[Column]:
        """Return sort expressions for a window, the cheapest way to select the preferred row."""
        return [desc_nulls_last(self.greatest), *map(asc_nulls_last, self.least)]

    def key(self) -> Column:
        """Encode the order as a struct sort key that also holds the original values by name.

        ``min(key)`` selects the preferred row as a regular aggregate. Unlike a window, it can be
        combined with counts in one ``groupBy`` and works on streaming DataFrames.
        """
        # Inverting the hex digits reverses the sort order; the trailing G makes a prefix sort last.
        inverted_hex = translate(F.hex(self.greatest), _HEX_DIGITS, _HEX_DIGITS[::-1])
        fields = [
            coalesce(concat(inverted_hex, lit("G")), lit("H")).alias("descending")
        ]
        for name in self.columns:
            fields += [isnull(name).alias(f"no_{name}"), col(name)]
        return struct(*fields)

    def values(self, key: str) -> list[Column]:
        """Extract the original columns from the struct column named ``key``."""
        return [col(key)[name].alias(name) for name in self.columns]
