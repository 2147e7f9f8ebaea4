"""A size-bounded Bloom filter that keeps most corpus rows out of a join's shuffle."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from presslake.llm.workers import ship_package
from presslake.operators.joins import LookupTable


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of 64-bit hashes, capped at 32 MiB. False positives are possible."""

    bits: np.ndarray

    BITS_PER_HASH = 128
    MAX_BITS = 1 << 28
    PROBE_SHIFTS = (36, 24, 12, 0)

    @classmethod
    def of(cls, df: DataFrame, hash_col: Column | str) -> Self:
        """Build the filter on the executors, collecting only its bits to the driver."""
        n_bits = min(
            1 << (cls.BITS_PER_HASH * max(df.count(), 1)).bit_length(), cls.MAX_BITS
        )
        probes = (
            shiftrightunsigned(hash_col, n).bitwiseAND(n_bits - 1)
            for n in cls.PROBE_SHIFTS
        )
        mask = call_function(
            "shiftleft", lit(1).cast("long"), (col("bit") % 64).cast("int")
        )
        nonzero_cells = (
            df.select(explode(array(*probes)).alias("bit"))
            .groupBy(shiftright("bit", 6).alias("cell"))
            .agg(bit_or(mask).alias("flags"))
            .toArrow()
        )
        cells = np.zeros(n_bits // 64, "<i8")
        cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["flags"].to_numpy()
        return cls(cells.view(np.uint8))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that the filter might contain."""
        indices = np.arange(len(hashes))
        for shift in self.PROBE_SHIFTS:
            bit = (hashes >> shift) & (8 * len(self.bits) - 1)
            hits = np.flatnonzero(
                (self.bits.take(bit >> 3) >> (bit.astype(np.uint8) & 7)) & 1
            )
            indices, hashes = indices[hits], hashes[hits]
        return indices

    def passes(self, spark: SparkSession, hash_col: Column) -> Column:
        """Return ``passing`` as a row predicate. Only the hash column leaves the JVM."""
        ship_package(spark)
        broadcast_filter = spark.sparkContext.broadcast(self)

        @arrow_udf("boolean")
        def probe(hashes: pa.Array) -> pa.Array:
            mask = np.zeros(len(hashes), bool)
            mask[broadcast_filter.value.passing(hashes.to_numpy())] = True
            return pa.array(mask)

        # Marked nondeterministic only to stop the optimizer from moving a join below the predicate.
        return probe.asNondeterministic()(hash_col)


def anti_join(df: DataFrame, excluded_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is not in ``excluded_df``. Suits wide rows with few matches.

    The excluded keys are broadcast if their measured size is small. Otherwise ``df`` is scanned
    twice, and only rows that match a Bloom filter of the keys are shuffled. A saturated filter
    increases the shuffle size but never changes the result.
    """
    keys = LookupTable.measure(excluded_df.select(key).distinct())
    if keys.small:
        return df.join(broadcast(keys.table), key, "left_anti")
    key_hash = xxhash64(key)
    might_match = BloomFilter.of(keys.table, key_hash).passes(df.sparkSession, key_hash)
    false_positives = df.filter(might_match).join(
        keys.table.hint("shuffle_hash"), key, "left_anti"
    )
    return false_positives.unionByName(df.filter(~might_match))
