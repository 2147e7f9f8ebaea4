"""Tests for the Bloom filter and the anti join that uses it to shuffle only candidate matches."""

import pytest
from pyspark.sql.functions import xxhash64

from presslake.llm.bloom_filter import BloomFilter, anti_join
from tests.llm.support import get_physical_plan
from tests.support import make_df, collect_sorted_rows


def test_no_false_negatives_and_few_false_positives(spark):
    hash_col = xxhash64("id")
    might_contain = BloomFilter.of(spark.range(1000), hash_col).passes(spark, hash_col)
    matched_ids = {
        row.id for row in spark.range(100_000).filter(might_contain).collect()
    }
    assert set(range(1000)) <= matched_ids
    assert len(matched_ids) < 1010


@pytest.mark.parametrize("max_bits", [64, BloomFilter.MAX_BITS])
def test_anti_join_is_exact_regardless_of_filter_saturation(
    spark, nothing_is_small, monkeypatch, max_bits
):
    monkeypatch.setattr(BloomFilter, "MAX_BITS", max_bits)
    input_rows = [(key, f"row {key}") for key in [*range(900), 3, 4, None]]
    excluded_keys = [*range(0, 2000, 3), 3]
    result_df = anti_join(
        make_df(spark, input_rows, "key long, text string"),
        make_df(spark, [(key,) for key in [*excluded_keys, None]], "key long"),
        "key",
    )
    expected = [row for row in input_rows if row[0] not in excluded_keys]
    assert sorted(collect_sorted_rows(result_df), key=repr) == sorted(
        expected, key=repr
    )


def test_anti_join_probes_bloom_filter_before_shuffle(spark, nothing_is_small):
    plan = get_physical_plan(anti_join(spark.range(100), spark.range(10), "id"))
    assert (
        plan.index("ShuffledHashJoin")
        < plan.index("Exchange")
        < plan.index("ArrowEvalPython")
    )
    assert plan.count("Exchange") == 2
