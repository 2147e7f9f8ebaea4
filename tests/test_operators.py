"""Tests for the general-purpose operators against naive reference implementations."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    last,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from presslake.operators.components import connected_components
from presslake.operators.counting import RowCounter, ScanCounter
from presslake.operators.joins import BROADCAST_LIMIT_SETTING, LookupTable, salted_join
from presslake.operators.linear import ConvergenceError, solve_linear
from presslake.operators.percentiles import exact_percentiles
from presslake.operators.repeats import drop_duplicates_within_batches
from presslake.operators.sequences import with_nearest
from tests.support import (
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    settings,
    collect_values,
)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the keys are 0 and another third are null."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END AS key"
    return spark.range(0, 6_000, numPartitions=16).selectExpr(key_expr, "id")


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_rows = [
        (0, "hot"),
        (0, "hot again"),
        (1, "cold"),
        (None, "never matches"),
        (999, "unused"),
    ]
    lookup_df = make_df(spark, lookup_rows, "key int, name string")
    joined = salted_join(skewed, lookup_df, ["key"], how).select("key", "id", "name")
    assert_same_rows(joined, skewed.join(lookup_df, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed):
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        joined = salted_join(skewed, spark.range(500).toDF("key"), ["key"])
        partition_key_counts = collect_values(
            joined.groupBy(spark_partition_id(), "key").count(), "count"
        )
    assert max(partition_key_counts) < 2_000 / 2


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="left and inner"):
        salted_join(skewed, skewed, ["key"], "full")


@pytest.mark.parametrize("limit, small", [("1MB", True), ("64k", False), (-1, False)])
def test_lookup_broadcast_depends_on_measured_size(spark, limit, small):
    wide_rows_df = spark.range(10).withColumn("text", repeat(lit("x"), 10_000))
    with settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        assert LookupTable.measure(wide_rows_df).small is small


def test_connected_components_match_naive_set_merging(spark):
    rng = random.Random(1)
    memberships = {(rng.randrange(400), rng.randrange(300)) for _ in range(420)}
    memberships |= {(node, -1) for node in range(390, 600)}
    expected: list[set[int]] = []
    for group in {group for _, group in memberships}:
        members = {node for node, node_group in memberships if node_group == group}
        overlapping = [component for component in expected if component & members]
        expected = [component for component in expected if not component & members]
        expected.append(members.union(*overlapping))

    labels = connected_components(
        make_df(spark, list(memberships), "node int, group int")
    )
    actual = defaultdict(list)
    for node, component in collect_sorted_rows(labels):
        actual[component].append(node)
    non_singletons = [nodes for nodes in expected if len(nodes) > 1]
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, non_singletons))


def test_long_chain_forms_single_component(spark):
    chain = spark.range(200_000).selectExpr(
        "id div 2 AS node", "(id + 1) div 2 AS group"
    )
    assert collect_values(
        connected_components(chain).groupBy("component").count(), "count"
    ) == [100_000]


def random_linear_system(spark, size=30):
    """Return the equations, links and solution of a barely diagonally dominant linear system."""
    rng = np.random.default_rng(2)
    weights = rng.normal(size=(size, size)) * (rng.random((size, size)) < 0.1)
    diagonal = np.abs(weights).sum(axis=1) + 0.5
    constant = rng.normal(size=size)
    equations = list(zip(range(size), diagonal, constant))
    links = [
        (node, target, weight)
        for (target, node), weight in np.ndenumerate(weights)
        if weight
    ]
    return (
        make_df(spark, equations, "node int, diagonal double, constant double"),
        make_df(spark, links, "node int, target int, weight double"),
        np.linalg.solve(np.diag(diagonal) - weights, constant),
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_solver_matches_numpy(spark):
    equations, links, solution = random_linear_system(spark, size=8)
    values = collect_values(solve_linear(equations, links).orderBy("node"), "value")
    assert values == pytest.approx(solution, abs=1e-8)


def test_solver_raises_when_not_converged(spark):
    equations, links, _ = random_linear_system(spark)
    with pytest.raises(ConvergenceError):
        solve_linear(equations, links, max_steps=2)


def test_exact_percentiles_match_nearest_rank_method(spark):
    rng = random.Random(3)
    groups = {
        "wide": [rng.randrange(-(10**7), 10**7) for _ in range(301)],
        "tied": [rng.choice([-1, 0, 65_535, 65_536]) for _ in range(100)],
        None: [7],
    }
    pairs = [(name, value) for name, values in groups.items() for value in values]
    counts = (
        make_df(spark, pairs, "name string, value long")
        .groupBy("name", "value")
        .count()
    )
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    actual = collect_sorted_rows(
        exact_percentiles(counts, ["name"], "value", percentiles)
    )
    assert {name: values for name, *values in actual} == {
        name: [
            sorted(values)[math.ceil(len(values) * p / 100) - 1]
            for p in percentiles.values()
        ]
        for name, values in groups.items()
    }


@pytest.mark.parametrize("following", [False, True])
def test_with_nearest_finds_value_across_all_null_blocks(spark, following):
    df = spark.range(300).selectExpr("id", "nullif(id % 2, 0) AS series")
    sparse_col = when(col("id") % 37 == 5, col("id"))
    block = floor(col("id") / 8)
    actual = with_nearest(
        df,
        "nearest",
        sparse_col,
        by=["series"],
        order=["id"],
        block=block,
        following=following,
    )
    window = Window.partitionBy("series").orderBy(desc("id") if following else "id")
    expected_col = last(sparse_col, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_same_rows(actual, df.withColumn("nearest", expected_col))


def test_deduplicates_within_batches_and_preserves_all_keys(skewed):
    key_counts = dict(
        collect_sorted_rows(
            drop_duplicates_within_batches(skewed, "key").groupBy("key").count()
        )
    )
    assert set(key_counts) == set(collect_values(skewed, "key"))
    assert key_counts[0] == key_counts[None] == 16


@pytest.mark.parametrize("size", [0, 10])
def test_row_counter_counts_rows_during_write(spark, size):
    counter = RowCounter()
    df = spark.range(10).filter(col("id") < size).distinct()
    counter.watch(df, parts={"even": col("id") % 2 == 0}).write.save(
        None, "noop", "overwrite"
    )
    assert (counter.total, counter.parts) == (size, {"even": size // 2})


def test_scan_counter_does_not_double_count_recomputed_rows(spark):
    row_counter = RowCounter()
    scan_counter = ScanCounter(spark.range(0, 100, numPartitions=8).filter("id >= 40"))
    shuffled = row_counter.watch(scan_counter.watch()).repartition("id")
    shuffled._jdf.queryExecution().toRdd().count()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert len(shuffled.collect()) == 60
    assert (row_counter.total, scan_counter.total()) == (120, 60)
