"""Verify links within candidate buckets by comparing full shingle sets in size-bounded blocks.

Each task holds one block at a time and emits one link per member rather than one per pair.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from presslake.llm.shingles import find_component_roots
from presslake.llm.stray_links import find_cross_component_links
from presslake.llm.workers import ship_package
from presslake.operators.components import components_of_links
from presslake.operators.joins import join_lookup
from presslake.schemas import BYTES, schema_of
from presslake.sources.scratch import scratch_table

# Fixed overhead added to each member's shingle count, so block weight also bounds member count.
MEMBER_WEIGHT = 256


def find_connected_components(
    buckets: DataFrame, shingle_sets: DataFrame, threshold: Fraction, block_weight: int
) -> DataFrame:
    """Return the ``component`` of each ``node`` that is similar to another in one of its buckets.

    ``buckets`` has ``hub``, ``node`` and ``n_shingles``; ``shingle_sets`` has each node's
    ``shingles``. Most buckets fit in one block. Larger ones are hash-partitioned into blocks, with
    the hub replicated to each, and members connected by that pass need no further comparison with
    each other. Only members outside their bucket's largest component are joined with the rest, by
    ``find_cross_component_links``.
    """
    links = scratch_table(
        _link_blocks(buckets, shingle_sets, threshold, block_weight), "links"
    )
    components = scratch_table(components_of_links(links), "components")
    split_buckets = links.filter(isnotnull("shingles"))
    if split_buckets.filter(col("neighbour") != col("hub")).isEmpty():
        return components
    members = scratch_table(
        _find_unresolved_buckets(split_buckets, components), "divided-crowds"
    )
    if members.isEmpty():
        return components

    merged = components_of_links(find_cross_component_links(members, threshold))
    relabelled = join_lookup(
        components, merged.toDF("component", "merged"), ["component"]
    )
    return merged.union(
        relabelled.select("node", coalesce("merged", "component"))
    ).distinct()


def _find_unresolved_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components.

    Buckets that share a largest component are merged, with that component as the hub.
    """
    labelled = members.join(components, "node", "left")
    labelled = labelled.withColumn("component", coalesce("component", "node"))
    unresolved_buckets = (
        labelled.groupBy("hub", "component")
        .count()
        .groupBy("hub")
        .agg(
            F.max(struct("count", "component")).alias("main"),
            F.sum("count").alias("count"),
        )
        .filter(col("main.count") < col("count"))
    )
    return (
        join_lookup(labelled, unresolved_buckets, ["hub"], "inner", counted_in="count")
        .select(col("main.component").alias("hub"), "node", "component", "shingles")
        .dropDuplicates(["hub", "node"])
    )


def _link_blocks(
    buckets: DataFrame, shingle_sets: DataFrame, threshold: Fraction, block_weight: int
) -> DataFrame:
    """Return each member with its ``neighbour``. Only multi-block buckets retain ``shingles``."""
    weight = F.sum(col("n_shingles") + MEMBER_WEIGHT)
    n_members = count("*")
    n_blocks = least(ceil(weight / block_weight), n_members - 1)
    sizes = buckets.groupBy("hub").agg(
        n_blocks.alias("n_blocks"), n_members.alias("members")
    )
    is_hub = col("node") == col("hub")
    block_ids = when(is_hub, sequence(lit(0), col("n_blocks") - 1)).otherwise(
        array(pmod(xxhash64("node"), col("n_blocks")))
    )
    blocks = (
        join_lookup(buckets, sizes, ["hub"], "inner", counted_in="members")
        .join(shingle_sets, "node")
        .withColumn("block", explode(block_ids))
    )
    retained_shingles = when((col("n_blocks") > 1) & ~is_hub, col("shingles"))
    return _link_members(blocks, threshold).withColumn("shingles", retained_shingles)


def _link_members(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Add ``neighbour``, the first node of a member's component in its block. Hubs sort first."""

    def link_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("node")
        block = block.take(pc.sort_indices(pc.not_equal(block["node"], block["hub"])))
        sizes = pc.list_value_length(block["shingles"]).to_numpy().astype(np.int64)
        roots = find_component_roots(
            pc.list_flatten(block["shingles"]).to_numpy(), sizes, threshold
        )
        return block.append_column("neighbour", block["node"].take(roots))

    ship_package(members.sparkSession)
    output_schema = schema_of(members.schema, neighbour=BYTES)
    return members.groupBy("hub", "block").applyInArrow(link_block, output_schema)
