"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    least,
    lit,
    stack,
    struct,
    xxhash64,
)

from presslake.operators.joins import LookupTable, join_lookup
from presslake.sources.scratch import scratch_table


def connected_components(memberships: DataFrame) -> DataFrame:
    """Assign a ``component`` to each ``node`` that shares a ``group`` with another node.

    Each group is expanded into a star graph rather than a clique. ``memberships`` must be
    distinct. It is read twice, so checkpoint it if it is expensive to compute.
    """
    return components_of_links(_build_star_edges(memberships))


def components_of_links(input_edges: DataFrame) -> DataFrame:
    """Assign a ``component`` to both endpoints of each (``node``, ``neighbour``) edge.

    Each iteration maps every node to the minimum of itself and its neighbours in hash order. The
    graph shrinks geometrically, so even a long chain needs only a logarithmic number of
    iterations. Each component is labelled with one of its nodes.
    """
    bidirectional_edges = stack(lit(2), "node", "neighbour", "neighbour", "node")
    edges = _materialize_edges(
        input_edges.select(bidirectional_edges.alias("node", "neighbour"))
    )
    mappings: list[DataFrame] = []
    while not edges.isEmpty():
        iteration = len(mappings)
        min_key = least(
            _node_sort_key("node", iteration),
            F.min(_node_sort_key("neighbour", iteration)),
        )
        mapping = LookupTable.measure(
            edges.groupBy("node").agg(
                min_key["node"].alias("component"), count("*").alias("edges")
            )
        )
        mappings.append(mapping.table.drop("edges"))
        edges = _materialize_edges(
            _relabel_and_reverse_edges(
                _relabel_and_reverse_edges(edges, mapping), mapping
            )
        )

    labels = (
        mappings.pop()
        if mappings
        else edges.withColumnRenamed("neighbour", "component")
    )
    for prev_mapping in reversed(mappings):
        labels = join_lookup(
            prev_mapping.toDF("member", "node"), labels, ["node"]
        ).select(
            col("member").alias("node"),
            coalesce("component", "node").alias("component"),
        )
    return labels


def _build_star_edges(memberships: DataFrame) -> DataFrame:
    """Build an edge from each group member to the group's first member in hash order."""
    centres = (
        memberships.groupBy("group")
        .agg(
            F.min(_node_sort_key("node", 0))["node"].alias("neighbour"),
            count("*").alias("members"),
        )
        .filter(col("members") > 1)
    )
    return join_lookup(memberships, centres, ["group"], "inner", counted_in="members")


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return scratch_table(
        edges.filter(col("node") != col("neighbour")).distinct(), "edges"
    )


def _node_sort_key(node_col: str, iteration: int) -> Column:
    # Reusing the same order for two iterations collapses a star graph of any size.
    return struct(
        xxhash64(lit(iteration // 2), node_col).alias("hash"),
        col(node_col).alias("node"),
    )


def _relabel_and_reverse_edges(edges: DataFrame, mapping: LookupTable) -> DataFrame:
    """Replace each edge's ``node`` with its representative in ``mapping`` and reverse the edge."""
    return mapping.join(edges, ["node"], "inner", counted_in="edges").select(
        col("neighbour").alias("node"), col("component").alias("neighbour")
    )
