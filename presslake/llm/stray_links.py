"""An exact similarity join for members of a large candidate group left unconnected by blocking.

Members of a group are highly similar, so each is represented by its diffs (``departures``) from the
group's consensus shingles: those it is missing and those it adds. The diffs determine a member's
``cost``. Two members meet the similarity threshold if and only if the weighted overlap of their
diffs is at least the sum of their costs.

A pair is therefore a candidate only if it shares a diff and enough higher-frequency diffs remain to
reach that overlap (the prefix and positional filters of Xiao, Wang, Lin and Yu, WWW 2008). Texts
that only share a passage, or that vary a template independently, produce no candidates at any scale.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    lit,
    row_number,
    size,
    struct,
)

from presslake.operators.joins import join_lookup
from presslake.sources.scratch import scratch_table


def find_cross_component_links(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (node, neighbour) edges between components that contain similar members.

    ``members`` has ``hub``, ``node``, ``shingles`` and the node's current ``component``. ``hub``
    is the group's main component; the ``stray`` columns refer to members of any other component.
    """
    diff_weight = 2 * (threshold.numerator + threshold.denominator)
    diffs = scratch_table(_compute_consensus_diffs(members, threshold), "departures")
    min_costs = diffs.groupBy("hub").agg(
        F.min(struct("cost", "component")).alias("cheapest"),
        count("*").alias("members"),
    )
    diffs_with_min_cost = join_lookup(
        diffs, min_costs, ["hub"], "inner", counted_in="members"
    )
    # If two costs sum to zero or less, both members also match the minimum-cost member.
    trivial_links = diffs_with_min_cost.filter("cost + cheapest.cost <= 0").select(
        "component", "cheapest.component"
    )

    right = diffs.select("hub", "node", "component", "cost", "departures")
    left = right.toDF(
        "hub", "stray", "stray_component", "stray_cost", "stray_departures"
    )
    overlap = (
        size(array_intersect("departures", "stray_departures")).cast("long")
        * diff_weight
    )
    verified_pairs = (
        _generate_candidate_pairs(
            scratch_table(_build_prefixes(diffs_with_min_cost, diff_weight), "prefixes")
        )
        .join(_force_shuffle_join(left), ["hub", "stray"])
        .join(_force_shuffle_join(right), ["hub", "node"])
        .filter(overlap >= col("cost") + col("stray_cost"))
    )
    return (
        verified_pairs.select("stray_component", "component")
        .union(trivial_links)
        .toDF("node", "neighbour")
    )


def _compute_consensus_diffs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute each member's diffs from its group's consensus shingles, and the resulting cost.

    Consensus shingles occur in over half the members, so they number at most twice the mean set size.

    For a threshold t, the cost is 2 * (missing + t * added) - (1 - t) * consensus, and each shared
    diff has weight 2 * (1 + t). All values are multiplied by the denominator of t.
    """
    group_sizes = members.groupBy("hub").agg(count("*").alias("members"))
    exploded = members.select("hub", explode("shingles").alias("shingle"))
    shared_shingles = (
        exploded.groupBy("hub", "shingle").count().filter(col("count") > 1)
    )
    consensus = (
        join_lookup(
            shared_shingles, group_sizes, ["hub"], "inner", counted_in="members"
        )
        .filter(2 * col("count") > col("members"))
        .groupBy("hub", "members")
        .agg(collect_list("shingle").alias("usual"))
    )
    missing = array_except("usual", "shingles")
    added = array_except("shingles", "usual")
    numerator = lit(threshold.numerator).cast("long")
    denominator = lit(threshold.denominator).cast("long")
    cost = 2 * (denominator * size(missing) + numerator * size(added)) - (
        denominator - numerator
    ) * size("usual")
    return (
        join_lookup(members, consensus, ["hub"], counted_in="members")
        .withColumn("usual", coalesce("usual", array()))
        .withColumns({"cost": cost, "departures": concat(missing, added)})
        .select("hub", "node", "component", "cost", "departures")
    )


def _build_prefixes(diffs_with_min_cost: DataFrame, diff_weight: int) -> DataFrame:
    """Return each member's prefix: the diffs that could be the rarest one shared with a match.

    ``room`` is the maximum cost of a match that shares this diff and all more frequent ones.
    """
    exploded = diffs_with_min_cost.withColumn("shingle", explode("departures")).drop(
        "departures"
    )
    shared_diffs = exploded.groupBy("hub", "shingle").count().filter(col("count") > 1)
    frequency_window = Window.partitionBy("hub", "node").orderBy(
        desc("count"), "shingle"
    )
    max_overlap = row_number().over(frequency_window).cast("long") * diff_weight
    return (
        join_lookup(
            exploded, shared_diffs, ["hub", "shingle"], "inner", counted_in="count"
        )
        .withColumn("room", max_overlap - col("cost"))
        .filter(col("room") >= col("cheapest.cost"))
        .select("hub", "shingle", "node", "component", "cost", "room")
    )


def _generate_candidate_pairs(prefixes: DataFrame) -> DataFrame:
    """Generate candidate pairs for members outside their group's main component.

    Joins run in stages: on distinct (``cost``, ``room``) values, then components, then members.
    This avoids materialising pairs that cannot meet the threshold or are already connected.
    """
    unconnected = prefixes.filter(col("component") != col("hub"))
    unconnected = unconnected.toDF(
        "hub", "shingle", "stray", "stray_component", "stray_cost", "stray_room"
    )
    components = prefixes.select(
        "hub", "shingle", "cost", "room", "component"
    ).distinct()
    cost_bounds = components.drop("component").distinct()
    return (
        unconnected.join(_force_shuffle_join(cost_bounds), ["hub", "shingle"])
        .filter((col("room") >= col("stray_cost")) & (col("stray_room") >= col("cost")))
        .join(_force_shuffle_join(components), cost_bounds.columns)
        .filter(col("component") != col("stray_component"))
        .join(_force_shuffle_join(prefixes), components.columns)
        .select("hub", "stray", "node")
        .distinct()
    )


def _force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent a broadcast.

    These tables compress so well that their file size understates their size in memory.
    """
    return df.hint("merge")
