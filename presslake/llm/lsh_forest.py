"""Generate near-duplicate candidates with an LSH forest (Bawa, Condie and Ganesan, WWW 2005).

Each tree labels a set with a few MinHash digits. Sorting the labels flattens the tree: sets with
the same prefix are contiguous, and each set shares its longest common prefix with an adjacent one.
A *region* is a bucket keyed by the longest common prefix of two adjacent labels. Its depth is
adaptive: the full label where sets are dense, and a shorter prefix where they are sparse.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, struct

from presslake.llm.batches import list_array, mix64
from presslake.llm.workers import map_batches
from presslake.operators.joins import join_lookup
from presslake.sources.scratch import scratch_table

# A label is the tree index followed by its MinHash values, each encoded as one digit of this dtype.
DIGIT = np.dtype(">u2")


@dataclass(frozen=True)
class LshForest:
    """An LSH forest sized for a target false negative rate.

    It has enough trees that a pair with similarity ``threshold`` shares no full label with
    probability at most ``miss_chance``.
    """

    threshold: float
    depth: int = 6
    min_depth: int = 4
    miss_chance: float = 1e-6

    @property
    def n_trees(self) -> int:
        mismatch_prob = max(1 - self.threshold**self.depth, self.miss_chance)
        return math.ceil(math.log(self.miss_chance, mismatch_prob))

    def labels(self, shingles: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Compute one label per tree for each shingle set. Empty sets get no labels."""
        non_empty = np.diff(offsets) > 0
        starts = offsets[:-1][non_empty]
        values = shingles.astype(np.uint32)
        seeds = mix64(np.arange(1, self.n_trees * self.depth + 1, dtype=np.uint64))
        minhashes = np.empty((len(starts), len(seeds)), np.uint64)
        for idx, multiplier in enumerate(seeds.astype(np.uint32) | 1):
            minhashes[:, idx] = np.minimum.reduceat(values * multiplier, starts)

        digits = np.empty((len(starts), self.n_trees, 1 + self.depth), DIGIT)
        digits[:, :, 0] = np.arange(self.n_trees)
        digits[:, :, 1:] = mix64(minhashes).reshape(
            len(starts), self.n_trees, self.depth
        )
        label_type = pa.binary(DIGIT.itemsize * (1 + self.depth))
        labels = pa.Array.from_buffers(
            label_type,
            len(starts) * self.n_trees,
            [None, pa.py_buffer(digits.tobytes())],
        )
        return list_array(
            np.append(0, np.cumsum(non_empty)) * self.n_trees, labels.cast(pa.binary())
        )

    def crowds(self, nodes: DataFrame) -> DataFrame:
        """Return candidate groups as (hub, node, n_shingles). Nodes in one region share a group.

        ``nodes`` must have ``node``, ``n_shingles`` and ``labels`` columns. A region's hub is the
        member with the most full-label collisions. The regions of a near-duplicate cluster usually
        select the same hub, so the cluster is verified once rather than once per tree.
        """
        regions = scratch_table(self._regions(nodes), "regions")
        centrality = count_if(col("depth") == self.depth).over(
            Window.partitionBy("node")
        )
        hubs = (
            regions.select(
                "region", struct(centrality.alias("rank"), "node").alias("ranked")
            )
            .groupBy("region")
            .agg(F.max("ranked")["node"].alias("hub"), count("*").alias("members"))
            .filter(col("members") > 1)
        )
        members = join_lookup(regions, hubs, ["region"], "inner", counted_in="members")
        return members.select("hub", "node", "n_shingles").distinct()

    def _regions(self, nodes: DataFrame) -> DataFrame:
        """Assign nodes to regions.

        Range partitioning by (label, node) spreads even a heavily skewed leaf across many tasks.
        """
        sorted_labels = (
            nodes.select(explode("labels").alias("label"), "node", "n_shingles")
            .repartitionByRange("label", "node")
            .sortWithinPartitions("label", "node")
        )
        schema = "region binary, depth int, node binary, n_shingles long"
        return map_batches(sorted_labels, self._meetings, schema)

    def _meetings(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assign each node to the regions it shares with the previous and next labels."""
        for batch in batches:
            labels = batch["label"]
            fixed_width = labels.cast(pa.binary(DIGIT.itemsize * (1 + self.depth)))
            digits = np.frombuffer(
                fixed_width.buffers()[1], DIGIT, len(batch) * (1 + self.depth)
            )
            digits = digits.reshape(len(batch), -1)
            prefix_lengths = (
                np.logical_and.accumulate(digits[1:] == digits[:-1], axis=1).sum(axis=1)
                - 1
            )
            for depth in range(self.min_depth, self.depth + 1):
                # Boundary rows may match a row in an adjacent batch at any depth, so always emit them.
                pair_mask = np.concatenate([[True], prefix_lengths == depth, [True]])
                members = batch.filter(pair_mask[:-1] | pair_mask[1:])
                yield pa.record_batch(
                    {
                        "region": pc.binary_slice(
                            members["label"], 0, DIGIT.itemsize * (1 + depth)
                        ),
                        "depth": np.full(len(members), depth, np.int32),
                        "node": members["node"],
                        "n_shingles": members["n_shingles"],
                    }
                )
