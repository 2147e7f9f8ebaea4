"""Group near-duplicate documents by word shingle similarity and keep one per group.

1. Compute a fingerprint and MinHash labels for each shingle set. Identical sets collapse into one
   *node*, so exact duplicates add no further cost.
2. ``lsh_forest`` sorts the labels and collects neighbours into candidate groups.
3. Re-read only the candidates' text, and verify pairs on their full sets in ``crowd_links``.
4. The connected components of the verified pairs are the near-duplicate groups.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, to_json, xxhash64

from presslake.llm.batches import list_array, slice_batches
from presslake.llm.crowd_links import find_connected_components
from presslake.llm.documents import ROW_KEY_TYPE, Documents, join_findings, row_key
from presslake.llm.expressions import WORD, null_to_empty
from presslake.llm.lsh_forest import LshForest
from presslake.llm.shingles import build_shingle_sets
from presslake.llm.workers import map_batches
from presslake.operators.joins import join_lookup
from presslake.operators.ranking import first_row_per_group
from presslake.sources.scratch import checkpoint, scratch_table, temporary_tables


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their shingles is at least ``threshold``."""

    threshold: float = 0.8
    shingle_words: int = 5
    # Approximate number of shingles a task compares at once. Does not affect the result.
    block_weight: int = 1 << 17

    def __post_init__(self) -> None:
        if not 0.5 <= self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must be from 0.5 to 1, and a shingle needs a word"
            )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Text is split on ASCII whitespace and ASCII letters are lowercased. Text shorter than the
    shingle size forms a single shingle. ``component_id`` is the smallest id in the row's connected
    component, and ``kept`` is true if that is the row's own id. There are no false positives, and
    a pair at the threshold is missed with probability below one in a million.

    Null or blank text has no shingles and never matches. Rows with the same id are each compared
    by their own text. Null ids sort last. Other columns are ignored.
    """
    grouped = _assign_groups(Documents(docs).rows, similarity)
    return grouped.select(
        "row_key.doc_id",
        "n_shingles",
        col("keeper.doc_id").alias("component_id"),
        col("keeper.doc_id").eqNullSafe(col("row_key.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per group, plus all rows with null or blank text, preserving columns.

    The row with the smallest id is kept. Ties on id and text are broken by a hash of the other
    columns, so the result does not depend on row order. Such rows are deduplicated map-side before
    the join with the group representatives, and rows with null or blank text are never shuffled.
    """
    documents = Documents(docs)
    rows = documents.rows
    is_representative = (col("row_key") == col("keeper")) & (col("n_shingles") > 0)
    representatives = (
        _assign_groups(rows, similarity)
        .filter(is_representative)
        .select("row_key")
        .distinct()
    )
    has_words = null_to_empty("text").rlike(WORD)
    tiebreaker = xxhash64(to_json(struct(*rows.drop("text").columns)))
    unique_rows = first_row_per_group(
        rows.filter(has_words).select("*", row_key()), ["row_key"], [tiebreaker]
    )
    deduplicated = join_findings(unique_rows, representatives, "inner").drop("row_key")
    return documents.restore(deduplicated.unionByName(rows.filter(~has_words)))


def _assign_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``row_key``, ``n_shingles`` and ``keeper`` (its group's first row key)."""
    with temporary_tables(docs.sparkSession):
        return checkpoint(_find_groups(docs, similarity))


def _find_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    forest = LshForest(similarity.threshold)
    signatures = scratch_table(
        _compute_signatures(docs, forest, similarity.shingle_words), "signatures"
    )
    non_empty = signatures.filter(col("n_shingles") > 0)
    sort_key = struct(col("row_key.doc_id").isNull().alias("unnamed"), "row_key")
    node_stats = non_empty.groupBy("node").agg(
        F.min(sort_key).alias("first"), count("*").alias("copies")
    )
    nodes = scratch_table(node_stats, "nodes")
    unique_signatures = non_empty.select("node", "n_shingles", "labels").distinct()
    candidate_groups = scratch_table(forest.crowds(unique_signatures), "crowds")

    candidates = nodes.join(candidate_groups, "node", "left_semi").select(
        "first.row_key", "node"
    )
    shingle_sets = _build_shingle_sets(
        join_findings(docs, candidates, "inner"), similarity.shingle_words
    )
    threshold = Fraction(similarity.threshold).limit_denominator()
    components = find_connected_components(
        candidate_groups, shingle_sets, threshold, similarity.block_weight
    )

    representatives = _select_representatives(nodes, components)
    empty = signatures.filter(col("n_shingles") == 0).withColumn(
        "keeper", col("row_key")
    )
    columns = ["row_key", "n_shingles", "keeper"]
    grouped = join_lookup(non_empty, representatives, ["node"], counted_in="copies")
    grouped = grouped.withColumn("keeper", coalesce("keeper", "row_key"))
    return grouped.select(columns).unionByName(empty.select(columns))


def _select_representatives(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Select the representative row (``keeper``) for each node with near or exact duplicates."""
    linked_nodes = scratch_table(nodes.join(components, "node"), "linked-nodes")
    representatives = linked_nodes.groupBy("component").agg(
        F.min("first")["row_key"].alias("keeper"), count("*").alias("nodes")
    )
    near_duplicates = join_lookup(
        linked_nodes, representatives, ["component"], "inner", counted_in="nodes"
    )
    exact_duplicates = (
        nodes.filter(col("copies") > 1)
        .join(linked_nodes, "node", "left_anti")
        .select("node", "copies", col("first.row_key").alias("keeper"))
    )
    return exact_duplicates.unionByName(
        near_duplicates.select(exact_duplicates.columns)
    )


def _compute_signatures(
    docs: DataFrame, forest: LshForest, shingle_words: int
) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles, offsets = build_shingle_sets(batch["text"], shingle_words)
            fingerprints = [
                xxhash.xxh3_128_digest(shingle_set)
                for shingle_set in np.split(shingles, offsets[1:-1])
            ]
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "node": pa.array(fingerprints, pa.binary()),
                    "n_shingles": np.diff(offsets),
                    "labels": forest.labels(shingles, offsets),
                }
            )

    schema = (
        f"row_key {ROW_KEY_TYPE}, node binary, n_shingles long, labels array<binary>"
    )
    return map_batches(docs.select(row_key(), "text"), hash_batches, schema)


def _build_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles, offsets = build_shingle_sets(batch["text"], shingle_words)
            shingle_sets = list_array(offsets, shingles.view(np.int64))
            yield pa.record_batch({"node": batch["node"], "shingles": shingle_sets})

    shingle_sets = map_batches(
        texts.select("node", "text"),
        shingle_batches,
        "node binary, shingles array<long>",
    )
    return shingle_sets.dropDuplicates(["node"])
