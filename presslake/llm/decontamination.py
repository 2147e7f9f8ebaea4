"""Find and remove training documents that contain a benchmark item, even with words replaced.

Documents and items are hashed with the same spaced-seed masks. A Bloom filter of the item seeds
prunes nearly all of the corpus. The remaining seeds are joined, each hit yields an alignment of
two excerpts, and every alignment is verified word by word.

The benchmark has ``item_id`` and ``text`` columns and can be any size. Text is lowercased and
split into words on whitespace and punctuation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    transform,
    zeroifnull,
)

from presslake.llm.bloom_filter import BloomFilter, anti_join
from presslake.llm.documents import Documents, join_findings, row_key
from presslake.llm.expressions import indexes, let
from presslake.llm.spaced_seeds import OverlapRule, extract_seeded_excerpts
from presslake.operators.joins import join_lookup
from presslake.sources.scratch import checkpoint, scratch_table, temporary_tables


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` and ``n_matched`` columns to the documents.

    ``n_items`` counts the items that overlap a document, and ``n_matched`` is the highest number
    of matching words for any one item. Use ``benchmark_overlaps`` for the items and positions.

    Each row is evaluated independently on its full text, so duplicate rows and null ids are
    preserved. Null or empty text on either side yields no overlaps, as does an empty benchmark.
    Duplicate items count once. Result columns overwrite input columns of the same name.
    """
    documents = Documents(docs)
    findings = (
        _overlaps(documents.rows, benchmark, rule)
        .groupBy("row_key")
        .agg(count("*").alias("n_items"), F.max("n_matched").alias("n_matched"))
    )
    flagged_df = join_findings(documents.rows, findings).withColumns(
        {
            "contaminated": col("n_items").isNotNull(),
            "n_items": zeroifnull("n_items"),
            "n_matched": zeroifnull("n_matched"),
        }
    )
    return documents.restore(flagged_df, "contaminated", "n_items", "n_matched")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all input columns."""
    documents = Documents(docs)
    overlaps = _overlaps(documents.rows, benchmark, rule)
    return documents.restore(
        anti_join(documents.rows.select("*", row_key()), overlaps, "row_key")
    )


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row for each overlapping (document, item) pair.

    ``first_word`` and ``last_word`` are zero-based positions in the document. ``n_matched`` is the
    number of matching words out of ``item_words``.
    """
    return _overlaps(Documents(docs).rows, benchmark, rule).select(
        "row_key.doc_id",
        col("item_key.doc_id").alias("item_id"),
        "first_word",
        "last_word",
        "n_matched",
        "item_words",
    )


def _overlaps(docs: DataFrame, benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    with temporary_tables(docs.sparkSession):
        return checkpoint(_find_overlaps(docs, benchmark, rule))


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    item_docs = Documents(benchmark.select(col("item_id").alias("doc_id"), "text")).rows
    item_excerpts = scratch_table(
        extract_seeded_excerpts(item_docs, rule), "item-excerpts"
    )
    item_seeds = _explode_seeds(item_excerpts).toDF(
        "item_excerpt", "seed", "item_place"
    )
    seed_filter = BloomFilter.of(item_seeds, "seed")
    doc_excerpts = scratch_table(
        extract_seeded_excerpts(docs, rule, seed_filter), "excerpts"
    )

    shift = (col("place") - col("item_place")).alias("shift")
    hits = join_lookup(_explode_seeds(doc_excerpts), item_seeds, ["seed"], "inner")
    alignments = scratch_table(
        hits.select("excerpt", "item_excerpt", shift).distinct(), "hits"
    )
    item_lookup = item_excerpts.select(
        col("excerpt").alias("item_excerpt"),
        col("row_key").alias("item_key"),
        col("n_words").alias("item_words"),
        col("start").alias("item_start"),
        col("words").alias("item_hashes"),
    )
    doc_alignments = alignments.join(doc_excerpts, "excerpt")
    aligned_pairs = join_lookup(doc_alignments, item_lookup, ["item_excerpt"], "inner")

    word_position = col("start") + col("shift") + col("matched")
    return (
        aligned_pairs.withColumn("matched", explode(_verified_matches(rule)))
        .groupBy("row_key", "item_key", "item_words")
        .agg(
            F.min(word_position).alias("first_word"),
            F.max(word_position).alias("last_word"),
            count_distinct(col("item_start") + col("matched")).alias("n_matched"),
        )
    )


def _explode_seeds(excerpts: DataFrame) -> DataFrame:
    return excerpts.select("excerpt", inline("seeds"))


def _verified_matches(rule: OverlapRule) -> Column:
    """Return the item excerpt's matching positions that fall in a window with enough matches."""
    required = least(
        lit(rule.min_matches), greatest("item_words", lit(rule.min_item_words))
    )
    required = required.cast("int")
    match_positions = F.filter(
        indexes(col("item_hashes")),
        lambda i: get("item_hashes", i) == get("words", i + col("shift")),
    )

    def filter_dense_matches(positions: Column) -> Column:
        window_starts = F.filter(
            indexes(positions),
            lambda i: get(positions, i + required - 1) - get(positions, i)
            < rule.window,
        )
        windows = transform(
            window_starts, lambda i: F.slice(positions, i + 1, required)
        )
        return array_distinct(flatten(windows))

    return let(match_positions, filter_dense_matches)
