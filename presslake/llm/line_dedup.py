"""Deduplicate lines across documents, keeping each in the first document that contains it.

Only line hashes and positions are aggregated. The text is shuffled once, to join with the results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    get,
    length,
    lit,
    md5,
    posexplode,
    size,
    split,
    struct,
    transform,
    unhex,
)

from presslake.llm.documents import Documents, join_findings, row_key
from presslake.llm.expressions import (
    WHITE_SPACE,
    ascii_lower,
    indexes,
    let,
    null_to_empty,
    with_fields,
)
from presslake.operators.joins import join_lookup
from presslake.sources.scratch import scratch_table, temporary_tables


def dedup_lines(
    docs: DataFrame, min_documents: int = 2, min_chars: int = 10
) -> DataFrame:
    """Deduplicate lines across documents, adding ``n_lines``, ``n_dropped`` and ``kept_text``.

    Text is split on line feeds. Lines are compared after trimming ASCII whitespace and lowercasing
    ASCII letters. A line of at least ``min_chars`` characters that appears in at least
    ``min_documents`` documents is dropped from all but the one with the smallest ``doc_id``, which
    keeps every occurrence.

    Each input row yields one output row, regardless of length. Null or empty text counts as one
    empty line. Rows with the same id count as one document, as do all rows with a null id, which
    sort last. Output columns overwrite existing columns with the same name.
    """
    documents = Documents(docs)
    deduplicated = _dedup(documents.rows, min_documents, min_chars)
    return documents.restore(deduplicated, "n_lines", "n_dropped", "kept_text")


def drop_shared_lines(
    docs: DataFrame, min_documents: int = 2, min_chars: int = 10
) -> DataFrame:
    """Replace ``text`` with the text kept by ``dedup_lines``, preserving rows and other columns."""
    documents = Documents(docs)
    deduplicated = _dedup(documents.rows, min_documents, min_chars)
    return documents.restore(deduplicated.withColumn("text", col("kept_text")))


def _dedup(docs: DataFrame, min_documents: int, min_chars: int) -> DataFrame:
    with temporary_tables(docs.sparkSession):
        line_hashes = scratch_table(_hashed_lines(docs, min_chars), "lines")
        annotated = join_findings(docs, _dropped_positions(line_hashes, min_documents))
    drop_positions = coalesce("dropped", array().cast("array<int>"))
    return with_fields(
        annotated, let(_lines(), lambda lines: _reassemble(lines, drop_positions))
    )


def _lines() -> Column:
    return split(null_to_empty("text"), "\n")


def _hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    trimmed = btrim("line", lit(WHITE_SPACE))
    return (
        docs.select(row_key(), "text")
        .select("row_key", posexplode(_lines()).alias("position", "line"))
        .filter(length(trimmed) >= min_chars)
        .select(
            "row_key", "position", unhex(md5(ascii_lower(trimmed))).alias("line_hash")
        )
    )


def _dropped_positions(line_hashes: DataFrame, min_documents: int) -> DataFrame:
    """Return the line positions to drop from each row. Hot keys are salted to avoid join skew."""
    doc_id = col("row_key.doc_id")
    shared_lines = (
        line_hashes.select("line_hash", doc_id)
        .distinct()
        .groupBy("line_hash")
        .agg(count("*").alias("n_documents"), F.min("doc_id").alias("keeper"))
        .filter(col("n_documents") >= min_documents)
    )
    return (
        join_lookup(
            line_hashes, shared_lines, ["line_hash"], "inner", counted_in="n_documents"
        )
        .filter(~doc_id.eqNullSafe(col("keeper")))
        .groupBy("row_key")
        .agg(collect_set("position").alias("dropped"))
    )


def _reassemble(lines: Column, drop_positions: Column) -> Column:
    kept_lines = transform(
        array_except(indexes(lines), drop_positions), lambda pos: get(lines, pos)
    )
    return struct(
        size(lines).cast("long").alias("n_lines"),
        size(drop_positions).cast("long").alias("n_dropped"),
        array_join(kept_lines, "\n").alias("kept_text"),
    )
