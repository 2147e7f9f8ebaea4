"""Exact substring deduplication: remove every long byte string that is repeated in a corpus.

1. Compute the buckets of each text's anchored suffixes (see ``anchored_suffixes``), about one
   bucket ID per 150 bytes. Drop buckets that contain a single suffix.
2. Extract and shuffle only the suffixes in the remaining buckets. Tasks sort them by bucket with
   deep-shallow suffix sorting and find the duplicates in the suffix array.
3. Salt skewed buckets (the salt is the ``lane`` column). Their distinct contexts are then split into
   finer buckets and sorted again, so duplicates across salts are found too and no task ever holds
   an entire skewed bucket.
4. Collect the spans per document, merge them and remove them from the text.

A passage of many short words can fall below the byte threshold. To flag those too, steps 1 to 3
can be rerun at word level, for buckets that contain a document with no removed bytes.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain, groupby, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    get,
    length,
    lit,
    map_from_entries,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    substr,
    transform,
    xxhash64,
    zip_with,
)

from presslake.llm.anchored_suffixes import AnchorContext, Windows, WordWindows
from presslake.llm.batches import rows_to_batch, slice_batches, iter_rows
from presslake.llm.documents import Documents, join_findings, row_key
from presslake.llm.expressions import let, null_to_empty, total, with_fields
from presslake.llm.workers import map_batches
from presslake.operators.joins import join_lookup
from presslake.sources.scratch import scratch_table, temporary_tables

# Complete (bucket, salt) groups are buffered until there are this many suffixes to sort together.
SUFFIXES_PER_SORT = 512

_ROW_KEY_FIELDS = [("doc_id", pa.int64()), ("text_hash", pa.int64())]
_CONTEXT_FIELDS = [
    ("bucket", pa.int64()),
    ("before", pa.binary()),
    ("suffix", pa.binary()),
]
_COUNTS_SCHEMA = pa.schema(
    [*_ROW_KEY_FIELDS, ("bucket", pa.int64()), ("count", pa.int32())]
)
_SUFFIXES_SCHEMA = pa.schema(
    [
        *_ROW_KEY_FIELDS,
        *_CONTEXT_FIELDS,
        ("anchors", pa.list_(pa.int32())),
        ("n_lanes", pa.int64()),
    ]
)
# Each row is either a span from ``start`` to ``end`` or a next-level context anchored at ``start``.
_MATCHES_SCHEMA = pa.schema(
    [*_ROW_KEY_FIELDS, *_CONTEXT_FIELDS, ("start", pa.int32()), ("end", pa.int32())]
)


class _Suffix(NamedTuple):
    doc_id: int | None
    text_hash: int
    bucket: int
    before: bytes
    suffix: bytes
    anchors: list[int]
    n_lanes: int
    lane: int


def dedup_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    lane_size: int = 256,
    min_words: int | None = None,
) -> DataFrame:
    """Return the documents with ``n_bytes``, ``n_removed``, the removed ``spans`` and ``kept_bytes``.

    Texts are treated as UTF-8 bytes. A byte is removed if it is in a substring of ``min_bytes``
    that also occurs at another position, in the same text or another, overlapping or not. All
    occurrences are removed. Spans are the maximal removed ranges as zero-based, end-exclusive
    (start, end) pairs. A span may split a character, so the result is returned as bytes.
    ``lane_size`` is the approximate maximum number of suffixes from one bucket that a task sorts
    together, and does not affect the result.

    Setting ``min_words`` adds ``has_repeats``: whether the document has removed bytes or contains a
    sequence of that many words that also occurs elsewhere. A word match alone removes nothing.

    Each row is a separate document, so a repeated row counts as a duplicate, and IDs may be null
    or non-unique. Null text is treated as empty. Result columns replace those of the same name.
    """
    documents = Documents(docs)
    word_windows = None if min_words is None else WordWindows.of_words(min_words)
    with temporary_tables(docs.sparkSession):
        merged = (
            _find_repeated_spans(documents.rows, Windows.of_text(min_bytes), lane_size)
            .groupBy(_row_key())
            .agg(collect_set(struct("start", "end")).alias("spans"))
            .withColumn("spans", _merge_spans(col("spans")))
        )
        if word_windows:
            merged = _flag_word_repeats(documents.rows, merged, word_windows, lane_size)
        annotated = join_findings(documents.rows, merged)
    result_columns = ["n_bytes", "n_removed", "spans", "kept_bytes"]
    if word_windows:
        annotated = annotated.withColumn(
            "has_repeats", coalesce("has_repeats", lit(False))
        )
        result_columns.append("has_repeats")
    empty_spans = array().cast(merged.schema["spans"].dataType)
    annotated = annotated.withColumn("spans", coalesce("spans", empty_spans))
    deduped = with_fields(
        annotated, let(_text_bytes(), lambda text: _remove_spans(text, col("spans")))
    )
    return documents.restore(deduped, *result_columns)


def _flag_word_repeats(
    docs: DataFrame, removed_spans: DataFrame, word_windows: WordWindows, lane_size: int
) -> DataFrame:
    """Add documents with repeated word sequences to ``removed_spans`` and set ``has_repeats`` on all rows."""
    removed_spans = scratch_table(removed_spans, "spans")
    word_spans = _find_repeated_spans(
        docs, word_windows, lane_size, settled=removed_spans.select("row_key")
    )
    combined = removed_spans.join(
        word_spans.select(_row_key()).distinct(), "row_key", "full"
    )
    return combined.withColumn("has_repeats", lit(True))


def _find_repeated_spans(
    docs: DataFrame, windows: Windows, lane_size: int, settled: DataFrame | None = None
) -> DataFrame:
    """Return possibly overlapping spans whose union covers exactly the repeated windows.

    Windows that occur only in rows whose ``row_key`` is in ``settled`` may be omitted.
    """
    counts = scratch_table(_count_suffixes_by_bucket(docs, windows), "buckets")
    members = _filter_shared_buckets(counts, lane_size)
    if settled is not None:
        members = _filter_unresolved_buckets(scratch_table(members, "members"), settled)
    candidates = members.groupBy(_row_key()).agg(
        map_from_entries(collect_set(struct("bucket", "n_lanes"))).alias("lanes")
    )
    suffixes = _extract_suffixes(join_findings(docs, candidates, "inner"), windows)

    span_dfs = []
    for level, next_level in pairwise(windows.levels()):
        matches = scratch_table(
            _sort_salted_buckets(suffixes, level, next_level, windows.length), "repeats"
        )
        span_dfs.append(matches.filter(col("end").isNotNull()))
        contexts = matches.filter(col("end").isNull()).withColumn("count", lit(1))
        if contexts.isEmpty():
            break
        suffixes = _filter_shared_buckets(contexts, lane_size).withColumn(
            "anchors", array("start")
        )
    else:
        # At the last level each bucket is a single window, so its members need no sorting.
        span_dfs.append(suffixes.withColumn("end", col("start") + windows.length))
    columns = ["doc_id", "text_hash", "start", "end"]
    return reduce(DataFrame.unionByName, (df.select(columns) for df in span_dfs))


def _row_key() -> Column:
    return struct("doc_id", "text_hash").alias("row_key")


def _text_bytes() -> Column:
    return null_to_empty("text").cast("binary")


def _filter_shared_buckets(members: DataFrame, lane_size: int) -> DataFrame:
    """Keep members of buckets with a total ``count`` of at least two, and add the salt count ``n_lanes``."""
    shared_buckets = (
        members.groupBy("bucket")
        .agg(F.sum("count").alias("suffixes"))
        .filter(col("suffixes") > 1)
    )
    joined = join_lookup(
        members, shared_buckets, ["bucket"], "inner", counted_in="suffixes"
    )
    return joined.withColumn("n_lanes", ceil(col("suffixes") / lane_size))


def _filter_unresolved_buckets(members: DataFrame, settled: DataFrame) -> DataFrame:
    """Keep all members of buckets that contain at least one row not in ``settled``."""
    unresolved = join_findings(
        members.select(_row_key(), "bucket", "suffixes"), settled, "left_anti"
    )
    buckets = unresolved.select("bucket", "suffixes").distinct()
    return join_lookup(
        members.drop("suffixes"), buckets, ["bucket"], "inner", counted_in="suffixes"
    )


def _count_suffixes_by_bucket(docs: DataFrame, windows: Windows) -> DataFrame:
    """Count suffixes per row and bucket, counting each context at most twice."""

    def iter_counts(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, text_hash, text in iter_rows(batch):
            counts = Counter()
            for context, anchors in windows.contexts(text).items():
                counts[windows.bucket(context)] += min(len(anchors), 2)
            yield from (
                (doc_id, text_hash, *bucket_count) for bucket_count in counts.items()
            )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            rows_to_batch(iter_counts(batch), _COUNTS_SCHEMA)
            for batch in slice_batches(batches)
        )

    texts = docs.select(row_key(), _text_bytes().alias("text")).select(
        "row_key.*", "text"
    )
    return map_batches(texts, count_partition, _COUNTS_SCHEMA)


def _extract_suffixes(docs: DataFrame, windows: Windows) -> DataFrame:
    """Extract the contexts whose bucket is in the row's ``lanes`` map."""

    def iter_suffixes(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, text_hash, text, entries in iter_rows(batch):
            salt_counts = dict(entries)
            for context, anchors in windows.contexts(text).items():
                if (bucket := windows.bucket(context)) in salt_counts:
                    yield doc_id, text_hash, bucket, *context, anchors, salt_counts[
                        bucket
                    ]

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            rows_to_batch(iter_suffixes(batch), _SUFFIXES_SCHEMA)
            for batch in slice_batches(batches)
        )

    texts = docs.select("row_key.*", _text_bytes().alias("text"), "lanes")
    return map_batches(texts, extract_partition, _SUFFIXES_SCHEMA)


def _sort_salted_buckets(
    suffixes: DataFrame, windows: Windows, next_level: Windows, min_bytes: int
) -> DataFrame:
    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_rows = (_Suffix(*row) for batch in batches for row in iter_rows(batch))
        for members in _iter_complete_groups(sorted_rows):
            matches = chain(
                _spans(members, windows, min_bytes),
                _emit_next_level_suffixes(members, windows, next_level),
            )
            yield rows_to_batch(matches, _MATCHES_SCHEMA)

    salt = pmod(xxhash64("doc_id", "anchors", spark_partition_id()), col("n_lanes"))
    return (
        suffixes.select(*_SUFFIXES_SCHEMA.names, salt.alias("lane"))
        .repartition("bucket", "lane")
        .sortWithinPartitions("bucket", "lane")
        .transform(map_batches, find_matches, _MATCHES_SCHEMA)
    )


def _iter_complete_groups(suffixes: Iterable[_Suffix]) -> Iterator[list[_Suffix]]:
    buffer = []
    for _, group in groupby(suffixes, lambda member: (member.bucket, member.lane)):
        buffer += group
        if len(buffer) >= SUFFIXES_PER_SORT:
            yield buffer
            buffer = []
    yield buffer


def _spans(members: list[_Suffix], windows: Windows, min_bytes: int) -> Iterator[tuple]:
    """Yield the repeated spans. A context with multiple anchors is added twice so it matches itself."""
    entries = members + [member for member in members if len(member.anchors) > 1]
    extents = windows.repeated_extents(
        [AnchorContext(entry.before, entry.suffix) for entry in entries]
    )
    digest_adjustment = min_bytes - windows.length
    for index, member in enumerate(members):
        if index in extents:
            before, after = extents[index]
            for start, end in _runs(member.anchors, before, after + digest_adjustment):
                yield member.doc_id, member.text_hash, None, None, None, start, end


def _runs(anchors: list[int], before: int, after: int) -> Iterator[tuple[int, int]]:
    """Yield the spans around ascending anchors, merging those that overlap or are adjacent."""
    first_anchor = anchors[0]
    for anchor, next_anchor in pairwise(anchors):
        if next_anchor - before > anchor + after:
            yield first_anchor - before, anchor + after
            first_anchor = next_anchor
    yield first_anchor - before, anchors[-1] + after


def _emit_next_level_suffixes(
    members: list[_Suffix], windows: Windows, next_level: Windows
) -> Iterator[tuple]:
    """Yield the next-level contexts that still need to be compared across salts.

    Identical contexts have already been matched here, so only one representative is emitted.
    """
    distinct = {
        AnchorContext(member.before, member.suffix): member
        for member in members
        if member.n_lanes > 1
    }
    subcontexts = {
        subcontext: (member.doc_id, member.text_hash, member.anchors[0] - offset)
        for context, member in distinct.items()
        for offset, subcontext in windows.split(context, next_level)
    }
    for subcontext, (doc_id, text_hash, anchor) in subcontexts.items():
        yield doc_id, text_hash, next_level.bucket(
            subcontext
        ), *subcontext, anchor, None


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans.

    Starts and ends are sorted independently, so a start greater than the previous end marks a gap.
    """

    def merge_sorted(starts: Column, ends: Column) -> Column:
        def is_after_gap(i: Column) -> Column:
            return coalesce(get(starts, i) > get(ends, i - 1), lit(True))

        return zip_with(
            F.filter(starts, lambda _, i: is_after_gap(i)),
            F.filter(ends, lambda _, i: is_after_gap(i + 1)),
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    sorted_starts = sort_array(spans["start"])
    sorted_ends = sort_array(spans["end"])
    return let(
        sorted_starts,
        lambda starts: let(sorted_ends, lambda ends: merge_sorted(starts, ends)),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    # concat_ws only accepts strings. Casting to string and back preserves the bytes.
    kept_segments = zip_with(
        array_prepend(spans["end"], 0),
        array_append(spans["start"], length(text)),
        lambda start, end: substr(text, start + 1, end - start).cast("string"),
    )
    return struct(
        length(text).cast("long").alias("n_bytes"),
        total(transform(spans, lambda span: span["end"] - span["start"])).alias(
            "n_removed"
        ),
        concat_ws("", kept_segments).cast("binary").alias("kept_bytes"),
    )
