"""Write and read a tokenised corpus as range-coded blocks ordered by document ID.

A store is a directory with two tables:

    blocks/   shard, offset, doc_ids, lengths, block: whole documents, encoded by ``range_coder``
    shards/   shard, start: the number of tokens in all preceding shards; written last

Parquet is only a container for the blocks. Spark commits it atomically to any file system, so a
lost executor leaves no partial or duplicate shard. A shard is a range of document IDs written by
one task, and a block's ``offset`` is the number of tokens that precede it in its shard.
"""

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from presslake.llm.batches import rows_to_batch, sizes_to_offsets, slice_batches
from presslake.llm.documents import Documents
from presslake.llm.expressions import total
from presslake.llm.pieces import PieceCache, broadcast_tokenizer
from presslake.llm.range_coder import CorruptBlockError, decode_block, encode_block
from presslake.llm.workers import map_batches
from presslake.sources.files import join_path

BLOCK_TEXT_BYTES = 4 << 20
# Limit the batch size because the tokenizers library uses a lot of memory per text in a batch.
PIECES_PER_CALL = 512

_BLOCKS = pa.schema(
    {
        "shard": pa.int32(),
        "offset": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "block": pa.binary(),
    }
)


def write_token_files(
    docs: DataFrame,
    store_dir: str,
    tokenizer_path: str,
    end_id: int,
    block_text_bytes: int = BLOCK_TEXT_BYTES,
) -> None:
    """Encode every text by the ``tokenizer.json`` at a path and write a store to a new folder.

    No special tokens are added but ``end_id`` after each document, and nothing is truncated. A
    block holds the documents of about ``block_text_bytes``, and a longer text stays in one block.

    A null text is empty and has only the end id. Every row is written: those of one id in the order
    of their texts' hashes, and those without an id last. An empty table gives an empty store.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    definition = broadcast_tokenizer(spark, tokenizer_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab_size, cache = _load(definition.value)
        shard, offset = TaskContext.get().partitionId(), 0
        for batch in slice_batches(batches, limit=block_text_bytes):
            encoded = cache.encode(batch["text"])
            doc_offsets = encoded.offsets.to_numpy()
            token_ids = np.insert(encoded.values.to_numpy(), doc_offsets[1:], end_id)
            block = encode_block(token_ids, max(vocab_size, end_id + 1))
            doc_index = batch["doc_id"].to_pylist(), (np.diff(doc_offsets) + 1).tolist()
            yield rows_to_batch([(shard, offset, *doc_index, block)], _BLOCKS)
            offset += len(token_ids)

    sort_keys = [col("doc_id").asc_nulls_last(), "text_hash"]
    (
        Documents(docs)
        .rows.select(
            "doc_id",
            "text",
            xxhash64("text").alias("text_hash"),
            # Tie-breaker that lets duplicates of a single row be split across shards.
            spark_partition_id().alias("origin"),
        )
        .repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
        .transform(map_batches, encode_partition, _BLOCKS)
        # Parquet would otherwise buffer 100 blocks before its first page size check.
        .write.option("parquet.page.size.row.check.min", 1)
        .parquet(join_path(store_dir, "blocks"), compression="none")
    )
    _compute_shard_offsets(_blocks(spark, store_dir)).write.parquet(
        join_path(store_dir, "shards")
    )


def read_token_files(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read a store as one row per document with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the number of tokens in all preceding documents. ``ids`` are little-endian unsigned
    32-bit integers, including the end token. A corrupt block fails the job with ``CorruptBlockError``.
    """
    shards = spark.read.parquet(join_path(store_dir, "shards"))
    # Safe to broadcast: there is one row per write task, regardless of corpus size.
    joined = _blocks(spark, store_dir).join(broadcast(shards), "shard")
    start = (col("start") + col("offset")).alias("start")
    blocks = joined.select(start, "doc_ids", "lengths", "block")
    return map_batches(
        blocks, _decode_batches, "doc_id long, start long, n_tokens long, ids binary"
    )


def _blocks(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_BLOCKS)).parquet(
        join_path(store_dir, "blocks")
    )


def _compute_shard_offsets(blocks: DataFrame) -> DataFrame:
    shard_sizes = blocks.groupBy("shard").agg(
        F.sum(total(col("lengths"))).alias("n_ids")
    )
    running_total = F.sum("n_ids").over(Window.orderBy("shard"))
    return shard_sizes.select("shard", (running_total - col("n_ids")).alias("start"))


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, block in zip(*batch.columns):
            token_ids = decode_block(block.as_py()).astype("<i4", copy=False)
            offsets = sizes_to_offsets(lengths.values.to_numpy())
            if offsets[-1] != len(token_ids):
                raise CorruptBlockError(
                    "the lengths of a block's documents do not add up"
                )
            buffers = [
                None,
                pa.py_buffer((4 * offsets).astype(np.int32)),
                pa.py_buffer(token_ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + offsets[:-1],
                    "n_tokens": lengths.values,
                    "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
                }
            )


@lru_cache(maxsize=1)
def _load(definition: str) -> tuple[int, PieceCache]:
    """Return the vocabulary size and an encoder, cached on each worker across tasks."""
    # A task has one core, but the tokenizers library would start a thread per core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(pieces: list[str]) -> Iterable[list[int]]:
        chunks = (
            pieces[i : i + PIECES_PER_CALL]
            for i in range(0, len(pieces), PIECES_PER_CALL)
        )
        encodings = (
            tokenizer.encode_batch_fast(chunk, add_special_tokens=False)
            for chunk in chunks
        )
        return (encoding.ids for encoding in chain.from_iterable(encodings))

    return max(tokenizer.get_vocab().values()) + 1, PieceCache(definition, encode)
