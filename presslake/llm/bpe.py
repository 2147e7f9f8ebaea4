"""Encode documents to BPE token ids and decode them, without a shuffle.

The ids match those of the ``tokenizers`` library for the same file, with no special tokens added,
no truncation and no padding. Each row is processed independently and in full, so duplicate rows
and null ids are preserved. Null text is treated as empty and yields no token ids. Other columns
are ignored.
"""

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from presslake.llm.batches import slice_batches
from presslake.llm.bpe_codec import BpeCodec
from presslake.llm.documents import Documents
from presslake.llm.pieces import PieceCache, broadcast_tokenizer
from presslake.llm.workers import map_batches

# Each slice is looked up against the entire piece cache, so slices are larger than in other steps.
SLICE_BYTES = 2 << 20


def encode_documents(
    docs: DataFrame, tokenizer_path: str, decode_again: bool = False
) -> DataFrame:
    """``doc_id`` and the ``ids`` of each text, by the ``tokenizer.json`` at a path.

    ``decode_again`` adds the ``decoded`` text in the same pass, to show what the ids preserve.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, cache = _load(definition.value)
        for batch in slice_batches(batches, limit=SLICE_BYTES):
            columns = {"doc_id": batch["doc_id"], "ids": cache.encode(batch["text"])}
            if decode_again:
                columns["decoded"] = codec.decode(columns["ids"])
            yield pa.record_batch(columns)
            pa.default_memory_pool().release_unused()

    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if decode_again else ""
    )
    return map_batches(Documents(docs).rows.select("doc_id", "text"), encode, schema)


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from ``ids``, skipping unknown and null ids."""
    definition = broadcast_tokenizer(encoded_df.sparkSession, tokenizer_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, _ = _load(definition.value)
        for batch in slice_batches(batches, "ids"):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": codec.decode(batch["ids"])}
            )

    typed_df = encoded_df.select(
        col("doc_id").cast("long"), col("ids").cast("array<int>")
    )
    return map_batches(typed_df, decode, "doc_id long, text string")


@lru_cache(maxsize=1)
def _load(definition: str) -> tuple[BpeCodec, PieceCache]:
    """Build the codec and piece cache, which each worker reuses across tasks."""
    codec = BpeCodec(definition)
    return codec, PieceCache(definition, lambda pieces: map(codec.encode, pieces))
