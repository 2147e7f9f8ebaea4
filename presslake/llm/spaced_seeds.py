"""Extract word-level spaced seeds (Ma, Tromp and Li, Bioinformatics 2002) and their excerpts."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from presslake.llm.batches import (
    GOLDEN_RATIO,
    list_array,
    sizes_to_offsets,
    concat_ranges,
    slice_batches,
    word_hashes,
)
from presslake.llm.bloom_filter import BloomFilter
from presslake.llm.documents import ROW_KEY_TYPE, row_key
from presslake.llm.workers import map_batches

# Each excerpt holds only the seeds that start in one tile of this many words, to bound its size.
TILE_WORDS = 64

_ASCII_SEPARATORS = bytes(value for value in range(128) if not chr(value).isalnum())
_OTHER_SEPARATORS = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"

_EXCERPT = f"""row_key {ROW_KEY_TYPE}, n_words long, start long,
    words array<long>, seeds array<struct<seed: long, place: int>>"""


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as at least ``min_matches`` matching words in an aligned ``window``.

    Items shorter than ``min_matches`` must match in full. Items shorter than ``min_item_words``
    are ignored, because such short phrases occur in ordinary text by chance.

    A mask hashes the words at its ones and skips those at its zeros. For any four substitutions
    in 17 words, at least one default mask avoids them all, so there are no false negatives.
    """

    window: int = 17
    min_matches: int = 13
    min_item_words: int = 8
    masks: tuple[str, ...] = ("1111011", "1100010111", "11010001101", "1100001000111")


def extract_seeded_excerpts(
    df: DataFrame, rule: OverlapRule, seed_filter: BloomFilter | None = None
) -> DataFrame:
    """Extract the excerpts that contain a seed, with enough hashed words to verify a match.

    ``excerpt`` is the excerpt's id, ``start`` is its word offset in a text of ``n_words`` words,
    and each seed's ``place`` is its position relative to ``start``.
    """
    broadcast_filter = df.sparkSession.sparkContext.broadcast(seed_filter)

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield _extract_batch_excerpts(batch, rule, broadcast_filter.value)

    excerpts = map_batches(
        df.select(row_key(), "text"), extract_excerpts, _EXCERPT
    ).distinct()
    return excerpts.withColumn("excerpt", xxhash64("row_key", "start"))


def _extract_batch_excerpts(
    batch: pa.RecordBatch, rule: OverlapRule, seed_filter: BloomFilter | None
) -> pa.RecordBatch:
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(batch["text"]), _OTHER_SEPARATORS, " "
    )
    words, offsets = word_hashes(normalised, _ASCII_SEPARATORS)
    seeds_by_mask = [
        _compute_seeds(words, offsets, mask, seed_filter) for mask in rule.masks
    ]
    positions, seeds = (np.concatenate(parts) for parts in zip(*seeds_by_mask))
    order = np.argsort(positions, kind="stable")
    positions, seeds = positions[order], seeds[order]

    seed_rows = np.searchsorted(offsets, positions, "right") - 1
    tile_starts = positions - (positions - offsets[seed_rows]) % TILE_WORDS
    tile_starts, first_indices, counts = np.unique(
        tile_starts, return_index=True, return_counts=True
    )
    tile_rows = seed_rows[first_indices]
    starts = np.maximum(tile_starts - rule.window, offsets[tile_rows])
    sizes = (
        np.minimum(tile_starts + TILE_WORDS + rule.window, offsets[tile_rows + 1])
        - starts
    )
    seed_structs = pa.StructArray.from_arrays(
        [seeds, (positions - np.repeat(starts, counts)).astype(np.int32)],
        ["seed", "place"],
    )
    return pa.record_batch(
        {
            "row_key": batch["row_key"].take(tile_rows),
            "n_words": np.diff(offsets)[tile_rows],
            "start": starts - offsets[tile_rows],
            "words": list_array(
                sizes_to_offsets(sizes),
                words[concat_ranges(starts, sizes)].view(np.int64),
            ),
            "seeds": list_array(sizes_to_offsets(counts), seed_structs),
        }
    )


def _compute_seeds(
    words: np.ndarray, offsets: np.ndarray, mask: str, seed_filter: BloomFilter | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of seeds that fit within one text and pass the filter."""
    seeds = np.full(max(len(words) - len(mask) + 1, 0), int(mask, 2), np.uint64)
    for offset in (offset for offset, bit in enumerate(mask) if bit == "1"):
        seeds *= GOLDEN_RATIO
        seeds += words[offset : offset + len(seeds)]
    seeds = seeds.view(np.int64)
    positions = (
        np.arange(len(seeds)) if seed_filter is None else seed_filter.passing(seeds)
    )
    positions = positions[
        positions + len(mask) <= offsets[np.searchsorted(offsets, positions, "right")]
    ]
    return positions, seeds[positions]
