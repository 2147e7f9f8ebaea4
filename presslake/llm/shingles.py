"""Build word shingle sets and cluster the sets in a block by exact Jaccard similarity."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from presslake.llm.batches import (
    GOLDEN_RATIO,
    sizes_to_offsets,
    concat_ranges,
    mix64,
    word_hashes,
)
from presslake.llm.expressions import WHITE_SPACE


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, along with per-text offsets."""
    shingles, offsets = _hash_shingles(texts, shingle_size)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's shingles, zero-padding so a short text yields one shingle of all its words."""
    words, offsets = word_hashes(pc.ascii_lower(texts), WHITE_SPACE.encode())
    n_words = np.diff(offsets)
    starts = sizes_to_offsets(n_words + shingle_size - 1)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = words
    hashes = np.zeros(starts[-1], np.uint64)
    for i in range(shingle_size):
        hashes *= GOLDEN_RATIO
        hashes += padded[i : i + len(hashes)]
    counts = np.maximum(n_words - shingle_size + 1, np.minimum(n_words, 1))
    return mix64(hashes[concat_ranges(starts[:-1], counts)]), sizes_to_offsets(counts)


def find_component_roots(
    shingles: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the lowest set index in each set's connected component.

    Sets are stored consecutively and are linked when their Jaccard similarity meets the threshold.
    Each set in turn is compared with all later sets, stopping once they all share its component.
    A block of near-duplicates therefore takes one pass and yields one link per set.
    """
    _, shingle_ids, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_ids] > 1
    shingle_ids = shingle_ids[is_shared]
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    offsets = np.searchsorted(set_ids, np.arange(len(sizes) + 1))
    roots = np.arange(len(sizes))
    in_pivot = np.zeros(len(counts), bool)
    for pivot, (start, end) in enumerate(zip(offsets, offsets[1:])):
        if (roots[pivot:] == roots[pivot]).all():
            break
        in_pivot[shingle_ids[start:end]] = True
        intersection = np.bincount(
            set_ids[end:][in_pivot[shingle_ids[end:]]], minlength=len(sizes)
        )
        in_pivot[shingle_ids[start:end]] = False
        union = sizes[pivot] + sizes - intersection
        is_similar = intersection * threshold.denominator >= union * threshold.numerator
        is_similar[pivot] = True
        merged = np.zeros(len(sizes), bool)
        merged[roots[is_similar]] = True
        roots[merged[roots]] = merged.argmax()
    return roots
