"""A sparse suffix array that finds every repeated window of a given length.

Each window's *anchor* is selected from its content alone, so identical windows get the same anchor
(winnowing: Schleimer, Wilkerson and Aiken, SIGMOD 2003). Consecutive windows often share an anchor.
Their *context* is the suffix from the anchor to the end of the last window, plus the preceding
bytes from the start of the first. Only these suffixes need sorting: two contexts share a window if
and only if their match lengths before and after the anchor sum to at least the window length.
"""

import math
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import xxhash

from presslake.llm.batches import GOLDEN_RATIO
from presslake.llm.suffix_sort import common_prefix_length, sort_suffixes

WINDOWS_PER_CHUNK = 1 << 16
DIGEST_BYTES = 16
RANKED_BYTES = 8
WORD_HASH_BYTES = 8

_POSITION_BITS = np.uint64(0xFFFFFFFF)


class AnchorContext(NamedTuple):
    """The bytes before an anchor, and the suffix that starts at it."""

    before: bytes
    suffix: bytes


@dataclass(frozen=True)
class Windows:
    """Sliding windows of ``length`` bytes, each with at least ``core`` bytes after its anchor.

    Contexts that share a window have the same first ``core`` suffix bytes, used as the bucket key.
    """

    length: int
    core: int

    @classmethod
    def of_text(cls, length: int) -> Self:
        if length < 2 * RANKED_BYTES:
            raise ValueError(f"repeats must have at least {2 * RANKED_BYTES} bytes")
        return cls(length, max(length // 4, RANKED_BYTES))

    @property
    def reach(self) -> int:
        """Number of candidate anchor positions in a window."""
        return self.length - self.core + 1

    def bucket(self, context: AnchorContext) -> int:
        return xxhash.xxh3_64_intdigest(context.suffix[: self.core]) >> 1

    def contexts(self, text: bytes) -> dict[AnchorContext, list[int]]:
        """Map each distinct context in ``text`` to its anchor positions."""
        anchors_by_context = defaultdict(list)
        for anchor, first, last in self._anchors(text):
            anchors_by_context[
                AnchorContext(text[first:anchor], text[anchor : last + self.length])
            ].append(anchor)
        return anchors_by_context

    def repeated_extents(
        self, contexts: Sequence[AnchorContext]
    ) -> dict[int, tuple[int, int]]:
        """Return match lengths before and after the anchor for each context that shares a window.

        Adjacent suffix array entries are merged in descending order of longest common prefix (LCP).
        Each group stays sorted by the reversed bytes before the anchor, so a member's best match is
        adjacent to it. Merging the smaller group into the larger takes O(n log n) comparisons.
        """
        suffix_array, lcp = sort_suffixes([context.suffix for context in contexts])
        groups = [
            [(contexts[context_idx].before[::-1], context_idx)]
            for context_idx in suffix_array
        ]
        other_end = list(range(len(suffix_array)))
        extents: dict[int, tuple[int, int]] = {}
        boundaries = [
            boundary for boundary, after_len in enumerate(lcp) if after_len >= self.core
        ]
        for boundary in sorted(boundaries, key=lcp.__getitem__, reverse=True):
            first, last, after_len = (
                other_end[boundary - 1],
                other_end[boundary],
                lcp[boundary],
            )
            smaller, larger = sorted((groups[first], groups[boundary]), key=len)
            for member in smaller:
                insert_idx = bisect(larger, member)
                for neighbor in larger[max(insert_idx - 1, 0) : insert_idx + 1]:
                    before_len = common_prefix_length(member[0], neighbor[0])
                    if before_len + after_len >= self.length:
                        for _, context_idx in (member, neighbor):
                            max_before, max_after = extents.get(
                                context_idx, (before_len, after_len)
                            )
                            extents[context_idx] = (
                                max(max_before, before_len),
                                max_after,
                            )
                larger.insert(insert_idx, member)
            groups[first], other_end[first], other_end[last] = larger, last, first
        return extents

    def levels(self) -> list["Windows"]:
        """Return the refinement levels for ``split``, from this one down to single windows."""
        reaches = (math.isqrt(self.reach - 1) + 1, 1)
        return [
            self,
            *(Windows(reach - 1 + DIGEST_BYTES, DIGEST_BYTES) for reach in reaches),
        ]

    def split(
        self, context: AnchorContext, next_level: "Windows"
    ) -> Iterator[tuple[int, AnchorContext]]:
        """Partition a context's windows into runs of ``next_level.reach`` by start offset.

        Windows in a run share far more bytes than the core, so a skewed bucket splits into many.
        The shared bytes are replaced by a digest, which becomes the new anchor. Yields the distance
        from the old anchor back to the new one, along with the new context.
        """
        text = context.before + context.suffix
        anchor = len(context.before)
        min_shift = self.length - len(context.suffix)
        for shift in range(
            min_shift - min_shift % next_level.reach, anchor + 1, next_level.reach
        ):
            start = anchor - shift
            end = start + self.length - next_level.reach + 1
            digest = xxhash.xxh3_128_digest(text[start:end], seed=shift)
            before = text[max(start - next_level.reach + 1, 0) : start]
            yield shift, AnchorContext(before, digest + text[end : start + self.length])

    def _anchors(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """Yield each anchor with the start offsets of the first and last windows that select it.

        A window's anchor is its minimizer: the leftmost candidate with the lowest 8-byte hash.
        """
        n_windows = len(text) - self.length + 1
        for offset in range(0, n_windows, WINDOWS_PER_CHUNK):
            count = min(WINDOWS_PER_CHUNK, n_windows - offset)
            uint64_view = np.ndarray(
                count + self.reach - 1, "<u8", text, offset, strides=1
            )
            minimizers = uint64_view * GOLDEN_RATIO & ~_POSITION_BITS
            minimizers |= np.arange(offset, offset + len(uint64_view), dtype=np.uint64)
            while len(minimizers) > count:
                step = min(
                    len(uint64_view) - len(minimizers) + 1, len(minimizers) - count
                )
                minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            run_ends = [
                *np.flatnonzero(minimizers[1:] != minimizers[:-1]).tolist(),
                count - 1,
            ]
            anchors = (minimizers[run_ends] & _POSITION_BITS).tolist()
            for anchor, prev_end, run_end in zip(anchors, [-1, *run_ends], run_ends):
                yield anchor, offset + prev_end + 1, offset + run_end


class WordWindows(Windows):
    """Windows with a fixed word count, regardless of word length or ASCII whitespace.

    Text is encoded as a sequence of 64-bit word hashes, and positions are byte offsets into it.
    """

    @classmethod
    def of_words(cls, count: int) -> Self:
        if count < 2:
            raise ValueError("repeats must have at least 2 words")
        return cls.of_text(count * WORD_HASH_BYTES)

    def contexts(self, text: bytes) -> dict[AnchorContext, list[int]]:
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), "<u8")
        return super().contexts(hashes.tobytes())
