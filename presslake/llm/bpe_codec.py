"""Byte-pair encoding over a tokenizer file's vocabulary, using a contiguous rank array.

The file's normaliser and pre-tokenizer are reused as is, because they depend on specific Unicode
tables. Merging, id lookup and decoding are implemented here.
"""

import heapq
import json
import re
import sys
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from presslake.llm.batches import list_array, sizes_to_offsets

NO_MERGE = sys.maxsize
# Scanning for the minimum rank is quadratic, so words longer than this use a heap.
SHORT_WORD = 128

Ranks = Mapping[tuple[str, str], int]


class BpeCodec:
    """A byte-level BPE model with an optional end-of-word suffix."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        _require_supported(config)
        tokenizer = Tokenizer.from_str(definition)
        self._normaliser = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._suffix = model.get("end_of_word_suffix") or ""
        self._vocabulary = model["vocab"]
        self._ranks = {
            tuple(pair.split(" ") if isinstance(pair, str) else pair): rank
            for rank, pair in enumerate(model["merges"])
        }
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._decodes_bytes = config["decoder"] is not None
        self._spellings = self._spelling_table()

    def encode(self, text: str) -> list[int]:
        """Encode text to token ids. Added tokens in the text map directly to their ids."""
        ids = []
        for i, part in enumerate(self._added_pattern.split(text)):
            if i % 2:
                ids.append(self._added[part])
                continue
            normalised = (
                self._normaliser.normalize_str(part) if self._normaliser else part
            )
            for word, _ in self._splitter.pre_tokenize_str(normalised):
                ids += self._encode_word(word)
        return ids

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, treating null as empty and skipping unknown ids.

        If the tokenizer file has no decoder, tokens are joined with spaces.
        """
        flat = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((flat < 0) | (flat > unknown_id), unknown_id, flat)
        )
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = sizes_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = tokens.drop_null()
        if not self._decodes_bytes:
            return pc.binary_join(list_array(offsets, tokens), b" ").cast(pa.string())
        joined = pc.binary_join(list_array(offsets, tokens), b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _encode_word(self, word: str) -> list[int]:
        suffixed = word + self._suffix
        bounds = [*range(len(word)), len(suffixed)]
        merge = merge_by_scanning if len(word) <= SHORT_WORD else merge_by_heap
        spans = pairwise(merge(suffixed, bounds, self._ranks))
        return [self._vocabulary[suffixed[start:end]] for start, end in spans]

    def _spelling_table(self) -> pa.Array:
        """Build the id-to-bytes lookup table, with nulls for unused ids and one trailing null."""
        tokens = self._vocabulary | self._added
        table = [None] * (max(tokens.values()) + 2)
        for token, token_id in tokens.items():
            as_bytes = self._decodes_bytes and set(token) <= _BYTE_DECODER.keys()
            table[token_id] = (
                bytes(map(_BYTE_DECODER.get, token)) if as_bytes else token.encode()
            )
        return pa.array(table, pa.binary())


def merge_by_scanning(word: str, bounds: list[int], merges: Ranks) -> list[int]:
    """Repeatedly merge the lowest-ranked pair, leftmost on ties, and return the token boundaries.

    ``ranks[i]`` is the merge rank of the two tokens that meet at ``bounds[i + 1]``.
    """
    get_rank = merges.get
    ranks = [
        get_rank((word[start:middle], word[middle:end]), NO_MERGE)
        for start, middle, end in zip(bounds, bounds[1:], bounds[2:])
    ]
    while ranks and (min_rank := min(ranks)) != NO_MERGE:
        i = ranks.index(min_rank)
        del ranks[i], bounds[i + 1]
        start, end = bounds[i], bounds[i + 1]
        merged = word[start:end]
        if i > 0:
            ranks[i - 1] = get_rank((word[bounds[i - 1] : start], merged), NO_MERGE)
        if i < len(ranks):
            ranks[i] = get_rank((merged, word[end : bounds[i + 2]]), NO_MERGE)
    return bounds


def merge_by_heap(word: str, bounds: list[int], merges: Ranks) -> list[int]:
    """Return the same boundaries as ``merge_by_scanning``, in O(n log n)."""
    prev_bound = dict(zip(bounds[1:], bounds))
    next_bound = dict(pairwise(bounds))

    def get_rank(middle: int) -> int:
        if middle not in prev_bound or middle not in next_bound:
            return NO_MERGE
        pair = word[prev_bound[middle] : middle], word[middle : next_bound[middle]]
        return merges.get(pair, NO_MERGE)

    heap = [(get_rank(middle), middle) for middle in bounds]
    heapq.heapify(heap)
    while heap[0][0] != NO_MERGE:
        rank, middle = heapq.heappop(heap)
        if rank == get_rank(middle):
            start = prev_bound.pop(middle)
            end = next_bound.pop(middle)
            next_bound[start], prev_bound[end] = end, start
            heapq.heappush(heap, (get_rank(start), start))
            heapq.heappush(heap, (get_rank(end), end))
    return [*next_bound, bounds[-1]]


def _build_byte_decoder() -> dict[str, int]:
    """Map characters to bytes. Printable bytes keep their code point; the rest start at U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [value for value in range(256) if value not in printable]
    return {chr(value): value for value in printable} | {
        chr(0x100 + i): value for i, value in enumerate(non_printable)
    }


_BYTE_DECODER = _build_byte_decoder()


def _require_supported(config: dict) -> None:
    model = config["model"]
    if model["type"] != "BPE" or "ByteLevel" not in json.dumps(config["pre_tokenizer"]):
        raise ValueError("the tokenizer is not a byte-level BPE model")
    suffix = model.get("end_of_word_suffix") or ""
    options = "dropout", "continuing_subword_prefix", "ignore_merges"
    unsupported = {option: model.get(option) for option in options} | {
        "missing bytes": any(
            char + end not in model["vocab"]
            for char in _BYTE_DECODER
            for end in ("", suffix)
        ),
        "decoder": config["decoder"] and config["decoder"]["type"] != "ByteLevel",
        "added tokens that depend on their surroundings": any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
        "normalised added tokens": config["normalizer"]
        and any(token["normalized"] for token in config["added_tokens"]),
    }
    if found := [name for name, present in unsupported.items() if present]:
        raise ValueError(f"unsupported in a tokenizer: {', '.join(found)}")
