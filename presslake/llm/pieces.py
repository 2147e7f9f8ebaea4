"""Tokenise a corpus by encoding each distinct text piece only once.

A tokenizer pre-tokenises text into words and never merges across word boundaries. Text can
therefore be split at any guaranteed boundary, and most of the resulting pieces are cache hits.
"""

import json
import re
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from presslake.llm.batches import list_array, text_bytes
from presslake.sources.files import read_bytes

MAX_TOKENIZER_BYTES = 64 << 20
CACHE_BYTES = 32 << 20

_OTHER, _SPACE, _MARK, _WIDE_START, _ALPHANUMERIC = range(5)
_PUNCTUATION = b'.,;:!?")#$%&*'
# UTF-8 lead bytes that never start a whitespace character.
_MULTIBYTE_LEAD_BYTES = {*range(0xC3, 0xF5)} - {0xE1, 0xE2, 0xE3}

# Two pre-tokenizers are known to split before a word's leading space and between an alphanumeric
# character and punctuation: ByteLevel, and this pattern when used with these normalisers.
_WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Send the text of a ``tokenizer.json`` to the executors, which need not see its path."""
    return spark.sparkContext.broadcast(
        read_bytes(spark, path, MAX_TOKENIZER_BYTES).decode()
    )


class PieceCache:
    """Encodes texts with ``encode_pieces``, caching the token ids of the most frequent pieces."""

    def __init__(
        self,
        tokenizer_json: str,
        encode_pieces: Callable[[list[str]], Iterable[Sequence[int]]],
        limit: int = CACHE_BYTES,
    ):
        self._may_cut = is_safe_to_split(json.loads(tokenizer_json))
        self._encode_pieces = encode_pieces
        self._limit = limit
        self._pieces = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, treating null as empty."""
        pieces, offsets = split_into_pieces(texts, self._may_cut)
        dict_encoded = pc.dictionary_encode(pieces)
        indices = dict_encoded.indices.to_numpy()
        rows = self._rows_of(dict_encoded.dictionary)
        self._uses[rows] += np.bincount(indices, minlength=len(rows))
        ids = self._ids.take(rows).take(indices)
        self._forget_rare_pieces()
        return list_array(ids.offsets.to_numpy()[offsets], ids.values)

    def _rows_of(self, distinct_pieces: pa.Array) -> np.ndarray:
        """Return the cache row of each piece, encoding and inserting any cache misses."""
        matches = (
            pc.index_in(self._pieces, distinct_pieces)
            .fill_null(len(distinct_pieces))
            .to_numpy()
        )
        rows = np.full(len(distinct_pieces) + 1, -1)
        rows[matches] = np.arange(len(matches))
        misses = np.flatnonzero(rows[:-1] < 0)
        rows[misses] = len(self._pieces) + np.arange(len(misses))
        pieces = distinct_pieces.take(misses)
        ids = pa.array(self._encode_pieces(pieces.to_pylist()), self._ids.type)
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self._ids = pa.concat_arrays([self._ids, ids])
        self._uses = np.append(self._uses, np.zeros(len(misses), np.int64))
        return rows[:-1]

    def _forget_rare_pieces(self) -> None:
        while self._pieces.nbytes + self._ids.nbytes > self._limit:
            retained = np.sort(
                np.argsort(-self._uses, kind="stable")[: len(self._uses) * 3 // 4]
            )
            self._pieces, self._ids = self._pieces.take(retained), self._ids.take(
                retained
            )
            self._uses = self._uses[retained]


def split_into_pieces(
    texts: pa.Array, allow_split: bool = True
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pieces, returning a flat array of pieces and per-text offsets into it."""
    data, offsets = text_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    if allow_split:
        byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
        is_boundary[:-2] = (byte_classes[:-1] == _SPACE) & (
            byte_classes[1:] >= _WIDE_START
        )
        is_boundary[1:-1] |= (byte_classes[:-1] == _ALPHANUMERIC) & (
            byte_classes[1:] == _MARK
        )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = pa.py_buffer(boundaries), pa.py_buffer(data)
    pieces = pa.LargeStringArray.from_buffers(len(boundaries) - 1, *buffers)
    return pieces, np.searchsorted(boundaries, offsets)


def is_safe_to_split(config: dict) -> bool:
    """Return whether the tokenizer is known to give the same ids for split and unsplit text."""
    normalisers = _steps(config["normalizer"], "normalizers")
    match _steps(config["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            is_supported = not normalisers
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False},
        ]:
            is_supported = pattern == _WORD_SPLIT and all(
                n in _WORD_NORMALISERS for n in normalisers
            )
        case _:
            is_supported = False
    return is_supported and all(map(_is_unsplittable_token, config["added_tokens"]))


def _steps(component: dict | None, key: str) -> list[dict]:
    return component.get(key, [component]) if component else []


def _is_unsplittable_token(added_token: dict) -> bool:
    is_context_sensitive = any(
        added_token[flag] for flag in ("single_word", "lstrip", "rstrip")
    )
    return not is_context_sensitive and bool(
        re.fullmatch(r"[<\[][\w|/]+[>\]]", added_token["content"])
    )


def _classify_byte(value: int) -> int:
    if value in _MULTIBYTE_LEAD_BYTES:
        return _WIDE_START
    if bytes([value]).isalnum():
        return _ALPHANUMERIC
    return _SPACE if value == ord(" ") else _MARK if value in _PUNCTUATION else _OTHER


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))
