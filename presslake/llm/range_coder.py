"""An adaptive context-mixing range coder for blocks of token ids.

Three models predict each id. Order 0 tracks the frequency of every id. Orders 1 and 2 each predict
the most likely id given the previous one or two, with a confidence level. The predictions are
mixed linearly, using weights learned for each combination of confidence levels. The mixture drives
a 64-bit range coder. Only integer arithmetic is used, so decoding is identical across platforms.

A block is split into lanes that share the models and are coded in lockstep, one id per lane per
step, so each step is a few vectorised operations. The models are reset for every block, so blocks
can be decoded independently.

Block layout (little-endian):

    "PLTK", version u8, vocabulary size u32, id count u32, lane count u32, CRC-32 of the ids as u32s
    the coder's output as u32 words, in the order the decoder reads them
    CRC-32 of all preceding bytes
"""

import struct
import zlib

import numpy as np

MAGIC, VERSION = b"PLTK", 1
MAX_VOCABULARY = 1 << 19

_HEADER = struct.Struct("<4sBIIII")
_CHECKSUM = struct.Struct("<I")
_MAX_LANES, _MIN_STEPS = 8192, 256

_WEIGHT_BITS = 8
_FREQUENCY_BITS = 20
_PAIR_BITS = 17
_SCALE_BITS = np.uint64(_WEIGHT_BITS + _FREQUENCY_BITS)
_WORD_BITS = np.uint64(32)
_WORD = np.uint64(1 << 32)
_FULL_RANGE = np.iinfo(np.uint64).max
_HASH_FACTORS = np.uint32(0x85EBCA6B), np.uint32(0x9E3779B1)
_REFRESH_STEPS = 128
# Added to an id's count on each occurrence. Counts start at 1.
_FREQUENCY_INCREMENT = 64
# Four confidence levels for each of the two predictors, and whether their predictions agree.
_STATES = 32


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum or header validation."""


def encode_block(ids: np.ndarray, vocab_size: int) -> bytes:
    """Compress token ids in the range 0 to ``vocab_size - 1`` into a block."""
    if not 0 < vocab_size <= MAX_VOCABULARY:
        raise ValueError(f"a vocabulary has from 1 to {MAX_VOCABULARY} ids")
    if len(ids) and not 0 <= ids.min() <= ids.max() < vocab_size:
        raise ValueError(f"ids must be from 0 to {vocab_size - 1}")
    n_lanes = min(max(len(ids) // _MIN_STEPS, 1), _MAX_LANES)
    padded = np.zeros(-(-len(ids) // n_lanes) * n_lanes, np.int32)
    padded[: len(ids)] = ids
    words = _encode(
        np.ascontiguousarray(padded.reshape(n_lanes, -1).T),
        _ContextMixer(vocab_size, n_lanes),
    )
    body = _HEADER.pack(
        MAGIC, VERSION, vocab_size, len(ids), n_lanes, _ids_checksum(ids)
    )
    body += words.astype("<u4").tobytes()
    return body + _CHECKSUM.pack(zlib.crc32(body))


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block to token ids, verifying the checksums of both its bytes and the ids."""
    body = block[: -_CHECKSUM.size]
    checksum = block[-_CHECKSUM.size :]
    if len(body) < _HEADER.size or checksum != _CHECKSUM.pack(zlib.crc32(body)):
        raise CorruptBlockError("the block's bytes do not have their checksum")
    magic, version, vocab_size, n_ids, n_lanes, ids_checksum = _HEADER.unpack_from(body)
    if (magic, version) != (MAGIC, VERSION):
        raise CorruptBlockError(f"not a token block of version {VERSION}")
    words = np.frombuffer(body, "<u4", offset=_HEADER.size).astype(np.uint64)
    ids = _decode(
        words, -(-n_ids // n_lanes), _ContextMixer(vocab_size, n_lanes)
    ).T.ravel()[:n_ids]
    if _ids_checksum(ids) != ids_checksum:
        raise CorruptBlockError("the decoded ids do not have their checksum")
    return ids


def _ids_checksum(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<i4"))


class _ContextPredictor:
    """Stores a predicted id and a confidence from 0 to 3 per context, packed into one integer.

    A hit increments the confidence and a miss decrements it. A miss at zero replaces the id.
    """

    def __init__(self, n_contexts: int, n_lanes: int):
        self._table = np.zeros(n_contexts, np.int32)
        self.look_up(np.zeros(n_lanes, np.intp))

    def look_up(self, contexts: np.ndarray) -> None:
        self._contexts = contexts
        self._entries = self._table.take(contexts)
        self.guess, self.confidence = self._entries >> 2, self._entries & 3

    def learn(self, ids: np.ndarray, hit: np.ndarray) -> None:
        miss, zero_confidence = ~hit, self.confidence == 0
        entries = self._entries + (hit & (self.confidence < 3))
        entries -= miss & ~zero_confidence
        entries += zero_confidence * (ids - self.guess << 2)
        # When several lanes share a context, the last lane's entry overwrites the others.
        self._table[self._contexts] = entries


class _ContextMixer:
    """Represents the mixture distribution of each lane's next id as contiguous integer intervals.

    An id's interval consists of its weighted order-0 frequency, followed by the order-1 and order-2
    probability masses, each included only if that model predicts the id.
    """

    def __init__(self, vocab_size: int, n_lanes: int):
        self.lanes = n_lanes
        self._counts = np.ones(vocab_size, np.int64)
        self._outcomes = np.tile([8, 1, 1, 0], (_STATES, 1))
        self._first = _ContextPredictor(vocab_size, n_lanes)
        self._second = _ContextPredictor(1 << _PAIR_BITS, n_lanes)
        self._last_ids = np.zeros(n_lanes, np.uint32)
        self._new_ids, self._new_outcomes = [], []
        self._steps = 0
        self._rescale()
        self._weigh()

    def id_at(self, points: np.ndarray) -> np.ndarray:
        """Return the id whose interval contains each point."""
        if self._id_of_slot is None:
            ids = np.arange(
                len(self._counts), dtype=np.min_scalar_type(len(self._counts))
            )
            self._id_of_slot = np.repeat(ids, self._frequencies)
        order1_pred = self._first.guess
        order2_pred = self._second.guess
        order1_start = self._weight * self._ends.take(
            order1_pred
        ) + self._second_mass * (order2_pred < order1_pred)
        order2_start = self._weight * self._ends.take(
            order2_pred
        ) + self._first_mass * (order1_pred <= order2_pred)
        # Subtracting the predicted mass up to a point maps it into the same id's order-0 interval.
        point_ends = points + 1
        points = points - np.minimum(
            np.maximum(point_ends - order1_start, 0), self._first_mass
        )
        points -= np.minimum(
            np.maximum(point_ends - order2_start, 0), self._second_mass
        )
        return self._id_of_slot.take(points // self._weight, mode="clip").astype(
            np.int32
        )

    def advance(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute the start and width of each id's interval, then update the models with the ids."""
        indices = ids.astype(np.intp)
        order1_pred = self._first.guess
        order2_pred = self._second.guess
        order1_hit = order1_pred == ids
        order2_hit = order2_pred == ids
        start = self._weight * self._starts.take(indices)
        start += self._first_mass * (order1_pred < ids) + self._second_mass * (
            order2_pred < ids
        )
        width = self._weight * self._frequencies.take(indices)
        width += self._first_mass * order1_hit + self._second_mass * order2_hit

        self._first.learn(ids, order1_hit)
        self._second.learn(ids, order2_hit)
        self._new_ids.append(ids)
        self._new_outcomes.append((self._state * 2 + order2_hit) * 2 + order1_hit)
        self._steps += 1
        if self._steps.bit_count() == 1 or self._steps % _REFRESH_STEPS == 0:
            self._count()
            self._rescale()

        pair_hashes = (
            self._last_ids * _HASH_FACTORS[0] + ids.view(np.uint32)
        ) * _HASH_FACTORS[1]
        self._last_ids = ids.view(np.uint32)
        self._first.look_up(indices)
        self._second.look_up(
            (pair_hashes >> np.uint32(32 - _PAIR_BITS)).astype(np.intp)
        )
        self._weigh()
        return start.astype(np.uint64), width.astype(np.uint64)

    def _weigh(self) -> None:
        order1, order2 = self._first, self._second
        self._state = (order1.confidence * 4 + order2.confidence) * 2 + (
            order1.guess == order2.guess
        )
        packed_weights = self._shares.take(self._state)
        order1_weight = packed_weights & 0xFFFF
        order2_weight = packed_weights >> 16
        self._weight = (1 << _WEIGHT_BITS) - order1_weight - order2_weight
        self._first_mass = order1_weight << _FREQUENCY_BITS
        self._second_mass = order2_weight << _FREQUENCY_BITS

    def _count(self) -> None:
        id_counts = np.bincount(
            np.concatenate(self._new_ids), minlength=len(self._counts)
        )
        outcomes = np.bincount(
            np.concatenate(self._new_outcomes), minlength=self._outcomes.size
        )
        self._counts += _FREQUENCY_INCREMENT * id_counts
        self._outcomes += outcomes.reshape(self._outcomes.shape)
        self._new_ids, self._new_outcomes = [], []

    def _rescale(self) -> None:
        """Rescale frequencies and weights, keeping order 0 nonzero so any id can be encoded."""
        spare_slots = (1 << _FREQUENCY_BITS) - len(self._counts)
        self._frequencies = (
            1 + self._counts * spare_slots // self._counts.sum()
        ).astype(np.int32)
        self._ends = np.cumsum(self._frequencies, dtype=np.int32)
        self._starts = self._ends - self._frequencies
        self._id_of_slot = None

        _, order1_only, order2_only, both = self._outcomes.T
        hits = np.array([order1_only, order2_only + both])
        order1_weight, order2_weight = (
            hits * ((1 << _WEIGHT_BITS) - 1) // self._outcomes.sum(axis=1)
        )
        self._shares = (order1_weight | order2_weight << 16).astype(np.int32)


def _encode(ids_by_step: np.ndarray, mixer: _ContextMixer) -> np.ndarray:
    low = np.zeros(mixer.lanes, np.uint64)
    span = np.full(mixer.lanes, _FULL_RANGE)
    overflowed = np.zeros(mixer.lanes, bool)
    shifts = []
    for ids in ids_by_step:
        start, width = mixer.advance(ids)
        unit = span >> _SCALE_BITS
        start *= unit
        low += start
        overflowed |= low < start
        span = unit * width
        renorm_lanes = np.flatnonzero(span < _WORD)
        renorm_low = low[renorm_lanes]
        shifts.append(
            (renorm_lanes, renorm_low >> _WORD_BITS, overflowed[renorm_lanes])
        )
        low[renorm_lanes], overflowed[renorm_lanes] = renorm_low << _WORD_BITS, False
        span[renorm_lanes] <<= _WORD_BITS

    # Propagate carries in reverse order. The decoder reads two words ahead of the encoder.
    next_word = low >> _WORD_BITS
    word_after = low % _WORD
    carry, words = overflowed, []
    for renorm_lanes, word, prev_carry in reversed(shifts):
        words.append(word_after[renorm_lanes])
        word += carry[renorm_lanes]
        word_after[renorm_lanes], next_word[renorm_lanes] = (
            next_word[renorm_lanes],
            word,
        )
        carry[renorm_lanes] = prev_carry | (word == _WORD)
    return np.concatenate([next_word, word_after, *reversed(words)])


def _decode(words: np.ndarray, n_steps: int, mixer: _ContextMixer) -> np.ndarray:
    n_lanes, read_pos = mixer.lanes, 2 * mixer.lanes
    code = words[:n_lanes] << _WORD_BITS | words[n_lanes:read_pos]
    span = np.full(n_lanes, _FULL_RANGE)
    ids_by_step = np.empty((n_steps, n_lanes), np.int32)
    for ids in ids_by_step:
        unit = span >> _SCALE_BITS
        ids[:] = mixer.id_at((code // unit).astype(np.int32))
        start, width = mixer.advance(ids)
        start *= unit
        code -= start
        span = unit * width
        renorm_lanes = np.flatnonzero(span < _WORD)
        code[renorm_lanes] = (
            code[renorm_lanes] << _WORD_BITS
            | words[read_pos : read_pos + len(renorm_lanes)]
        )
        span[renorm_lanes] <<= _WORD_BITS
        read_pos += len(renorm_lanes)
    return ids_by_step
