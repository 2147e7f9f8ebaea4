"""Array helpers for the steps that run on Arrow batches inside a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays are some tens of times larger than the text that they are made from.
SLICE_BYTES = 1 << 20

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``limit`` bytes or items in a column."""
    for batch in batches:
        values = batch[column]
        measure = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        sizes = measure(values).fill_null(0).to_numpy()
        bins = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
        starts = np.flatnonzero(np.diff(bins, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """The rows of a batch."""
    return zip(*(column.to_pylist() for column in batch.columns))


def rows_to_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """A batch of the rows, which may be none."""
    columns = list(zip(*rows)) or [()] * len(schema)
    arrays = [pa.array(values, field.type) for values, field in zip(columns, schema)]
    return pa.record_batch(arrays, schema=schema)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offsets between them. Null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Where each of consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each of the ranges, one after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """The values cut into lists at the offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """The finaliser of SplitMix64: each bit of a value changes half of the result's bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(texts: pa.Array, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each run of bytes between separators, and the offsets between texts."""
    data, offsets = text_bytes(texts)
    is_letter = bytes(value not in separators for value in range(256))
    inside = np.frombuffer(data.tobytes().translate(is_letter), bool)
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = inside[:-1] & inside[1:]
    joined[offsets] = False
    starts = np.flatnonzero(inside & ~joined[:-1])
    sizes = np.flatnonzero(inside & ~joined[1:]) + 1 - starts
    return _hash_ranges(data, starts, sizes), np.searchsorted(starts, offsets)


def _hash_ranges(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash ranges eight bytes at a time. Most words need no more than the first step."""
    eights = np.ndarray(len(data), "<u8", data.tobytes() + bytes(8), strides=1)
    hashes = mix64(eights[starts] & _LOW_BYTES[np.minimum(sizes, 8)])
    long = np.flatnonzero(sizes > 8)
    if len(long):
        steps = (sizes[long] - 1) // 8
        owner = np.repeat(long, steps)
        skip = 8 * concat_ranges(np.ones_like(steps), steps)
        parts = (
            eights[starts[owner] + skip]
            & _LOW_BYTES[np.minimum(sizes[owner] - skip, 8)]
        )
        parts = mix64(mix64(parts) + skip.view(np.uint64))
        hashes[long] += np.add.reduceat(parts, sizes_to_offsets(steps)[:-1])
    return hashes + sizes.view(np.uint64) * GOLDEN_RATIO
