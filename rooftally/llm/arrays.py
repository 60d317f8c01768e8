"""NumPy and Arrow helpers that run on executors. Text is processed in slices to bound memory use."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 2 * 2**20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection where each bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_part_ids(sizes: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges defined by ``starts``, ``sizes`` and ``step``."""
    offsets = sizes_to_bounds(sizes)
    return (
        np.repeat(starts - offsets[:-1] * step, sizes) + np.arange(offsets[-1]) * step
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and each that differs from its predecessor."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return their sorted starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets that delimit each value."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of ``flatten``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Split ``values`` into one list per pair of consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        list(map(pa.array, fields.values())), list(fields)
    )


def slice_by_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Return row slices of about ``size`` bytes of text each. Oversized values are never split."""
    starts = sizes_to_bounds(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    split_indices = np.flatnonzero(np.diff(starts // size)) + 1
    return [slice(*pair) for pair in pairwise([0, *split_indices.tolist(), len(texts)])]


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``size`` bytes in ``column``."""
    for batch in batches:
        if batch.num_rows:
            yield from (
                batch[row_slice] for row_slice in slice_by_bytes(batch[column], size)
            )


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, size: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to slices of a text column and any extra columns."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = slice_by_bytes(columns[0], size)
        return pa.concat_arrays(
            [func(*(c[row_slice] for c in columns)) for row_slice in slices]
        )

    return arrow_udf(apply_in_slices, return_type)
