"""Convert between Arrow data and flat NumPy arrays with offsets, and rebatch to fit Python worker memory."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 4 << 20


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each segment. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split `sizes` into consecutive slices, each summing to at most `target_size` plus its last element."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def slice_texts_by_bytes(
    texts: pa.Array, target_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Return slices of about `target_bytes` each, without splitting any text."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), target_bytes)


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split `batches` so that each has about `target_bytes` in its `text` column."""
    return (
        batch[span]
        for batch in batches
        for span in slice_texts_by_bytes(batch["text"], target_bytes)
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of complete groups with their group offsets. Input must be sorted by a non-null `key`."""
    remainder = None
    for batch in filter(len, batches):
        batch = (
            batch
            if remainder is None
            else pa.Table.from_batches([remainder, batch])
            .combine_chunks()
            .to_batches()[0]
        )
        starts = np.unique(batch[key].to_numpy(), return_index=True)[1]
        if len(starts) > 1:
            yield batch[: starts[-1]], starts
        remainder = batch[starts[-1] :]
    if remainder is not None:
        yield remainder, lengths_to_offsets([len(remainder)])


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of `texts`, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened numeric values and offsets of `lists`."""
    offsets = lists.offsets.to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), offsets - offsets[0]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_text_array(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow string or binary array from bytes and offsets."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def to_python_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def lookup_indices(keys: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each key in `value_set`, or -1 if it is not found."""
    return (
        pc.index_in(keys, value_set=value_set)
        .fill_null(-1)
        .to_numpy(zero_copy_only=False, writable=True)
    )
