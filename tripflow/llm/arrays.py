"""NumPy views of Arrow columns, and array helpers shared by the operators' tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
TERMINATOR = 0xFF  # Never occurs in valid UTF-8


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    column: str,
    max_bytes: int = CHUNK_BYTES,
    max_rows: int = 4096,
) -> Iterator[pa.RecordBatch]:
    """Yield all rows in chunks holding about `max_bytes` of `column` each. An oversized value gets its own chunk."""
    for batch in batches:
        values = batch.column(column)
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        offsets = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())
        start = 0
        while start < batch.num_rows:
            rows_within_limit = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            num_rows = int(np.clip(rows_within_limit, 1, max_rows))
            yield batch.slice(start, num_rows)
            start += num_rows


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and their offsets. Nulls are treated as empty strings."""
    code_points = np.frombuffer(
        to_byte_buffer(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return code_points, lengths_to_offsets(
        pc.utf8_length(texts).fill_null(0).to_numpy()
    )


def to_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated bytes with TERMINATOR after each text, the start indices, and the terminator indices."""
    data, offsets = to_byte_buffer(texts)
    shift = np.arange(len(texts))
    return (
        np.insert(data, offsets[1:], TERMINATOR),
        offsets[:-1] + shift,
        offsets[1:] + shift,
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from `data` split at `offsets`, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened list elements and the list offsets. Nulls are treated as empty lists."""
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[offsets])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any column differs from the previous row, including index 0."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)
