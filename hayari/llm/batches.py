"""Helpers for processing Arrow batches of texts inside a task with bounded memory."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2**20


def chunk_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return (start, end) bounds of chunks that may exceed `limit` by less than their last item."""
    starts = run_starts((np.cumsum(sizes) - sizes) // limit).tolist()
    return zip(starts, [*starts[1:], len(sizes)])


def iter_text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `limit` bytes. The texts must not be null."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    return (texts[start:end] for start, end in chunk_bounds(sizes, limit))


def iter_document_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about `limit` bytes in the `text` column."""
    for batch in batches:
        start = 0
        for texts in iter_text_chunks(batch["text"], limit):
            yield batch.slice(start, len(texts))
            start += len(texts)
    release_memory()


def release_memory() -> None:
    """Release unused memory from Arrow's pool, as a Python worker outlives its task."""
    pa.default_memory_pool().release_unused()


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text."""
    return texts.cast(pa.large_binary()).to_pylist()


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets. This is the inverse of `flatten_to_bytes`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the slices of `values` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each pair into one array."""
    indices = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    indices += np.arange(len(indices))
    return indices


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_first)
