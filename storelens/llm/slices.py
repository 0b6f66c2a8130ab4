"""Arrow data in slices of even byte size, so a worker's memory doesn't follow the length of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 3_000_000


def _cuts(size: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of about ``SLICE_BYTES``, as (start, rows); a longer row is a run of its own."""
    ends, start = np.cumsum(size), 0
    while start < len(ends):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + SLICE_BYTES, "right")))
        yield start, stop - start
        start = stop


def _bytes(values: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.binary_length(values), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def even_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches cut by the bytes of all their strings."""
    for batch in batches:
        texts = [c for c in batch.columns if pa.types.is_string(c.type) or pa.types.is_large_string(c.type)]
        if batch.num_rows:
            yield from (batch.slice(start, n) for start, n in _cuts(sum(_bytes(c) for c in texts)))


def by_slices(work: Callable[[pa.Array], pa.Array], values: pa.Array, kind: pa.DataType) -> pa.Array:
    """The results of ``work`` on slices of a string column, as one array."""
    done = [work(values.slice(start, n)).cast(kind) for start, n in _cuts(_bytes(values))]
    return pa.concat_arrays(done) if done else pa.array([], kind)


def pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes."""
    return pa.compress(values.tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, size: int, kind: type) -> np.ndarray:
    """``size`` packed numbers again."""
    return np.frombuffer(pa.decompress(data, size * np.dtype(kind).itemsize, codec="zstd"), kind)


def pack_planes(values: np.ndarray) -> bytes:
    """As :func:`pack`, with the first bytes of all numbers together, then the second ones and so on, which compresses better."""
    return pack(values.view(np.uint8).reshape(-1, values.itemsize).T)


def unpack_planes(data: bytes, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return unpack(data, size * width, np.uint8).reshape(width, size).T.copy().view(kind).reshape(size)
