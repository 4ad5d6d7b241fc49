"""Arrow batches cut by size, so that long texts do not add up in a worker's memory."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def byte_slices(batch: pa.RecordBatch, column: str, limit: int = 1 << 20, rows: int = 1024
                ) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` of at most ``rows`` rows and ``limit`` bytes in ``column``; a longer value has its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends, first = np.cumsum(sizes, dtype=np.int64), 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = int(np.searchsorted(ends, before + limit, side="right"))
        last = min(max(last, first + 1), first + rows)
        yield batch.slice(first, last - first)
        first = last


def release_memory() -> None:
    """Give freed memory back to the machine, which a reused worker would hold through later jobs."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim:
        trim(0)
