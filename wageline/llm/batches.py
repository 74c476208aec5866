"""Arrow batches cut by bytes, so that a task's memory follows a bound and not its longest rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes that one step of an Arrow function handles at once.
STEP_BYTES = 8 << 20


def by_bytes(batches: Iterable[pa.RecordBatch], column: str,
             limit: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of each batch whose ``column`` holds about ``limit`` bytes; a longer row stands alone."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        start = held = 0
        for row, size in enumerate(sizes.tolist()):
            if held and held + size > limit:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        yield batch.slice(start)


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """The column as Python strings, null as the empty string."""
    return [x or "" for x in batch.column(column).to_pylist()]


def with_columns(batch: pa.RecordBatch, keep: list[str], **new: pa.Array) -> pa.RecordBatch:
    """The kept columns of ``batch`` followed by new ones."""
    return pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *new.values()],
                                      names=[*keep, *new])
