"""Running a function over the Arrow batches of a frame's partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

SLICE_BYTES = 8 << 20


def slices(batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of about `limit` bytes, so that work on a piece stays
    small however long single texts are. A longer row is a piece of its own."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * limit / max(1, batch.nbytes)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
        del batch  # before the next one is read
    # The process waits for further tasks and would keep what it has freed.
    pa.default_memory_pool().release_unused()


def texts(column: pa.Array) -> Iterator[bytes]:
    """UTF-8 bytes of each text, null counting as empty."""
    return (value.encode() if value else b"" for value in column.to_pylist())


def map_slices(
    df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str, limit: int = SLICE_BYTES
) -> DataFrame:
    """`work` on every slice, of about `limit` bytes, of every partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(work, slices(batches, limit))

    return df.mapInArrow(run, schema)
