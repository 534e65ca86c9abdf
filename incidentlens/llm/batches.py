"""Arrow batches in parts of bounded size, whatever the lengths of their texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at a time, in bytes; a longer text forms a part of its own.
PART_BYTES = 4 << 20


def text_parts(batches: Iterable[pa.RecordBatch], column: str | int) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in order, cut by the bytes of the text ``column``.

    Spark fills batches by their number of rows, so one of long texts can be
    many times larger than others.
    """
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            done = int(ends[at - 1]) if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, done + PART_BYTES, "right")))
            yield batch.slice(at, stop - at)
            at = stop
