"""How often hashed terms occur over a whole corpus, in a table of fixed size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The table is summed over all tasks in lines of this many slots.
COLUMNS = 64


def slot_counts(texts: DataFrame, count: Callable[[pa.Array], Iterator[np.ndarray]], bits: int) -> np.ndarray:
    """Sums of ``2**bits`` slots over the only column of ``texts``.

    ``count`` yields arrays of slot numbers for a batch of the column; each
    number counts once.  A task sends one table, however much it has read.
    """
    names = [f"n{k}" for k in range(COLUMNS)]

    def table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << bits, np.int64)
        for batch in batches:
            for slots in count(batch.column(0)):
                if len(slots) * 8 < len(total):
                    np.add.at(total, slots, 1)
                else:
                    total += np.bincount(slots, minlength=len(total))
        lines = total.reshape(-1, COLUMNS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(lines))), *(pa.array(lines[:, k]) for k in range(COLUMNS))], names=["line", *names])

    counted = texts.mapInArrow(table, ", ".join(f"{name} long" for name in ["line", *names]))
    summed = counted.groupBy("line").agg(*[F.sum(name).alias(name) for name in names]).toArrow()
    out = np.zeros(((1 << bits) // COLUMNS, COLUMNS), np.int64)
    for k, name in enumerate(names):
        out[summed["line"].to_numpy(), k] = summed[name].to_numpy()
    return out.ravel()


def often(counts: np.ndarray, least: int) -> np.ndarray:
    """The slots that hold ``least`` more than chance puts into any of them."""
    return counts > counts.mean() + 6 * np.sqrt(counts.mean()) + least
