"""Finds benchmark passages in training documents, small changes included.

Seeds are hashes of the words at fixed positions of a mask; the words between
them may differ.  Together the masks hit every window of 13 words in which up
to two are replaced.  Documents and benchmark texts are joined on their
seeds, and the words around each hit are then compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.llm.batches import text_parts
from incidentlens.llm.storage import save
from incidentlens.llm.words import Words, alnum_table, mix, split_words

# Words at the ones make a seed.
MASKS = ("11101011", "11001111")
SPAN = 8
# An overlap is a window of so many words with at most so many replaced.
WINDOW = 13
REPLACED = 2
_AROUND = WINDOW - SPAN
_CONTEXT = _AROUND + WINDOW
# Bits of the filter that documents' seeds pass before the join (512 KB).
_FILTER_BITS = 22

SEEDS = "id long, position long, seed long, context binary"


def _probes(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    low = np.uint64((1 << _FILTER_BITS) - 1)
    return (seeds & low).astype(np.int64), (seeds >> np.uint64(_FILTER_BITS) & low).astype(np.int64)


def _seeds(words: Words, wanted: np.ndarray | None) -> Iterator[tuple[np.ndarray, ...]]:
    """``text number, position, seed, words around`` for each mask."""
    counts = np.diff(words.offsets)
    text = np.repeat(np.arange(len(counts)), counts)
    starts = np.flatnonzero(np.arange(len(text)) + SPAN <= np.repeat(words.offsets[1:], counts))
    for number, mask in enumerate(MASKS):
        seeds = np.full(len(starts), number, np.uint64)
        for k in (k for k, used in enumerate(mask) if used == "1"):
            seeds = seeds * np.uint64(0x9E3779B97F4A7C15) + words.hashes[starts + k]
        seeds, at = mix(seeds), starts
        if wanted is not None:
            first, second = _probes(seeds)
            kept = wanted[first] & wanted[second]
            seeds, at = seeds[kept], at[kept]
        around = at[:, None] + np.arange(-_AROUND, WINDOW)
        inside = (around >= words.offsets[text[at]][:, None]) & (around < words.offsets[text[at] + 1][:, None])
        context = np.where(inside, words.hashes[np.clip(around, 0, len(text) - 1)], np.uint64(0))
        yield text[at], at - words.offsets[text[at]], seeds, context


def _seed_table(texts: DataFrame, wanted: np.ndarray | None = None) -> DataFrame:
    """Seeds of ``texts`` (``id, text``), all or only those the filter lets pass."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None if wanted is None else np.unpackbits(wanted).astype(bool)
        for batch in text_parts(batches, "text"):
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            for words in split_words(batch.column("text").to_pylist(), alnum_table()):
                for text, position, seeds, context in _seeds(words, bits):
                    columns = [
                        pa.array(ids[words.row + text], pa.int64()),
                        pa.array(position, pa.int64()),
                        pa.array(seeds.view(np.int64)),
                        pa.array([c.tobytes() for c in context], pa.binary()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, names=["id", "position", "seed", "context"])

    return texts.mapInArrow(find, SEEDS)


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    """A filter of fixed size that lets every seed of the table pass."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(1 << _FILTER_BITS, bool)
        for batch in batches:
            for slots in _probes(batch.column("seed").to_numpy().view(np.uint64)):
                bits[slots] = True
        yield pa.RecordBatch.from_pydict({"bits": [np.packbits(bits).tobytes()]})

    marked = seeds.select("seed").mapInArrow(mark, "bits binary").rdd.map(lambda r: np.frombuffer(bytes(r[0]), np.uint8))
    return marked.treeReduce(np.bitwise_or) if marked.getNumPartitions() else np.zeros(1 << _FILTER_BITS >> 3, np.uint8)


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        ours, theirs = (
            np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(-1, _CONTEXT) for c in ("context", "their_context")
        )
        # A window that reaches past the end of either text doesn't count.
        worth = np.where((ours == 0) | (theirs == 0), -WINDOW, ours == theirs)
        sums = np.cumsum(np.pad(worth, ((0, 0), (1, 0))), axis=1)
        matches = sums[:, WINDOW:] - sums[:, :-WINDOW]
        best = matches.argmax(axis=1)
        found = matches.max(axis=1) >= WINDOW - REPLACED
        start = batch.column("position").to_numpy() - _AROUND + best
        columns = [batch.column("id"), batch.column("item"), pa.array(start, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["id", "item", "start"]).filter(pa.array(found))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``id_col, item_col, first_word, last_word, windows``: one row per document
    and benchmark text that overlap, with the stretch of the document's words
    between their first and last common window and the number of windows found.

    A window is 13 words in a row of which at most two differ.  Words are
    compared without case and punctuation.  Null texts and texts of fewer words
    overlap with nothing.  Of equal benchmark texts, or equal passages of
    several, the smallest id is named.  Rows that repeat an id count as one
    document.  Other columns are ignored.
    """
    items = benchmark.groupBy(F.col(text_col).alias("text")).agg(F.min(F.col(item_col).cast("long")).alias("id"))
    index = _seed_table(items).groupBy("seed", F.col("context").alias("their_context")).agg(F.min("id").alias("item"))
    index = save(index, "benchmark_seeds")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    hits = _seed_table(rows, _seed_filter(index)).join(index, "seed").select("id", "position", "context", "item", "their_context")
    found = hits.mapInArrow(_overlaps, "id long, item long, start long")
    return found.groupBy(F.col("id").alias(id_col), F.col("item").alias(item_col)).agg(
        F.min("start").alias("first_word"), (F.max("start") + WINDOW - 1).alias("last_word"), F.countDistinct("start").alias("windows")
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return contaminated_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
