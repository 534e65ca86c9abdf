"""Bounded samples of labelled documents, and features kept as flat arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentlens.llm.batches import text_parts
from incidentlens.llm.storage import match_ids, save

# About so many labelled documents are drawn to fit a model, at any data size.
SAMPLE_DOCS = 10_000


def fold(id_col: str, folds: int) -> Column:
    """Fold of a document: the CRC-32 of its id, written as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds))


def draw(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` of ``rows``, chosen by the hash of ``key``; all when there are fewer."""
    share = min(1.0, size / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < F.lit(int(share * (1 << 30))))


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, usable: Column, size: int) -> DataFrame:
    """``text, label`` of about ``size`` documents whose label is 0 or 1 and
    ``usable``.  Both tables name documents by ``doc_id``."""
    known = labels.where(usable & F.col(label_col).isin(0, 1)).groupBy("doc_id").agg(F.max(label_col).alias("label"))
    return match_ids(docs.select("doc_id", "text"), save(draw(known, "doc_id", size), "sample"), "doc_id", "inner").select("text", "label")


def collect_features(texts: DataFrame, features: Callable[[list], Iterator[list[np.ndarray]]]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Labels of the sampled ``texts`` and their features, computed in tasks.

    ``features`` yields for each text a list of integer arrays, which come
    back as one array per text and place in the list.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches, "text"):
            packed = [[a.astype(np.int32).tobytes() for a in arrays] for arrays in features(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(packed, pa.list_(pa.binary()))], names=["label", "features"])

    rows = texts.select("text", F.col("label").cast("int").alias("label")).mapInArrow(extract, "label int, features array<binary>").toArrow()
    rows = sorted(zip(rows["label"].to_pylist(), rows["features"].to_pylist()))  # the same order in every run
    labels = np.array([label for label, _ in rows], np.float64)
    return labels, [[np.frombuffer(a, np.int32) for a in arrays] for _, arrays in rows]
