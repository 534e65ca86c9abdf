"""Quality of documents: logistic regression on hashed word n-grams.

The weights are learned one document at a time with follow-the-regularised-
leader updates, which keep weights at exactly zero until their evidence
outweighs the L1 penalty.  A score is a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.llm.batches import text_parts
from incidentlens.llm.training import SAMPLE_DOCS, collect_features, fold, labelled_texts
from incidentlens.llm.words import ngrams, split_words, symbol_table

BITS = 20
THRESHOLD = 0.7
EPOCHS = 4
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.05, 0.1
# Features are shares of a document's n-grams, scaled to the size of a bias of 1.
SCALE = 10.0


class Model(NamedTuple):
    weights: np.ndarray
    bias: float


def ngram_slots(texts: list) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For chunks of texts: slots of their words and word pairs, and where each text's begin.

    Symbols count as words of their own, pairs don't cross texts, and a pair of
    the same word is one feature, whatever the word.
    """
    for words in split_words(texts, symbol_table()):
        pairs = np.append(ngrams(words.hashes, 2), np.uint64(0))[: len(words.hashes)]
        pairs[:-1][words.hashes[1:] == words.hashes[:-1]] = 1
        both = np.stack([words.hashes, pairs], axis=1)
        ends = words.offsets[1:][np.diff(words.offsets) > 0] - 1
        # The last word of a text has no pair and counts twice instead.
        both[ends, 1] = both[ends, 0]
        yield (both.ravel() >> np.uint64(64 - BITS)).astype(np.int64), 2 * words.offsets


def document_features(texts: list) -> Iterator[list[np.ndarray]]:
    for slots, offsets in ngram_slots(texts):
        for lo, hi in zip(offsets[:-1], offsets[1:]):
            yield list(np.unique(slots[lo:hi], return_counts=True))


def fit(labels: np.ndarray, docs: list[list[np.ndarray]]) -> Model:
    """Follow-the-regularised-leader over the documents in a fixed random order."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    rows = [(np.append(s, 1 << BITS), np.append(c * (SCALE / max(1, c.sum())), 1.0)) for s, c in docs]

    def weights(slots) -> np.ndarray:
        pull = z[slots]
        return np.where(np.abs(pull) <= L1, 0, (np.sign(pull) * L1 - pull) / ((BETA + np.sqrt(n[slots])) / ALPHA + L2))

    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for k in order.permutation(len(rows)):
            slots, values = rows[k]
            w = weights(slots)
            gradient = (1 / (1 + np.exp(-(w @ values))) - labels[k]) * values
            seen = n[slots]
            z[slots] += gradient - (np.sqrt(seen + gradient**2) - np.sqrt(seen)) / ALPHA * w
            n[slots] = seen + gradient**2
    w = weights(slice(None))
    return Model(w[:-1].astype(np.float32), float(w[-1]))


def quality_scores(texts: list, model: Model) -> np.ndarray:
    scores = [np.zeros(0)]
    for slots, offsets in ngram_slots(texts):
        sums = np.concatenate([[0], np.cumsum(model.weights[slots], dtype=np.float64)])
        z = SCALE * (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(1, np.diff(offsets)) + model.bias
        scores.append(1 / (1 + np.exp(-z)))
    return np.concatenate(scores)


def train(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Model:
    """Fits the model to a sample of labelled documents outside the held-out fold 2 of 4."""
    texts = labelled_texts(docs, labels, "quality", fold("doc_id", 4) != 2, sample_docs)
    return fit(*collect_features(texts, document_features))


def score_documents(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, score`` for every row: the probability of good quality.

    A null text, or one without words, gets the score of the model's bias.
    Other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches, "text"):
            scores = quality_scores(batch.column("text").to_pylist(), model)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores)], names=["id", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(score, "id long, score double").toDF(id_col, "score")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality, learned from the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_documents(docs, model).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
