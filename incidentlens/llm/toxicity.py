"""Toxic documents and the sentences that make them so.

Labels say only whether a document is toxic.  A document is a bag of
sentences: each has its own probability, and the document's is that of at
least one toxic sentence (noisy-or).  Fitting the document labels through
this rule teaches the model which sentences offend.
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
from incidentlens.llm.words import Words, alnum_table, ranges_hash, split_words

BITS = 22
# Offensive words are inflected, so each word also counts by its first letters.
STEM = 4
THRESHOLD = 0.3
# Words seen in fewer sampled documents tell nothing and keep a weight of zero.
MIN_DOCS = 4
EPOCHS = 12
BATCH_DOCS = 64
RATE = 1.0


class Model(NamedTuple):
    """Weight of each hashed word or stem, and the bias of a sentence."""

    weights: np.ndarray
    bias: float


def _sentences(words: Words) -> np.ndarray:
    """First word of every sentence; one ends with ``.``, ``!``, ``?``, a line or its text."""
    ends = np.zeros(0x80, np.int64)
    ends[[ord(c) for c in ".!?\n"]] = 1
    passed = np.cumsum(ends[np.minimum(words.codes, 0x7F)])[words.first]
    new = np.ones(len(passed), bool)
    new[1:] = passed[1:] != passed[:-1]
    new[words.offsets[:-1][words.offsets[:-1] < len(passed)]] = True
    return np.flatnonzero(new)


def _slots(words: Words) -> np.ndarray:
    """Two slots for each word: its own and its stem's.  A word that repeats
    the one before it gets slot 0, which has no weight."""
    stems = ranges_hash(words.codes, words.first, np.minimum(words.last, words.first + STEM)) + np.uint64(1)
    slots = (np.stack([words.hashes, stems], axis=1) >> np.uint64(64 - BITS)).astype(np.int64)
    slots[1:][words.hashes[1:] == words.hashes[:-1]] = 0
    return slots.ravel()


def sentence_features(texts: list) -> Iterator[list[np.ndarray]]:
    for words in split_words(texts, alnum_table()):
        slots, starts = _slots(words), _sentences(words)
        for lo, hi in zip(words.offsets[:-1], words.offsets[1:]):
            yield [slots[2 * lo : 2 * hi], 2 * (starts[np.searchsorted(starts, lo) : np.searchsorted(starts, hi)] - lo)]


def fit(labels: np.ndarray, docs: list[list[np.ndarray]]) -> Model:
    """Minimises the log loss of the document labels by AdaGrad steps."""
    weights, bias = np.zeros(1 << BITS), -6.0
    seen = np.zeros(1 << BITS, np.int64)
    for slots, _ in docs:
        seen[np.unique(slots)] += 1
    used = seen >= MIN_DOCS
    used[0] = False
    squares, bias_squares = np.full(1 << BITS, 1e-2), 1.0
    order = np.random.default_rng(0)
    whole = [k for k, (slots, _) in enumerate(docs) if len(slots)]
    for _ in range(EPOCHS):
        for batch in np.array_split(order.permutation(whole), max(1, len(whole) // BATCH_DOCS)):
            if not len(batch):
                continue
            slots = np.concatenate([docs[k][0] for k in batch])
            sizes = np.cumsum([0, *(len(docs[k][0]) for k in batch)])
            starts = np.concatenate([docs[k][1] + at for k, at in zip(batch, sizes)])
            bags = np.searchsorted(starts, sizes[:-1])
            z = np.add.reduceat(weights[slots], starts) + bias
            # log of the chance that no sentence is toxic
            clean = np.minimum(np.add.reduceat(-np.logaddexp(0, z), bags), -1e-12)
            pull = np.where(labels[batch] == 1, -np.exp(clean) / -np.expm1(clean), 1.0)
            slope = np.repeat(pull, np.diff([*bags, len(starts)])) * np.exp(-np.logaddexp(0, -z))
            words = np.repeat(slope, np.diff([*starts, len(slots)]))
            touched, place = np.unique(slots, return_inverse=True)
            step = np.bincount(place, words) * used[touched] / len(batch)
            squares[touched] += step**2
            weights[touched] -= RATE * step / np.sqrt(squares[touched])
            change = slope.sum() / len(batch)
            bias_squares += change**2
            bias -= RATE * change / np.sqrt(bias_squares)
    return Model(weights.astype(np.float32), float(bias))


def toxic_scores(texts: list, model: Model) -> Iterator[tuple[np.ndarray, list[str | None]]]:
    """For chunks of the texts: their scores, and of each its worst sentence."""
    for words in split_words(texts, alnum_table()):
        starts = _sentences(words)
        bags = np.searchsorted(starts, words.offsets)
        z = np.add.reduceat(model.weights[_slots(words)], 2 * starts).astype(np.float64) + model.bias if len(starts) else np.zeros(0)
        clean = np.concatenate([[0], np.cumsum(-np.logaddexp(0, z))])
        scores = -np.expm1(np.minimum(clean[bags[1:]] - clean[bags[:-1]], 0))
        worst: list[str | None] = [None] * len(scores)
        for k in np.flatnonzero(scores >= THRESHOLD):
            top = bags[k] + int(z[bags[k] : bags[k + 1]].argmax())
            last = starts[top + 1] if top + 1 < bags[k + 1] else words.offsets[k + 1]
            begin, end = words.first[starts[top]] - words.bounds[k], words.last[last - 1] - words.bounds[k]
            worst[k] = (texts[words.row + k] or "")[begin:end]
        yield scores, worst


def train(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Model:
    """Fits the model to a sample of labelled documents outside the held-out fold 2 of 4."""
    texts = labelled_texts(docs, labels, "toxic", fold("doc_id", 4) != 2, sample_docs)
    return fit(*collect_features(texts, sentence_features))


def score_documents(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, score, worst_sentence`` for every row.

    The score is the probability that some sentence is toxic: 0 for a null
    text or one without words.  The worst sentence is named where the score
    reaches the threshold and is null elsewhere.  Other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches, "text"):
            found = list(toxic_scores(batch.column("text").to_pylist(), model))
            scores = pa.array(np.concatenate([s for s, _ in found]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), scores, pa.array(sum((w for _, w in found), []), pa.string())], names=["id", "score", "worst"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(score, "id long, score double, worst string").toDF(id_col, "score", "worst_sentence")


def drop_toxic(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, unchanged, whose score is below the threshold."""
    place = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches, place):
            yield batch.filter(pa.array(np.concatenate([s for s, _ in toxic_scores(batch.column(place).to_pylist(), model)]) < THRESHOLD))

    return docs.mapInArrow(keep, docs.schema)


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity, and the sentence that it rests on."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_documents(docs, model).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "worst_sentence"
    )
