"""Language of documents: known words first, then ever shorter character n-grams.

A word seen in the labelled texts counts by its log frequency in each
language.  An unseen word is judged by its character 4-grams; when none of
them is known either, by its 3-grams, and so on down to single letters.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.llm.batches import text_parts
from incidentlens.llm.storage import match_ids, save
from incidentlens.llm.training import SAMPLE_DOCS, draw, fold
from incidentlens.llm.words import Words, letter_table, ranges_hash, split_words

UNDETERMINED = "und"
# Longest character n-gram.
LONGEST = 4
# Words and n-grams seen less often in the sample count as unseen.
MIN_SEEN = 3
SMOOTHING = 0.5
# Documents whose language is less likely than this count as mixed or unknown.
LEAST_SCORE = 0.5


class Table(NamedTuple):
    """Log frequencies of hashed terms (sorted) in each language."""

    terms: np.ndarray
    logs: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Row of each hash in ``logs``; the last row, all zero, for unknown ones."""
        if not len(self.terms):
            return np.zeros(len(hashes), np.int64)
        rows = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        return np.where(self.terms[rows] == hashes, rows, len(self.terms))


class Model(NamedTuple):
    languages: list[str]
    words: Table
    grams: list[Table]


def _table(hashes: np.ndarray, counts: np.ndarray) -> Table:
    often = counts.sum(axis=1) >= MIN_SEEN
    hashes, counts = hashes[often], counts[often]
    share = (counts + SMOOTHING) / (counts.sum(axis=0) + SMOOTHING * (len(counts) + 1))
    return Table(hashes, np.concatenate([np.log(share), np.zeros((1, counts.shape[1]))]).astype(np.float32))


def _grams(words: Words, chosen: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``chosen`` words' character ``n``-grams: hashes, and each one's word."""
    sizes = np.maximum(0, words.last[chosen] - words.first[chosen] - n + 1)
    word = np.repeat(chosen, sizes)
    starts = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + words.first[word]
    return ranges_hash(words.codes, starts, starts + n), word


def _term_counts(texts: DataFrame, languages: list[str]) -> tuple[np.ndarray, ...]:
    """``n, hash, counts by language`` of the texts' words (n = 0) and n-grams."""
    codes = {name: k for k, name in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for batch in text_parts(batches, "text"):
            lang = np.array([codes[name] for name in batch.column("lang").to_pylist()], np.int64)
            for words in split_words(batch.column("text").to_pylist(), letters):
                text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.offsets))
                of_word = lang[words.row + text]
                for n in range(LONGEST + 1):
                    hashes, owner = _grams(words, np.arange(len(text)), n) if n else (words.hashes, np.arange(len(text)))
                    terms, place = np.unique(hashes, return_inverse=True)
                    counts = np.bincount(place * len(languages) + of_word[owner])
                    some = np.flatnonzero(counts)
                    term, name = np.divmod(some, len(languages))
                    columns = [pa.array(c) for c in (np.full(len(some), n, np.int32), terms.view(np.int64)[term], name, counts[some])]
                    yield pa.RecordBatch.from_arrays(columns, names=["n", "hash", "lang", "seen"])

    found = texts.mapInArrow(count, "n int, hash long, lang long, seen long").groupBy("n", "hash", "lang").agg(F.sum("seen").alias("seen"))
    # Languages are counted apart, so rare terms are dropped on their sum over all of them.
    frequent = found.groupBy("n", "hash").agg(F.sum("seen").alias("total"), F.collect_list(F.struct("lang", "seen")).alias("by"))
    rows = frequent.where(F.col("total") >= MIN_SEEN).select("n", "hash", F.explode("by").alias("by")).select("n", "hash", "by.*").toArrow()
    return tuple(rows[c].to_numpy() for c in ("n", "hash", "lang", "seen"))


def train(docs: DataFrame, usable: Column | None = None, sample_docs: int = SAMPLE_DOCS) -> Model:
    """Counts the words and n-grams of a sample of the documents with a known ``lang``."""
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").where(F.lit(True) if usable is None else usable)
    ids = save(draw(known.select("doc_id").distinct(), "doc_id", sample_docs), "sample")
    texts = match_ids(known.select("doc_id", "text", "lang"), ids, "doc_id", "inner")
    languages = sorted(r["lang"] for r in texts.select("lang").distinct().collect())
    n, hashes, lang, seen = _term_counts(texts, languages)
    tables = []
    for k in range(LONGEST + 1):
        terms, place = np.unique(hashes[n == k].view(np.uint64), return_inverse=True)
        counts = np.zeros((len(terms), max(1, len(languages))))
        np.add.at(counts, (place, lang[n == k]), seen[n == k])
        tables.append(_table(terms, counts))
    return Model(languages, tables[0], tables[1:])


def predict(texts: list, model: Model, letters: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Language and its probability for every text."""
    names, scores = [], []
    for words in split_words(texts, letters):
        rows = model.words.find(words.hashes)
        logs = model.words.logs[rows]
        unseen = np.flatnonzero(rows == len(model.words.logs) - 1)
        for n in range(LONGEST, 0, -1):
            if not len(unseen):
                break
            table = model.grams[n - 1]
            hashes, word = _grams(words, unseen, n)
            rows = table.find(hashes)
            known = rows < len(table.logs) - 1
            rows, word = rows[known], word[known]
            judged, begins, counts = np.unique(word, return_index=True, return_counts=True)
            if len(judged):
                logs[judged] = np.add.reduceat(table.logs[rows], begins, axis=0) / counts[:, None]
                unseen = np.setdiff1d(unseen, judged, assume_unique=True)
        sums = np.concatenate([np.zeros((1, logs.shape[1])), np.cumsum(logs, axis=0, dtype=np.float64)])
        totals = sums[words.offsets[1:]] - sums[words.offsets[:-1]]
        best = totals.argmax(axis=1)
        chance = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        letter = np.concatenate([[0], np.cumsum(letter_table(marks=False)[words.codes], dtype=np.int64)])
        some = (letter[words.bounds[1:]] > letter[words.bounds[:-1]]) & bool(model.languages)
        names += [model.languages[b] if ok else UNDETERMINED for b, ok in zip(best, some)]
        scores.append(np.where(some, chance, 0.0))
    return names, np.concatenate([np.zeros(0), *scores])


def identify_languages(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, lang_pred, score`` for every row.

    A null text, or one without a letter, is undetermined (``und``) with a
    score of 0.  Of equally likely languages the first by name is taken.
    Other columns are ignored.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for batch in text_parts(batches, "text"):
            names, scores = predict(batch.column("text").to_pylist(), model, letters)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(names, pa.string()), pa.array(scores)], names=["id", "lang", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(identify, "id long, lang string, score double").toDF(id_col, "lang_pred", "score")


def keep_languages(
    docs: DataFrame, model: Model, languages: Collection[str] | None = None, least_score: float = LEAST_SCORE, text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs``, unchanged, in one of ``languages`` (by default all
    that the model knows), as far as its probability is ``least_score`` or more.

    A text without a letter has no language and goes.  A model that has
    learned nothing can't tell, so all rows stay.
    """
    if not model.languages:
        return docs
    place, wanted = docs.columns.index(text_col), set(model.languages if languages is None else languages)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for batch in text_parts(batches, place):
            names, scores = predict(batch.column(place).to_pylist(), model, letters)
            yield batch.filter(pa.array(np.isin(names, list(wanted)) & (scores >= least_score)))

    return docs.mapInArrow(keep, docs.schema)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from those with a known one."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train(docs, fold("doc_id", 5) != 0)
    return identify_languages(docs, model).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")
