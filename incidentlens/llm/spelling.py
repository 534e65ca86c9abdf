"""Spelling variants: words one edit apart, and the form most texts use.

Every word is marked with a terminator and written in all its rotations, so
that each of its characters comes last in one of them.  Once all rotations
are sorted, words that differ in that one character stand together behind a
common prefix, and a word that lacks it is the prefix itself.  A scan over
the sorted rotations therefore meets all neighbours of a word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlens.llm.storage import save

LETTERS = "A-Za-zÀ-ÿ"
END = "$"
MIN_LETTERS = 5
MIN_SEEN = 3
# A word is a variant when its neighbour occurs this many times as often.
TIMES = 2
# Different words that a task counts before it hands the counts on.
HELD_WORDS = 200_000

# What a rotation stands for: the whole word, or the word without its last
# character.  Of equal characters in a row only the last counts as left out,
# since leaving out any of them gives the same word.
WHOLE, CHANGED, LEFT_OUT = 0, 1, 2


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, n`` of the words with enough letters and occurrences.

    A word is a run of Latin letters (up to U+00FF) with only A-Z lower-cased.
    """
    long_word = re.compile(f"[{LETTERS}]{{{MIN_LETTERS},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                # Lower-casing bytes changes only A-Z.
                seen.update(long_word.findall((text.as_py() or "").encode().lower().decode()))
                if len(seen) > HELD_WORDS:
                    yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])
                    seen.clear()
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])

    counted = docs.select(text_col).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_SEEN)


def rotations(words: DataFrame) -> DataFrame:
    """``prefix, kind, word, n``: two rows for each rotation of every word, one
    whole and one without the last character; one for the rotation that ends
    with the terminator."""
    size = F.length("word")
    turned = words.select("word", "n", F.explode(F.sequence(F.lit(0), size)).alias("at"))
    rest = F.substring("word", F.col("at") + 1, size)  # from the character at ``at`` on
    rotation = F.concat(rest, F.lit(END), F.substring("word", F.lit(1), F.col("at")))
    repeated = F.substring("word", F.col("at"), F.lit(1)) == F.substring("word", F.col("at") + 1, F.lit(1))
    whole = F.struct(rotation.alias("prefix"), F.lit(WHOLE).alias("kind"))
    without = F.struct(F.substring(rotation, F.lit(1), size).alias("prefix"), F.when(repeated, CHANGED).otherwise(LEFT_OUT).alias("kind"))
    both = F.when(F.col("at") == 0, F.array(whole)).otherwise(F.array(whole, without))
    return turned.select("word", "n", F.explode(both).alias("part")).select("part.*", "word", "n")


def _neighbours(rows: pa.Table, first: np.ndarray) -> pa.RecordBatch:
    """For each row whose word has neighbours in its group (groups begin at
    ``first``, more frequent words come first): their number, and the first.

    Words with a character of their own behind the prefix are all one edit
    apart, and from the whole word too if theirs counts as left out.
    """
    kinds, at, none = rows.column("kind").to_numpy(), np.arange(len(rows)), len(rows)
    group = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(rows))))

    def members(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of each row's group: how many rows are chosen, and the first of them."""
        return np.add.reduceat(chosen.astype(np.int64), first)[group], np.minimum.reduceat(np.where(chosen, at, none), first)[group]

    n_own, own = members(kinds != WHOLE)
    _, second = members((kinds != WHOLE) & (at != own))
    n_left_out, left_out = members(kinds == LEFT_OUT)
    n_whole, whole = members(kinds == WHOLE)
    count = np.where(kinds == WHOLE, n_left_out, n_own - 1 + np.where(kinds == LEFT_OUT, n_whole, 0))
    best = np.where(kinds == WHOLE, left_out, np.minimum(np.where(at == own, second, own), np.where(kinds == LEFT_OUT, whole, none)))
    some = np.flatnonzero(count)
    words = rows.column("word").combine_chunks()
    columns = [words.take(pa.array(some)), pa.array(count[some]), words.take(pa.array(best[some])), pa.array(rows.column("n").to_numpy()[best[some]])]
    return pa.RecordBatch.from_arrays(columns, names=["word", "n_near", "form", "form_n"])


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, form, form_n``: how many other words are one inserted,
    deleted or replaced character away, and the most frequent of them (of
    equally frequent ones the first in code-point order)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])]).combine_chunks()
            prefix = rows.column("prefix")
            first = np.flatnonzero(np.append(True, pc.not_equal(prefix[1:], prefix[:-1]).to_numpy(zero_copy_only=False)))
            # The last group may go on in the next batch.
            yield _neighbours(rows.slice(0, first[-1]), first[:-1])
            held = rows.slice(first[-1])
        if held is not None:
            yield _neighbours(held, np.array([0]))

    # A group has at most one word for each letter, and one without it.
    ordered = rotations(words).repartition("prefix").sortWithinPartitions("prefix", F.col("n").desc(), "word")
    found = ordered.mapInArrow(scan, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form", "form_n"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.form", "best.form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where ``word, form`` leads in the end.  Each round
    doubles the steps taken, and forms grow more frequent at every step, so
    few rounds are needed."""
    roots = save(forms.toDF("word", "root"), "roots")
    while True:
        further = roots.toDF("root", "next")
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = save(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Groups the words of all texts by the form they vary.

    Returns ``word, form, root, n, n_near, form_n`` for every word with at
    least five letters and three occurrences.  ``form`` is its most frequent
    neighbour if that is at least twice as frequent, else null; ``root`` is the
    last form when forms are followed, the word itself without one; ``n``
    counts the word and ``form_n`` its form; ``n_near`` counts its neighbours.
    A null text has no words.  Rows that repeat count each time.  Other
    columns are ignored.
    """
    words = save(word_counts(docs, text_col), "words")
    variant = F.col("form_n") >= TIMES * F.col("n")
    judged = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(variant, F.col("form")).alias("form"), F.when(variant, F.col("form_n")).alias("form_n")
    )
    judged = save(judged, "variants")
    roots = _roots(judged.where("form IS NOT NULL").select("word", "form"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
