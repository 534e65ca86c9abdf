"""Packing tokenized documents into full training sequences.

Only the lengths matter for the packing, and there are no more of them than
tokens in a sequence.  So the plan is made on the histogram of lengths: few
patterns of lengths that fill a sequence exactly are repeated as often as a
non-negative least-squares fit to the histogram says, and what rounding
leaves is packed best-fit.  Documents then look up their place by their
position among those of equal length.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.llm.batches import text_parts
from incidentlens.llm.numbering import position_in_group
from incidentlens.llm.storage import save

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
# The same vocabulary for two libraries, and its special token.
RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
SPECIAL = {"<|endoftext|>": 50256}
LONG_SPACE = 50_000
# How the vocabulary's text is split before its merges apply.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Patterns of three take their shortest part from every so many lengths.
PART_STEP = 16
FIT_STEPS = 400

PIECES = "id long, piece int, start long, length long, ids_crc32 long"


@lru_cache(maxsize=1)
def _encoding(folder: str):
    import tiktoken

    with open(os.path.join(folder, RANKS_FILE), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


@lru_cache(maxsize=1)
def _whole_tokenizer(folder: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(folder, TOKENIZER_FILE))


def token_ids(text: str, folder: str) -> list[int]:
    """Ids of a text; a special token's string in it is that token.

    Both libraries give the same ids.  The faster one can't split very long
    white space, so the other takes such texts.
    """
    if len(text) >= LONG_SPACE and re.search(rf"\s{{{LONG_SPACE}}}", text):
        return _whole_tokenizer(folder).encode(text, add_special_tokens=False).ids
    return _encoding(folder).encode(text, allowed_special="all")


def token_pieces(docs: DataFrame, tokenizer_dir: str, size: int) -> DataFrame:
    """``id, piece, start, length, ids_crc32`` of every document's tokens, the
    end token included.  One longer than ``size`` is cut into pieces of
    ``size`` tokens, the first of which may be shorter."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches, "text"):
            rows = []
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.array([*token_ids(text or "", tokenizer_dir), END_TOKEN], "<u4")
                edges = [0, *range(len(ids) % size or size, len(ids) + 1, size)] if len(ids) > size else [0, len(ids)]
                rows += [(doc, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["id", "piece", "start", "length", "ids_crc32"]).cast(schema)

    schema = pa.schema([("id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
    return docs.mapInArrow(cut, PIECES)


def _patterns(present: np.ndarray, size: int) -> np.ndarray:
    """Lengths of up to three parts, 0 for none, that fill a sequence."""
    pairs = [(0, a, size - a) for a in range(size // 2 + 1)]
    threes = [(a, b, size - a - b) for a in range(1, size // 3 + 1, PART_STEP) for b in range(a, (size - a) // 2 + 1)]
    patterns = np.array(pairs + threes)
    return patterns[(present[patterns] | (patterns == 0)).all(axis=1)]


def _fit(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-negative repeats of the patterns that come closest to the counts in
    the sense of least squares, by multiplicative steps."""
    flat, real = patterns.ravel(), (patterns > 0)

    def at_patterns(by_length: np.ndarray) -> np.ndarray:
        return (by_length[patterns] * real).sum(axis=1)

    goal = at_patterns(counts)
    repeats = goal / np.maximum(1, len(patterns))
    for _ in range(FIT_STEPS):
        used = np.bincount(flat, np.repeat(repeats, 3), len(counts))
        repeats = repeats * goal / np.maximum(at_patterns(used), 1e-12)
    return repeats


def _best_fit(counts: np.ndarray, size: int) -> list[tuple[list[int], int]]:
    """Packs the remaining lengths, longest first, each into the fullest
    sequence that has room; alike sequences are handled together."""
    room: list[list[tuple[list[int], int]]] = [[] for _ in range(size + 1)]
    for length in range(size, 0, -1):
        left, space = int(counts[length]), length
        while left:
            while space <= size and not room[space]:
                space += 1
            if space > size:
                each = min(size // length, left)
                room[size - each * length].append(([length] * each, left // each))
                left %= each
                space = length
                continue
            parts, alike = room[space].pop()
            taken = min(alike, left)
            if alike > taken:
                room[space].append((parts, alike - taken))
            room[space - length].append(([*parts, length], taken))
            left -= taken
            space = length
    return [group for groups in room for group in groups]


def packing_plan(counts: np.ndarray, size: int) -> np.ndarray:
    """Rows ``length, first, sequence, offset``, sorted: of the documents of a
    length, the one at position ``first + k`` goes to sequence ``sequence + k``
    at ``offset``, up to the next row's ``first``."""
    left = counts.astype(np.int64).copy()
    groups: list[tuple[list[int], int]] = []
    patterns = _patterns(left > 0, size)
    for parts, wanted in zip(patterns.tolist(), _fit(patterns, counts.astype(float))):
        parts = [p for p in parts if p]
        repeats = min(int(wanted), *(int(left[p]) // parts.count(p) for p in parts))
        if repeats:
            groups.append((parts, repeats))
            np.subtract.at(left, parts, repeats)
    groups += _best_fit(left, size)
    rows, placed, sequence = [], np.zeros(size + 1, np.int64), 0
    for parts, repeats in groups:
        offset = 0
        for length in parts:
            rows.append((length, placed[length], sequence, offset))
            placed[length] += repeats
            offset += length
        sequence += repeats
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack_documents(docs: DataFrame, tokenizer_dir: str, size: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Places every document's tokens in sequences of at most ``size``.

    Returns one row per piece: ``id_col, piece, start, length, ids_crc32,
    sequence_id, offset``.  A null text is an empty one and consists of the end
    token alone.  The string of a special token stands for that token.  Rows
    that repeat an id are packed one by one.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    pieces = save(token_pieces(rows, tokenizer_dir, size).withColumn("key", F.struct("id", "piece")), "pieces")
    counts = np.zeros(size + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most one row per length
        counts[row["length"]] = row["count"]
    plan = packing_plan(counts, size)
    starts = (plan[:, 0] << 48) + plan[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = (batch.column("length").to_numpy() << 48) + batch.column("position").to_numpy()
            found = plan[np.searchsorted(starts, wanted, "right") - 1]
            sequence = found[:, 2] + (wanted & ((1 << 48) - 1)) - found[:, 1]
            columns = [batch.column(c) for c in ("id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sequence), pa.array(found[:, 3])], names=["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
            )

    placed = position_in_group(pieces, ["length"], "key", "position").drop("key")
    return placed.mapInArrow(place, PIECES + ", sequence_id long, offset long").withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens; the folder of the
    tokenizer files is taken from the environment variable TOKENIZER_DIR."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.environ["TOKENIZER_DIR"])
