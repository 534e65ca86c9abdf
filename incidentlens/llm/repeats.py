"""Passages that a corpus holds more than once, found to the byte.

A passage repeats when some string of ``length`` bytes in it also starts
elsewhere.  Every such string is judged where it can meet its copies: its
rarest fixed-size piece, the anchor, is chosen from its own bytes alone, so
equal strings choose equal anchors.  Neighbouring strings with one anchor
form a run.  Runs whose whole text repeats are settled by hashes.  The texts
of different runs around one anchor are laid end to end, and intervals of
their Burrows-Wheeler transform are extended backwards, breadth first: the
common prefixes of neighbouring suffixes come out by increasing length.  The
search stops at ``length``; what is still undecided then repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.llm.frequency import often, slot_counts
from incidentlens.llm.storage import match_ids, save
from incidentlens.llm.words import mix, ranges_hash

LENGTH = 400
# Strings judged at a time, whatever the lengths of the texts.
CHUNK = 1 << 18
# Slots of the table that tells which pieces are frequent.
SLOT_BITS = 18
FREQUENT = 64
# Texts of runs sorted together, in bytes.
BLOCK = 1 << 19
# An anchor with more different runs has each string hashed by itself.
MANY_RUNS = 1 << 11
# Kept texts handed back at a time, in bytes.
OUT_BYTES = 1 << 23

_STEP = np.uint64(0xD6E8FEB86659FD93)
_PLACE = np.uint64((1 << 24) - 1)
RUNS = "id long, print int, first long, strings int, times int, anchor long, run long"


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and where each row begins and ends in them."""
    column = column.cast(pa.binary()).cast(pa.large_binary())
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), bounds


def _piece_size(length: int) -> int:
    return max(8, 1 << (length // 4).bit_length() - 1)


def _pieces(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` (8 times a power of two) bytes from each position on."""
    hashes = mix(np.ndarray((max(0, len(data) - 7),), "<u8", np.ascontiguousarray(data), strides=(1,)) * _STEP)
    width = 8
    while width < size:
        hashes = mix(hashes[:-width] * _STEP + hashes[width:])
        width *= 2
    return hashes


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The least of the ``width`` values from each position on."""
    covered = 1
    while covered * 2 <= width:
        values = np.minimum(values[:-covered], values[covered:])
        covered *= 2
    return np.minimum(values[: len(values) - width + covered], values[width - covered :]) if covered < width else values


def frequent_pieces(docs: DataFrame, length: int) -> np.ndarray:
    """Marks the slots of pieces that the texts hold often."""
    size = _piece_size(length)

    def count(column: pa.Array) -> Iterator[np.ndarray]:
        data, bounds = _bytes(column)
        for at in range(int(bounds[0]), int(bounds[-1]), CHUNK):
            yield (_pieces(data[at : min(at + CHUNK + size - 1, int(bounds[-1]))], size) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)

    return often(slot_counts(docs.select("text"), count, SLOT_BITS), FREQUENT)


def runs_of(data: np.ndarray, bounds: np.ndarray, length: int, frequent: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """``row, first, strings, times, anchor, run`` of all runs: from byte
    ``first`` of its row on, a run has ``strings`` strings of ``length``
    bytes, and stands there ``times`` times in succession."""
    size = _piece_size(length)
    begins, ends = bounds[:-1], bounds[1:] - length + 1
    long = ends > begins
    begins, ends, rows = begins[long], ends[long], np.flatnonzero(long)
    for at in range(int(bounds[0]), int(bounds[-1]) - length + 1, CHUNK):
        codes = data[at : min(at + CHUNK + length - 1, int(bounds[-1]))]
        count = len(codes) - length + 1
        here = slice(np.searchsorted(ends, at, "right"), np.searchsorted(begins, at + count))
        if here.start >= here.stop:
            continue
        edges = np.zeros(count + 1, np.int8)
        edges[np.maximum(begins[here] - at, 0)] += 1
        edges[np.minimum(ends[here] - at, count)] -= 1
        inside = np.cumsum(edges[:-1], dtype=np.int8) > 0
        pieces = _pieces(codes, size)
        # Rare pieces first, then by hash; of equal pieces the last.
        order = ((pieces >> np.uint64(25)) << np.uint64(24)) | (_PLACE - np.arange(len(pieces), dtype=np.uint64))
        order |= frequent[(pieces >> np.uint64(64 - SLOT_BITS)).astype(np.int64)].astype(np.uint64) << np.uint64(63)
        place = np.where(inside, (_PLACE - (_lowest(order, length - size + 1) & _PLACE)).astype(np.int64), -1)
        starts = np.flatnonzero(np.diff(place, prepend=-2))
        stops = np.append(starts[1:], count)
        used = place[starts] >= 0
        starts, stops = starts[used], stops[used]
        anchor, run = pieces[place[starts]], ranges_hash(codes, starts, stops + length - 1)
        new = np.ones(len(starts), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (run[1:] != run[:-1]) | (starts[1:] != stops[:-1])
        kept = np.flatnonzero(new)
        row = np.searchsorted(begins, starts[kept] + at, "right") - 1
        times = np.diff(np.append(kept, len(starts)))
        yield rows[row], starts[kept] + at - begins[row], (stops - starts)[kept], times, anchor[kept], run[kept]


def _find_runs(docs: DataFrame, length: int) -> DataFrame:
    frequent = frequent_pieces(docs, length)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, first, strings, times, anchor, run in runs_of(*_bytes(batch.column("text")), length, frequent):
                columns = [batch.column("id").take(row), batch.column("print").take(row), pa.array(first), pa.array(strings.astype(np.int32))]
                columns += [pa.array(times.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(run.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "print", "first", "strings", "times", "anchor", "run"])

    return save(docs.mapInArrow(find, RUNS), "runs")


def rotation_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Start of every rotation of ``text``, sorted by at least the first ``depth`` bytes.

    Each round sorts only what is still tied, by the ranks of the next parts;
    a group's rank is its first place in the order.
    """
    n = len(text)
    parts = 63 // n.bit_length()
    keys = np.ndarray((n,), ">u8", np.concatenate([text, np.resize(text, 8)]), strides=(1,)).astype(np.uint64)
    order, places, tied = np.empty(n, np.int64), np.arange(n), np.arange(n)
    rank, width = np.empty(n, np.int64), 8
    while True:
        by = np.argsort(keys)
        tied, keys = tied[by], keys[by]
        order[places] = tied
        new = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[tied] = places[np.flatnonzero(new)[np.cumsum(new[:-1]) - 1]]
        open_ = ~(new[:-1] & new[1:])
        places, tied = places[open_], tied[open_]
        if width >= depth or not len(places):
            return order
        keys = rank[tied]
        for part in range(1, parts):
            keys = keys * n + rank[(tied + part * width) % n]
        width *= parts


def repeated_strings(text: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes from each position on, read in a circle,
    also start at another one."""
    n = len(text)
    order = rotation_order(text, length)
    used = np.bincount(text, minlength=256) > 0
    before = (np.cumsum(used) - 1).astype(np.uint8)[text[order - 1]]  # the Burrows-Wheeler transform
    # An interval of one suffix is extended by a look-up, others by a wavelet
    # matrix, which counts any symbol up to any place of the transform.
    back = np.empty(n, np.int32)
    back[np.argsort(before, kind="stable")] = np.arange(n, dtype=np.int32)
    levels, row = [], before
    for bit in reversed(range(max(1, (int(used.sum()) - 1).bit_length()))):
        ones = (row >> bit & 1).astype(bool)
        levels.append((bit, np.concatenate([[0], np.cumsum(~ones)]).astype(np.int32)))
        row = np.concatenate([row[~ones], row[ones]])
    firsts = np.concatenate([[0], np.cumsum(np.bincount(before))[:-1]])
    found, at = np.unique(row, return_index=True)
    shift = np.zeros(len(firsts), np.int32)
    shift[found] = firsts[found] - at

    # decided[k]: the common prefix of suffixes k - 1 and k is known.
    decided = np.zeros(n + 1, bool)
    decided[[0, n]] = True
    low, high, single = np.array([0], np.int32), np.array([n], np.int32), np.zeros(0, np.int32)
    for _ in range(length):
        symbol = np.zeros(len(low), np.int32)
        for bit, zeros in levels:
            a, b = zeros[low], zeros[high]
            low, high = np.concatenate([a, zeros[-1] + low - a]), np.concatenate([b, zeros[-1] + high - b])
            symbol = np.concatenate([symbol, symbol | 1 << bit])
            some = np.flatnonzero(low < high)
            low, high, symbol = low[some], high[some], symbol[some]
        low, high, single = low + shift[symbol], high + shift[symbol], back[single]
        new = ~decided[high]
        low, high, single = low[new], high[new], single[~decided[single + 1]]
        if not len(low) + len(single):
            break
        decided[high] = True
        decided[single + 1] = True
        one = high - low == 1
        low, high, single = low[~one], high[~one], np.concatenate([single, low[one]])
    again = ~decided[1:-1]
    out = np.zeros(n, bool)
    out[order[1:][again]] = True
    out[order[:-1][again]] = True
    return out


def _judge(rows: list[tuple], length: int) -> Iterator[tuple]:
    """``anchor, run, from, to`` for the stretches of repeated strings in the
    rows' texts (``anchor, run, text``)."""
    # No text holds the byte that ends each of them.
    text = np.frombuffer(b"\xff".join([*(r[2] for r in rows), b""]), np.uint8)
    again = repeated_strings(text, length)
    at = 0
    for anchor, run, piece in rows:
        marks = np.concatenate([[0], again[at : at + len(piece) - length + 1].astype(np.int8), [0]])
        edges = np.flatnonzero(np.diff(marks))
        yield from ((anchor, run, int(a), int(b)) for a, b in zip(edges[::2], edges[1::2]))
        at += len(piece) + 1


def _compare(texts: DataFrame, length: int) -> DataFrame:
    """Repeated strings among the runs' texts, anchor by anchor."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(("anchor", "run", "from", "to"), r)) for r in _judge(rows, length)], schema)

        rows, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "run", "text"))):
                if size >= BLOCK and row[0] != rows[-1][0]:
                    yield out(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[2])
        if rows:
            yield out(rows)

    schema = pa.schema([("anchor", pa.int64()), ("run", pa.int64()), ("from", pa.int32()), ("to", pa.int32())])
    return texts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(judge, "anchor long, run long, from int, to int")


def _compare_many(texts: DataFrame, length: int) -> DataFrame:
    """The same for anchors with very many runs: equal strings meet by their hashes."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, run, text in zip(*(batch.column(c).to_pylist() for c in ("anchor", "run", "text"))):
                first = np.arange(len(text) - length + 1)
                string = ranges_hash(np.frombuffer(text, np.uint8), first, first + length).view(np.int64)
                columns = [np.full(len(first), anchor), np.full(len(first), run), first.astype(np.int32), string]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "run", "from", "string"])

    strings = texts.mapInArrow(split, "anchor long, run long, from int, string long")
    again = strings.groupBy("anchor", "string").agg(F.min("run").alias("low"), F.max("run").alias("high")).where("low != high")
    return strings.join(again, ["anchor", "string"]).select("anchor", "run", "from", (F.col("from") + 1).alias("to"))


def _repeated_parts(docs: DataFrame, length: int) -> DataFrame:
    """``id, print, parts``: the bytes (``from, to``) of each text that repeat."""
    runs = _find_runs(docs, length)
    anchors = runs.groupBy("anchor").agg(F.sum("times").alias("n"), F.min("run").alias("low"), F.max("run").alias("high")).where("n > 1")
    shared = save(runs.join(anchors.select("anchor", (F.col("low") != F.col("high")).alias("mixed")), "anchor"), "shared")

    # One text for each different run around an anchor that has several.
    different = shared.where("mixed").groupBy("anchor", "run").agg(
        F.sum("times").alias("n"), F.min(F.struct("id", "print", "first", "strings")).alias("at")
    )
    different = save(different, "different")
    many = different.groupBy("anchor").count().where(F.col("count") > MANY_RUNS).select("anchor", F.lit(True).alias("many"))
    pieces = different.join(many, "anchor", "left").select("anchor", "run", "many", "at.*")
    wanted = save(pieces.groupBy("id", "print").agg(F.collect_list(F.struct("anchor", "run", "many", "first", "strings")).alias("pieces")), "wanted")
    cut = F.transform(
        "pieces",
        lambda p: F.struct(
            p["anchor"].alias("anchor"),
            p["run"].alias("run"),
            p["many"].alias("many"),
            F.substring(F.col("text").cast("binary"), (p["first"] + 1).cast("int"), p["strings"] + F.lit(length - 1)).alias("text"),
        ),
    )
    matched = match_ids(docs, wanted, ["id", "print"], "inner").select(F.explode(cut).alias("piece")).select("piece.*")
    texts = save(matched.dropDuplicates(["anchor", "run"]), "texts")
    found = _compare(texts.where("many IS NULL"), length)
    if not many.isEmpty():
        found = found.union(_compare_many(texts.where("many"), length))
    found = save(found, "found")

    whole = shared.join(different.where("n > 1").select("anchor", "run", F.lit(True).alias("copied")), ["anchor", "run"], "left")
    whole = whole.where("copied OR NOT mixed").select("id", "print", F.col("first").alias("from"), (F.col("first") + F.col("strings") * F.col("times")).alias("to"))
    part = shared.where("mixed").join(found, ["anchor", "run"]).select("id", "print", (F.col("first") + F.col("from")).alias("from"), (F.col("first") + F.col("to")).alias("to"))
    bytes_of = F.struct("from", (F.col("to") + length - 1).alias("to"))
    return save(whole.union(part).groupBy("id", "print").agg(F.sort_array(F.collect_list(bytes_of)).alias("parts")), "parts")


def _merged(parts: list[dict]) -> list[tuple[int, int]]:
    """Parts in order, those that overlap or touch as one."""
    out: list[tuple[int, int]] = []
    for part in parts:
        if out and part["from"] <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], part["to"]))
        else:
            out.append((part["from"], part["to"]))
    return out


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Removes each byte covered by a ``length``-byte string that also starts
    anywhere else in the corpus, in the same text or another.

    Returns ``id_col, n_bytes, removed, kept`` for every row: the length of
    the text in UTF-8, the removed stretches (``from, to``) and the other
    bytes, joined.  A cut may fall inside a character, so ``kept`` is binary.
    All copies of a passage go, the first one too.  A null text is an empty
    one.  Rows that repeat an id are texts of their own, so equal ones lose
    what is long enough.  ``length`` is at least 16.  Other columns are
    ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    docs = docs.withColumn("print", F.hash("text"))
    schema = "id long, n_bytes long, removed array<struct<from: long, to: long>>, kept binary"
    spans = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out() -> pa.RecordBatch:
            ids, sizes, removed, kept = zip(*rows)
            columns = [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(removed, spans), pa.array(kept, pa.binary())]
            return pa.RecordBatch.from_arrays(columns, names=["id", "n_bytes", "removed", "kept"])

        for batch in batches:
            rows, size = [], 0
            for doc, text, parts in zip(batch.column("id").to_pylist(), batch.column("text").cast(pa.binary()), batch.column("parts").to_pylist()):
                data, gone = text.as_py(), _merged(parts or [])
                edges = [0, *(edge for part in gone for edge in part), len(data)]
                rows.append((doc, len(data), [{"from": a, "to": b} for a, b in gone], b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))))
                size += len(data)
                if size > OUT_BYTES:
                    yield out()
                    rows, size = [], 0
            if rows:
                yield out()

    placed = match_ids(docs, _repeated_parts(docs, length), ["id", "print"], "left").select("id", "text", "parts")
    return placed.mapInArrow(cut, schema).withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document when passages of 400 bytes or more that
    occur more than once are removed: sizes and the SHA-256 of the rest."""
    left = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, part: total + part["to"] - part["from"])
    return left.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
