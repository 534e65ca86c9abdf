"""Near-duplicate documents: a Jaccard join on word n-grams (shingles).

Two sets can be similar only if few shingles of one are missing in the
other, so it is enough to index a prefix of each set in one global order,
rare shingles first.  A rare shingle is indexed alone.  Frequent shingles
(boilerplate that many documents share) are indexed as pairs: the prefix is
extended until, whatever a similar set may miss, two shingles of one hash
group are left in both.  Candidates are then verified on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.llm.batches import text_parts
from incidentlens.llm.components import connected_components
from incidentlens.llm.frequency import slot_counts
from incidentlens.llm.storage import match_ids, save
from incidentlens.llm.words import mix, ngrams, space_table, split_words

# Slots of the table that estimates how many documents hold a shingle (4 MB).
SLOT_BITS = 20
SLOTS = 1 << SLOT_BITS
# A shingle is frequent when its slot holds this many more than the mean.
FREQUENT = 64
# Bits of a set's mark (256 bytes).
MARK_BITS = 2048
FOLDED = 4
# Documents of a candidate group that all others are compared with at a time.
LEADERS = 16

_SIGNED = np.int64


def shingle_sets(texts: list[str | None], width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingles of each text; a text of fewer than ``width``
    words has its whole word sequence as the only one, and none without words."""
    for words in split_words(texts, space_table()):
        grams = ngrams(words.hashes, width)
        for lo, hi in zip(words.offsets[:-1], words.offsets[1:]):
            if hi - lo >= width:
                yield np.unique(grams[lo : hi - width + 1])
            else:
                yield ngrams(words.hashes[lo:hi], hi - lo) if hi > lo else grams[:0]


def _slot(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def shingle_counts(docs: DataFrame, width: int) -> np.ndarray:
    """Number of documents' shingles in each slot, over all documents."""

    def count(texts: pa.Array) -> Iterator[np.ndarray]:
        for batch in text_parts([pa.RecordBatch.from_arrays([texts], names=["text"])], 0):
            yield _slot(np.concatenate([np.zeros(0, np.uint64), *shingle_sets(batch.column(0).to_pylist(), width)]))

    return slot_counts(docs.select("text"), count, SLOT_BITS).astype(np.float32)


def _missing(size: int, percent: int) -> int:
    """Most shingles of a set of ``size`` that a similar set can be without."""
    return size * (100 - percent) // 100


def signatures(shingles: np.ndarray, counts: np.ndarray, frequent: float, percent: int) -> np.ndarray:
    """What a set is indexed by: two different sets with a Jaccard similarity
    of ``percent`` or more have at least one signature in common.

    Shingles are taken in the order of their slots' ``counts``; those above
    ``frequent`` are indexed in pairs.
    """
    size = len(shingles)
    need = _missing(size, percent) + 1
    seen = counts[_slot(shingles)]
    order = np.argsort(seen, kind="stable")
    shingles, common = shingles[order], seen[order] > frequent
    rare = shingles[~common]
    if len(rare) >= need:
        return rare[:need]
    need, common, out = need - len(rare), shingles[common], [rare]
    # Both sets of a pair must use the same number of hash groups, so it
    # depends on the power of two below the larger set's size.
    for band in range((-(-size * percent // 100)).bit_length(), (size * 100 // percent).bit_length() + 1):
        groups = max(1, _missing(1 << band >> 1, percent))
        group = mix(common) % np.uint64(groups)
        repeats = np.ones(len(common), np.int64)
        repeats[np.unique(group, return_index=True)[1]] = 0
        prefix = int(np.searchsorted(np.cumsum(repeats), need)) + 1
        order = np.argsort(group[:prefix], kind="stable")
        token, group = common[:prefix][order], group[:prefix][order]
        for step in range(1, len(token)):
            same = group[step:] == group[:-step]
            if not same.any():
                break
            out.append(mix(token[:-step][same] * np.uint64(31) + token[step:][same] + np.uint64(band)))
    return np.concatenate(out)


def _node(shingles: np.ndarray) -> int:
    """A number that equal sets share and others, but for chance, don't."""
    return int(mix(np.array([shingles.sum(), np.bitwise_xor.reduce(mix(shingles))])).sum().view(_SIGNED))


def mark(shingles: np.ndarray) -> np.ndarray:
    """For each of ``MARK_BITS`` classes of shingles, whether the set has an odd number of them."""
    return np.packbits(np.bincount(shingles & np.uint64(MARK_BITS - 1), minlength=MARK_BITS).astype(np.uint8) & 1).view(_SIGNED)


def _folded(marks: str) -> list[Column]:
    """A mark of ``FOLDED`` long numbers, for fewer and larger classes."""
    numbers = MARK_BITS // 64
    return [
        reduce(lambda a, b: a.bitwiseXOR(b), [F.col(marks)[k] for k in range(part, numbers, FOLDED)]).alias(f"mark{part}") for part in range(FOLDED)
    ]


def _may_be_similar(apart: Column, m: Column, n: Column, percent: int) -> Column:
    """Whether sets of ``m`` and ``n`` shingles, at least ``apart`` of which
    only one of them has, can be similar: they share (m + n - apart) / 2 at most."""
    return (m + n - apart) * 100 >= (m + n + apart) * percent


def _describe(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``id, n_shingles, node, mark, signatures``; equal sets have equal nodes."""
    counts = shingle_counts(docs, width)
    frequent = float(counts.mean() + 6 * np.sqrt(counts.mean()) + FREQUENT)
    schema = "id long, n_shingles long, node long, mark array<long>, signatures array<long>"

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches, "text"):
            sizes, nodes, marks, lists = [], [], [], []
            for shingles in shingle_sets(batch.column("text").to_pylist(), width):
                sizes.append(len(shingles))
                nodes.append(_node(shingles) if len(shingles) else None)
                marks.append(mark(shingles))
                lists.append(signatures(shingles, counts, frequent, percent).view(_SIGNED) if len(shingles) else np.zeros(0, _SIGNED))
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int32)
            values = pa.array(np.concatenate(lists) if lists else np.zeros(0, _SIGNED))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(marks, pa.list_(pa.int64())), pa.ListArray.from_arrays(pa.array(offsets), values)],
                names=["id", "n_shingles", "node", "mark", "signatures"],
            )

    return save(docs.mapInArrow(describe, schema), "signatures")


def _candidate_groups(described: DataFrame) -> DataFrame:
    """``signature, node`` for the signatures that different sets share."""
    pairs = described.select(F.explode("signatures").alias("signature"), "node")
    shared = save(pairs.groupBy("signature").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a != b").select("signature"), "shared")
    return save(pairs.join(shared, "signature").distinct(), "groups")


def _likely(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a, b``) whose marks allow enough similarity.

    Classes whose marks differ hold a shingle that only one of the sets has,
    so this drops no similar pair, and most others without reading their sets.
    """
    first = nodes.select(F.col("node").alias("a"), F.col("mark").alias("x"), F.col("n_shingles").alias("m"))
    second = nodes.select(F.col("node").alias("b"), F.col("mark").alias("y"), F.col("n_shingles").alias("n"))
    near = (F.col("m") * 100 >= F.col("n") * percent) & (F.col("n") * 100 >= F.col("m") * percent)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (batch.column(c).flatten().to_numpy().view(np.uint64).reshape(-1, MARK_BITS // 64) for c in "xy")
            apart = np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int64)
            total = batch.column("m").to_numpy() + batch.column("n").to_numpy()
            yield batch.select(["a", "b"]).filter(pa.array(100 * (total - apart) >= percent * (total + apart)))

    return save(pairs.join(first, "a").join(second, "b").where(near).select("a", "b", "x", "y", "m", "n").mapInArrow(compare, "a long, b long"), "likely")


def _verified(docs: DataFrame, pairs: DataFrame, nodes: DataFrame, width: int, percent: int) -> DataFrame:
    """The ``pairs`` whose sets, made again from one document each, are similar."""
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    ids = save(nodes.join(wanted, "node").select("node", "id"), "candidates")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches, "text"):
            sets = list(shingle_sets(batch.column("text").to_pylist(), width))
            # Rows that repeat an id may hold another text.
            right = [len(s) > 0 and _node(s) == node for s, node in zip(sets, batch.column("node").to_pylist())]
            columns = [batch.column("node"), pa.array([s.view(_SIGNED) for s in sets], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["node", "shingles"]).filter(pa.array(right, pa.bool_()))

    texts = match_ids(docs, ids, "id", "inner").select("node", "text")
    sets = save(texts.mapInArrow(collect, "node long, shingles array<long>").dropDuplicates(["node"]), "sets")

    first, second = sets.toDF("a", "x"), sets.toDF("b", "y")
    # Built-in functions take one pair at a time, so long sets need no room for a batch of them.
    shared = F.size(F.array_intersect("x", "y"))
    similar = shared * 100 >= (F.size("x") + F.size("y") - shared) * percent
    return save(pairs.join(first, "a").join(second, "b").where(similar).select("a", "b"), "similar")


def _connect(docs: DataFrame, groups: DataFrame, nodes: DataFrame, width: int, percent: int) -> DataFrame:
    """``node, component`` for all sets linked to another.

    In each round the members of every group are compared with a few leaders,
    which then leave the group.  Members already connected need no further
    comparison, so a group of near copies is done after its first leaders,
    and a group is left when all its members are compared or connected.
    """
    spark = groups.sparkSession
    links = spark.createDataFrame([], "a long, b long")
    component = spark.createDataFrame([], "node long, component long")
    # Sets with few shingles of their own share most signatures; they lead.
    weight = groups.groupBy("node").agg(F.count(F.lit(1)).alias("weight"))
    marked = nodes.select("node", "n_shingles", *_folded("mark"))
    members = save(groups.join(weight.join(marked, "node"), "node").withColumn("component", F.col("node")), "members")
    marks = [f"mark{part}" for part in range(FOLDED)]
    apart = reduce(lambda a, b: a + b, [F.bit_count(F.col(c).bitwiseXOR(F.col(f"leader.{c}"))) for c in marks])
    leaders = LEADERS
    while not members.isEmpty():
        seat = F.pmod(F.xxhash64("node"), F.lit(leaders))
        leading = members.groupBy("signature", seat.alias("seat")).agg(
            F.max(F.struct("weight", "node", "component", "n_shingles", *marks)).alias("leader")
        )
        leading = save(leading, "leaders")
        pairs = members.join(leading.drop("seat"), "signature").where("component != leader.component")
        pairs = pairs.where(_may_be_similar(apart, F.col("n_shingles"), F.col("leader.n_shingles"), percent)).select(
            F.least("node", "leader.node").alias("a"), F.greatest("node", "leader.node").alias("b")
        )
        likely = _likely(pairs.distinct(), nodes, percent)
        if not likely.isEmpty():
            links = save(links.union(_verified(docs, likely, nodes, width, percent)), "links")
            component = save(connected_components(links), "components")
        left = members.join(leading.select("signature", F.col("leader.node").alias("node")), ["signature", "node"], "left_anti").drop("component")
        # Leaders stay represented by the component they were compared for.
        left = save(left.join(component, "node", "left").withColumn("component", F.coalesce("component", "node")), "left")
        mixed = left.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
        members = save(left.join(mixed.select("signature"), "signature", "left_semi"), "members")
        leaders *= 64
    return component


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups documents whose sets of ``width``-word shingles have a Jaccard
    similarity of ``percent`` or more, directly or through others.

    Returns ``id_col, n_shingles, component_id`` for every row, the component
    being named by its smallest id.  Words are what white space separates,
    with A-Z lower-cased.  A null text, or one without words, has no shingles
    and is a component of its own.  Rows that repeat an id belong together
    when their texts do.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = _describe(docs, width, percent)
    groups = _candidate_groups(described)
    nodes = described.where("node IS NOT NULL").groupBy("node").agg(
        F.min("id").alias("id"), F.first("mark").alias("mark"), F.first("n_shingles").alias("n_shingles")
    )
    linked = _connect(docs, groups, save(nodes, "nodes"), width, percent)
    placed = described.select("id", "n_shingles", "node").join(linked, "node", "left")
    placed = save(placed.select("id", "n_shingles", F.coalesce("component", "node").alias("component")), "placed")
    names = placed.where("component IS NOT NULL").groupBy("component").agg(F.min("id").alias("name"))
    return placed.join(names, "component", "left").select(F.col("id").alias(id_col), "n_shingles", F.coalesce("name", "id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents grouped by a similarity of at least 90 percent of their
    three-word shingles."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), width=3, percent=90)
