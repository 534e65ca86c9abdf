"""Shared beginnings of conversations, as a trie of their turns.

Conversations are dealt to shards.  A shard keeps its turns as vertical
bitmaps: for each position and turn, the set of conversations that have this
turn there.  A depth-first search from the empty beginning intersects the
set of a node with those of its next turns; every result is a child, its
bit count the number of conversations, and its smallest bit the first of
them.  Nodes of different shards are the same when their turns are, and are
then added up.  Long conversations are cut into stretches of bounded length
whose beginnings are known by a hash, so no shard holds one whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentlens.llm.numbering import position_in_order
from incidentlens.llm.storage import save

# Turns of a conversation that one shard takes at most.
STRETCH = 256
# Turns aimed at in each shard.
SHARD_TURNS = 20_000
WORD = r"[^\x20\x09-\x0D]+"


class Trie(NamedTuple):
    """``nodes``: one row per distinct beginning of ``depth`` turns, named by
    the smallest conversation that starts with it.  ``ends``: for every
    conversation, the node of its last turn (``node_id, depth``)."""

    nodes: DataFrame
    ends: DataFrame


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Every conversation's turns behind an empty opening at depth 0.

    ``x, y`` name the turns up to this one: the exclusive or of the hashes of
    turns with their depths, which adds up over stretches in any order.
    ``from_x, from_y`` name those before the stretch, ``before`` counts their
    words and those of the stretch before this turn.
    """
    ids = turns.select("id") if conversations is None else turns.select("id").union(conversations)
    opening = ids.where("id IS NOT NULL").distinct().select("id", *[F.lit(0).cast("long").alias(c) for c in ("depth", "a", "b", "words")])
    text = F.coalesce("text", F.lit(""))
    hashed = turns.where("id IS NOT NULL").select("id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    hashed = hashed.select(
        "id", "turn", "role", F.xxhash64("role", "text").alias("h"), F.xxhash64(F.lit("second"), "text", "role").alias("g"), F.regexp_count("text", F.lit(WORD)).alias("words")
    )
    order = [F.col("turn").asc_nulls_first(), F.col("role").asc(), F.col("h").asc(), F.col("g").asc()]
    placed = position_in_order(hashed, "id", order, "depth").withColumn("depth", F.col("depth") + 1)
    placed = placed.select("id", "depth", F.xxhash64("depth", "h", "g").alias("a"), F.xxhash64("g", "h", "depth").alias("b"), F.col("words").cast("long").alias("words"))
    rows = opening.union(placed).withColumn("stretch", F.floor(F.col("depth") / STRETCH))

    sums = rows.groupBy("id", "stretch").agg(F.bit_xor("a").alias("x"), F.bit_xor("b").alias("y"), F.sum("words").alias("w"), F.max("depth").alias("last"))
    earlier = Window.partitionBy("id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        "id",
        "stretch",
        F.coalesce(F.bit_xor("x").over(earlier), F.lit(0)).alias("from_x"),
        F.coalesce(F.bit_xor("y").over(earlier), F.lit(0)).alias("from_y"),
        F.coalesce(F.sum("w").over(earlier), F.lit(0)).alias("from_words"),
        (F.max("stretch").over(Window.partitionBy("id")) == F.col("stretch")).alias("final"),
        "last",
    )
    here = Window.partitionBy("id", "stretch").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(starts, ["id", "stretch"]).select(
        "id",
        "stretch",
        "depth",
        "a",
        "b",
        "words",
        "from_x",
        "from_y",
        F.col("from_x").bitwiseXOR(F.bit_xor("a").over(here)).alias("x"),
        F.col("from_y").bitwiseXOR(F.bit_xor("b").over(here)).alias("y"),
        (F.col("from_words") + F.sum("words").over(here) - F.col("words")).alias("before"),
        (F.col("final") & (F.col("depth") == F.col("last"))).alias("ends"),
    )


def _search(ids: np.ndarray, first: np.ndarray, turns: np.ndarray, start: np.ndarray, ends: np.ndarray) -> Iterator[tuple]:
    """Nodes of one shard: ``row, parent row, x, y, parent x, parent y, number
    of conversations, smallest one, those that end here``.

    Stretch ``u`` has the conversation ``ids[u]``, the ``turns`` (two hashes
    each) from ``first[u]`` to ``first[u + 1]``, and follows the node
    ``start[u]``.  Stretches are sorted by conversation.
    """
    sizes = np.diff(first)
    postings: dict[tuple[int, int, int], int] = {}
    last: dict[int, int] = {}
    codes = turns.tolist()
    for u, (at, size) in enumerate(zip(first.tolist(), sizes.tolist())):
        bit = 1 << u
        for place in range(size):
            key = (place, *codes[at + place])
            postings[key] = postings.get(key, 0) | bit
        if ends[at + size - 1]:
            last[size - 1] = last.get(size - 1, 0) | bit
    longer: dict[int, int] = {}  # stretches that have a turn at a place
    for (place, _, _), bits in postings.items():
        longer[place] = longer.get(place, 0) | bits

    beginnings: dict[tuple[int, int], int] = {}
    for u, key in enumerate(map(tuple, start.tolist())):
        beginnings[key] = beginnings.get(key, 0) | 1 << u
    stack = [(bits, 0, *key) for key, bits in beginnings.items()]
    while stack:
        parent, place, x, y = stack.pop()
        left = parent & longer.get(place, 0)
        while left:
            u = (left & -left).bit_length() - 1
            row = int(first[u]) + place
            a, b = codes[row]
            child = parent & postings[place, a, b]
            left &= ~child
            ended, members = child & last.get(place, 0), []
            while ended:
                low = ended & -ended
                members.append(int(ids[low.bit_length() - 1]))
                ended ^= low
            yield row, x ^ a, y ^ b, x, y, child.bit_count(), int(ids[u]), members
            stack.append((child, place + 1, x ^ a, y ^ b))


def _shard_nodes(table: pa.Table) -> pa.Table:
    table = table.sort_by([("id", "ascending"), ("depth", "ascending")])
    column = {c: table.column(c).to_numpy() for c in ("id", "stretch", "depth", "a", "b", "words", "from_x", "from_y", "ends")}
    new = (np.diff(column["id"], prepend=-1) != 0) | (np.diff(column["stretch"], prepend=-1) != 0)
    new[0] = True
    first = np.append(np.flatnonzero(new), len(new))
    turns = np.stack([column["a"], column["b"]], axis=1)
    start = np.stack([column["from_x"], column["from_y"]], axis=1)[first[:-1]]
    found = list(zip(*_search(column["id"][first[:-1]], first, turns, start, column["ends"])))
    rows = np.array(found[0])
    return pa.table(
        {
            "depth": pa.array(column["depth"][rows]),
            "words": pa.array(column["words"][rows]),
            **{name: pa.array(values, pa.int64()) for name, values in zip(("x", "y", "parent_x", "parent_y", "n", "low"), found[1:])},
            "members": pa.array(found[7], pa.list_(pa.int64())),
        }
    )


def conversation_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> Trie:
    """The trie of all distinct beginnings of the conversations in ``turns``.

    A node has ``conv_id`` (its smallest conversation), ``depth``,
    ``parent_conv_id`` (null for the root, the empty beginning), ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children in its subtree, itself
    included) and ``saved_tokens``: the words that need not be read again in
    its subtree when each node is read once for all its conversations.

    Turns are ordered by ``turn_col``, null first; those that share a number
    by role, then by a hash.  Two turns are equal when role and text are; null
    counts as empty.  ``conversations`` may list further ids (its only column)
    that have no turn and end at the root.  Rows without an id are left out.
    Without any conversation there is no node.  Other columns are ignored.
    """
    named = {id_col: "id", turn_col: "turn", role_col: "role", text_col: "text"}
    rows = turns.select(*[F.col(c).cast("long").alias(n) if n == "id" else F.col(c).alias(n) for c, n in named.items()])
    paths = save(_paths(rows, None if conversations is None else conversations.toDF("id")), "paths")

    shards = -(-paths.count() // SHARD_TURNS) or 1
    dealt = paths.withColumn("shard", F.pmod(F.xxhash64("id", "stretch"), F.lit(shards)))
    schema = "depth long, words long, x long, y long, parent_x long, parent_y long, n long, low long, members array<long>"
    parts = save(dealt.drop("x", "y", "before").groupBy("shard").applyInArrow(_shard_nodes, schema), "shards")
    merged = parts.groupBy("x", "y").agg(
        *[F.first(c).alias(c) for c in ("depth", "words", "parent_x", "parent_y")], F.sum("n").alias("n"), F.min("low").alias("low")
    )
    nodes = save(merged, "nodes")
    below = nodes.where("depth > 0").groupBy("parent_x", "parent_y").agg(F.count(F.lit(1)).alias("n_children")).toDF("x", "y", "n_children")
    nodes = save(nodes.join(below, ["x", "y"], "left").fillna(0, ["n_children"]), "nodes")

    # Each node's text is read for its smallest conversation and saved for the
    # others.  These are a conversation's first nodes, up to one where it is
    # the smallest itself, as it then is in all that follow.
    own = nodes.groupBy(F.col("low").alias("id")).agg(F.min("depth").alias("own"), F.max((F.col("n_children") == 0).cast("long")).alias("leaf"))
    shared = F.sum(F.when(F.col("own").isNull() | (F.col("depth") < F.col("own")), F.col("words")).otherwise(0))
    saved = paths.join(own, "id", "left").groupBy("id").agg(shared.alias("shared"), F.coalesce(F.max("leaf"), F.lit(0)).alias("leaf"))
    totals = paths.select("id", "x", "y", "before").join(saved, "id").groupBy("x", "y").agg(
        F.sum(F.greatest(F.col("shared") - F.col("before"), F.lit(0))).alias("saved_tokens"), F.sum("leaf").alias("n_leaves")
    )
    names = nodes.select(F.col("x").alias("parent_x"), F.col("y").alias("parent_y"), F.col("low").alias("parent"), (F.col("depth") + 1).alias("depth"))
    out = nodes.join(totals, ["x", "y"]).join(names, ["parent_x", "parent_y", "depth"], "left").select(
        F.col("low").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), F.col("n").alias("n_convs"), "n_children", "n_leaves", "saved_tokens"
    )
    ended = parts.where(F.size("members") > 0).select("x", "y", F.explode("members").alias("conv_id"))
    return Trie(out, ended.join(nodes.select("x", "y", F.col("low").alias("node_id"), "depth"), ["x", "y"]).select("conv_id", "node_id", "depth"))


def ends_digests(ends: DataFrame) -> DataFrame:
    """``node_id, depth, ends_sha256``: for each node where conversations end,
    the SHA-256 of their ids in ascending order, joined by commas.

    The ids of a node are hashed one after the other as they come, so a node
    of any size needs no room.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([node[0]]), pa.array([node[1]]), pa.array([state.hexdigest()])], names=["node_id", "depth", "ends_sha256"])

        for batch in batches:
            nodes, depths = (batch.column(c).to_numpy() for c in ("node_id", "depth"))
            ids = batch.column("conv_id").to_pylist()
            first = np.flatnonzero((np.diff(nodes, prepend=-1) != 0) | (np.diff(depths, prepend=-1) != 0) | (np.arange(len(ids)) == 0))
            for a, b in zip(first, np.append(first[1:], len(ids))):
                here = (int(nodes[a]), int(depths[a]))
                if here != node:
                    if node:
                        yield out()
                    node, state = here, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(",".join(map(str, ids[a:b])).encode())
        if node:
            yield out()

    ordered = ends.repartition("node_id", "depth").sortWithinPartitions("node_id", "depth", "conv_id")
    return ordered.mapInArrow(digest, "node_id long, depth long, ends_sha256 string")
