"""The trie of conversations against a brute-force one; the turns are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from incidentlens.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth int, x string"


def brute_force(conversations):
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    out = {}
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in below if q)]
        saved = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        ends = sorted(c for c in convs if len(conversations[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        out[min(convs), len(path)] = (parent, len(convs), len(children), len(leaves), saved, ends)
    return out


def found_nodes(trie):
    ends = defaultdict(list)
    for conv, node, depth in trie.ends.collect():
        ends[node, depth].append(conv)
    return {(r[0], r[1]): (*r[2:], sorted(ends[r[0], r[1]])) for r in trie.nodes.collect()}


@pytest.mark.parametrize(("stretch", "shard_turns"), [(256, 20_000), (3, 40)])
def test_trie_matches_brute_force(spark, monkeypatch, stretch, shard_turns):
    monkeypatch.setattr(prefix_trie, "STRETCH", stretch)
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    rng = random.Random(1)
    said = ["hello there", "", "what is  it", "no\tidea", "yes"]
    conversations = {c: [(rng.choice(["user", "bot"]), rng.choice(said)) for _ in range(rng.randrange(5))] for c in range(-3, 60)}
    conversations[70] = [("user", "hello there")] * 40
    conversations[71] = conversations[70][:30] + [("bot", "yes")] * 9
    rows = [(c, t or None, *turn, 7, "z") for c, turns in conversations.items() for t, turn in enumerate(turns)]
    rows = [(c, t, role, text or None, *rest) for c, t, role, text, *rest in rows] + [(None, 1, "user", "lost", 7, "z")]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    trie = prefix_trie.conversation_trie(spark.createDataFrame(rows, TURNS), ids)
    expected = brute_force(conversations)
    assert found_nodes(trie) == expected
    digests = {(r[0], r[1]): r[2] for r in prefix_trie.ends_digests(trie.ends).collect()}
    assert digests == {k: hashlib.sha256(",".join(map(str, v[-1])).encode()).hexdigest() for k, v in expected.items() if v[-1]}


def test_turns_with_one_number_have_one_order(spark):
    rows = [(c, 5, role, text, 0, "") for c in (1, 2) for role, text in ([("a", "p"), ("a", "q")] if c == 1 else [("a", "q"), ("a", "p")])]
    trie = prefix_trie.conversation_trie(spark.createDataFrame(rows, TURNS))
    assert [(r["conv_id"], r["n_convs"]) for r in trie.nodes.collect()] == [(1, 2)] * 3


def test_no_conversation_has_no_node(spark):
    trie = prefix_trie.conversation_trie(spark.createDataFrame([], TURNS))
    assert trie.nodes.count() == trie.ends.count() == prefix_trie.ends_digests(trie.ends).count() == 0
