"""Removal of repeated passages against a brute-force search, on made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from incidentlens.llm import repeats


def brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for number, d in enumerate(data):
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        edges = [i for i in range(len(d) + 1) if (gone[i - 1] if i else 0) != (gone[i] if i < len(d) else 0)]
        yield number, (len(d), list(zip(edges[::2], edges[1::2])), bytes(c for c, g in zip(d, gone) if not g))


def made_up_texts(length):
    rng = random.Random(length)

    def letters(n):
        return "".join(rng.choices("abcdeé fg", k=n))

    passage, exact, short = letters(2 * length), letters(length), letters(length - 1)
    texts = [None, "", "x", letters(5 * length), passage, passage, letters(90) + passage + letters(70), passage + letters(60) + passage]
    texts += ["a" * 1000, "ab" * 400, letters(50) + "a" * (length + 3) + letters(20), letters(30_000)]
    texts += [letters(rng.randrange(100)) + part + letters(rng.randrange(100)) for part in (exact, short) for _ in range(40)]
    base = letters(900)
    for _ in range(40):  # near copies
        copy = list(base)
        for _ in range(rng.randrange(6)):
            copy[rng.randrange(900)] = "Z"
        texts.append("".join(copy))
    return texts


@pytest.mark.parametrize(("length", "many_runs"), [(16, 1 << 11), (100, 1 << 11), (40, 3)])
def test_repeats_match_brute_force(spark, monkeypatch, length, many_runs):
    monkeypatch.setattr(repeats, "MANY_RUNS", many_runs)
    monkeypatch.setattr(repeats, "FREQUENT", 20)
    monkeypatch.setattr(repeats, "CHUNK", 7000)
    texts = made_up_texts(length)
    # The last two rows repeat an id, once with another text and once with the same.
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(0, "other", "x", 1), (2, "x", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, anchor string, first int")
    found = [(r["doc_id"], (r["n_bytes"], [tuple(p) for p in r["removed"]], bytes(r["kept"]))) for r in repeats.remove_repeats(docs, length).collect()]
    expected = [*brute_force(texts, length), (0, (5, [], b"other")), (2, (1, [], b"x"))]
    assert sorted(found) == sorted(expected)


def test_nothing_to_compare(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.remove_repeats(docs).count() == 0
    docs = spark.createDataFrame([(1, None), (2, "short")], "doc_id long, text string")
    assert [tuple(r)[1:] for r in repeats.remove_repeats(docs).orderBy("doc_id").collect()] == [(0, [], b""), (5, [], b"short")]


def test_common_prefixes_of_any_text():
    rng = np.random.default_rng(0)
    for trial in range(60):
        text = rng.integers(97, 97 + trial % 4 + 1, int(rng.integers(40, 300))).astype(np.uint8)
        text = np.concatenate([text, text[: len(text) // 2]]) if trial % 2 else text
        around = bytes(text) * 3
        strings = [around[i : i + 20] for i in range(len(text))]
        seen = Counter(strings)
        assert repeats.repeated_strings(text, 20).tolist() == [seen[s] > 1 for s in strings]
