"""Spelling variants against a comparison of all words; the words are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

from incidentlens.llm import spelling


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(texts):
    seen = Counter()
    for text in texts:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        seen.update(re.findall("[A-Za-zÀ-ÿ]+", lowered))
    words = {w: n for w, n in seen.items() if len(w) >= 5 and n >= 3}
    form, near = {}, {}
    for w, n in words.items():
        near[w] = [v for v in words if one_edit_apart(w, v)]
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * n else None

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {w: (form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def test_variants_match_a_comparison_of_all_words(spark):
    rng = random.Random(2)
    texts = [None, "", "12 ?!", "Aaaaa aaaaaa AAAAA aaaaa aaaaaa aaaaaa", "Éclair éclair Éclair Éclair éclairs éclairs éclairs"]
    texts += ["zabcdefg"] * 32 + ["zabcdef"] * 12 + ["zabcde"] * 5  # variants of variants
    base = ["".join(rng.choices("abcdé", k=rng.randrange(5, 8))) for _ in range(40)]
    for _ in range(400):
        word = list(rng.choice(base))
        for _ in range(rng.randrange(3)):
            word[rng.randrange(len(word))] = rng.choice(["", "a", "b", "x"])
        texts.append(" ".join(["".join(word), rng.choice(base)] * rng.randrange(1, 5)))
    docs = spark.createDataFrame([(t, "w", 1) for t in texts], "text string, word string, n int")
    expected = brute_force(texts)
    assert {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(docs).collect()} == expected
    assert sum(v[0] is not None for v in expected.values()) > 20 and expected["zabcde"][:2] == ("zabcdef", "zabcdefg")


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("",)], "text string")).count() == 0
