"""The text operators on small tables made up for the tests, odd rows included."""

from __future__ import annotations

import base64
import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from incidentlens.llm import decontamination, jaccard_join, language, near_vectors, packing, quality, sharding, toxicity, url_rules, warc

WORDS = [a + b + c for a, b, c in itertools.product(["ba", "ko", "mi", "tu"], ["ra", "sen", "lo", "vi"], ["t", "ndo", "x", "gel"])]
DOCS = "doc_id long, text string, id string, label int, node string"


def prose(seed: int, words: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def table(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", None, "y") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def odd_texts():
    base = prose(1, 400).split()
    near = base[:200] + ["changed"] + base[201:]
    return [None, "", "  \t", "one", "ONE", " ".join(base), " ".join(near), " ".join(base).upper(), prose(2), prose(2), "a" * 300_000, prose(3, 30_000), "!!! ??"]


# --- near duplicates ---------------------------------------------------------


def brute_components(texts, width, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        grams = {tuple(words[k : k + width]) for k in range(len(words) - width + 1)}
        sets.append(grams or ({tuple(words)} if words else set()))
    root = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_match_brute_force(spark, odd_texts, width, percent):
    rng, texts = random.Random(5), list(odd_texts)
    base = prose(9, 120).split()
    for _ in range(40):  # a group of copies with more and fewer changes
        copy = list(base)
        for _ in range(rng.randrange(5)):
            copy[rng.randrange(len(copy))] = rng.choice(WORDS)
        texts.append(" ".join(copy))
    found = jaccard_join.similar_documents(table(spark, texts), width, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_components(texts, width, percent)


def test_similar_sets_share_a_signature_even_when_all_shingles_are_frequent():
    rng = np.random.default_rng(3)
    counts = np.full(jaccard_join.SLOTS, 10.0, np.float32)
    for size in (9, 10, 33, 64, 130, 700):
        for _ in range(20):
            first = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
            lost = len(first) // 10
            second = first[lost:] if rng.random() < 0.5 else np.delete(first, rng.choice(len(first), lost, False))
            for frequent in (0.0, 100.0):
                marks = [set(jaccard_join.signatures(s, counts, frequent, 90).tolist()) for s in (first, second)]
                assert marks[0] & marks[1]


# --- vectors -----------------------------------------------------------------


def test_linked_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(0)
    centre = rng.normal(size=(4, 8))
    rows = [(k, [float(x) for x in centre[k % 4] + rng.normal(size=8) * 0.3], k % 2) for k in range(90)]
    rows += [(100 + k, rows[0][1], 0) for k in range(5)]
    bad = [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [float("inf")] + [1.0] * 7]
    rows += [(200 + k, v, 0) for k, v in enumerate(bad)] + [(300, rows[0][1], None), (301, [1.0, 2.0], 0)]
    df = spark.createDataFrame([(*r, "z") for r in rows], "vec_id long, embedding array<double>, label int, node string")
    usable = {i: (np.array(v) / np.linalg.norm(v), lab) for i, v, lab in rows if lab is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    links = {i: {j for j, (w, b) in usable.items() if j != i and a == b and len(v) == len(w) and v @ w >= 0.93} for i, (v, a) in usable.items()}
    for row in near_vectors.linked_vectors(df, 0.93).collect():
        seen, todo = set(), {row["vec_id"]}
        while todo:
            seen |= todo
            todo = set().union(*(links.get(i, set()) for i in todo)) - seen
        assert (row["n_links"], row["component_id"], row["kept"]) == (len(links.get(row["vec_id"], ())), min(seen), min(seen) == row["vec_id"])
    assert sum(map(len, links.values())) > 100


# --- web archives and addresses ----------------------------------------------


def test_archives_read_back_whole_from_any_split(spark, tmp_path):
    random_bytes = random.Random(1)
    # Text that does not compress well holds the gzip magic now and then.
    html = [None, "", "<p>é</p>", "<p>é</p>"] + ["".join(chr(random_bytes.randrange(32, 5000)) for _ in range(5000)) for _ in range(30)]
    pages = spark.createDataFrame([(i, f"http://a.org/{i}" if i % 3 else None, h, "x") for i, h in enumerate(html)], "page_id long, url string, html string, sha1 string")
    files = warc.write_warc(pages.coalesce(2), str(tmp_path / "archive"), "page_id", "url", "html")
    for split in (700, 1 << 25):
        found = {int(r["record_id"][12:-1]): r for r in warc.read_warc(files, split_bytes=split).collect()}
        assert sorted(found) == list(range(len(html)))
        for i, text in enumerate(html):
            payload = (text or "").encode()
            revisit = i in (0, 2)
            assert found[i]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
            assert (found[i]["payload_bytes"], found[i]["record_type"]) == (len(payload), "revisit" if revisit else "response")
            assert revisit or bytes(found[i]["payload"]) == payload
            assert found[i]["target_uri"] == (f"http://a.org/{i}" if i % 3 else None)
        assert found[2]["refers_to"] == "<urn:record:3>"
    assert warc.warc_files(spark, str(tmp_path / "archive")).count() == files.count()


def test_archives_with_other_records_and_a_damaged_one(spark, tmp_path):
    """Records made up for the test; the second one is cut short on purpose."""

    def member(kind: str, content_type: str, block: bytes) -> bytes:
        head = f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:{kind}>\r\nContent-Type: {content_type}\r\nContent-Length: {len(block)}\r\n\r\n"
        squeeze = zlib.compressobj(9, zlib.DEFLATED, 31)
        return squeeze.compress(head.encode() + block + b"\r\n\r\n") + squeeze.flush()

    text = b"first part\r\n\r\nsecond part"
    data = member("conversion", "text/plain", text) + member("resource", "text/plain", os.urandom(900))[:-500] + member("resource", "text/css", b"a {}")
    path = tmp_path / "mixed.warc.gz"
    path.write_bytes(data)
    files = spark.createDataFrame([(str(path), len(data))], warc.FILES)
    found = [(r["record_type"], r["payload"]) for r in warc.read_warc(files, skip_damaged=True).orderBy("position").collect()]
    assert found == [("conversion", text), (warc.DAMAGED, None), ("resource", b"a {}")]
    with pytest.raises(Exception, match="no readable record"):
        warc.read_warc(files).collect()


def test_rules_of_nested_hosts_and_paths(spark):
    rules = [("org", "/", "allow"), ("a.org", "/x/", "block"), ("a.org", "/x/y", "allow"), ("b.a.org", "/", "block")]
    cases = {
        "http://A.org/x/1?q": ("a.org", "/x/1", "a.org/x/", "block"),
        "http://c.a.org/x/yz": ("c.a.org", "/x/yz", "a.org/x/y", "allow"),
        "http://b.a.org/x": ("b.a.org", "/x", "b.a.org/", "block"),
        "http://za.org/x/1": ("za.org", "/x/1", "org/", "allow"),
        "http://a.org": ("a.org", "", None, "allow"),
        "http://a.organic/x/": ("a.organic", "/x/", None, "allow"),
        f"http://{'a.' * 10_000}b.a.org/x": ("a." * 10_000 + "b.a.org", "/x", "b.a.org/", "block"),
        "a.org/x/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "k", "r") for i, u in enumerate(cases)], "page_id long, url string, key string, rule string")
    found = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert {r["page_id"]: tuple(r)[1:] for r in found} == dict(enumerate(cases.values()))


# --- shards and sequences ----------------------------------------------------


def test_shards_are_even_and_keep_copies_together(spark):
    texts = [prose(k, 5) for k in range(300)] + [prose(k % 20, 5) for k in range(100)] + [None, "", "copy"] + ["copy"] * 90
    found = sharding.shard_documents(table(spark, texts), 7).toPandas()
    sizes = found.groupby("shard").slot.agg(["count", "max", "nunique"])
    assert len(sizes) == 7 and sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["max"] + 1 == sizes["count"]).all() and (sizes["nunique"] == sizes["count"]).all()
    for row in found.itertuples():
        data = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(data) + 8, zlib.crc32(data))
    together = [found.shard[found.doc_id.isin([k, 300 + k])].nunique() == 1 for k in range(20)]
    assert sum(together) >= 16


def test_packing_is_gapless_and_keeps_the_tokens(spark, odd_texts):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    texts = [*odd_texts, "a<|endoftext|> b", " " * 1_000_000, "x" + "\n" * 200_000, *(prose(k, 40 + 5 * k) for k in range(60))]
    found = packing.pack_documents(table(spark, texts), folder, 256).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for doc, pieces in found.groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids, 2], "<u4")
        pieces = pieces.sort_values("piece")
        assert pieces.length.sum() == len(ids) and (pieces.length[1:] == 256).all()
        assert [zlib.crc32(ids[s : s + n].tobytes()) for s, n in zip(pieces.start, pieces.length)] == pieces.ids_crc32.tolist()
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]] and sequence.length.sum() <= 256
    assert found.doc_id.nunique() == len(texts)
    assert found.sequence_id.nunique() <= 1.02 * found.length.sum() / 256 + 1


# --- benchmark passages ------------------------------------------------------


def test_passages_are_found_with_up_to_two_words_replaced(spark):
    item = prose(77, 13).split()
    texts, expected = [None, "", prose(78, 200)], []
    for replaced in itertools.combinations(range(13), 2):
        expected.append(len(texts))
        texts.append(" ".join([prose(1000 + len(texts), 30), *("zzz" if k in replaced else w.upper() for k, w in enumerate(item)), "end."]))
    texts.append(" ".join("zzz" if k in (1, 5, 9) else w for k, w in enumerate(item)))
    benchmark = spark.createDataFrame([(5, " ".join(item)), (4, " ".join(item)), (6, None), (7, "too short")], "item_id long, text string")
    found = decontamination.contaminated_documents(table(spark, texts), benchmark).collect()
    assert sorted(r["doc_id"] for r in found) == expected
    assert {(r["item_id"], r["first_word"], r["last_word"]) for r in found} == {(4, 30, 42)}


# --- learned models ----------------------------------------------------------


def labelled(spark, texts, **labels):
    columns = ", ".join(f"{name} int" for name in labels)
    return table(spark, texts), spark.createDataFrame(list(zip(range(len(texts)), *labels.values())), f"doc_id long, {columns}")


def test_toxicity_finds_the_sentence(spark):
    # "grobnik" stands for an insult; it is made up for the test.
    toxic = [k % 4 == 0 for k in range(400)]
    texts = [". ".join([prose(k, 8), f"{prose(-k, 3)} grobnik{'en' * (k % 3)}" if bad else prose(-k, 3), prose(k + 999, 8)]) for k, bad in enumerate(toxic)]
    docs, labels = labelled(spark, texts, toxic=[int(t) for t in toxic])
    model = toxicity.train(docs, labels)
    new = [None, "", *(prose(k, 3000) for k in range(5000, 5005)), f"{prose(8, 9)}. You grobnik! {prose(9, 9)}"]
    found = [tuple(r)[1:] for r in toxicity.score_documents(table(spark, new), model).orderBy("doc_id").collect()]
    assert found[0] == found[1] == (0.0, None)
    assert all(score < toxicity.THRESHOLD for score, _ in found[:-1])
    assert found[-1][0] >= toxicity.THRESHOLD and found[-1][1] == "You grobnik"
    assert toxicity.drop_toxic(table(spark, new), model).columns == docs.columns


def test_quality_tells_prose_from_junk(spark):
    good = [k % 3 > 0 for k in range(400)]
    texts = [prose(k) if ok else " | ".join(random.Random(k).choices(WORDS, k=40)) for k, ok in enumerate(good)]
    docs, labels = labelled(spark, texts, quality=[int(g) for g in good])
    model = quality.train(docs, labels)
    found = quality.score_documents(table(spark, [None, "", prose(5000), " | ".join(WORDS)]), model).orderBy("doc_id").collect()
    assert found[0]["score"] == found[1]["score"] and 0 <= found[0]["score"] <= 1
    assert found[2]["score"] > quality.THRESHOLD > 0.5 > found[3]["score"]


def test_language_of_known_and_unseen_words(spark):
    rng = random.Random(4)
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["stru", "sch", "ung"]}
    texts, langs = [], []
    for k in range(200):
        langs.append("ab"[k % 2] * 2 if k % 20 else None)
        texts.append(" ".join("".join(rng.choices(parts["ab"[k % 2] * 2], k=2)) for _ in range(30)))
    docs = spark.createDataFrame([(i, t, name) for i, (t, name) in enumerate(zip(texts, langs))], "doc_id long, text string, lang string")
    model = language.train(docs)
    new = [None, "", "123 !?", "kalomikalo", "strungungsch", texts[0], "\u2764\ufe0f 123"]
    found = [tuple(r)[1:] for r in language.identify_languages(table(spark, new), model).orderBy("doc_id").collect()]
    assert [name for name, _ in found] == ["und", "und", "und", "aa", "bb", "aa", "und"]
    assert found[0][1] == 0 and found[5][1] > 0.99
    assert [r["doc_id"] for r in language.keep_languages(table(spark, new), model).orderBy("doc_id").collect()] == [3, 4, 5]
    assert [r["doc_id"] for r in language.keep_languages(table(spark, new), model, ["bb"]).collect()] == [4]
    assert language.keep_languages(docs, language.train(docs.withColumn("lang", F.lit(None).cast("string")))).count() == 200


# --- empty tables ------------------------------------------------------------


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], DOCS + ", lang string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")
    results = [
        jaccard_join.similar_documents(docs),
        near_vectors.linked_vectors(vectors, 0.93),
        sharding.shard_documents(docs, 3),
        packing.pack_documents(docs, os.environ["TOKENIZER_DIR"]),
        decontamination.contaminated_documents(docs, spark.createDataFrame([], "item_id long, text string")),
        url_rules.judge_urls(pages, rules),
        toxicity.score_documents(docs, toxicity.train(docs, labels)),
        quality.score_documents(docs, quality.train(docs, labels)),
        language.identify_languages(docs, language.train(docs)),
    ]
    assert [r.count() for r in results] == [0] * len(results)
