"""Every stage of the corpus pipeline on made-up documents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

PARTS = {"aa": ["ka", "lo", "mi", "ne", "pu"], "bb": ["stru", "sch", "ung", "ver", "tz"]}


def prose(seed, lang="aa", words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(PARTS[lang], k=rng.randrange(2, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels and a benchmark beside the documents; "grobnik" stands for an insult."""
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = [f"{prose(k, 'ab'[k % 2] * 2)}." + (f" {prose(-k, words=4)} grobnik." if k % 5 == 0 else "") for k in range(300)]
    rows = [(k, t, "ab"[k % 2] * 2 if k % 10 else None) for k, t in enumerate(texts)]
    item = prose(9000, words=20)
    extra = [None, "", "123 !?", prose(1, "bb") + ".", prose(1, "bb") + ".", f"{prose(9001)} {item} {prose(9002)}", prose(9003)]
    rows += [(1000 + k, t, None) for k, t in enumerate(extra)]
    spark.createDataFrame([(*r, "s", 0) for r in rows], "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, 1, int(k % 5 == 0)) for k in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_every_stage_keeps_the_right_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept, clean = {r[0] for r in docs.select("doc_id").collect()}, {k for k in range(300) if k % 5}
    gone = {
        "language": {1000, 1001, 1002},
        "toxicity": set(range(0, 300, 5)),
        "near_duplicates": {1003, 1004},  # copies of document 1
        "decontamination": {1005},
    }
    assert [name for name, _ in corpus_pipeline.STAGES] == [*gone, "packing"]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept -= gone[name]
        assert {r[0] for r in docs.select("doc_id").collect()} == kept, name
    assert kept == clean | {1006}
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r[0] for r in packed.select("doc_id").collect()} == kept


def test_all_documents_stay_when_no_language_is_known(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.STAGES[0][1](spark, docs, folder).count() == docs.count()
