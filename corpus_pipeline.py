"""Prepares a document corpus for language-model training, stage by stage.

Each stage takes the documents that the one before it kept.  The stages are
run in order by :func:`run`, which writes every stage's documents to the
shared work folder and reads them back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from incidentlens.llm import decontamination, jaccard_join, language, packing, toxicity
from incidentlens.llm.storage import match_ids, save


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents in one of the languages that the labelled ones have.

    Empty texts, those without a letter and those as likely in another
    language go.  When no language is known, all documents stay.
    """
    return language.keep_languages(docs, language.train(docs))


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents without a toxic sentence, judged by a model of the labelled ones."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    groups = jaccard_join.similar_documents(docs)
    return match_ids(docs, save(groups.where("doc_id != component_id").select("doc_id").distinct(), "copies"), "doc_id", "left_anti")


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that hold no passage of the benchmark."""
    leaks = decontamination.contaminated_documents(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return match_ids(docs, save(leaks.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of the remaining documents lies in the training sequences."""
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near_duplicates", one_of_similar),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name)
    return docs
