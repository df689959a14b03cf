"""Cleaning of a text corpus for model training, in stages.

Each stage takes all documents that the one before it kept, written as Parquet
and read again, so a lost executor or a restart costs one stage at most. The
last stage turns the documents into ids. ``root`` is the folder of the tables
that the stages look things up in.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.llm.decontamination import find_benchmark_items
from dealflow.llm.near_duplicates import near_duplicate_groups
from dealflow.llm.sentence_pieces import encode_documents
from dealflow.llm.surrogates import replace_personal_data
from dealflow.llm.toxicity import held_out, score_toxicity
from dealflow.session import new_run_dir


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for those whose ``doc_id`` is rejected; rows without an id stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are less likely toxic than not."""
    scored = score_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet").where(~held_out()))
    return _without(docs, scored.where("score >= 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id."""
    return _without(docs, near_duplicate_groups(docs).where("component_id < doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return _without(docs, find_benchmark_items(docs, spark.read.parquet(f"{root}/benchmark.parquet")))


def replace_private(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with made-up personal data in place of real."""
    return replace_personal_data(docs)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and the ``ids`` of every document, for training."""
    encoded = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("personal_data", replace_private),
    ("sentence_pieces", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table, each written below the shared folder and read again."""
    docs, folder = spark.read.parquet(f"{root}/documents.parquet"), new_run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
