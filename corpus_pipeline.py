"""Preparing a text corpus for training, stage by stage.

Each stage takes the documents that the one before it kept, and its result is
written as Parquet and read back for the next.  All stages but the last return
the columns of ``documents``; the last returns token ids and the text they stand for.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import bpe, decontamination, language_id, near_duplicates, toxicity
from meterflow.llm.staging import keep, read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: those without a letter."""
    labelled = read_table(spark, sf_dir, "documents").where(~language_id.held_out())
    guesses = language_id.identify_languages(docs, language_id.learn_profiles(labelled))
    unknown = guesses.where(F.col("lang_pred") == language_id.UNDETERMINED).select("doc_id")
    return docs.join(unknown, "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are probably toxic."""
    scored = toxicity.score_toxicity(docs, toxicity.learn_from_corpus(spark, sf_dir))
    return docs.join(scored.where("predicted = 1").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near-duplicates."""
    copies = near_duplicates.duplicate_classes(docs).where("doc_id <> class_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat an item of the benchmark."""
    leaks = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left, and the text that they decode to."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.decode_ids(bpe.encode_texts(docs, tokenizer), tokenizer)


STAGES = [
    ("language identification", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
