"""From raw documents to packed training sequences.

Each stage takes what the one before it kept.  Stages that filter return the columns
of ``documents``; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.decontamination import find_benchmark_items
from weft.llm.line_dedup import drop_repeated_lines
from weft.llm.near_duplicates import near_duplicates
from weft.llm.packing import pack_documents
from weft.llm.queries import TOKENIZER, TOXICITY_SAMPLE, TOXIC_FROM
from weft.llm.toxicity import fit_toxicity, score_toxicity
from weft.llm.training import labelled_texts
from weft.session import staged
from weft.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score as toxic go.  The model learns from the labels of ``docs``."""
    model = fit_toxicity(labelled_texts(docs, read_table(spark, sf_dir, "labels"), "toxic", TOXICITY_SAMPLE))
    return score_toxicity(docs, model).where(F.col("toxicity") < TOXIC_FROM).select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines that many documents hold stay in one of them; no document goes."""
    kept = drop_repeated_lines(docs)
    return kept.select(*[
        F.when(F.col("n_dropped") > 0, F.char_length("text")).otherwise(F.col(c)).cast(docs.schema[c].dataType).alias(c)
        if c == "n_chars" else F.col(c) for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id stays.

    Rows that repeat both id and text become one.  Where rows of one id differ in text, the id
    doesn't say which of them is the copy, so each of these texts stays.  Rows without id stay.
    """
    copies = near_duplicates(docs).where("component_id <> doc_id").select("doc_id")
    texts = docs.where("doc_id IS NOT NULL").groupBy("doc_id", F.xxhash64("text").alias("text_hash")).agg(F.count("*").alias("n"))
    repeated = staged(texts.groupBy("doc_id").agg(F.sum("n").alias("n"), F.count("*").alias("texts")).where("n > 1"), "repeated-ids")
    once = docs.join(copies.unionByName(repeated.select("doc_id")).distinct(), "doc_id", "left_anti")
    gone = copies.join(repeated.where("texts > 1"), "doc_id", "left_anti")
    again = docs.join(repeated, "doc_id", "left_semi").join(gone, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])
    return once.select(*docs.columns).unionByName(again.select(*docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold an item of ``benchmark`` go."""
    leaks = find_benchmark_items(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of one length."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``sf_dir``, each written before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
