"""The corpus pipeline: from raw documents to packed training sequences.

Five stages, each of which works on what the one before it kept: quality
rules, removal of lines that many documents share, near-duplicate removal,
benchmark decontamination and packing.  Every stage is a function of
(spark, docs, folder) and returns a frame; all but the last return documents.
`run` writes each result as Parquet to the session's shared work folder and
reads it back, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.common import text_or_empty
from encore.llm.decontamination import benchmark_leaks
from encore.llm.jobs import TOKENIZER
from encore.llm.line_dedup import drop_repeated_lines
from encore.llm.packing import pack_documents
from encore.llm.quality_rules import judge_documents
from encore.llm.simhash import near_duplicates
from encore.sources.warehouse import new_work_path
from encore.tables import read_table


def with_new_text(changed: DataFrame, columns: list[str]) -> DataFrame:
    """`changed` with the given columns, n_chars brought in line with the text."""
    if "n_chars" in columns:
        changed = changed.withColumn("n_chars", F.length("text").cast("bigint"))
    return changed.select(*columns)


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without their navigation and boilerplate lines."""
    kept = judge_documents(docs).where("kept")
    return with_new_text(kept.withColumn("text", F.col("clean_text")), docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that at least ten of them share."""
    return with_new_text(drop_repeated_lines(docs, min_documents=10), docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates, the one with the smallest id."""
    marked = near_duplicates(docs, shingle_words=4, max_distance=4)
    chosen = marked.where("representative").select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")
    ).distinct()
    keyed = docs.withColumn("_text_key", F.xxhash64(text_or_empty()))
    same = keyed["doc_id"].eqNullSafe(chosen["_id"]) & (keyed["_text_key"] == chosen["_key"])
    kept = keyed.join(chosen, same, "left_semi")
    # exact repeats of a row share its id and its text
    return kept.dropDuplicates(["doc_id", "_text_key"]).select(*docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = benchmark_leaks(docs, read_table(spark, folder, "benchmark"))
    leaks = leaks.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    same = docs["doc_id"].eqNullSafe(leaks["_id"]) & (F.xxhash64(text_or_empty()) == leaks["_key"])
    return docs.join(leaks, same, "left_anti")


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of up to 2048 tokens: one row per piece, with its token ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicate removal", near_dedup),
    ("benchmark decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, folder)
        path = new_work_path(spark, name.replace(" ", "-"))
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
