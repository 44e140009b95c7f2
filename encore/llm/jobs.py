"""Runnable corpus jobs: each takes (spark, folder), applies one operator to a
whole table of the folder and returns one row per document, page or finding.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.decontamination import benchmark_leaks
from encore.llm.html_text import extract_main_text
from encore.llm.language import identify_language, learn_dictionaries
from encore.llm.line_dedup import drop_repeated_lines
from encore.llm.packing import pack_documents
from encore.llm.passage_dedup import remove_repeated_passages
from encore.llm.pseudonyms import pseudonymise
from encore.llm.quality_rules import judge_documents
from encore.llm.simhash import near_duplicates
from encore.llm.toxicity import learn_insults, toxicity_score
from encore.tables import read_table

TOKENIZER = "word_bpe_49k.json"


def is_held_out() -> Column:
    """True for the third of all documents that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Placement of every piece of every document in training sequences of 2048 tokens.

    The tokenizer is read from the folder named by TOKENIZER_DIR.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack_documents(read_table(spark, folder, "documents"), tokenizer).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=4, max_distance=4).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    return judge_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the place and the similarity."""
    documents, benchmark = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    return benchmark_leaks(documents, benchmark).drop("text_key")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that at least ten documents share, taken out of all of them."""
    return drop_repeated_lines(read_table(spark, folder, "documents"), min_documents=10, min_chars=1).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the documents that aren't held out.

    Close calls get the likelier language too; their score shows the doubt.
    """
    documents = read_table(spark, folder, "documents")
    dictionaries = learn_dictionaries(documents.where(~is_held_out()))
    return documents.select("doc_id", is_held_out().alias("held_out"), identify_language(dictionaries, min_margin=0).alias("_found")).select(
        "doc_id", "held_out", "_found.lang_pred", "_found.score"
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from labelled documents that aren't held out."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    insults, prior = learn_insults(documents.where(~is_held_out()).join(labels, "doc_id"))
    scored = documents.select("doc_id", is_held_out().alias("held_out"), toxicity_score(insults, prior).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(read_table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced by linked pseudonyms.

    The key comes from PSEUDONYM_KEY.  Without it a new one is drawn, so that
    pseudonyms are linked within this result only.
    """
    key = os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)
    return pseudonymise(read_table(spark, folder, "documents"), key).select("doc_id", "text", "n_replaced")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, each passage of several sentences kept where it first occurs."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "text", "n_sentences", "n_removed"
    )
