"""Corpus jobs: each applies one operator to its whole table under ``root``.

Jobs that tokenize read their tokenizer file from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from rebound.llm import (
    decontamination,
    edit_log,
    html_text,
    lexical_search,
    packing,
    quality_classifier,
    quality_rules,
    simhash,
    token_files,
    toxicity,
    warc,
)
from rebound.llm.shared import read
from rebound.sources.versioned import shared_folder


def tokenizer_file(name: str) -> str:
    """The path of tokenizer file ``name`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document cut into pieces of 4096-token training sequences."""
    return packing.pack_documents(read(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives, equal payloads once, and list the records read back."""
    path = f"{shared_folder(spark)}/warc-{uuid.uuid4().hex}"
    warc.write_archives(warc.resolve_revisits(read(spark, root, "pages")), path)
    return warc.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, root, "documents"), shingle=3, max_distance=2)


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of all documents as coded files and list the documents read back."""
    path = f"{shared_folder(spark)}/token-ids-{uuid.uuid4().hex}"
    token_files.write_token_files(read(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), path)
    return token_files.read_documents(spark, path)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_main_text(read(spark, root, "pages"))


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of every document, and whether the voting rules keep it."""
    return quality_rules.judge_documents(read(spark, root, "documents"))


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items found in each document."""
    return decontamination.find_leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document."""
    return toxicity.score_documents(read(spark, root, "documents"), read(spark, root, "labels"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document by the classifier."""
    return quality_classifier.score_documents(read(spark, root, "documents"), read(spark, root, "labels"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents that best match each benchmark item."""
    return lexical_search.best_documents(read(spark, root, "documents"), read(spark, root, "benchmark"))


def token_counts_after_edits(spark: SparkSession, root: str) -> DataFrame:
    """How many characters and tokens each document of the edit log holds after each edit."""
    return edit_log.counts_after_edits(read(spark, root, "document_edits"))
