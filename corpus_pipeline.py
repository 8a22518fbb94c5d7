"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and applies one operator of
``rebound.llm`` to all of them; the last one turns them into pieces of sequences.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebound.llm import decontamination, packing, quality_classifier, simhash, toxicity
from rebound.llm.jobs import tokenizer_file
from rebound.llm.shared import read
from rebound.sources.versioned import shared_folder

LEAST_QUALITY = 0.3
LEAST_TOXICITY = 0.5
# Documents handed to a Python worker at a time. Spark's default of 10,000 suits short
# rows; of whole texts it takes hundreds of megabytes on either side.
BATCH_DOCUMENTS = 1000

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """Make ``stage`` set the session's batch size for Python workers to ``BATCH_DOCUMENTS``."""

    @wraps(stage)
    def with_setting(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_DOCUMENTS)
        return stage(spark, docs, sf_dir)

    return with_setting


@in_small_batches
def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality_classifier.fit(docs, read(spark, sf_dir, "labels"))
    return docs.where(model.score(F.col("text")) >= LEAST_QUALITY)


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    model = toxicity.fit(docs, read(spark, sf_dir, "labels"))
    return docs.where(model.score(F.col("text")) < LEAST_TOXICITY)


@in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Different texts under one id are different documents; of rows that repeat both, one
    stays. Rows without an id are in no group and all stay.
    """
    keyed = docs.where("doc_id is not null").withColumn("text_digest", F.sha2("text", 256))
    groups = simhash.near_duplicates(keyed, shingle=3, max_distance=2, also=["text_digest"])
    document = F.struct("doc_id", F.coalesce("text_digest", F.lit("")).alias("text_digest"))
    first = groups.groupBy("component").agg(F.min(document).alias("document")).select(F.col("document").alias("document_key"))
    kept = keyed.withColumn("document_key", document).join(first, "document_key", "left_semi").dropDuplicates(["document_key"])
    return kept.select(docs.columns).union(docs.where("doc_id is null"))


@in_small_batches
def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return decontamination.without_leaks(docs, read(spark, sf_dir, "benchmark"))


@in_small_batches
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences.

    The stages before have filled the executors' heaps, so the workers remember fewer words.
    """
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), kept_words=300_000)


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is written and read back.

    The session's batch size for Python workers is as before when the stages are done.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, sf_dir, "documents")
    try:
        for number, (_, stage) in enumerate(STAGES):
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
            docs = spark.read.parquet(f"{folder}/{number}")
    finally:
        spark.conf.set(setting, before)
    return docs
