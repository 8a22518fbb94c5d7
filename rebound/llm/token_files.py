"""A corpus as one long sequence of token ids, in Simple-8b coded files."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rebound.llm import simple8b
from rebound.llm.tokens import encoder

#: Ids after which a run of documents ends; a longer document is a run of its own.
RUN_IDS = 1 << 16

# A run holds whole documents. `shard` numbers the parts of the doc_id order, `start`
# counts the ids of the shard before the run. `words` are little-endian 64-bit words,
# `offsets` the first word of each block of simple8b.BLOCK ids.
RUN_SCHEMA = ("shard int, start bigint, doc_ids array<bigint>, lengths array<bigint>, "
              "words binary, offsets array<int>")
DOCUMENT_SCHEMA = "doc_id bigint, shard int, start bigint, n_tokens bigint, ids_crc32 bigint"


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0) -> None:
    """Write the ids of ``docs`` (``doc_id``, ``text``) to ``path`` in ascending ``doc_id`` order.

    A document's ids are those of its whole text by the ``tokenizer`` file, then
    ``end_id``; a null or empty text has ``end_id`` alone. A null ``doc_id`` comes
    first; rows with the same ``doc_id`` follow each other in the order of their texts.

    The files are Parquet, so that Spark's commit protocol covers lost tasks and any
    store works; each row is a run of documents as ``RUN_SCHEMA`` says.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, before = TaskContext.get().partitionId(), 0
        ids: list[np.ndarray] = []
        names: list[int | None] = []

        def coded() -> pd.DataFrame:
            words, offsets = simple8b.encode(np.concatenate(ids))
            return pd.DataFrame({"shard": [shard], "start": [before], "doc_ids": [names],
                                 "lengths": [[len(x) for x in ids]], "words": [words.tobytes()],
                                 "offsets": [offsets.tolist()]})

        held = 0
        for batch in batches:
            for name, own in zip(batch["doc_id"].tolist(), encoder(tokenizer).encode_many(batch["text"].tolist())):
                ids.append(np.append(own, np.uint32(end_id)))
                names.append(None if pd.isna(name) else int(name))
                held += len(ids[-1])
                if held >= RUN_IDS:
                    yield coded()
                    before, held, ids, names = before + held, 0, [], []
        if ids:
            yield coded()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInPandas(run, RUN_SCHEMA).write.parquet(path))


def decode_run(row: dict) -> list[np.ndarray]:
    """The ids of each document of a run, end id included."""
    lengths = np.asarray(row["lengths"], np.int64)
    ids = simple8b.decode(np.frombuffer(row["words"], "<u8"), int(lengths.sum()), np.asarray(row["offsets"], np.int64))
    return np.split(ids.astype("<u4"), np.cumsum(lengths)[:-1])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Decode the files at ``path``: one row per document.

    ``start`` is the number of ids of all documents before it, ``n_tokens`` its own
    number with the end id, ``ids_crc32`` the CRC-32 of its ids as little-endian
    unsigned 32-bit integers.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                docs = decode_run(row)
                lengths = np.array([len(d) for d in docs])
                yield pd.DataFrame({
                    "doc_id": pd.array(list(row["doc_ids"]), dtype="Int64"), "shard": row["shard"],
                    "start": row["start"] + np.cumsum(lengths) - lengths, "n_tokens": lengths,
                    "ids_crc32": [zlib.crc32(d) for d in docs]})

    runs = spark.read.schema(RUN_SCHEMA).parquet(path)
    # One row per shard, so a window over all of them is small.
    shards = (runs.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, x: a + x)).alias("ids"))
              .select("shard", (F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")).alias("before")))
    return (runs.mapInPandas(run, DOCUMENT_SCHEMA).join(F.broadcast(shards), "shard")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"))
