"""Ranked search for the documents that share the rarest words with given texts."""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from itertools import batched
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Documents returned per searched text.
BEST = 20
#: Searched texts per pass over the documents: they, their words and their table of weights travel to the tasks.
BLOCK_ITEMS = 1_000
#: Coordinates of a document's sketch.
WIDTH = 4096
_SKETCHED = 256  # documents whose sketches a task holds at a time
# Bounds are added up in single precision; this covers what rounding may take from them.
_ROUNDING = 1.001
# ASCII letters and digits in lower case and all bytes of other characters; the rest separates terms.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_DOCUMENTS, _TERMS = -1, -2  # entries of the corpus statistics beside the terms' numbers
HIT_SCHEMA = "item_id bigint, doc_id bigint, score bigint"


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text: runs of letters, digits and non-ASCII characters, A-Z in lower case."""
    return text.translate(_TERM_BYTES).split()


class SearchedTexts:
    """A block of texts to search for: their terms, numbered, and each one's number of occurrences."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.ids = [i for i, _ in items]
        self.terms = [Counter(terms_of(t)) for _, t in items]
        self.numbers = {t: k for k, t in enumerate(dict.fromkeys(t for terms in self.terms for t in terms))}


class Ranking:
    """Scores documents against a block of searched texts and keeps the best of each.

    ``statistics`` holds the number of documents with terms, that of all their terms, and
    by term number that of the documents with the term.
    """

    def __init__(self, texts: SearchedTexts, statistics: dict[int, int], best: int):
        self.documents, self.all_terms, self.best = statistics[_DOCUMENTS], statistics[_TERMS], best
        weight = {t: math.floor(1000 * math.log((2 * self.documents + 2) / (2 * statistics.get(k, 0) + 1)))
                  for t, k in texts.numbers.items()}
        self.ids = texts.ids
        self.weights = [[(t, n * weight[t]) for t, n in terms.items()] for terms in texts.terms]
        self.lookup = np.zeros((WIDTH, len(texts.ids)), np.float32)
        for k, terms in enumerate(self.weights):
            for term, w in terms:
                self.lookup[crc32(term) % WIDTH, k] += w
        self.heaps: list[list[tuple[int, float, int | None]]] = [[] for _ in texts.ids]
        self.least = np.full(len(texts.ids), 1.0)  # scores that still matter

    def slowdown(self, terms: int) -> int:
        """What a document's length adds to the divisor of an impact."""
        return 12 * (75 + 25 * terms * self.documents // self.all_terms)

    def add(self, documents: list[tuple[int | None, Counter[bytes]]]) -> None:
        """Score documents, given as ids and counted terms.

        The impacts of a document's terms are folded into its sketch: each coordinate
        keeps the greatest impact of the terms that hash to it. So one product of
        sketches and weights bounds all scores from above. For each searched text the
        documents are then scored exactly by descending bound until no bound reaches the
        lowest of its best scores.
        """
        sizes = [len(counts) for _, counts in documents]
        added = np.repeat([self.slowdown(counts.total()) for _, counts in documents], sizes)
        often = np.fromiter((n for _, counts in documents for n in counts.values()), np.int64, sum(sizes))
        places = np.fromiter((crc32(t) for _, counts in documents for t in counts), np.int64, sum(sizes)) % WIDTH
        sketches = np.zeros((len(documents), WIDTH), np.float32)
        np.maximum.at(sketches.reshape(-1), np.repeat(np.arange(len(documents)) * WIDTH, sizes) + places,
                      (10 ** 9 * often // (1000 * often + added)).astype(np.float32))
        bounds = sketches @ self.lookup * _ROUNDING
        for item in np.flatnonzero((bounds >= self.least).any(axis=0)).tolist():
            column = bounds[:, item]
            for k in np.argsort(-column, kind="stable").tolist():
                if column[k] < self.least[item]:
                    break
                self._score(item, *documents[k])

    def _score(self, item: int, doc_id: int | None, counts: Counter[bytes]) -> None:
        added, score = self.slowdown(counts.total()), 0
        for term, weight in self.weights[item]:
            if n := counts.get(term):
                score += weight * (10 ** 9 * n // (1000 * n + added))
        if score:
            heap, entry = self.heaps[item], (score, -math.inf if doc_id is None else -doc_id, doc_id)
            if len(heap) < self.best:
                heapq.heappush(heap, entry)
            elif entry[:2] > heap[0][:2]:
                heapq.heapreplace(heap, entry)
            if len(heap) == self.best:
                self.least[item] = heap[0][0]

    def hits(self) -> pa.RecordBatch:
        rows = [(i, doc_id, score) for i, heap in zip(self.ids, self.heaps) for score, _, doc_id in heap]
        return pa.record_batch([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ([], [], []))], ["item_id", "doc_id", "score"])


def best_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for each item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``; other columns
    aren't read. A score adds up, over the item's terms with repeats, the term's rarity times
    a share that grows with its count in the document and falls with the document's length.
    All of it is in integers, so it is the same on every machine.

    Documents that share no term with an item aren't ranked; equal scores are ordered by
    ``doc_id``, null last. Null and empty texts have no terms. Repeated document rows are
    ranked one by one. Rows of one ``item_id`` are one item with the terms of all its
    different texts; items without an id are left out.

    Items are searched ``BLOCK_ITEMS`` at a time, each block against all documents. Every task
    keeps just its best documents per item, and these are ranked in two steps.
    """
    spark = docs.sparkSession
    texts = items.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    blocks = -(-texts.select("item_id").distinct().count() // BLOCK_ITEMS)
    numbered = texts.groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_list("text")), "\n").cast("binary").alias("text"))
    found = spark.createDataFrame([], HIT_SCHEMA)
    for block in range(blocks):
        chosen = numbered.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id")
        found = found.union(_search(docs, SearchedTexts([(i, bytes(t)) for i, t in chosen.collect()]), best))
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    some = Window.partitionBy("item_id", F.pmod(F.xxhash64("doc_id"), F.lit(32))).orderBy(*order)
    kept = found.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= best)
    ranked = kept.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def _search(docs: DataFrame, texts: SearchedTexts, best: int) -> DataFrame:
    """The best documents of each task for a block of texts, in the columns of ``HIT_SCHEMA``."""
    shared = docs.sparkSession.sparkContext.broadcast(texts)
    rows = docs.where("text is not null").select("doc_id", F.col("text").cast("binary").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, found = shared.value.numbers, Counter()
        for text in (t for batch in batches for t in batch["text"]):
            terms = terms_of(text.as_py())
            found[_DOCUMENTS] += bool(terms)
            found[_TERMS] += len(terms)
            found.update([numbers[t] for t in numbers.keys() & terms])
        yield pa.record_batch([pa.array(found, pa.int64()), pa.array(found.values(), pa.int64())], ["entry", "n"])

    counted = rows.mapInArrow(count, "entry bigint, n bigint").groupBy("entry").agg(F.sum("n").alias("n"))
    statistics = dict(map(tuple, counted.collect()))
    if not statistics.get(_DOCUMENTS):
        return docs.sparkSession.createDataFrame([], HIT_SCHEMA)
    known = docs.sparkSession.sparkContext.broadcast(statistics)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = Ranking(shared.value, known.value, best)
        documents = ((i.as_py(), Counter(terms_of(t.as_py()))) for batch in batches for i, t in zip(batch["doc_id"], batch["text"]))
        for some in batched(documents, _SKETCHED):
            ranking.add(list(some))
        yield ranking.hits()

    return rows.mapInArrow(rank, HIT_SCHEMA)
