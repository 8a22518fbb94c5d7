"""Benchmark items that leaked into training documents, found by BM25 search and checked word by word."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebound.llm.shared import stored

#: Items per index, about. A larger benchmark is searched in several passes, one index each,
#: so what the driver and the tasks hold stays small.
INDEX_ITEMS = 20_000
#: Items per block of the index.
BLOCK = 16
#: Words of a passage, besides those it shares with the next one.
PASSAGE = 256
#: Least BM25 score of a match, as a share of the item's score with itself.
LEAST_SCORE = 0.6
SHINGLE = 5
LEAST_OVERLAP = 0.8
_K1, _B = 1.2, 0.75
_WORD = re.compile(r"\w+")
HIT_SCHEMA = "doc_id bigint, item_id bigint, position bigint, score double, question_overlap double, answer_overlap double"


def words_of(text: str | None) -> list[str]:
    """The words of a text in lower case."""
    return _WORD.findall((text or "").lower())


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    """All runs of ``SHINGLE`` words; of fewer words, the whole."""
    return {tuple(words[k:k + SHINGLE]) for k in range(max(1, len(words) - SHINGLE + 1))} if words else set()


def question_and_answer(text: str | None) -> tuple[list[str], list[str]]:
    """An item's words up to its last sentence, and those of that sentence.

    An item of one sentence is all question.
    """
    sentences = [w for s in re.split(r"(?<=[.?!])\s+|\n+", text or "") if (w := words_of(s))]
    if len(sentences) < 2:
        return (sentences or [[]])[0], []
    return [w for s in sentences[:-1] for w in s], sentences[-1]


class Hit(NamedTuple):
    """An item found in a text, at word number ``position``."""

    item: int
    position: int
    score: float
    question_overlap: float
    answer_overlap: float


class WordStatistics(NamedTuple):
    """Of a whole benchmark: its items with words, their mean and greatest length, and how many items hold a word."""

    items: int
    mean_length: float
    longest: int
    holding: dict[str, int]  # for the words at hand


class BenchmarkIndex:
    """An inverted index of benchmark items with the greatest score of each term in each block.

    A term's BM25 weight in an item is divided by the item's score with itself: a text
    that holds all of an item's words scores 1, whatever the item's length. The index may hold
    a part of the benchmark; word rarity and lengths are always the whole one's.
    """

    def __init__(self, items: list[tuple[int, str | None]], known: WordStatistics):
        usable = sorted((i, t) for i, t in items if i is not None and words_of(t))
        self.ids = [i for i, _ in usable]
        self.parts = [question_and_answer(t) for _, t in usable]
        self.numbers: dict[str, int] = {}
        postings: dict[int, list[tuple[int, float]]] = {}
        self.longest = known.longest
        for item, (question, answer) in enumerate(self.parts):
            words = question + answer
            for word in sorted(set(words)):
                n = words.count(word)
                weight = n * (_K1 + 1) / (n + _K1 * (1 - _B + _B * len(words) / known.mean_length))
                postings.setdefault(self.numbers.setdefault(word, len(self.numbers)), []).append((item, weight))
        own = np.zeros(len(usable))
        self.items, self.weights, starts = [], [], [0]
        for word, term in self.numbers.items():
            found, holding = postings[term], known.holding[word]
            rarity = np.log(1 + (known.items - holding + 0.5) / (holding + 0.5))
            self.items += [i for i, _ in found]
            self.weights += [w * rarity for _, w in found]
            starts.append(len(self.items))
        self.items, self.weights, self.starts = np.array(self.items, np.int64), np.array(self.weights), np.array(starts)
        np.add.at(own, self.items, self.weights)
        self.weights /= own[self.items] if len(own) else 1
        # For each term, the blocks it occurs in and its greatest weight there.
        edges = np.flatnonzero(np.diff(self.items // BLOCK, prepend=-1) | np.isin(np.arange(len(self.items)), self.starts))
        self.block_max = np.maximum.reduceat(self.weights, edges) if len(edges) else self.weights
        self.blocks = self.items[edges] // BLOCK
        self.block_starts = np.searchsorted(edges, self.starts)
        self.term_max = np.maximum.reduceat(self.weights, self.starts[:-1]) if len(edges) else self.weights

    @staticmethod
    def _entries(starts: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """The places of all entries of ``terms`` in a list that begins each term's at ``starts``."""
        first, sizes = starts[terms], starts[terms + 1] - starts[terms]
        ends = np.cumsum(sizes)
        return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + sizes, sizes)

    def search(self, terms: np.ndarray) -> list[tuple[int, float]]:
        """All items that score ``LEAST_SCORE`` or more with a passage of these distinct terms.

        As in block-max WAND, nothing is scored that can't reach the threshold: first
        the terms' greatest weights are added up, then those in each block, and only in
        blocks where they suffice are the postings read.
        """
        if self.term_max[terms].sum() < LEAST_SCORE:
            return []
        at = self._entries(self.block_starts, terms)
        possible = np.bincount(self.blocks[at], self.block_max[at]) >= LEAST_SCORE
        if not possible.any():
            return []
        at = self._entries(self.starts, terms)
        at = at[possible[self.items[at] // BLOCK]]
        scores = np.bincount(self.items[at], self.weights[at])
        return [(int(i), float(scores[i])) for i in np.flatnonzero(scores >= LEAST_SCORE)]

    def hits(self, text: str | None) -> list[Hit]:
        """The items whose question and answer are found in a text, each at its best passage.

        Passages overlap by the longest item's words, so that every item lies whole in one.
        """
        words = words_of(text)
        numbers = np.fromiter((self.numbers.get(w, -1) for w in words), np.int64, len(words))
        best: dict[int, Hit] = {}
        for start in range(0, max(1, len(words) - self.longest), PASSAGE):
            end = start + PASSAGE + self.longest
            terms = np.unique(numbers[start:end])
            for item, score in self.search(terms[terms >= 0]):
                question, answer = self.overlaps(item, words[start:end])
                hit = Hit(self.ids[item], start, score, question, answer)
                if min(question, answer) >= LEAST_OVERLAP and (item not in best or score > best[item].score):
                    best[item] = hit
        return list(best.values())

    def overlaps(self, item: int, passage: list[str]) -> tuple[float, float]:
        """The share of the question's word runs in a passage, and that of the answer's words."""
        question, answer = self.parts[item]
        asked, answered = shingles(question), set(answer)
        found = {tuple(passage[k:k + n]) for n in {len(s) for s in asked} for k in range(len(passage) - n + 1)}
        return len(asked & found) / len(asked), len(answered & set(passage)) / len(answered) if answered else 1.0


def benchmark_indexes(benchmark: DataFrame) -> tuple[int, Iterator[BenchmarkIndex]]:
    """The number of indexes that together cover ``benchmark``, and these, each built when it is asked for."""
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    parts = -(-items.count() // INDEX_ITEMS)
    part = F.pmod(F.xxhash64("item_id"), F.lit(max(1, parts))).alias("part")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Items by word and part; under a null word their number and, as ``words`` and ``longest``, their lengths."""
        for batch in batches:
            for number, texts in batch.groupby("part")["text"]:
                found = [w for w in map(words_of, texts) if w]
                counts = Counter(w for words in found for w in set(words))
                none = [0] * len(counts)
                yield pd.DataFrame({"part": number, "word": [*counts, None], "items": [*counts.values(), len(found)],
                                    "words": [*none, sum(map(len, found))],
                                    "longest": [*none, max(map(len, found), default=0)]}).astype({"word": object})

    def build() -> Iterator[BenchmarkIndex]:
        counted = items.select(part, "text").mapInPandas(count, "part bigint, word string, items bigint, words bigint, longest bigint")
        if parts > 1:
            counted = stored(counted, "benchmark-words")
        totals = counted.groupBy("word").agg(F.sum("items").alias("items"), F.sum("words").alias("words"),
                                             F.max("longest").alias("longest"))
        whole = totals.where("word is null").first()
        if not whole or not whole["items"]:
            return
        for number in range(parts):
            words = counted.where(F.col("part") == number).select("word").distinct()
            holding = {r["word"]: r["items"] for r in totals.join(words, "word").collect()}
            yield BenchmarkIndex([tuple(r) for r in items.where(part == number).collect()],
                                 WordStatistics(whole["items"], whole["words"] / whole["items"], whole["longest"], holding))

    return parts, build()


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every benchmark item found in every document, one row each.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``. All
    passages of all texts are searched. Items are compared by words in lower case; at
    least ``LEAST_OVERLAP`` of the question's five-word runs and of the answer's words
    must lie in one passage. Null and empty texts hold nothing, items without an id or
    words are in nothing. Equal benchmark rows are one item; repeated documents each have
    their own rows. ``position`` is the passage's first word. How a benchmark is split into
    indexes changes no score. With several, each one's finds are written before the next is built.
    """

    def searched(index: BenchmarkIndex) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [(doc_id, *hit) for doc_id, text in zip(batch["doc_id"], batch["text"]) for hit in shared.value.hits(text)]
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in HIT_SCHEMA.split(", ")]).astype({"doc_id": "Int64"})

        hits = docs.select("doc_id", "text").mapInPandas(run, HIT_SCHEMA)
        if parts > 1:
            hits = stored(hits, "leaks")
            shared.unpersist()
        return hits

    parts, indexes = benchmark_indexes(benchmark)
    return reduce(DataFrame.union, map(searched, indexes), docs.sparkSession.createDataFrame([], HIT_SCHEMA))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents in which ``find_leaks`` finds an item; all columns stay.

    With several indexes, what one leaves is written before the next is built.
    """
    parts, indexes = benchmark_indexes(benchmark)
    for index in indexes:
        shared = docs.sparkSession.sparkContext.broadcast(index)
        docs = docs.where(_holds_none(shared)("text"))
        if parts > 1:
            docs = stored(docs, "without-leaks")
            shared.unpersist()
    return docs


def _holds_none(index: Broadcast) -> Callable[[str], Column]:
    """A function of a text column: whether a text holds no item of ``index``."""

    @F.pandas_udf("boolean")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([not index.value.hits(t) for t in texts], dtype=bool)

    return clean
