"""Toxic documents, learnt from confirmed examples and unlabelled text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebound.llm.shared import bounded_sample, fold_of, stored

#: Confirmed toxic documents to learn from, at most (about), and others whose terms are weighed
#: against theirs. How common a term is otherwise is counted over all documents.
TOXIC_ROWS = 6_000
UNLABELLED_ROWS = 18_000
#: Terms of the model are in this many of the toxic documents at least, are this many times as
#: common there as in all documents, and that by this many standard deviations.
LEAST_DOCUMENTS = 4
LEAST_LIFT = 2
LEAST_DEVIATION = 5
#: A term's weight before training, as a share of the logarithm of its lift.
TRUST_IN_LIFT = 0.05
# A term is a word or its first letters, which stand for the word's other forms.
PREFIXES = (4, 5, 6, 7)
STEPS = 300
RATE = 0.05
DECAY = 2e-4
_KEPT_TERMS = 300_000  # that a task counts before it hands the counts on

_WORD = re.compile(r"\w+")


def terms(text: str | None) -> Counter[str]:
    """How often each word and word beginning occurs in the whole text; a beginning ends in ``-``."""
    words = Counter(_WORD.findall((text or "").lower()))
    found = Counter(words)
    for word, count in words.items():
        for size in PREFIXES:
            if len(word) > size:
                found[f"{word[:size]}-"] += count
    return found


def distinct_terms(text: str | None) -> set[str]:
    """The keys of ``terms``."""
    words = set(_WORD.findall((text or "").lower()))
    found = set(words)
    for size in PREFIXES:
        found.update([f"{word[:size]}-" for word in words if len(word) > size])
    return found


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of terms; a document's score is the logistic function of their sum."""

    weights: dict[str, float]
    bias: float

    def score_text(self, text: str | None) -> float:
        total, weight = self.bias, self.weights.get
        found: dict[str, int] = {}
        for word, count in Counter(_WORD.findall((text or "").lower())).items():
            if word in self.weights:
                found[word] = count
            for size in PREFIXES:
                if len(word) <= size:
                    break
                if (start := f"{word[:size]}-") in self.weights:
                    found[start] = found.get(start, 0) + count
        for term, count in found.items():
            total += weight(term) * float(np.log1p(count))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    def score(self, text: Column) -> Column:
        """The score of a text column; null and empty texts are scored as texts without words."""

        @F.pandas_udf("double")
        def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series([self.score_text(t) for t in texts], dtype="float64")

        return of(text)


def fit(docs: DataFrame, labels: DataFrame, toxic_rows: int = TOXIC_ROWS,
        unlabelled_rows: int = UNLABELLED_ROWS) -> ToxicityModel:
    """Learn from documents outside fold 0 that ``labels`` confirm as toxic, and from unlabelled ones.

    Of the confirmed ones about ``toxic_rows`` at most are used, chosen by a hash of their ids.
    Terms are counted over them and over all documents. Their weights are then trained on them
    and about ``unlabelled_rows`` others; of a document only its ``text`` counts. The share of toxic documents is taken from the
    labels of ``docs`` outside fold 0; where labels of one document differ, it is toxic. Without a
    confirmed toxic document every score is 0.
    """
    usable = (labels.where("toxic in (0, 1)").where(fold_of(F.col("doc_id")) != 0)
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")).join(docs.select("doc_id"), "doc_id", "left_semi"))
    share = usable.agg(F.avg("toxic")).first()[0]
    if not share:
        return ToxicityModel({}, -30.0)
    chosen = bounded_sample(usable.where("toxic = 1").select("doc_id"), "doc_id", toxic_rows)
    others = docs.where(fold_of(F.col("doc_id")) != 0).select("doc_id", "text")
    lifts = telling_terms(others.join(F.broadcast(chosen.withColumn("toxic", F.lit(True))), "doc_id", "left"))
    sample = stored(
        others.join(F.broadcast(chosen), "doc_id").select(F.lit(True).alias("toxic"), "text")
        .union(bounded_sample(others, "doc_id", unlabelled_rows).select(F.lit(False), "text")), "toxicity-sample")

    found = _occurrences(sample, list(lifts)).toPandas()
    if not found["toxic"].any():
        return ToxicityModel({}, -30.0)
    start = TRUST_IN_LIFT * np.log(np.fromiter(lifts.values(), np.float64, len(lifts)))
    weights, bias = train(found["terms"].tolist(), found["counts"].tolist(), found["toxic"].to_numpy(), start, share)
    return ToxicityModel({t: float(w) for t, w in zip(lifts, weights) if w}, bias)


def telling_terms(docs: DataFrame) -> dict[str, float]:
    """The terms that mark the documents with ``toxic`` true, and how many times as common they are there.

    Every text is counted; only the terms that pass the thresholds come to the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        everywhere, there = Counter(), Counter()

        def counted() -> pa.RecordBatch:
            return pa.record_batch([pa.array(everywhere, pa.string()), pa.array(everywhere.values(), pa.int64()),
                                    pa.array([there[t] for t in everywhere], pa.int64())], ["term", "docs", "toxic_docs"])

        for toxic, text in ((t.as_py(), x.as_py()) for batch in batches for t, x in zip(batch["toxic"], batch["text"])):
            found = distinct_terms(text)
            everywhere.update(found)
            if toxic:
                there.update(found)
            if len(everywhere) > _KEPT_TERMS:
                yield counted()
                everywhere.clear()
                there.clear()
        yield counted()

    sizes = docs.agg(F.count("*"), F.count("toxic")).first()
    counts = (docs.select("toxic", "text").mapInArrow(count, "term string, docs bigint, toxic_docs bigint")
              .groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("toxic_docs").alias("toxic_docs")))
    expected = F.col("docs") * (sizes[1] / max(1, sizes[0]))
    lift = F.col("toxic_docs") / expected
    marked = counts.where(F.col("toxic_docs") >= LEAST_DOCUMENTS).where(
        (lift >= LEAST_LIFT) & (F.col("toxic_docs") - expected >= LEAST_DEVIATION * F.sqrt(expected)))
    return dict(map(tuple, marked.select("term", lift).orderBy("term").collect()))


def _occurrences(sample: DataFrame, vocabulary: list[str]) -> DataFrame:
    """The numbers and counts of each sampled document's terms in ``vocabulary``."""
    number = {t: k for k, t in enumerate(vocabulary)}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [{number[t]: n for t, n in terms(text).items() if t in number} for text in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "terms": [list(r) for r in rows], "counts": [list(r.values()) for r in rows]})

    return sample.mapInPandas(count, "toxic boolean, terms array<int>, counts array<int>")


def train(doc_terms: list, doc_counts: list, toxic: np.ndarray, start: np.ndarray, share: float) -> tuple[np.ndarray, float]:
    """Fit term weights by non-negative positive-unlabelled learning with logistic loss.

    Unlabelled text holds toxic documents too, in the proportion ``share``. The risk of
    calling clean text toxic is therefore that over unlabelled documents less ``share``
    times that over toxic ones. It can't truly be negative: where the estimate is, the
    model has begun to learn the sample by heart, and the step goes the other way. Weights
    begin at ``start`` and decay towards it, so a term that the sample lacks keeps its own.
    """
    size = len(start)
    rows = np.repeat(np.arange(len(toxic)), [len(t) for t in doc_terms])
    columns = np.concatenate([np.asarray(t, np.int64) for t in doc_terms])
    values = np.log1p(np.concatenate([np.asarray(c, np.float64) for c in doc_counts]))
    positive = toxic / toxic.sum()
    unlabelled = ~toxic / max(1, (~toxic).sum())
    weights = np.append(start, np.log(share / (1 - share + 1e-9)))
    slope, square = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, STEPS + 1):
        raw = np.bincount(rows, values * weights[columns], len(toxic)) + weights[-1]
        chance = 1 / (1 + np.exp(-np.clip(raw, -30, 30)))
        as_clean = np.logaddexp(0, raw)  # loss of calling a document clean
        clean_part = unlabelled - share * positive
        if clean_part @ as_clean >= 0:
            pull = share * positive * (chance - 1) + clean_part * chance
        else:
            pull = -clean_part * chance
        gradient = np.append(np.bincount(columns, values * pull[rows], size), pull.sum())
        gradient[:-1] += DECAY * (weights[:-1] - start)
        slope += 0.1 * (gradient - slope)
        square += 0.01 * (gradient ** 2 - square)
        weights -= RATE * (slope / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
    return weights[:-1], float(weights[-1])


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` toxicity of every row of ``docs``.

    ``score`` is the estimated probability that ``toxic`` is 1; ``predicted`` is 1 from
    ``threshold`` on. ``held_out`` marks fold 0, whose labels weren't used.
    """
    model = fit(docs, labels)
    scored = docs.select("doc_id", (fold_of(F.col("doc_id")) == 0).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
