"""Document quality from text statistics: random Fourier features, ridge regression, isotonic calibration."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebound.llm.shared import bounded_sample, fold_of, stored

#: Labelled documents to learn from, at most (about).
LABELLED_ROWS = 50_000
#: Random features that approximate a Gaussian kernel of this width over standardised statistics.
FEATURES = 256
KERNEL_WIDTH = 4.0
RIDGE = 1e-3
#: Scores are grouped into this many steps for calibration.
STEPS = 1000
CALIBRATION_FOLD = 1

_KINDS = ("upper", "lower", "digit", "sentence", "symbol", "line", "high")


def _byte_kinds() -> np.ndarray:
    """One row per kind of byte, marking the byte values that belong to it."""
    b = np.arange(256)
    upper, lower, digit = (b >= 65) & (b <= 90), (b >= 97) & (b <= 122), (b >= 48) & (b <= 57)
    sentence = np.isin(b, np.frombuffer(b".,;:'\"()-?", np.uint8))
    symbol = (b > 32) & (b < 127) & ~(upper | lower | digit | sentence)
    return np.array([upper, lower, digit, sentence, symbol, b == 10, b >= 128], np.float64)


_BYTE_KINDS = _byte_kinds()


def text_statistics(text: str | None) -> list[float]:
    """Numbers that describe a text's form, not its topic. A null text counts as empty."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    lines = data.split(b"\n")
    n, size = max(1, len(words)), max(1, len(data))
    lengths = np.fromiter(map(len, words), np.float64, len(words)) if words else np.zeros(1)
    kinds = np.sqrt(_BYTE_KINDS @ np.bincount(np.frombuffer(data, np.uint8), minlength=256) / size)
    repeated = sum(map(bytes.__eq__, words, words[1:]))
    # A text of n words drawn evenly has fewer distinct ones the longer it is.
    return [np.log1p(len(words)), np.log1p(len(lines)), float(lengths.mean()), float(np.log1p(lengths.max())),
            len(set(words)) / n, len(set(words)) / n ** 0.9, np.sqrt(repeated / n), len(set(lines)) / len(lines), *kinds]


def statistics(text: Column) -> Column:
    """``text_statistics`` of a text column."""

    @F.pandas_udf("array<double>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_statistics(t) for t in texts], dtype=object)

    return of(text)


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier; small enough to travel with each task."""

    mean: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    raw: np.ndarray  # calibration: raw scores in ascending order
    calibrated: np.ndarray  # and the share of good documents at each

    def features(self, stats: np.ndarray) -> np.ndarray:
        """The random Fourier features of rows of statistics, and a constant."""
        # Statistics far outside the usual range say no more than those at its edge.
        scaled = np.clip((stats - self.mean) / self.spread, -6, 6)
        waves = np.sqrt(2 / len(self.shifts)) * np.cos(scaled @ self.directions + self.shifts)
        return np.column_stack((waves, np.ones(len(stats))))

    def raw_scores(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def scores(self, stats: np.ndarray) -> np.ndarray:
        """The estimated probability that each document is good."""
        return np.interp(self.raw_scores(stats), self.raw, self.calibrated)

    def score(self, text: Column) -> Column:
        """The score of a text column; null and empty texts are scored as texts without words."""

        @F.pandas_udf("double")
        def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                stats = np.array([text_statistics(t) for t in texts]).reshape(len(texts), -1)
                yield pd.Series(self.scores(stats) if len(texts) else [], dtype="float64")

        return of(text)


def fit(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS, seed: int = 7) -> QualityModel:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1) of documents outside fold 0.

    Uses about ``rows`` labelled documents at most, chosen by a hash of their ids, and
    nothing of a document but its ``text``. Each partition sums its part of the normal
    equations of the ridge regression; only these sums reach the driver. One more fold
    is kept for calibration. Without usable labels every score is 0.5.
    """
    usable = (labels.where("quality in (0, 1)").where(fold_of(F.col("doc_id")) != 0)
              .groupBy("doc_id").agg(F.max("quality").alias("quality")))
    chosen = bounded_sample(usable, "doc_id", rows)
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", F.col("quality").cast("double").alias("label"), statistics(F.col("text")).alias("stats")), "quality-sample")

    width = len(text_statistics(""))
    moments = sample.agg(*[f(F.col("stats")[k]) for f in (F.avg, F.stddev_pop) for k in range(width)]).first()
    mean, spread = (np.array([v or 0.0 for v in part]) for part in (moments[:width], moments[width:]))
    random = np.random.default_rng(seed)
    shape = QualityModel(mean, np.maximum(spread, 1e-6), random.normal(0, 1 / KERNEL_WIDTH, (width, FEATURES)),
                         random.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    fold = fold_of(F.col("doc_id"))
    model = _with(shape, weights=_ridge(sample.where(fold != CALIBRATION_FOLD), shape))
    return _calibrated(sample.where(fold == CALIBRATION_FOLD), model)


def _with(model: QualityModel, **changed: np.ndarray) -> QualityModel:
    return QualityModel(**{**model.__dict__, **changed})


def _ridge(sample: DataFrame, model: QualityModel) -> np.ndarray:
    """Ridge weights from normal equations that partitions sum and Spark adds up."""
    size = FEATURES + 1

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            if len(batch):
                x = model.features(np.stack(batch["stats"].tolist()))
                total += x.T @ np.column_stack((x, batch["label"]))
        row, column = np.indices(total.shape)
        yield pd.DataFrame({"row": row.ravel(), "col": column.ravel(), "value": total.ravel()})

    added = sample.mapInPandas(sums, "row int, col int, value double").groupBy("row", "col").agg(F.sum("value").alias("value"))
    total = np.zeros((size, size + 1))
    found = added.toPandas()
    total[found["row"], found["col"]] = found["value"]
    count = max(1.0, total[-1, -2])
    return np.linalg.solve(total[:, :-1] + RIDGE * count * np.eye(size), total[:, -1])


def _calibrated(sample: DataFrame, model: QualityModel) -> QualityModel:
    """Fit a rising curve from raw scores to shares of good documents."""

    @F.pandas_udf("double")
    def raw(stats: pd.Series) -> pd.Series:
        return pd.Series(model.raw_scores(np.stack(stats.tolist())) if len(stats) else [], dtype="float64")

    steps = sample.groupBy(F.round(raw("stats") * STEPS).alias("step")).agg(
        F.sum("label").alias("good"), F.count("*").alias("n")).where("step is not null").orderBy("step").toPandas()
    if steps.empty:
        return model
    at, share = isotonic(steps["step"].to_numpy() / STEPS, steps["good"].to_numpy(), steps["n"].to_numpy())
    return _with(model, raw=at, calibrated=share)


def isotonic(x: np.ndarray, good: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool neighbours until the shares ``good / n`` rise with ``x``; returns each pool's centre and share.

    Shares are drawn in by one document of either kind per pool, so none is quite 0 or
    1, and the curve goes on to 0 and 1 well outside the scores seen: documents beyond
    them still rank.
    """
    pools: list[list[float]] = []  # sum of x * n, good, n
    for xi, gi, ni in zip(x, good, n):
        pools.append([xi * ni, gi, ni])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    sums = np.array(pools)
    at, share = sums[:, 0] / sums[:, 2], (sums[:, 1] + 0.5) / (sums[:, 2] + 1)
    return np.concatenate(([at[0] - 1], at, [at[-1] + 1])), np.concatenate(([0.0], np.maximum.accumulate(share), [1.0]))


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` quality of every row of ``docs``.

    ``score`` is the estimated probability that ``quality`` is 1; ``predicted`` is 1
    from ``threshold`` on. ``held_out`` marks fold 0, whose labels weren't used.
    """
    model = fit(docs, labels)
    scored = docs.select("doc_id", (fold_of(F.col("doc_id")) == 0).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
