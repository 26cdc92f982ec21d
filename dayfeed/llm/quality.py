"""Score text quality by Bradley-Terry ranking: learn from pairs which of two texts is better.

Every good labelled text is compared with every poor one.  The chance that one beats the
other is the logistic function of the difference of their scores, and a score is
linear in features of the text.  A quantile of all labelled scores is the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayfeed.llm.shared import saved, word_runs

#: Score of a text that lies on the threshold.
ACCEPTED = 0.7
#: Texts whose scores differ by less than this count in pairs with the mean of their scores; there are so many such cells.
CELL_WIDTH, CELLS = 0.25, 128
_LETTER_OR_SPACE = bytes(i for i in range(256) if i >= 128 or chr(i).isalpha() or chr(i).isspace())
_CAPITALS = bytes(range(65, 91))


def features(text: str | None) -> np.ndarray:
    """What a text looks like, whatever its language: symbols, capitals, repetition, word and line shape."""
    data = (text or "").encode(errors="replace")
    size = max(1, len(data))
    words = repeated = word_bytes = 0
    seen: set[bytes] = set()
    last: list[bytes] = []
    for run in word_runs(data):
        words += len(run)
        seen.update(run)
        repeated += sum(map(eq, last + run, run if last else run[1:]))
        word_bytes += sum(map(len, run))
        last = run[-1:] or last
    distinct = len(seen)
    lines = data.count(b"\n") + 1
    count = max(1, words)
    symbols = len(data.translate(None, _LETTER_OR_SPACE))
    stops = sum(data.count(x) for x in (b".", b","))
    return np.array(
        [
            np.log1p(words),
            np.sqrt(symbols / size),
            np.sqrt(max(0, symbols - stops) / count),
            np.sqrt(1 - len(data.translate(None, _CAPITALS)) / size),
            distinct / count,
            np.sqrt(repeated / count),
            np.log1p(word_bytes / count),
            np.sqrt(data.count(b"|") / count),
            np.sqrt(stops / count),
            np.log1p(words / lines),
            np.log1p(distinct) / np.log1p(count),
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    """Feature weights, the threshold, and the spread of scores around it."""

    weights: np.ndarray
    threshold: float
    spread: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1; a text on the threshold has ``ACCEPTED``."""
        steps = (rows @ self.weights - self.threshold) / self.spread + np.log(ACCEPTED / (1 - ACCEPTED))
        return 1 / (1 + np.exp(-np.clip(steps, -50, 50)))


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on ``text`` of ``docs`` and ``quality`` (0 or 1) of ``labels``, joined by ``doc_id``: on every labelled text.

    Newton steps minimise the logistic loss over all pairs.  Each is one pass over the
    features, as :func:`cell_sums` stand for the texts.  The threshold parts as many texts as are
    labelled poor from the rest.  Without both labels every text is accepted.
    """
    known = labels.where("quality in (0, 1)").select("doc_id", "quality").distinct()

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "features"])

    # Features are small, texts are not: only features are joined.
    key = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInArrow(convert, f"doc_id {key}, features array<double>")
    rows = saved(found.join(known, "doc_id").select("quality", "features"), "quality-features")
    size = len(features(""))
    start = total_sums(rows, np.zeros(size), np.zeros(size))
    poor, good = (int(x) for x in start[:, :, 0].sum(axis=1))
    if not poor or not good:
        return QualityModel(np.zeros(size), 0.0, 1.0)
    moments = start.sum(axis=(0, 1)) / (poor + good)
    mean, squares = moments[1 : 1 + size], np.diag(moments[1 + size :].reshape(size, size))
    scale = np.sqrt(np.maximum(squares - mean**2, 0)) + 1e-9
    weights = np.zeros(size)
    for _ in range(12):
        step = newton_step(total_sums(rows, weights / scale, mean), weights, mean, scale)
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    # Sums depend on the order of tasks in their last digits; rounded weights do not.
    weights = np.round(weights, 7) / np.round(scale, 9)
    score = sum(F.col("features")[i] * float(w) for i, w in enumerate(weights))
    ranks = [(poor - 0.5) / (poor + good), (poor + 0.5) / (poor + good)]
    around, spread = rows.select(score.alias("s")).agg(F.percentile_approx("s", ranks, 100_000), F.stddev_pop("s")).first()
    return QualityModel(weights, float(np.mean(around)), float(spread / 4 + 1e-9))


def cell_sums(quality: np.ndarray, rows: np.ndarray, weights: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """Per label and cell of scores: the number of texts, the sum of their features and of the features' products."""
    cells = np.clip((rows - mean) @ weights / CELL_WIDTH + CELLS // 2, 0, CELLS - 1).astype(int)
    products = (rows[:, :, None] * rows[:, None, :]).reshape(len(rows), -1)
    sums = np.zeros((2, CELLS, 1 + rows.shape[1] + products.shape[1]))
    np.add.at(sums, (quality, cells), np.hstack([np.ones((len(rows), 1)), rows, products]))
    return sums


def total_sums(rows: DataFrame, weights: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """:func:`cell_sums` of all rows of ``quality`` and ``features``; each task sends one array."""
    size = len(weights)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, CELLS, 1 + size + size * size))
        for batch in batches:
            table = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            total += cell_sums(batch.column(0).to_numpy(zero_copy_only=False).astype(int), table, weights, mean)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    parts = rows.select("quality", "features").mapInArrow(add, "sums binary").rdd.map(lambda r: np.frombuffer(r["sums"]))
    zero = np.zeros(2 * CELLS * (1 + size + size * size))
    return parts.treeAggregate(zero, np.add, np.add).reshape(2, CELLS, -1)


def newton_step(sums: np.ndarray, weights: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """The step for ``weights`` of standardised features that lowers the mean loss of all pairs of a good and a poor text."""
    size = len(weights)
    count, total = sums[:, :, 0], (sums[:, :, 1 : 1 + size] - sums[:, :, :1] * mean) / scale
    raw, crossed = sums[:, :, 1 + size :].reshape(2, -1, size, size), sums[:, :, 1 : 1 + size, None] * mean
    products = raw - crossed - crossed.swapaxes(2, 3) + count[:, :, None, None] * np.outer(mean, mean)
    products /= np.outer(scale, scale)
    score = total @ weights / np.maximum(count, 1)
    pairs = count[0].sum() * count[1].sum()
    # Rows: cells of good texts; columns: cells of poor ones.
    loses = 1 / (1 + np.exp(np.clip(score[1][:, None] - score[0][None, :], -50, 50)))
    doubt = loses * (1 - loses)
    slope = -((loses @ count[0]) @ total[1] - (count[1] @ loses) @ total[0]) / pairs + 1e-3 * weights
    mixed = total[1].T @ doubt @ total[0]
    curve = np.tensordot(doubt @ count[0], products[1], 1) + np.tensordot(count[1] @ doubt, products[0], 1) - mixed - mixed.T
    return np.linalg.solve(curve / pairs + 1e-3 * np.eye(size), slope)


def quality_score(text: Column, model: QualityModel) -> Column:
    """The score of each text, from 0 to 1; null counts as an empty text."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.array([features(x) for x in texts]).reshape(len(texts), -1)))

    return score(text)
