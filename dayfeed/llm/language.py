"""Identify the language of texts with averaged subword embeddings and a softmax.

A text is the average of the embeddings of its subwords (3 and 4 bytes of a word,
its ends marked), which share a fixed number of hash buckets.  A linear softmax on
that average gives a probability for each language.  Embeddings and softmax are
trained together by stochastic gradient descent.  Documents kept out of that
training calibrate the probabilities, so that a text is rejected when its language
is more likely wrong than right.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayfeed.llm.shared import sample_of_each

UNKNOWN = "und"
BUCKETS = 4096
RUN = 1 << 20
#: Every ASCII byte but a-z becomes a space; bytes of other letters stay.
_LETTERS = bytes(i if i >= 128 or 97 <= i <= 122 else 32 for i in range(256))


def subwords(text: str | None) -> np.ndarray:
    """The share of each hash bucket among the subwords of a text; zeros if it has none."""
    letters = f" {(text or '').lower()} ".encode(errors="replace").translate(_LETTERS)
    counts = np.zeros(BUCKETS)
    for start in range(0, len(letters), RUN):
        codes = np.frombuffer(letters, np.uint8, min(RUN + 3, len(letters) - start), start).astype(np.uint32)
        inner = codes[1:-1] != 32
        three = codes[:-2] * np.uint32(961) + codes[1:-1] * np.uint32(31) + codes[2:]
        four = three[:-1] * np.uint32(31) + codes[3:] + np.uint32(7)
        # The last bytes of a run only complete its longest subwords; the next run has their shorter ones.
        for grams in (three[:RUN][inner[:RUN]], four[inner[:-1] & inner[1:]]):
            counts += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(20), minlength=BUCKETS)
    return (counts / max(1.0, counts.sum())).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, and the log-odds of each that a bucket adds."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, shares: np.ndarray) -> np.ndarray:
        return _softmax(shares @ self.weights + self.bias)


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def train(docs: DataFrame, per_language: int = 800, most: int = 16_000, size: int = 16, epochs: int = 60) -> LanguageModel:
    """Fit a model on ``text`` and ``lang`` of labelled documents (null labels are left out).

    ``per_language`` and ``most`` bound the sample: so many documents of each language, in
    order of a hash of their id, and so many of all languages.  One in five of them calibrates: a temperature
    lowers the scores until they match how often predictions are right.
    """
    labels = docs.where("lang is not null").select("doc_id", "lang")
    languages = labels.select("lang").distinct().count()
    if languages > most:
        raise ValueError(f"{languages} languages need a sample of more than {most} documents")
    count = min(per_language, most // max(1, languages))
    chosen = sample_of_each(labels, "lang", count).distinct()

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = [subwords(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x.tobytes() for x in shares], pa.binary())], ["lang", "shares"])

    labelled = docs.select("doc_id", "text", "lang").join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi")
    rows = labelled.select("lang", "text").mapInArrow(convert, "lang string, shares binary").toPandas()
    rows = rows.sort_values(["lang", "shares"], ignore_index=True)
    languages = sorted(set(rows["lang"])) or [UNKNOWN]
    shares = np.frombuffer(b"".join(rows["shares"]), np.float32).reshape(-1, BUCKETS)
    target = rows["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(np.int64)
    seen = shares.any(axis=1)
    return fit(shares[seen], target[seen], languages, size, epochs)


def fit(shares: np.ndarray, target: np.ndarray, languages: list[str], size: int, epochs: int) -> LanguageModel:
    """Stochastic gradient descent on the log loss, then calibration on one row in five."""
    draw = np.random.default_rng(1)
    embeddings = draw.normal(0, 0.1, (BUCKETS, size)).astype(np.float32)
    softmax = np.zeros((size, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    order = draw.permutation(len(target))
    kept, learned = order[: len(order) // 5], order[len(order) // 5 :]
    if not len(learned):
        return LanguageModel(languages, embeddings @ softmax, bias)
    for epoch in range(epochs):
        rate = 20.0 * (1 - epoch / epochs)
        for rows in np.array_split(draw.permutation(learned), max(1, len(learned) // 32)):
            hidden = shares[rows] @ embeddings
            error = _softmax(hidden @ softmax + bias)
            error[np.arange(len(rows)), target[rows]] -= 1
            error /= len(rows)
            slope = shares[rows].T @ (error @ softmax.T)
            softmax -= rate * 0.1 * hidden.T @ error
            embeddings -= rate * 10 * slope
            bias -= 0.1 * error.sum(axis=0)
    weights = embeddings @ softmax
    checked = kept if len(kept) else learned
    logits, truth = shares[checked] @ weights + bias, target[checked]
    rows = np.arange(len(checked))
    scales = np.geomspace(0.05, 1, 31)
    scale = min(scales, key=lambda x: -np.log(np.maximum(_softmax(logits * x)[rows, truth], 1e-12)).sum())
    return LanguageModel(languages, weights * scale, bias * scale)


def language_of(text: Column, model: LanguageModel, least_score: float = 0.5) -> Column:
    """A struct of ``lang_pred``, ``score`` (its probability) and ``accepted`` for each text.

    Texts of a score below ``least_score`` are not accepted.  A null text or one
    without a letter is ``und`` with score 0 and not accepted.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = [model.probabilities(subwords(x)) for x in texts]
        best = [int(x.argmax()) for x in found]
        return pd.DataFrame({"lang_pred": [model.languages[i] for i in best], "score": [float(x[i]) for x, i in zip(found, best, strict=True)]})

    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    found = predict(text)
    score = F.when(has_letter, found["score"]).otherwise(0.0)
    return F.struct(
        F.when(has_letter, found["lang_pred"]).otherwise(UNKNOWN).alias("lang_pred"),
        score.alias("score"),
        (has_letter & (score >= least_score)).alias("accepted"),
    )
