"""Text quality from trusted good texts and unlabelled web text (positive-unlabelled learning).

The classifier sees how a text is made, not what it says: shares of each kind of character, repeated
words and lines, word lengths. It is trained by minimising the non-negative unbiased risk: the loss of the good
texts as positives, plus the loss of unlabelled texts as negatives less what the good texts among them cause.
That difference can't be below zero, so training turns back wherever it is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import words
from skyledger.llm.batches import with_arrow_columns

SAMPLE_ROWS = 20_000
"""Rows of good texts, and as many of unlabelled ones, that training uses at most, about."""
STEPS = 600
RATE = 0.1
PENALTY = 1e-4

_KINDS = np.zeros(256, np.int64)
_KINDS[ord("a") : ord("z") + 1] = 1
_KINDS[ord("A") : ord("Z") + 1] = 2
_KINDS[ord("0") : ord("9") + 1] = 3
_KINDS[list(b" \t\r\v\f")] = 4
_KINDS[ord("\n")] = 5
_KINDS[128:] = 6
_PUNCTUATION = [b for b in range(33, 127) if not chr(b).isalnum()]
_KINDS[_PUNCTUATION] = np.arange(7, 7 + len(_PUNCTUATION))
_N_KINDS = 7 + len(_PUNCTUATION)
_LINES = words.byte_classes(b"\n")


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of features for each text; NULL counts as empty, and an empty text has zeros."""
    out = []
    for start, end in words.blocks(texts):
        part, n = texts.slice(start, end - start), end - start
        data, offsets = words.text_bytes(part)
        data, sizes = data[offsets[0] : offsets[-1]], np.diff(offsets)
        owner = np.repeat(np.arange(n), sizes)
        kinds = np.bincount(owner * _N_KINDS + _KINDS[data], minlength=n * _N_KINDS).reshape(n, _N_KINDS)
        columns = [kinds / np.maximum(sizes, 1)[:, None]]
        for classes in (words.SPACE, _LINES):
            found = words.split_words(part, classes)
            counts = np.diff(found.bounds)
            owner = np.repeat(np.arange(n), counts)
            same = (found.hashes[1:] == found.hashes[:-1]) & (owner[1:] == owner[:-1])
            columns.append(np.bincount(owner[1:][same], minlength=n)[:, None] / np.maximum(counts, 1)[:, None])
            distinct = np.diff(words.shingle_sets(found, 1).bounds)
            columns.append((1 - distinct / np.maximum(counts, 1))[:, None] * (counts > 0)[:, None])
            columns.append(np.minimum(sizes / np.maximum(counts, 1), 1000)[:, None] / 1000)
        out.append(np.sqrt(np.hstack(columns)))
    return np.concatenate(out) if out else np.zeros((0, _N_KINDS + 6))


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        z = np.clip((features - self.mean) / self.scale, -8, 8) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """Minimise the non-negative unbiased risk of a linear model with the logistic loss, by Adam."""
    width = good.shape[1] if len(good) else unlabelled.shape[1]
    if not len(good) or not len(unlabelled):
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), float(np.log(prior / (1 - prior))), prior)
    mean, scale = unlabelled.mean(0), unlabelled.std(0)
    model = QualityModel(mean, np.where(scale > 1e-6, scale, 1.0), np.zeros(width), 0.0, prior)
    positive, other = (
        np.hstack([np.clip((x - mean) / model.scale, -8, 8), np.ones((len(x), 1))]) for x in (good, unlabelled)
    )
    theta, first, second = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, STEPS + 1):
        p, u = (1 / (1 + np.exp(-np.clip(x @ theta, -500, 500))) for x in (positive, other))
        as_negative = -np.log1p(-np.minimum(u, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-12)).mean()
        negative = other.T @ u / len(u) - prior * (positive.T @ p) / len(p)
        gradient = -negative if as_negative < 0 else negative + prior * (positive.T @ (p - 1)) / len(p)
        gradient[:-1] += PENALTY * theta[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        theta -= RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    model.weights, model.bias = theta[:-1], float(theta[-1])
    return model


def learn_quality(
    docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id", label_col: str = "quality"
) -> QualityModel:
    """Train on ``docs``: those labelled 1 are the trusted good texts, all of them together are the unlabelled text.

    Labels of 0 only serve to estimate the class prior, the share of good texts. About ``SAMPLE_ROWS`` rows of
    either kind are used; which ones depends on their ids alone. Without any good or any unlabelled text, every
    text scores the prior.
    """
    labels = labels.where(F.col(label_col).isin(0, 1)).groupBy(id_col).agg(F.max(label_col).alias("_label"))
    ids = docs.select(id_col).distinct().join(labels, id_col, "left")
    n, labelled, ones = ids.agg(F.count(F.lit(1)), F.count("_label"), F.coalesce(F.sum("_label"), F.lit(0))).first()
    prior = min(max((ones + 1) / (labelled + 2), 0.05), 0.95)
    chance = F.xxhash64(F.lit("quality"), id_col).bitwiseAND((1 << 40) - 1) / (1 << 40)
    is_good = F.coalesce(F.col("_label") == 1, F.lit(False))
    picked = ids.select(
        id_col, (is_good & (chance < SAMPLE_ROWS / max(ones, 1))).alias("_good"),
        (chance < SAMPLE_ROWS / max(n, 1)).alias("_any"),
    ).where("_good or _any")
    rows = docs.select(id_col, text_col).join(F.broadcast(picked), id_col)

    def features():
        return lambda batch: {
            "_features": pa.array(list(text_features(batch.column(text_col)).astype(np.float32)), pa.list_(pa.float32()))
        }

    sample = with_arrow_columns(rows, "_features array<float>", features).select("_good", "_any", "_features").toArrow()
    matrix = np.array(sample["_features"].combine_chunks().flatten(), np.float64).reshape(-1, _N_KINDS + 6)
    good, any_ = (np.array(sample[name].to_pylist(), bool) for name in ("_good", "_any"))
    return fit(matrix[good], matrix[any_], prior)


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``quality_score`` from 0 to 1, the chance that the whole text is good. NULL scores as an empty text."""
    return with_arrow_columns(
        docs, "quality_score double",
        lambda: lambda batch: {"quality_score": pa.array(model.score(text_features(batch.column(text_col))))},
    )
