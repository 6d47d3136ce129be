"""Grade documents for quality by ordinal regression over hashed text.

Ratings are ordered grades. A cumulative-link model gives every document one latent score
from hashed text weights that all grades share; ordered thresholds cut the score into grades:
P(grade >= k) = sigmoid(score - threshold_k). From these follow the expected grade and the
probability of each grade or better, by which documents are selected.

The model is fitted on a bounded sample of rated documents and then scores all texts whole.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.rows import bounded_sample, free_name

BINS = 2048
SAMPLE_ROWS = 4000
# Added to the number of k-grams, so that very short texts stay near the average score.
PRIOR_GRAMS = 60
SELECT_PROBABILITY = 0.5
_CHUNK = 1 << 20


def hashed_text(text: str | None) -> np.ndarray:
    """Shares of hashed 3-byte grams, and of words that repeat the word before, in a text."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    codes = np.frombuffer(raw, dtype=np.uint8)
    counts = np.zeros(BINS + 1)
    for i in range(0, max(len(codes) - 2, 0), _CHUNK):
        part = codes[i:i + _CHUNK + 2].astype(np.uint32)
        mixed = (part[:-2] * np.uint32(0x9E3779B1) + part[1:-1] * np.uint32(0x85EBCA77) + part[2:] * np.uint32(0xC2B2AE3D))
        counts[:BINS] += np.bincount(mixed * np.uint32(0x27D4EB2F) >> np.uint32(21), minlength=BINS)
    counts /= len(codes) + PRIOR_GRAMS
    words = raw.split()
    counts[BINS] = sum(map(eq, words, words[1:])) / (len(words) + PRIOR_GRAMS / 4)
    return np.sqrt(counts)


@dataclass(frozen=True)
class OrdinalModel:
    """Shared weights and ordered thresholds over the distinct ``grades``."""

    grades: tuple[float, ...]
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, features: np.ndarray) -> np.ndarray:
        """P(grade >= k) for each grade k but the lowest, one row per document."""
        return _sigmoid(features @ self.weights[:, None] - self.thresholds[None, :])

    def expected(self, tails: np.ndarray) -> np.ndarray:
        return self.grades[0] + tails @ np.diff(self.grades)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def fit_ordinal(features: np.ndarray, grades: np.ndarray, penalty: float = 0.02, steps: int = 200,
                rate: float = 0.1) -> OrdinalModel:
    """Maximum-likelihood cumulative-link model with a ridge penalty, by Adam steps.

    With fewer than two distinct grades there is nothing to tell apart: without grades every
    document has grade 0, with one grade every document has that.
    """
    levels = np.unique(grades)
    if len(levels) < 2:
        return OrdinalModel(tuple(levels.tolist()) or (0.0,), np.zeros(features.shape[1]), np.zeros(0))
    at = np.searchsorted(levels, grades)
    above = np.array([(at >= k).mean() for k in range(1, len(levels))])
    start = -np.log(above / (1 - above))
    mean, spread = features.mean(axis=0), features.std(axis=0) + 0.01
    x = ((features - mean) / spread).astype(np.float32)
    # Thresholds are a first value and positive gaps, which keeps them in order.
    gaps = np.log(np.maximum(np.diff(start), 1e-3))
    p = np.concatenate([np.zeros(x.shape[1]), start[:1], gaps])
    d, m, v = x.shape[1], np.zeros_like(p), np.zeros_like(p)
    rows = np.arange(len(at))
    for t in range(1, steps + 1):
        cuts = np.cumsum(np.concatenate([p[d:d + 1], np.exp(p[d + 1:])]))
        tail = _sigmoid((x @ p[:d].astype(np.float32))[:, None] - cuts)
        tail = np.concatenate([np.ones((len(at), 1)), tail, np.zeros((len(at), 1))], axis=1)
        slope = tail * (1 - tail)
        likelihood = np.maximum(tail[rows, at] - tail[rows, at + 1], 1e-9)
        # d(-log likelihood) by score, and by the cut below and above the grade.
        low, high = slope[rows, at] / likelihood, slope[rows, at + 1] / likelihood
        g_cut = (np.bincount(at, low, len(levels) + 1) - np.bincount(at + 1, high, len(levels) + 1))[1:-1] / len(at)
        g_steps = np.cumsum(g_cut[::-1])[::-1]
        g_steps[1:] *= np.exp(p[d + 1:])
        g = np.concatenate([(high - low).astype(np.float32) @ x / len(at) + penalty * len(levels) * p[:d], g_steps])
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        p = p - rate / np.sqrt(d) * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8) * np.where(np.arange(len(p)) < d, 1, np.sqrt(d))
    weights = p[:d] / spread
    cuts = np.cumsum(np.concatenate([p[d:d + 1], np.exp(p[d + 1:])])) + mean @ weights
    return OrdinalModel(tuple(levels.tolist()), weights, cuts)


def train_quality(docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  grade_col: str = "quality", sample_rows: int = SAMPLE_ROWS) -> OrdinalModel:
    """Fit the model on at most ``sample_rows`` rated documents, chosen by a hash of their id."""
    rated = ratings.where(F.col(id_col).isNotNull() & F.col(grade_col).isNotNull())
    rated = bounded_sample(rated.select(F.col(id_col).alias("_rated"), F.col(grade_col).cast("double").alias("grade")),
                           "_rated", sample_rows)
    features = F.pandas_udf(lambda texts: pd.Series([hashed_text(t).astype("<f4").tobytes() for t in texts]), "binary")
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(
        F.broadcast(rated), F.col("_id") == F.col("_rated"))
    found = rows.select("grade", features("_text").alias("x")).limit(2 * sample_rows).collect()
    x = np.frombuffer(b"".join(r.x for r in found), dtype="<f4").reshape(-1, BINS + 1)
    return fit_ordinal(x, np.array([r.grade for r in found]))


def _scores(model: OrdinalModel, text_col: str, select_grade: float | None = None) -> Column:
    """Struct of a text's expected ``grade`` and ``tail`` probability of ``select_grade`` or better."""
    best = len(model.grades) - 1
    k = best if select_grade is None else int(np.searchsorted(model.grades, select_grade))

    def score(texts: pd.Series) -> pd.DataFrame:
        tails = np.concatenate([model.tails(hashed_text(t)[None, :]) for t in texts] or [np.zeros((0, best))])
        chosen = np.ones(len(tails)) if k == 0 else tails[:, k - 1] if k <= best else np.zeros(len(tails))
        return pd.DataFrame({"grade": model.expected(tails), "tail": chosen})

    return F.pandas_udf(score, "grade double, tail double")(F.col(text_col))


def score_quality(docs: DataFrame, model: OrdinalModel, text_col: str = "text", select_grade: float | None = None) -> DataFrame:
    """Add ``expected_grade`` and ``tail_probability``, that of ``select_grade`` (default: the
    best grade) or better. Null texts are scored as empty; columns of these names are replaced."""
    scores = free_name(docs, "scores")
    return (docs.withColumn(scores, _scores(model, text_col, select_grade))
            .withColumn("expected_grade", F.col(scores)["grade"]).withColumn("tail_probability", F.col(scores)["tail"])
            .drop(scores))


def select_by_quality(docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      probability: float = SELECT_PROBABILITY) -> DataFrame:
    """The rows of ``docs`` that have the best grade with at least this probability."""
    model = train_quality(docs, ratings, id_col, text_col)
    return docs.where(_scores(model, text_col)["tail"] >= probability)


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected quality grade of every document, and whether it is selected."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = train_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(docs, model).select("doc_id", "expected_grade", "tail_probability",
                                             (F.col("tail_probability") >= SELECT_PROBABILITY).alias("selected"))
