"""Quality classifier: a linear support vector machine on naive Bayes features.

Texts become indicators of hashed byte n-grams plus one for a word said three
times in a row. Each indicator is scaled by the log ratio of its class
frequencies, and a hinge-loss model is fitted on the scaled indicators by dual
coordinate descent. Margins are mapped to probabilities by a logistic curve.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitmap.llm.ngrams import count_blocks
from permitmap.llm.texts import load

BUCKETS = 1 << 14
# Labelled rows that the model is fitted on, in expectation, drawn by a hash of the id.
FIT_ROWS = 12_000
ACCEPT_SCORE = 0.3


@dataclass
class QualityModel:
    """Weights per indicator (log-count ratios folded in) and the logistic curve."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def score(self, indicators: np.ndarray) -> np.ndarray:
        length = np.sqrt(np.maximum(1, indicators.sum(1)))
        margin = indicators @ self.weights / length + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30)))


def indicator_blocks(texts: pa.Array) -> Iterator[np.ndarray]:
    """0/1 indicators for blocks of texts; the last column marks a tripled word."""
    for start, counts in count_blocks(texts, BUCKETS):
        tripled = np.zeros((len(counts), 1), np.float32)
        for i in range(len(counts)):
            words = (texts[start + i].as_py() or "").split()
            tripled[i] = any(a == b == c for a, b, c in zip(words, words[1:], words[2:], strict=False))
        yield np.hstack([(counts > 0).astype(np.float32), tripled])


def fit_hinge(rows: list[np.ndarray], signs: np.ndarray, ratios: np.ndarray, cost: float = 1.0,
              epochs: int = 12, seed: int = 7) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for an L2-regularised hinge loss.

    ``rows`` lists the indicators set in each example. Each class gets half of the
    total cost, so a rare class counts as much as a common one.
    """
    w, bias = np.zeros(len(ratios)), 0.0
    alpha = np.zeros(len(rows))
    values = [ratios[r] / np.sqrt(max(1, len(r))) for r in rows]
    norms = np.array([v @ v + 1 for v in values])
    share = np.where(signs > 0, (signs > 0).mean(), (signs < 0).mean())
    most = cost * 0.5 / np.maximum(share, 1e-9)
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            r, v, y = rows[i], values[i], signs[i]
            gradient = y * (w[r] @ v + bias) - 1
            new = min(max(alpha[i] - gradient / norms[i], 0.0), most[i])
            step = (new - alpha[i]) * y
            if step:
                w[r] += step * v
                bias += step
                alpha[i] = new
    return w, bias


def fit_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through ``margins`` (Newton's method)."""
    x = np.column_stack([margins, np.ones_like(margins)])
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    b = np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        b -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * b)
    return float(max(b[0], 1e-3)), float(b[1])


def fit_quality_model(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> QualityModel:
    """Fit on ``labels(doc_id, quality)`` and the texts of ``docs(doc_id, text)``.

    About ``fit_rows`` labels are drawn by a hash of their id; only these are
    broadcast to pick their texts. Labels other than 0 and 1 are ignored. With only
    one class (or none) the model scores every text with that class's share.
    """
    labels = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "quality")
    share = min(1.0, fit_rows / max(1, labels.count()))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.lit(int(share * (1 << 20)) + 1)).dropDuplicates(["doc_id"])

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.flatnonzero(r).astype(np.int32) for block in indicator_blocks(batch.column("text")) for r in block]
            yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array(found, pa.list_(pa.int32()))], ["quality", "found"])

    picked = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("quality", "text")
    got = picked.mapInArrow(rows_of, "quality int, found array<int>").toArrow()
    good = got["quality"].to_numpy() == 1
    rows = [np.asarray(r.values) for r in got["found"]]
    if good.all() or not good.any():
        share = float(good.mean()) if len(good) else 0.5
        return QualityModel(np.zeros(BUCKETS + 1), 0.0, 1.0, float(np.log((share + 0.01) / (1.01 - share))))
    totals = np.ones((2, BUCKETS + 1))
    for row, one in zip(rows, good, strict=True):
        totals[int(one), row] += 1
    ratios = np.log(totals[1] / totals[1].sum()) - np.log(totals[0] / totals[0].sum())
    w, bias = fit_hinge(rows, np.where(good, 1.0, -1.0), ratios)
    folded = w * ratios
    margins = np.array([folded[r].sum() / np.sqrt(max(1, len(r))) for r in rows]) + bias
    return QualityModel(folded, bias, *fit_curve(margins, good))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", out: str = "score") -> DataFrame:
    """All columns of ``docs`` plus ``out``, the probability that the text is good.

    Null and empty texts get the score of a text without n-grams. A column already
    called ``out`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c != out]
    schema = docs.select(*kept, F.lit(0.0).alias(out)).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(block) for block in indicator_blocks(batch.column(text))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores) if scores else [], pa.float64())], [*kept, out])

    return docs.select(*kept).mapInArrow(score, schema)


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept from training: one in five, by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Quality score and prediction of every document; a fifth of the labels is held out."""
    docs = load(spark, location, "documents").select("doc_id", "text")
    model = fit_quality_model(docs, load(spark, location, "labels").where(~held_out()))
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPT_SCORE).cast("int").alias("predicted"))
