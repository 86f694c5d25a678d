"""Text quality scores by a support vector machine on Naive Bayes features.

A text is described by the byte n-grams that occur in it.  Each n-gram's indicator is
scaled by the log-ratio of its smoothed frequencies in good and bad texts, and a linear
hinge-loss model is fitted on the scaled indicators by dual coordinate descent.  Margins
are turned into probabilities by a logistic curve fitted on labelled texts that the
machine hasn't seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 18  # four-byte n-grams share so many buckets; pairs of bytes have their own
PAIRS = 1 << 16
REPEATS = (0.02, 0.1, 0.3)  # shares of words that equal the word before them
SIZE = (1 << BITS) + PAIRS + len(REPEATS)
MAX_FIT_DOCUMENTS = 12_000
EPOCHS = 12
PENALTY = 1.0
_BLOCK = 1 << 20


def features(text: str | None) -> np.ndarray:
    """Sorted numbers of the indicators that hold for a text; none for an empty one."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    found = np.zeros(SIZE, bool)
    for start in range(0, len(data), _BLOCK):
        part = data[start : start + _BLOCK + 3].astype(np.uint32)
        pairs = part[:-1] | part[1:] << 8
        found[pairs + (1 << BITS)] = True
        fours = (pairs[:-2] | pairs[2:] << 16) * np.uint32(2_654_435_761)
        found[fours >> np.uint32(32 - BITS)] = True
    words = (text or "").split()
    again = sum(map(str.__eq__, words, words[1:]))
    for i, share in enumerate(REPEATS):
        found[SIZE - len(REPEATS) + i] = again > share * len(words)
    return np.flatnonzero(found).astype("<u4")


@dataclass
class QualityModel:
    """A fitted machine: one weight for each indicator, its scale, and the curve."""

    weights: np.ndarray
    scales: np.ndarray
    bias: float
    slope: float
    offset: float

    def margin(self, held: np.ndarray) -> float:
        scales = self.scales[held]
        return float(self.weights[held] @ scales) / max(float(np.sqrt(scales @ scales)), 1e-9) + self.bias

    def score(self, text: str | None) -> float:
        """Probability of good quality, from 0 to 1."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features(text)) + self.offset, -30, 30))))


def fit(held: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> QualityModel:
    """Fit the machine on four fifths of the texts, and the curve on the others."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(held))
    unseen, seen = order[: len(order) // 5], order[len(order) // 5 :]
    signs = np.where(labels > 0, 1.0, -1.0)
    counts = {1.0: np.ones(SIZE), -1.0: np.ones(SIZE)}
    for i in seen:
        counts[signs[i]][held[i]] += 1
    scales = (np.log(counts[1.0] / counts[1.0].sum()) - np.log(counts[-1.0] / counts[-1.0].sum())).astype(np.float32)

    rows = {i: scales[held[i]] / max(float(np.linalg.norm(scales[held[i]])), 1e-9) for i in seen}
    weights, bias, alphas = np.zeros(SIZE, np.float32), 0.0, np.zeros(len(held))
    for _ in range(EPOCHS):
        for i in rng.permutation(seen):
            x, sign = rows[i], signs[i]
            slack = sign * (float(weights[held[i]] @ x) + bias) - 1
            # Unit rows and a constant feature: the dual's curvature is 2.
            new = min(max(alphas[i] - slack / 2, 0.0), PENALTY)
            if new != alphas[i]:
                weights[held[i]] += np.float32((new - alphas[i]) * sign) * x
                bias += (new - alphas[i]) * sign
                alphas[i] = new

    model = QualityModel(weights, scales, bias, 1.0, 0.0)
    margins = np.array([model.margin(held[i]) for i in unseen])
    targets = (signs[unseen] > 0).astype(float)
    # Newton steps for the logistic curve, with a weak pull towards the plain margin.
    curve, inputs = np.array([1.0, 0.0]), np.column_stack([margins, np.ones(len(margins))])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ curve, -30, 30)))
        slope = inputs.T @ (chance - targets) + 0.1 * (curve - [1.0, 0.0])
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.1 * np.eye(2)
        curve = curve - np.linalg.solve(bend, slope)
    model.slope, model.offset = max(float(curve[0]), 1e-3), float(curve[1])
    return model


def learn(docs: DataFrame, labels: DataFrame, max_documents: int = MAX_FIT_DOCUMENTS) -> QualityModel:
    """Fit on labelled documents, at most ``max_documents`` of them.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).  The documents are those
    whose ids have the smallest hashes, so the choice doesn't depend on partitioning.
    Labels without a document or a quality are ignored, and so are other columns.  Without
    any label, also in empty tables, every text scores one half.
    """
    chosen = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.max("quality").alias("_quality"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(max_documents)
    )
    # The limit above bounds this side: some hundred kilobytes.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("_id", "_quality", "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [features(t.as_py()).tobytes() for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(held, pa.binary())], ["id", "quality", "held"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(row for b in batches for row in zip(*(b.column(i).to_pylist() for i in range(3))))
        if rows:
            held = [np.frombuffer(h, "<u4") for _, _, h in rows]
            model = fit(held, np.array([quality for _, quality, _ in rows]))
            yield pa.RecordBatch.from_pydict(
                {
                    "weights": [model.weights.tobytes()],
                    "scales": [model.scales.tobytes()],
                    "curve": [[model.bias, model.slope, model.offset]],
                }
            )

    described = texts.mapInArrow(describe, "id long, quality int, held binary")
    found = described.repartition(1).mapInArrow(train, "weights binary, scales binary, curve array<double>").collect()
    if not found:
        return QualityModel(np.zeros(SIZE, np.float32), np.zeros(SIZE, np.float32), 0.0, 1.0, 0.0)
    return QualityModel(
        np.frombuffer(found[0]["weights"], np.float32), np.frombuffer(found[0]["scales"], np.float32), *found[0]["curve"]
    )


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row, from its whole text alone.

    Null and empty texts get the score of a text without any n-gram.  Repeated rows score
    alike; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few megabytes, whatever the data

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, score double"
    )
