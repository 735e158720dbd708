"""Document quality from labelled examples.

Random-indexing word vectors of the whole corpus are pooled per document; a
two-layer network trained on labelled documents turns them into a probability,
calibrated by a temperature on examples the training did not see.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadside.llm.vectors import pooled_vectors, word_vectors

# Labelled documents the network is trained on at most; with more labels, the
# ones with the smallest id hashes are taken.  Everything else covers all rows.
TRAINING_DOCUMENTS = 20_000

HIDDEN = 32


class Network(NamedTuple):
    """A hidden tanh layer and a logistic output over standardised inputs."""

    center: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float

    def logits(self, x: np.ndarray) -> np.ndarray:
        active = np.tanh((x - self.center) / self.scale @ self.hidden + self.hidden_bias)
        return active @ self.out + self.out_bias

    def probability(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(x) / self.temperature)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def _log_loss(logits: np.ndarray, y: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - y * logits))


def train_network(x: np.ndarray, y: np.ndarray, epochs: int = 60, seed: int = 7) -> Network:
    """Fit the network with Adam on four fifths of the rows, then choose the
    temperature with the least log loss on the rest."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(x))
    x, y = x[order].astype(np.float64), y[order].astype(np.float64)
    center, scale = x.mean(0), x.std(0) + 1e-6
    held = len(x) // 5
    z, t = (x[held:] - center) / scale, y[held:]
    positive = np.clip(t.mean(), 0.01, 0.99)
    weights = [
        rng.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], HIDDEN)),
        np.zeros(HIDDEN),
        np.zeros(HIDDEN),
        np.array(np.log(positive / (1 - positive))),
    ]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step, size = 0, 128
    for _ in range(epochs):
        rows = rng.permutation(len(z))
        for at in range(0, len(rows), size):
            a, b = z[rows[at : at + size]], t[rows[at : at + size]]
            active = np.tanh(a @ weights[0] + weights[1])
            error = (_sigmoid(active @ weights[2] + weights[3]) - b) / len(a)
            back = np.outer(error, weights[2]) * (1 - active**2)
            slopes = [a.T @ back + 1e-4 * weights[0], back.sum(0), active.T @ error + 1e-4 * weights[2], error.sum()]
            step += 1
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                move = first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
                weights[i] = weights[i] - 0.005 * move
    network = Network(center, scale, *weights[:3], float(weights[3]), 1.0)
    if held:
        logits = network.logits(x[:held])
        choices = np.geomspace(0.25, 8, 41)
        best = min(choices, key=lambda c: _log_loss(logits / c, y[:held]))
        network = network._replace(temperature=float(best))
    return network


def known_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """One row per ``doc_id`` with the label most of its rows carry (1 on a
    tie); rows without an id or a label are left out."""
    return (
        labels.where(F.col("doc_id").isNotNull() & F.col(label_column).isNotNull())
        .groupBy("doc_id")
        .agg((F.avg(label_column) >= 0.5).cast("int").alias("label"))
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """``text`` and ``label`` of at most ``limit`` labelled ids' documents.
    ``labels`` has ``doc_id`` and ``label``, one row per id."""
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


class QualityModel(NamedTuple):
    """Word vectors and the network over what is pooled from them."""

    vectors: np.ndarray
    network: Network | None
    prior: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        if self.network is None:
            return np.full(len(texts), self.prior)
        return self.network.probability(pooled_vectors(texts, self.vectors))


def train_quality_model(
    docs: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS
) -> QualityModel:
    """Learn from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``,
    ``label`` of 0 or 1, one row per id).

    Word vectors are learned from all documents, the network from at most
    ``training_documents`` labelled ones.  Without documents of both labels
    every score is the smoothed share of label 1, or 0.5 without any.
    """
    vectors = word_vectors(docs)

    @F.arrow_udf("array<float>")
    def pooled(texts: pa.Array) -> pa.Array:
        return pa.array(list(pooled_vectors(texts, vectors)), pa.list_(pa.float32()))

    rows = (
        labelled_sample(docs, labels, training_documents)
        .select(pooled("text").alias("x"), "label")
        .toPandas()
    )
    y = rows["label"].to_numpy(np.float64)
    if len(set(y)) < 2:
        return QualityModel(vectors, None, float((y.sum() + 1) / (len(y) + 2)))
    return QualityModel(vectors, train_network(np.stack(rows["x"]), y), 0.5)


def quality_score(model: QualityModel, text: Column) -> Column:
    """Probability that a text is of good quality.  Null and empty texts are
    scored like any other, as texts without words."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts), pa.float64())

    return score(text)
