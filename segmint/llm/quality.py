"""Text quality by a small convolutional network over bytes.

Each learned filter looks at every chunk of ``width`` bytes, one starting
every ``stride`` bytes, so chunks overlap and cover the whole document. The
strongest response of each filter goes into one logistic output.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes convolved at a time; longer texts keep a running maximum.
BLOCK = 1 << 20


@dataclass
class ByteConvolution:
    """``filters[j, b, f]`` is what byte b at place j of a chunk adds to filter f."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    intercept: float
    stride: int

    @property
    def width(self) -> int:
        return self.filters.shape[0]

    def responses(self, data: np.ndarray) -> np.ndarray:
        """Filter responses of every chunk; zero bytes fill the last one."""
        chunks = max(0, -(-(len(data) - self.width) // self.stride)) + 1
        padded = np.zeros((chunks - 1) * self.stride + self.width, dtype=np.uint8)
        padded[:len(data)] = data
        out = np.repeat(self.bias[None, :], chunks, axis=0)
        for j in range(self.width):
            out += self.filters[j].take(padded[j:j + (chunks - 1) * self.stride + 1:self.stride], axis=0)
        return out

    def score(self, text: str | None) -> float:
        """Probability of the positive class; a null text counts as empty."""
        data = np.frombuffer((text or "").encode(), dtype=np.uint8)
        step = BLOCK - BLOCK % self.stride
        best = np.max([self.responses(data[at:at + step + self.width]).max(axis=0) for at in range(0, max(len(data), 1), step)], axis=0)
        return float(1 / (1 + np.exp(-(np.maximum(best, 0) @ self.weights + self.intercept))))


def fit(texts: list[str | None], labels: np.ndarray, filters: int = 16, width: int = 8, stride: int = 4,
        epochs: int = 12, rate: float = 0.01, batch: int = 32, seed: int = 7) -> ByteConvolution:
    """Train by gradient descent with Adam steps; the result depends only on the arguments."""
    rng = np.random.default_rng(seed)
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    net = ByteConvolution(rng.normal(0, 0.1, (width, 256, filters)).astype(np.float32), np.zeros(filters, np.float32),
                          rng.normal(0, 0.3, filters), float(np.log(share / (1 - share))), stride)
    data = [np.frombuffer((t or "").encode(), dtype=np.uint8) for t in texts]
    params = [net.filters, net.bias, net.weights, np.array([net.intercept])]
    first, second = [np.zeros(p.shape) for p in params], [np.zeros(p.shape) for p in params]
    places, columns, step = np.arange(width)[:, None], np.arange(filters), 0
    for epoch in range(epochs):
        order = rng.permutation(len(data))
        for at in range(0, len(order), batch):
            grads = [np.zeros(p.shape) for p in params]
            picked = order[at:at + batch]
            for i in picked:
                out = net.responses(data[i])
                chunk = out.argmax(axis=0)
                peak = np.maximum(out[chunk, columns], 0)
                error = 1 / (1 + np.exp(-(peak @ net.weights + params[3][0]))) - labels[i]
                back = error * net.weights * (peak > 0)
                spots = chunk * stride + places
                inside = spots < len(data[i])
                seen = np.where(inside, data[i][np.minimum(spots, len(data[i]) - 1)] if len(data[i]) else 0, 0)
                np.add.at(grads[0], (places, seen, columns), back)
                grads[1] += back
                grads[2] += error * peak
                grads[3] += error
            step += 1
            pace = rate * (1 - epoch / epochs)
            for p, g, m, v in zip(params, grads, first, second, strict=True):
                g /= len(picked)
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= (pace * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)).astype(p.dtype)
    net.intercept = float(params[3][0])
    return net


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_documents: int) -> DataFrame:
    """Texts with a label, as ``text, label``: the ``max_documents`` labelled ids with the smallest hashes."""
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", F.xxhash64("text"))


def train(docs: DataFrame, labels: DataFrame, max_documents: int = 3000) -> ByteConvolution:
    """Learn from the ``quality`` labels of at most ``max_documents`` documents, whose whole texts go to one process.

    Without labelled documents the network knows nothing and scores every text about alike.
    """
    sample = labelled_sample(docs, labels, "quality", max_documents).select("text", "label").toPandas()
    return fit(sample["text"].tolist(), sample["label"].to_numpy(dtype=float))


def quality_score(text: Column, net: ByteConvolution) -> Column:
    """Probability that a text is of good quality."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([net.score(t) for t in texts], dtype="float64")

    return scored(text)
