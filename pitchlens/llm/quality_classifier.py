"""Text quality from a small convolutional network over bytes.

Learned filters slide over the bytes of a text. The text is covered by overlapping chunks;
within a chunk each filter keeps its largest response, a weighted sum of these gives the
chunk's vote, and the mean vote of all chunks gives one probability for the whole text.
Chunks overlap by more than a filter's width, so no position is missed.

The network is fitted with NumPy on a bounded sample of labelled texts and applied by the
executors to every text, a chunk at a time, so memory doesn't grow with a text's length.

Edge cases: null and empty texts are scored like a text of a few zero bytes. If the
labels hold no text or only one class, every text gets that class's share (0.5 for none).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK = 2048
OVERLAP = 64
WIDTH = 5
FILTERS = 8
SAMPLE_ROWS = 4000


@dataclass
class ByteNetwork:
    """``filters`` holds a weight per place in the window, byte value and filter."""

    filters: np.ndarray
    bias: np.ndarray
    votes: np.ndarray
    offset: float


def chunks(data: bytes) -> Iterator[np.ndarray]:
    """Overlapping pieces that cover ``data``, each at least a filter wide."""
    data = data.ljust(WIDTH, b"\0")
    for start in range(0, max(len(data) - OVERLAP, 1), CHUNK - OVERLAP):
        yield np.frombuffer(data[start:start + CHUNK], np.uint8)


def responses(net: ByteNetwork, chunk: np.ndarray) -> np.ndarray:
    """Every filter's response at every place of a chunk."""
    places = len(chunk) - WIDTH + 1
    out = net.filters[0].take(chunk[:places], 0)
    for k in range(1, WIDTH):
        out += net.filters[k].take(chunk[k:k + places], 0)
    return out


def probability(votes: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(votes, -30, 30)))


def score(net: ByteNetwork, text: str | None) -> float:
    total, count = 0.0, 0
    for chunk in chunks((text or "").encode("utf-8", "replace")):
        pooled = np.maximum(responses(net, chunk).max(0) + net.bias, 0)
        total += float(pooled @ net.votes) + net.offset
        count += 1
    return float(probability(total / count))


def fit(texts: list[str], labels: np.ndarray, epochs: int = 12, batch: int = 64,
        rate: float = 0.02, decay: float = 1e-4, seed: int = 5) -> ByteNetwork:
    """Fit the network by gradient steps on the log loss; only the largest responses carry gradients."""
    rng = np.random.default_rng(seed)
    net = ByteNetwork(rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32),
                      np.zeros(FILTERS, np.float32), rng.normal(0, 0.5, FILTERS).astype(np.float32), 0.0)
    share = float(np.mean(labels)) if len(labels) else 0.5
    if share in (0.0, 1.0) or not len(labels):
        net.votes[:] = 0
        net.offset = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
        return net
    cut = [list(chunks(t.encode("utf-8", "replace"))) for t in texts]
    weights = [net.filters, net.bias, net.votes, np.zeros(1, np.float32)]
    means = [np.zeros_like(w) for w in weights]
    squares = [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for start in range(0, len(order), batch):
            grads = [np.zeros_like(w) for w in weights]
            rows = order[start:start + batch]
            for i in rows:
                best, windows = [], []
                for chunk in cut[i]:
                    found = responses(net, chunk)
                    at = found.argmax(0)
                    best.append(found[at, np.arange(FILTERS)])
                    windows.append(chunk[at + np.arange(WIDTH)[:, None]])
                pooled = np.maximum(np.array(best) + net.bias, 0)
                error = probability(float((pooled @ net.votes).mean()) + float(weights[3][0])) - labels[i]
                part = error / len(rows) / len(best)
                back = part * net.votes * (pooled > 0)
                for window, g in zip(windows, back, strict=True):
                    grads[0][np.arange(WIDTH)[:, None], window, np.arange(FILTERS)] += g
                grads[1] += back.sum(0)
                grads[2] += part * pooled.sum(0)
                grads[3] += part * len(best)
            step += 1
            for w, g, m, v in zip(weights, grads, means, squares, strict=True):
                g += decay * w
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
    net.offset = float(weights[3][0])
    return net


def quality_score(text: Column, net: ByteNetwork) -> Column:
    """Probability that a text has the label 1."""
    @F.pandas_udf("double")
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([score(net, t) for t in texts], dtype="float64")

    return apply(F.coalesce(text, F.lit("")))
