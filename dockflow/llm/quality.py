"""Score text quality with a small convolutional network over raw bytes.

A document is read in chunks of ``CHUNK`` bytes that overlap by ``STEP``, to
its end. Learned filters, ``2 * STEP`` bytes wide, run over each chunk every
``STEP`` bytes; the strongest response of each filter in a chunk is kept,
chunks are averaged, and a small layer turns the averages into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.words import slices, text_bytes

STEP = 4
CHUNK = 512
DEPTH, FILTERS, HIDDEN = 4, 16, 16


def chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All chunks as rows, padded with zero bytes, and each text's first row. Empty texts have one empty chunk."""
    stride = CHUNK - STEP
    sizes = np.diff(offsets)
    counts = np.maximum(1, -(-(sizes - STEP) // stride))
    firsts = np.cumsum(counts) - counts
    starts = np.repeat(offsets[:-1] - firsts * stride, counts) + np.arange(counts.sum()) * stride
    room = np.clip(np.repeat(offsets[1:], counts) - starts, 0, CHUNK)
    padded = np.append(data, np.zeros(CHUNK, np.uint8))
    rows = np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[starts]
    for short in np.flatnonzero(room < CHUNK):
        rows[short, room[short] :] = 0
    return rows, firsts


@dataclass
class ByteNetwork:
    """The learned weights by name; ``scores`` applies them."""

    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, seed: int) -> ByteNetwork:
        draw = np.random.default_rng(seed).normal
        return cls({
            "codes": draw(0, 0.5, (256, DEPTH)).astype(np.float32),
            "filters": draw(0, 0.2, (2 * STEP * DEPTH, FILTERS)).astype(np.float32),
            "hidden": draw(0, 0.3, (FILTERS, HIDDEN)).astype(np.float32),
            "shift": np.zeros(HIDDEN, np.float32),
            "out": draw(0, 0.3, HIDDEN).astype(np.float32),
            "bias": np.zeros(1, np.float32),
        })

    def responses(self, rows: np.ndarray) -> np.ndarray:
        """Each filter's response at each step of each chunk."""
        w = self.weights
        steps = w["codes"][rows].reshape(-1, STEP * DEPTH)
        half = STEP * DEPTH
        early = (steps @ w["filters"][:half]).reshape(len(rows), -1, FILTERS)
        late = (steps @ w["filters"][half:]).reshape(len(rows), -1, FILTERS)
        return early[:, :-1] + late[:, 1:]

    def combined(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w = self.weights
        hidden = np.tanh(pooled @ w["hidden"] + w["shift"])
        return 1 / (1 + np.exp(-(hidden @ w["out"] + w["bias"][0]).astype(np.float64))), hidden

    def scores(self, texts: pa.Array) -> np.ndarray:
        data, offsets = text_bytes(texts)
        found = [np.zeros(0)]
        for first, last in slices(offsets, 500_000):
            rows, firsts = chunks(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
            strongest = np.concatenate([np.tanh(self.responses(rows[k : k + 256]).max(1)) for k in range(0, len(rows), 256)])
            counts = np.diff(np.append(firsts, len(rows)))[:, None]
            found.append(self.combined(np.add.reduceat(strongest, firsts) / counts)[0])
        return np.concatenate(found)

    def gradients(self, rows: np.ndarray, firsts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss over the texts that ``rows`` holds in chunks."""
        w = self.weights
        responses = self.responses(rows)
        best = responses.argmax(1)
        strongest = np.tanh(np.take_along_axis(responses, best[:, None], 1)[:, 0])
        counts = np.diff(np.append(firsts, len(rows)))
        pooled = np.add.reduceat(strongest, firsts) / counts[:, None]
        scores, hidden = self.combined(pooled)
        error = ((scores - labels) / len(labels)).astype(np.float32)
        below = error[:, None] * w["out"] * (1 - hidden**2)
        back = np.repeat(below @ w["hidden"].T / counts[:, None], counts, axis=0) * (1 - strongest**2)
        seen = rows[np.arange(len(rows))[:, None, None], best[:, :, None] * STEP + np.arange(2 * STEP)]
        windows = w["codes"][seen].reshape(len(rows), FILTERS, -1)
        codes = np.zeros_like(w["codes"])
        np.add.at(codes, seen, (back[:, :, None] * w["filters"].T).reshape(*seen.shape, DEPTH))
        return {
            "codes": codes, "filters": np.einsum("cf,cfk->kf", back, windows), "hidden": pooled.T @ below,
            "shift": below.sum(0), "out": hidden.T @ error, "bias": error.sum(keepdims=True),
        }


def fit(texts: pa.Array, labels: np.ndarray, steps: int = 600, batch: int = 32, rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Learn from labelled texts by stochastic gradient descent with adaptive steps."""
    network, order = ByteNetwork.fresh(seed), np.random.default_rng(seed)
    means = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in network.weights.items()}
    step = 0
    while step < steps and len(labels):
        shuffled = order.permutation(len(labels))
        for k in range(0, min(len(labels), (steps - step) * batch), batch):
            chosen = np.sort(shuffled[k : k + batch])
            rows, firsts = chunks(*text_bytes(texts.take(pa.array(chosen))))
            step += 1
            for name, slope in network.gradients(rows, firsts, labels[chosen]).items():
                mean, square = means[name]
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                change = mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
                network.weights[name] -= np.float32(rate * (1 - step / (steps + 1))) * change.astype(np.float32)
    return network


def train_quality(docs: DataFrame, labels: DataFrame, most_rows: int = 3000, most_bytes: int = 65536) -> ByteNetwork:
    """Fit a network on ``labels.quality`` (0 or 1), from at most ``most_rows`` labelled documents.

    They are drawn by a hash of their id from those of at most ``most_bytes``
    bytes, so the driver holds a bounded sample. Null labels and texts are
    skipped. Without any labelled text, the network stays as drawn.
    """
    marked = labels.where("quality in (0, 1)").select("doc_id", "quality")
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    sample = (
        docs.select("doc_id", "text").where(F.octet_length("text") <= most_bytes)
        .join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").limit(most_rows).toArrow()
    )
    return fit(sample["text"].combine_chunks(), sample["quality"].to_numpy().astype(np.float64))


def quality_score(network: ByteNetwork, text: Column) -> Column:
    """The probability that a text is good; null texts score as empty ones."""

    def score(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in parts:
            yield pa.array(network.scores(texts), pa.float64())

    # Not deterministic as declared, so that a filter on the score reuses it.
    return F.arrow_udf(score, "double").asNondeterministic()(text)
