"""Quality scores from a small convolutional network over the bytes of a text.

Learned filters slide over the whole text. Their strongest responses within each chunk (chunks
overlap by half) pass a hidden layer that gives the chunk a score; the worst chunk and the mean
of all chunks make the text's probability of being good.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.arrow import map_texts
from tessera.llm.training import held_out, labelled_sample
from tessera.llm.words import grouped

FILTERS = 16
WIDTH = 5
HIDDEN = 16
HALF_CHUNK = 128
THRESHOLD = 0.7
# Bytes whose filter responses are held in memory at once.
BLOCK_BYTES = 1 << 15


@dataclass
class ByteNetwork:
    """``filters`` holds a weight for each place in a window, byte and filter."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    combine: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [self.filters, self.hidden, self.hidden_bias, self.out, self.combine]


def new_network(seed: int = 7) -> ByteNetwork:
    draw = np.random.default_rng(seed)
    return ByteNetwork(draw.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32),
                       draw.normal(0, 0.3, (FILTERS, HIDDEN)), np.zeros(HIDDEN), draw.normal(0, 0.3, HIDDEN),
                       np.array([0.5, 0.5, 1.0]))


def layout(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one buffer, each padded with zero bytes to whole half chunks (two at least),
    and the number of half chunks of each text."""
    halves = [max(2, -(-len(text) // HALF_CHUNK)) for text in texts]
    joined = b"".join([text.ljust(n * HALF_CHUNK, b"\0") for text, n in zip(texts, halves)])
    return np.frombuffer(joined + bytes(WIDTH - 1), np.uint8), np.array(halves)


def strongest(network: ByteNetwork, buffer: np.ndarray, counts: np.ndarray,
              places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Each filter's largest response in every half chunk, and where it is if asked for.

    Windows that reach beyond the end of their text, into the next one, don't count.
    """
    size = len(buffer) - WIDTH + 1
    beyond = (np.cumsum(counts)[:, None] * HALF_CHUNK - np.arange(WIDTH - 1, 0, -1)).ravel()
    found, at = [], []
    for low in range(0, size, BLOCK_BYTES):
        high = min(size, low + BLOCK_BYTES)
        response = network.filters[0].take(buffer[low:high], 0)
        for k in range(1, WIDTH):
            response += network.filters[k].take(buffer[low + k:high + k], 0)
        response[beyond[slice(*np.searchsorted(beyond, (low, high)))] - low] = -np.inf
        response = response.reshape(-1, HALF_CHUNK, FILTERS)
        found.append(response.max(1))
        if places:
            at.append(response.argmax(1) + (low + HALF_CHUNK * np.arange(len(response)))[:, None])
    return np.concatenate(found), np.concatenate(at) if places else None


def forward(network: ByteNetwork, halves: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    """Scores of the chunks and texts from the filters' responses in the half chunks."""
    ends = np.cumsum(counts)
    first = np.ones(len(halves), bool)
    first[ends - 1] = False
    first = np.flatnonzero(first)
    later = halves[first + 1] > halves[first]
    pooled = np.maximum(np.where(later, halves[first + 1], halves[first]), 0)
    hidden = np.maximum(pooled @ network.hidden + network.hidden_bias, 0)
    score = hidden @ network.out
    starts = np.concatenate([[0], np.cumsum(counts - 1)[:-1]])
    worst, mean = np.minimum.reduceat(score, starts), np.add.reduceat(score, starts) / (counts - 1)
    logit = worst * network.combine[0] + mean * network.combine[1] + network.combine[2]
    return {"first": first, "later": later, "pooled": pooled, "hidden": hidden, "score": score, "worst": worst,
            "mean": mean, "probability": 1 / (1 + np.exp(-np.clip(logit, -30, 30)))}


def gradients(network: ByteNetwork, buffer: np.ndarray, counts: np.ndarray, label: np.ndarray,
              weight: np.ndarray) -> list[np.ndarray]:
    """Gradient of the weighted log loss for each of the network's parameters."""
    halves, places = strongest(network, buffer, counts, places=True)
    x = forward(network, halves, counts)
    error = (x["probability"] - label) * weight / len(label)
    text = np.repeat(np.arange(len(counts)), counts - 1)
    lowest = x["score"] == x["worst"][text]
    share = lowest / np.bincount(text, lowest)[text]
    score = error[text] * (network.combine[0] * share + network.combine[1] / (counts - 1)[text])
    hidden = score[:, None] * network.out * (x["hidden"] > 0)
    pooled = hidden @ network.hidden.T * (x["pooled"] > 0)
    at = np.where(x["later"], places[x["first"] + 1], places[x["first"]])
    filters = np.empty_like(network.filters, np.float64)
    number = np.broadcast_to(np.arange(FILTERS), at.shape)
    for k in range(WIDTH):
        filters[k] = np.bincount((buffer[at + k].astype(np.int64) * FILTERS + number).ravel(), pooled.ravel(),
                                 256 * FILTERS).reshape(256, FILTERS)
    return [filters, x["pooled"].T @ hidden, hidden.sum(0), x["hidden"].T @ score,
            np.array([error @ x["worst"], error @ x["mean"], error.sum()])]


def fit(texts: list[bytes], labels: list[int], epochs: int = 12, batch: int = 64, rate: float = 0.01) -> ByteNetwork:
    """Train with Adam in a fixed order; both classes weigh the same share of a balanced and a plain loss."""
    network = new_network()
    label = np.asarray(labels, np.float64)
    if not len(label):
        return network
    rare = max(1.0, min(len(label), label.sum()) / max(1.0, len(label) - label.sum())) ** 0.5
    weight = np.where(label == 0, rare, 1.0)
    first, second = ([np.zeros(p.shape) for p in network.parameters()] for _ in range(2))
    draw, step = np.random.default_rng(11), 0
    epochs = max(epochs, min(60, 1500 * batch // len(label)))
    for epoch in range(epochs):
        order = draw.permutation(len(label))
        for low in range(0, len(order), batch):
            rows = order[low:low + batch]
            buffer, counts = layout([texts[i] for i in rows])
            step += 1
            now = rate * (1 - epoch / epochs) + rate * 0.05
            for p, g, m, v in zip(network.parameters(), gradients(network, buffer, counts, label[rows], weight[rows]),
                                  first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= (now * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)).astype(p.dtype)
    return network


def probabilities(network: ByteNetwork, texts: list[bytes | None]) -> np.ndarray:
    """Probability that each text is of good quality, over all of its bytes."""
    found = [np.zeros(0)]
    for _, run in grouped(texts):
        buffer, counts = layout(run)
        found.append(forward(network, strongest(network, buffer, counts)[0], counts)["probability"])
    # The last digits depend on how many texts a matrix product takes at once.
    return np.concatenate(found).round(6)


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ByteNetwork:
    """Fit the network on the labelled training rows (see ``labelled_sample`` for the bound)."""
    return fit(*labelled_sample(docs, labels, "quality", id_col, text_col, max_rows=4000))


def score_quality(docs: DataFrame, network: ByteNetwork, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``score`` (0 to 1, higher is likelier good) and ``predicted`` (1 from ``THRESHOLD`` on) of each text.

    A NULL text scores like an empty one. Repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)
    scored = map_texts(docs, lambda texts: {"score": probabilities(shared.value, texts)}, "score double", id_col, text_col)
    return scored.select(id_col, held_out(id_col).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
