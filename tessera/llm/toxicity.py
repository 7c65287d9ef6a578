"""Toxicity scores from a linear classifier over character n-grams.

Each n-gram a text contains counts once, scaled by its naive Bayes log-count ratio: how much more
often toxic texts contain it than others. A logistic regression weighs the scaled features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.arrow import map_texts, numbered
from tessera.llm.training import held_out, labelled_sample
from tessera.llm.words import BASE, BYTE_CODES, grouped, powers

# N-gram lengths in bytes, and the number of hash buckets the n-grams fall into.
LENGTHS = (4, 5, 7)
BUCKET_BITS = 20
MAX_FEATURES = 10_000
# N-grams in fewer texts, or about as common in toxic texts as in others, tell too little.
MIN_TEXTS = 3
MIN_RATIO = 2.0
SMOOTHING = 0.5
THRESHOLD = 0.3
# Fitting holds the n-grams of about so many texts, or bytes of text, at once.
FIT_TEXTS = 100
GROUP_BYTES = 1 << 18

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LOWER[[9, 10, 11, 12, 13]] = 32
GRAM_CODES = BYTE_CODES[LOWER]


@dataclass
class ToxicityModel:
    """``number`` gives each bucket's feature, 0 for none; ``weight`` has the feature's weight."""

    number: np.ndarray
    weight: np.ndarray
    bias: float

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        """Probability that each text is toxic."""
        rows, features = present(texts, self.number)
        return sigmoid(self.bias + np.bincount(rows, self.weight[features], len(texts)))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def present(texts: list[bytes | None], number: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of a text's index and a feature in it; without ``number``, all buckets count."""
    found = [np.zeros(0, np.int64)]
    for first, run in grouped(texts, GROUP_BYTES):
        buffer = np.frombuffer(b" " + b" ".join(run) + b" ", np.uint8)
        ends = np.cumsum([len(text) + 1 for text in run])
        sums = np.zeros(len(buffer) + 1, np.uint64)
        np.cumsum(GRAM_CODES[buffer] * powers(BASE, len(buffer)), out=sums[1:])
        inverse = powers(pow(BASE, -1, 1 << 64), len(buffer))
        pairs = []
        for n in LENGTHS:
            if len(buffer) < n:
                continue
            grams = ((sums[n:] - sums[:-n]) * inverse[:len(buffer) - n + 1] >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
            if number is None:
                at = np.arange(len(grams))
            else:
                grams = number[grams]
                at = np.flatnonzero(grams)
                grams = grams[at]
            row = np.searchsorted(ends, at, "right")
            whole = (row < len(run)) & (at + n - 1 <= ends[np.minimum(row, len(run) - 1)])
            pairs.append((row[whole] + first << BUCKET_BITS) + grams[whole])
        if pairs:
            found.append(np.unique(np.concatenate(pairs)))
    both = np.concatenate(found)
    rows = both >> BUCKET_BITS
    both &= (1 << BUCKET_BITS) - 1
    return rows, both


def fit(texts: list[bytes], labels: list[int], steps: int = 150) -> ToxicityModel:
    """Fit the ratios and the regression; with labels of one kind only, every score is that share."""
    label = np.asarray(labels, np.float64)
    number, size = np.zeros(1 << BUCKET_BITS, np.int64), float(label.sum())
    if not 0 < size < len(label):
        return ToxicityModel(number, np.zeros(1), 10.0 * (2 * float(size > 0) - 1))
    toxic, other = np.zeros(1 << BUCKET_BITS), np.zeros(1 << BUCKET_BITS)
    for at in range(0, len(texts), FIT_TEXTS):
        rows, buckets = present(texts[at:at + FIT_TEXTS])
        ones = label[at + rows]
        toxic += np.bincount(buckets, ones, len(toxic))
        other += np.bincount(buckets, 1 - ones, len(other))
    ratio = np.log((toxic + SMOOTHING) / (size + 1)) - np.log((other + SMOOTHING) / (len(label) - size + 1))
    # How far each n-gram tells the classes apart over the sample: ratio times texts that hold it.
    telling = (toxic + other >= MIN_TEXTS) & (np.abs(ratio) >= MIN_RATIO)
    gain = np.where(telling, np.abs(ratio) * np.abs(toxic / size - other / (len(label) - size)), 0)
    chosen = np.argsort(-gain, kind="stable")[:MAX_FEATURES]
    chosen = chosen[gain[chosen] > 0]
    number[chosen] = np.arange(1, len(chosen) + 1)
    scale = np.concatenate([[0.0], ratio[chosen]])
    parts = []
    for at in range(0, len(texts), FIT_TEXTS):
        rows, features = present(texts[at:at + FIT_TEXTS], number)
        parts.append((slice(at, at + FIT_TEXTS), rows.astype(np.uint16), features.astype(np.uint16)))
    weight, bias, first, second = np.zeros(len(scale)), np.log(size / (len(label) - size)), 0.0, 0.0
    wrong = np.zeros(len(label))
    for step in range(1, steps + 1):
        scaled, slope = weight * scale, np.zeros(len(scale))
        for own, rows, features in parts:
            wrong[own] = sigmoid(bias + np.bincount(rows, scaled[features], len(label[own]))) - label[own]
            np.add.at(slope, features.astype(np.intp), wrong[own][rows])
        gradient = np.append(scale * slope + 0.05 * weight, wrong.sum()) / len(label)
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient ** 2
        move = 0.04 * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-6)
        weight, bias = weight - move[:-1], bias - move[-1]
    return ToxicityModel(number, weight * scale, float(bias))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Fit the classifier on the labelled training rows (see ``labelled_sample`` for the bound)."""
    return fit(*labelled_sample(docs, labels, "toxic", id_col, text_col))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``score`` (0 to 1, higher is likelier toxic) and ``predicted`` (1 from ``THRESHOLD`` on) of each text.

    A NULL text scores like an empty one. Repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scored = map_texts(docs, lambda texts: {"score": shared.value.scores(texts)}, "score double", id_col, text_col)
    return scored.select(id_col, held_out(id_col).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def keep_civil(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The documents that score below ``THRESHOLD``, with all columns and repeated rows."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows, (text,) = numbered(docs, text_col)
    scored = map_texts(rows, lambda texts: {"toxicity": shared.value.scores(texts)}, "toxicity double", "c0", text, tuple(rows.columns[1:]))
    return scored.where(F.col("toxicity") < THRESHOLD).drop("toxicity").toDF(*docs.columns)
