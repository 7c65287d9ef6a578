"""Quality rules that measure how much of a text repeats itself."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.arrow import map_texts
from tessera.llm.words import Words, grouped, mix, split_words

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

# Largest share of a text's word characters inside n-grams (by words) that occur twice or more,
# and inside lines that repeat an earlier line.
MAX_NGRAM_COVERAGE = {5: 0.20, 7: 0.18, 10: 0.15}
MAX_LINE_COVERAGE = 0.30

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_SYMBOL_SHARE = 0.10


def repeated(keys: np.ndarray) -> np.ndarray:
    """For each key, whether it occurs twice or more."""
    order = np.argsort(keys)
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    out = np.empty(len(keys), bool)
    out[order] = same[1:] | same[:-1]
    return out


def covered_words(words: Words, n: int) -> np.ndarray:
    """For each word, whether it lies in an n-word window found twice or more in its text."""
    at, hashes = words.windows(n)
    starts = np.zeros(len(words.hash) + n, np.int64)
    starts[at[repeated(hashes ^ mix(words.text[at].astype(np.uint64) + np.uint64(1)))] + n] = 1
    sums = np.cumsum(starts)
    return sums[n:] > sums[:-n] if len(words.hash) else np.zeros(0, bool)


def repeated_lines(text: bytes) -> tuple[int, int]:
    """Lines with a word that equal an earlier line: their number and their characters."""
    seen, count, size = set(), 0, 0
    for line in text.split(b"\n"):
        if line in seen:
            count += 1
            size += len(b"".join(line.split()).decode("utf-8", "replace"))
        elif line and line.strip(b" \t\r\x0b\x0c"):
            seen.add(line)
    return count, size


def _measure(texts: list[bytes | None]) -> dict[str, np.ndarray]:
    parts = []
    for _, run in grouped(texts):
        words = split_words(run)
        characters = np.concatenate([[0], np.cumsum((words.buffer & 0xC0) != 0x80)])
        length = characters[words.end] - characters[words.start]

        def total(of: np.ndarray) -> np.ndarray:
            return np.bincount(words.text, weights=of, minlength=len(run)).astype(np.int64)

        lines = np.array([repeated_lines(text) for text in run], np.int64)
        part = {"n_words": words.counts(), "word_chars": total(length),
                "n_symbols": np.add.reduceat(SYMBOLS[words.buffer].astype(np.int64), words.offsets[:-1]),
                "n_dup_lines": lines[:, 0], "dup_line_chars": lines[:, 1],
                "n_repeat_words": total(covered_words(words, 5))}
        for n in MAX_NGRAM_COVERAGE:
            part[f"dup_chars_{n}"] = total(length * covered_words(words, n))
        parts.append(part)
    return {name: np.concatenate([p[name] for p in parts]).astype(np.int64) for name in parts[0]}


def repetition_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Words, characters, symbols and repeated n-grams and lines of each text, one row per row.

    ``dup_chars_<n>`` counts the word characters inside n-word windows that occur twice or more
    in the text, the first occurrence included; ``dup_line_chars`` those of repeated lines.
    A NULL or empty text has no words and counts of 0. Repeated rows stay.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "dup_line_chars", "n_repeat_words",
             *(f"dup_chars_{n}" for n in MAX_NGRAM_COVERAGE)]
    return map_texts(docs, _measure, ", ".join(f"{name} long" for name in names), id_col, text_col)


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures of each text with ``base_failed`` (too short or too repetitive by words) and ``kept``.

    A text is kept when it passes the base rules, no n-gram length covers more than its share in
    ``MAX_NGRAM_COVERAGE``, repeated lines stay below ``MAX_LINE_COVERAGE``, and symbols are few.
    """
    measures = repetition_measures(docs, id_col, text_col)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    fine = (F.col("dup_line_chars") <= MAX_LINE_COVERAGE * F.col("word_chars")) & (
        F.col("n_symbols") <= MAX_SYMBOL_SHARE * F.col("word_chars"))
    for n, share in MAX_NGRAM_COVERAGE.items():
        fine &= F.col(f"dup_chars_{n}") <= share * F.col("word_chars")
    return measures.withColumn("base_failed", failed).withColumn("kept", ~failed & fine)
