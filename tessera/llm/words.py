"""Words and rolling hashes of many texts at once, as numpy arrays.

A word is a run of bytes other than ASCII white space (space, tab to carriage return). Every
hash is 64 bits wide and depends only on the bytes, so values from different tasks compare.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

# Texts are hashed together in groups of about this many bytes, which fit a core's cache.
GROUP_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(31))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n-1, modulo 2**64; the longest table is kept."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, GROUP_BYTES * 2), base, np.uint64)
        table[0] = 1
        table = _powers[base] = np.multiply.accumulate(table)
    return table[:n]


def polynomials(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each range values[start:end]; equal ranges get equal hashes."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=sums[1:])
    inverse = powers(pow(BASE, -1, 1 << 64), len(values) + 1)
    return mix((sums[ends] - sums[starts]) * inverse[starts])


@dataclass
class Words:
    """The words of a group of texts: ``text`` is each word's text number within the group."""

    buffer: np.ndarray
    offsets: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the windows of n words that lie within one text."""
        count = len(self.hash) - n + 1
        if count <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.flatnonzero(self.text[:count] == self.text[n - 1:])
        return at, polynomials(self.hash, at, at + n)

    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.bincount(self.text, minlength=len(self.offsets) - 1)


def split_words(texts: list[bytes]) -> Words:
    """Find and hash the words of all texts in one pass over their joined bytes."""
    buffer = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    offsets = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=offsets[1:])
    space = SPACE[buffer]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    start, end = edges[::2], edges[1::2]
    text = np.searchsorted(offsets, start, "right") - 1
    return Words(buffer, offsets, text, start, end, polynomials(BYTE_CODES[buffer], start, end))


def grouped(texts: list[bytes | None], limit: int = GROUP_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a list of texts into runs of about ``limit`` bytes: (first index, texts).

    A text is never cut; one longer than the limit forms its own run. NULL becomes empty.
    """
    first, size, run = 0, 0, []
    for i, text in enumerate(texts):
        text = text or b""
        if run and size + len(text) > limit:
            yield first, run
            first, size, run = i, 0, []
        run.append(text)
        size += len(text)
    if run:
        yield first, run
