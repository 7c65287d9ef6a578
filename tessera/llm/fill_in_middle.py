"""Fill-in-the-middle examples: a text is cut in three and its middle part is moved to the end.

A wavelet matrix over the classes of all characters answers how many tokens end before a place.
Bisection on those counts finds the two cuts of every text, without a list of its tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.llm.arrow import prepare_workers
from tessera.llm.words import SPACE, grouped

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Percentage of texts that are cut, and of those that start with the suffix.
CUT_PERCENT = 50
SUFFIX_FIRST_PERCENT = 80

# Classes of a character: white space or not, and whether a token ends with it.
INNER_SPACE, LAST_SPACE, INNER_WORD, LAST_WORD = range(4)


class WaveletMatrix:
    """Counts of each of four classes before any place of a long sequence.

    Two rows of bits, packed in 64-bit words: the classes' high bits in order, then their low bits
    with all characters of a low class moved to the front. ``before`` holds the ones before each word.
    """

    def __init__(self, classes: np.ndarray) -> None:
        high = classes >= 2
        self.rows = [self.packed(high), self.packed(np.concatenate([classes[~high], classes[high]]) % 2 == 1)]
        self.low = int(len(classes) - high.sum())

    @staticmethod
    def packed(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # An extra word lets a count ask for the place behind the last bit.
        words = np.zeros(len(bits) // 64 + 1, np.uint64)
        packed = np.packbits(bits, bitorder="little")
        words.view(np.uint8)[:len(packed)] = packed
        return words, np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)

    def ones(self, row: int, place: np.ndarray) -> np.ndarray:
        words, before = self.rows[row]
        at = place >> 6
        mask = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return before[at] + np.bitwise_count(words[at] & mask)

    def rank(self, kind: int, place: np.ndarray) -> np.ndarray:
        """Number of characters of a class before each place."""
        high = self.ones(0, place)
        start, end = (self.low, self.low + high) if kind >= 2 else (0, place - high)
        ones = self.ones(1, end) - self.ones(1, np.array(start))
        return ones if kind % 2 else end - start - ones


def classes_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The class of every character of the texts, and where each text starts (and the last ends)."""
    buffer = np.frombuffer(b"".join(texts), np.uint8)
    first = (buffer & 0xC0) != 0x80
    lengths = np.array([0, *map(len, texts)]).cumsum()
    starts = np.concatenate([[0], np.cumsum(first)])[lengths]
    word = ~SPACE[buffer[first]]
    ends = np.zeros(len(word), bool)
    ends[starts[1:][np.diff(starts) > 0] - 1] = True
    ends[:-1] |= word[:-1] & ~word[1:]
    return word * np.uint8(2) + ends, starts


def cuts(texts: list[bytes], one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's number of tokens n, and the characters before its first and its second cut.

    The cuts stand behind the smaller and the larger of ``one`` and ``two`` modulo n + 1 tokens.
    """
    classes, starts = classes_of(texts)
    matrix = WaveletMatrix(classes)

    def ended(place: np.ndarray) -> np.ndarray:
        return matrix.rank(LAST_WORD, place) + matrix.rank(LAST_SPACE, place)

    known = ended(starts)
    n = np.diff(known)
    found = []
    for tokens in (np.minimum(one % (n + 1), two % (n + 1)), np.maximum(one % (n + 1), two % (n + 1))):
        # The first place with enough ended tokens lies in (low, high], or is the start for none.
        low, high = starts[:-1] - 1, starts[1:].copy()
        want = known[:-1] + tokens
        while (open_ := high - low > 1).any():
            middle = (low + high) // 2
            enough = ended(np.maximum(middle, 0)) >= want
            high = np.where(open_ & enough, middle, high)
            low = np.where(open_ & ~enough, middle, low)
        found.append(high - starts[:-1])
    return n, *found


def _arranged(texts: list[bytes | None], draws: np.ndarray) -> Iterator[tuple]:
    for first, run in grouped(texts):
        h1, h2, h3, h4 = draws[:, first:first + len(run)]
        n, start, end = cuts(run, h1, h2)
        for i, raw in enumerate(run):
            text = raw.decode("utf-8", "replace")
            if not text or h3[i] % 100 >= CUT_PERCENT or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
                yield n[i], "plain", None, None, text
                continue
            prefix, middle, suffix = text[:start[i]], text[start[i]:end[i]], text[end[i]:]
            if h4[i] % 100 < SUFFIX_FIRST_PERCENT:
                form, output = "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
            else:
                form, output = "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
            yield n[i], form, len(prefix), len(middle), output


def fill_in_middle(docs: DataFrame, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``output``, each text rearranged for infilling, with its ``form`` and the sizes of its parts.

    A token is a word with the white space before it; white space at the end is one too. The form is
    psm (prefix, suffix, middle), spm (suffix first) or plain. Plain texts stay as they are: half of
    all, empty ones and those that contain a marker. All choices follow from ``seed`` and the id.
    A NULL text is empty, a NULL id counts as an empty one, and repeated rows stay.
    """
    prepare_workers(docs.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = (F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4))
    source = docs.select(F.col(id_col), F.col(text_col).cast("string"), *(draw.alias(f"draw{i}") for i, draw in enumerate(draws)))
    out = StructType([source.schema.fields[0], *StructType.fromDDL(
        "n long, form string, prefix_chars long, middle_chars long, output string").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
        for batch in batches:
            if batch.num_rows:
                draws = np.array([column.to_numpy() for column in batch.columns[2:]])
                found = zip(*_arranged(batch.column(1).cast(pa.binary()).to_pylist(), draws))
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found, kinds)], names=out.names)

    return source.mapInArrow(run, out)


def restored(output: Column, form: Column) -> Column:
    """The text that an ``output`` of ``fill_in_middle`` was made from."""
    after_mark = F.lit(len(PREFIX) + 1)
    suffix_first = form == "spm"
    body = F.substr(output, after_mark)
    first = F.when(suffix_first, F.substring_index(body, PREFIX, 1)).otherwise(F.substring_index(body, SUFFIX, 1))
    rest = F.substr(body, F.length(first) + after_mark)
    second = F.substring_index(rest, MIDDLE, 1)
    middle = F.substr(rest, F.length(second) + after_mark)
    return (F.when(form == "plain", output).when(suffix_first, F.concat(second, middle, first))
            .otherwise(F.concat(first, middle, second)))
