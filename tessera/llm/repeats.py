"""Removes passages that repeat anywhere in the corpus, by fixed-block anchors.

Every text is cut into blocks of ``ANCHOR`` words, which form the index. All rolling windows of
the same length probe it. A repeated passage of ``PASSAGE`` words always holds a whole block of
either copy, so each copy is hit. Around the hits, windows of ``PASSAGE`` words are compared;
those that recur, joined together, are the maximal repeats.

Texts are dealt into batches of bounded size. A batch asks the index with packed, distinct hashes,
split by index bucket, and gets back those that recur. So a passage in any number of texts counts
once for each batch, and no task sees more than a bucket or a batch.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.llm.arrow import prepare_workers
from tessera.llm.words import GROUP_BYTES, grouped, split_words

PASSAGE = 35
ANCHOR = 18
BATCH_BYTES = 16 << 20

# Bytes of a hash that are sent: a false match of anchors only costs a comparison, one of passages
# would remove words.
ANCHOR_BYTES = 5
PASSAGE_BYTES = 8

ASKED = "bucket int, batch int, keys binary, often binary, anchor binary"
TOLD = "batch int, keys binary"


def pack(keys: np.ndarray, width: int) -> bytes:
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpack(data: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(data) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return out.view("<u8").ravel()


def shorten(hashes: np.ndarray, width: int) -> np.ndarray:
    return hashes >> np.uint64(64 - 8 * width)


def contains(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key is in the sorted array."""
    if not len(known):
        return np.zeros(len(keys), bool)
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys


def ask(hashes: np.ndarray, anchor: np.ndarray, batch: int, buckets: int, width: int) -> pa.RecordBatch:
    """A batch's distinct hashes by bucket, with marks for those it holds twice or as an anchor."""
    order = np.argsort(hashes, kind="stable")
    values = hashes[order]
    first = np.flatnonzero(np.diff(values, prepend=~values[:1]))
    often = np.diff(np.append(first, len(values))) > 1
    anchors = np.logical_or.reduceat(anchor[order], first) if len(first) else often
    values = values[first]
    bucket = (values & np.uint64(0xFFFFFF)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    numbers, starts = np.unique(bucket[order], return_index=True)
    parts = np.split(order, starts[1:]) if len(order) else []
    return pa.RecordBatch.from_arrays([
        pa.array(numbers.astype(np.int32)), pa.array(np.full(len(numbers), batch, np.int32)),
        pa.array([pack(shorten(values[p], width), width) for p in parts], pa.binary()),
        pa.array([np.packbits(often[p]).tobytes() for p in parts], pa.binary()),
        pa.array([np.packbits(anchors[p]).tobytes() for p in parts], pa.binary())],
        names=["bucket", "batch", "keys", "often", "anchor"])


def answer(width: int) -> Callable[[pa.Table], pa.Table]:
    """For one bucket, tells each batch which of its keys are anchors and occur at least twice."""

    def run(asked: pa.Table) -> pa.Table:
        keys = [unpack(data, width) for data in asked["keys"].to_pylist()]
        often, anchor = (np.concatenate([np.unpackbits(np.frombuffer(bits, np.uint8), count=len(k)) for bits, k in zip(
            asked[name].to_pylist(), keys)]).astype(bool) for name in ("often", "anchor"))
        every = np.concatenate(keys)
        order = np.argsort(every)
        first = np.flatnonzero(np.diff(every[order], prepend=~every[order][:1]))
        counts = np.diff(np.append(first, len(every)))
        recurs = ((counts > 1) | np.logical_or.reduceat(often[order], first)) & np.logical_or.reduceat(anchor[order], first)
        chosen = np.empty(len(every), bool)
        chosen[order] = np.repeat(recurs, counts)
        parts = np.split(chosen, np.cumsum([len(k) for k in keys])[:-1])
        return pa.table({"batch": asked["batch"], "keys": pa.array([pack(k[p], width) for k, p in zip(keys, parts)], pa.binary())})

    return run


def windows(texts: list[bytes | None], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all windows of ``size`` words in the texts: number of the first word (counted over all
    texts), its place in its own text, and hash."""
    found, before = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))], 0
    for _, run in grouped(texts, GROUP_BYTES):
        words = split_words(run)
        at, hashes = words.windows(size)
        starts = np.searchsorted(words.text, np.arange(len(run)))
        found.append((at + before, at - starts[words.text[at]], hashes))
        before += len(words.hash)
    return tuple(np.concatenate(part) for part in zip(*found))


def told_keys(table: pa.Table, width: int) -> np.ndarray:
    return np.sort(unpack(b"".join(table["keys"].to_pylist()), width))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text without the passages that start anywhere else too, one row per row.

    A passage is ``PASSAGE`` consecutive words, unchanged; every word of a passage found twice or
    more, in other texts or the same one, goes. Returns the id, ``n_words``, ``n_removed`` and
    ``kept`` (UTF-8 of the remaining words, joined by one space). NULL and empty texts have no words.
    """
    prepare_workers(docs.sparkSession)
    text = docs[text_col].cast("string")
    total = docs.select(F.sum(F.octet_length(text))).first()[0] or 0
    batches = int(total // BATCH_BYTES) + 1
    dealt = docs.select(F.pmod(F.xxhash64(docs[id_col], text), F.lit(batches)).cast("int").alias("batch"), docs[id_col], text.alias("_text"))
    by_batch = dealt.groupBy("batch")

    def texts_of(table: pa.Table) -> list[bytes | None]:
        return table["_text"].cast(pa.binary()).to_pylist()

    def probe(table: pa.Table) -> pa.Table:
        _, place, hashes = windows(texts_of(table), ANCHOR)
        return pa.Table.from_batches([ask(hashes, place % ANCHOR == 0, table["batch"][0].as_py(), batches, ANCHOR_BYTES)])

    def compare(table: pa.Table, told: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table([[], [], [], [], []], schema=ask(np.zeros(0, np.uint64), np.zeros(0, bool), 0, 1, 8).schema)
        texts = texts_of(table)
        at, _, hashes = windows(texts, ANCHOR)
        hits = at[contains(told_keys(told, ANCHOR_BYTES), shorten(hashes, ANCHOR_BYTES))]
        at, _, hashes = windows(texts, PASSAGE)
        # A passage is compared if a hit starts among its first words.
        near = np.searchsorted(hits, at + PASSAGE - ANCHOR, "right") > np.searchsorted(hits, at)
        hashes = hashes[near]
        return pa.Table.from_batches([ask(hashes, np.ones(len(hashes), bool), table["batch"][0].as_py(), batches, PASSAGE_BYTES)])

    out = StructType([docs.schema[id_col]]).add("n_words", "long").add("n_removed", "long").add("kept", "binary")

    def remove(table: pa.Table, told: pa.Table) -> pa.Table:
        texts = texts_of(table)
        at, _, hashes = windows(texts, PASSAGE)
        split = [(text or b"").split() for text in texts]
        ends = np.cumsum([0, *map(len, split)])
        marks = np.zeros(ends[-1] + PASSAGE, np.int64)
        marks[at[contains(told_keys(told, PASSAGE_BYTES), hashes)] + PASSAGE] = 1
        sums = np.cumsum(marks)
        keep = sums[PASSAGE:] == sums[:-PASSAGE]
        kept, removed = [], []
        for words, low, high in zip(split, ends[:-1], ends[1:]):
            own = keep[low:high]
            removed.append(int(high - low - own.sum()))
            kept.append(b" ".join([w for w, k in zip(words, own.tolist()) if k] if removed[-1] else words))
        return pa.table([table[id_col], pa.array(np.diff(ends)), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
                        names=out.names)

    hits = by_batch.applyInArrow(probe, ASKED).groupBy("bucket").applyInArrow(answer(ANCHOR_BYTES), TOLD)
    repeated = by_batch.cogroup(hits.groupBy("batch")).applyInArrow(compare, ASKED).groupBy("bucket").applyInArrow(
        answer(PASSAGE_BYTES), TOLD)
    return by_batch.cogroup(repeated.groupBy("batch")).applyInArrow(remove, out)
