"""Finds passages of evaluation sets in training documents, tolerating substituted words.

Spaced seeds hash the words of a window that a fixed mask selects; words under a gap may differ.
Hashes of all windows of the documents meet those of the benchmark, and each hit is verified by
comparing the words around it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import stored
from tessera.llm.native import BLOCK_ROWS, blocks, with_positions, word_hashes
from tessera.operators.relational import broadcast_if_small

# Word positions that each mask compares. Wherever MIN_EQUAL of at most WINDOW words agree, at
# least one of these masks fits between the substituted words.
MASKS = ((0, 1, 4, 6, 7), (0, 2, 3, 4, 7), (0, 2, 5, 6, 7), (0, 1, 5, 6, 7), (0, 1, 2, 5, 6), (0, 1, 2, 5, 7))
SPAN = 8

# An overlap is real when at least this many of so many consecutive words agree.
WINDOW = 12
MIN_EQUAL = 9


def seeds(words: str, at: Column) -> Column:
    """The masks' hashes of the window that starts at ``at``, as structs of mask and key."""
    return F.array(*(F.xxhash64(F.lit(number), *(F.col(words)[at + i] for i in mask))
                     for number, mask in enumerate(MASKS)))


def _benchmark_words(benchmark: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """Distinct benchmark texts by their words, under the smallest of the ids that share them."""
    words = benchmark.select(F.col(item_col).alias("item"), word_hashes(F.col(text_col)).alias("item_words"))
    return words.where(F.size("item_words") >= SPAN).groupBy("item_words").agg(F.min("item").alias("item"))


def find_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row for each document and benchmark text that overlap.

    Columns: the document's id, ``text_hash`` (tells rows with a repeated or NULL id apart),
    ``item`` (benchmark id), ``first_word`` (where the benchmark text would start in the
    document, from 0, negative if its beginning is missing) and ``equal_words``. NULL, empty and
    shorter texts than ``WINDOW`` words overlap with nothing. Benchmark texts with the same words
    are reported once, under the smallest id.
    """
    items = _benchmark_words(benchmark, item_col, item_text_col)
    # Only keys and places are broadcast; texts of any length meet after the hits are reduced.
    keys = with_positions(items, "item_words", SPAN).select(
        "item", F.col("at").alias("item_at"), F.explode(seeds("item_words", F.col("at"))).alias("key"))
    text_hash = F.xxhash64(text_col).alias("text_hash")
    source = docs.select(F.col(id_col).alias("id"), text_hash, word_hashes(F.col(text_col)).alias("words"))
    windows = with_positions(source, "words", SPAN).select("id", "text_hash", "at", F.explode(seeds("words", F.col("at"))).alias("key"))
    parts = [windows.join(block, "key").select("id", "text_hash", "item", (F.col("at") - F.col("item_at")).alias("first_word"))
             for block in blocks(keys, "key")]
    if not parts:
        parts = [windows.join(keys, F.lit(False)).select("id", "text_hash", "item", F.lit(0).alias("first_word"))]
    # Several masks and places hit the same alignment; it is verified once.
    hits = stored(reduce(DataFrame.unionByName, parts).distinct())

    found = broadcast_if_small(hits.select(F.col("id").alias("hit_id"), F.col("text_hash").alias("hit_hash")).distinct(), BLOCK_ROWS)
    texts = docs.select(F.col(id_col).alias("id"), text_hash, F.col(text_col).alias("own")).join(
        found, F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash")), "left_semi")
    texts = texts.groupBy("id", "text_hash").agg(F.first("own").alias("own")).select("id", "text_hash", word_hashes(F.col("own")).alias("words"))
    pairs = hits.join(items, "item").alias("hit").join(texts.alias("doc"), F.col("hit.id").eqNullSafe(F.col("doc.id")) & (
        F.col("hit.text_hash") == F.col("doc.text_hash")))
    start = F.col("first_word")
    low = F.greatest(-start, F.lit(0))
    length = F.least(F.size("item_words"), F.size("words") - start) - low
    equal = pairs.select("hit.id", "hit.text_hash", "item", start, F.zip_with(
        F.slice("words", start + low + 1, length), F.slice("item_words", low + 1, length), lambda a, b: (a == b).cast("int")).alias("equal"))
    equal = equal.where(F.exists(F.sequence(F.lit(1), F.greatest(F.size("equal") - WINDOW + 1, F.lit(1))), lambda i: F.aggregate(
        F.slice("equal", i, WINDOW), F.lit(0), lambda total, one: total + one) >= MIN_EQUAL))
    equal = equal.withColumn("equal_words", F.aggregate("equal", F.lit(0), lambda total, one: total + one))
    best = F.max(F.struct("equal_words", (-start).alias("before")))
    return equal.groupBy("id", "text_hash", "item").agg(best.alias("best")).select(
        F.col("id").alias(id_col), "text_hash", "item", (-F.col("best.before")).alias("first_word"), "best.equal_words")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that overlap with no benchmark text, all columns and repeated rows kept."""
    found = stored(find_overlaps(docs, benchmark, id_col, text_col).select(F.col(id_col).alias("id"), F.col("text_hash").alias("hash")).distinct())
    # Few documents are found as a rule; then no text is shuffled.
    found = broadcast_if_small(found, BLOCK_ROWS).alias("found")
    rows = docs.alias("docs")
    return rows.join(found, (F.xxhash64(F.col(f"docs.{text_col}")) == F.col("found.hash"))
                     & F.col(f"docs.{id_col}").eqNullSafe(F.col("found.id")), "left_anti")
