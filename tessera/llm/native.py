"""Word hashes and small-table joins for operators that run on built-in Spark functions only."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of a side that is broadcast; a larger table is joined in several blocks of this size.
BLOCK_ROWS = 200_000


def word_hashes(text: Column) -> Column:
    """64-bit hashes of a text's words (runs of letters and digits, lower-cased); NULL has none."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def with_positions(df: DataFrame, words: str, span: int) -> DataFrame:
    """A row for each place (from 0, column ``at``) where ``span`` words of the array start."""
    places = F.when(F.size(words) >= span, F.sequence(F.lit(0), F.size(words) - span))
    return df.select("*", F.explode(places).alias("at"))


def blocks(table: DataFrame, key: str) -> Iterator[DataFrame]:
    """The table in parts, split by ``key``, that are small enough to broadcast; often just one."""
    count = -(-table.count() // BLOCK_ROWS)
    for block in range(count):
        part = table if count == 1 else table.where(F.pmod(F.xxhash64(key, F.lit("block")), F.lit(count)) == block)
        yield F.broadcast(part)
