"""Labelled rows for the text classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A model is fitted on about this many labelled rows, none longer than this many characters.
# Both bound the memory of fitting only; scoring always reads whole texts.
MAX_ROWS = 8000
MAX_CHARS = 20_000


def held_out(id_col: str = "doc_id"):
    """Whether a row is kept from training: a quarter of all ids, by their checksum."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, id_col: str = "doc_id", text_col: str = "text",
                    max_rows: int = MAX_ROWS, max_chars: int = MAX_CHARS) -> tuple[list[bytes], list[int]]:
    """Texts and 0/1 labels of a bounded sample of the training rows, the same on every run.

    Rows are drawn by a hash of the id. An id labelled more than once counts as 1 if any of its
    labels is 1; rows with a NULL id or label are left out.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(id_col).isNotNull() & ~held_out(id_col)).groupBy(
        F.col(id_col).alias("_id")).agg(F.max(label).cast("int").alias("_label"))
    share = min(1.0, max_rows / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
            .where(F.coalesce(F.length("_text"), F.lit(0)) <= max_chars)
            .join(F.broadcast(drawn), "_id").select("_id", "_text", "_label").toPandas()
            .drop_duplicates("_id").sort_values("_id"))
    return [(text or "").encode() for text in rows["_text"]], rows["_label"].tolist()
