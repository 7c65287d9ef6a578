"""Seeded uniform sampling of dimension rows, with replacement.

A generated row ``i`` draws from a dimension of ``n`` rows the row numbered
``hash(seed, field, i) mod n``. The draw depends only on the seed, the field name and
``i``, so the output is the same for any partitioning and any number of executors.
Dimension rows are numbered in a total order over all their columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.operators.relational import BROADCAST_ROW_LIMIT, has_at_most, materialize


def draw(seed: int, field: str, i: Column | str, n: Column | int) -> Column:
    """A uniform integer in ``[0, n)`` for row ``i`` and ``field``."""
    i = F.col(i) if isinstance(i, str) else i
    h = F.xxhash64(F.lit(seed).cast("long"), F.lit(field), i.cast("long"))
    n = F.lit(n) if isinstance(n, int) else n
    return F.pmod(h, n.cast("long"))


def number_rows(dim: DataFrame, order: Sequence[str] | None = None, idx: str = "_idx") -> DataFrame:
    """Numbers rows 0..n-1 in the order of ``order`` (default: every column).

    Dimensions are small, but the numbering is still distributed: a range sort, then
    per-partition counts turned into offsets (one row per partition). The sorted rows are
    stored first, so that counting and numbering see the same partitions.
    """
    order = list(order or dim.columns)
    s = dim.sort(*[F.col(c).asc_nulls_first() for c in order]).withColumn("_mid", F.monotonically_increasing_id())
    s = s.withColumn("_pid", F.shiftright("_mid", 33)).withColumn("_row", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    s = materialize(s)
    counts = s.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"))
    offs = counts.withColumn("_off", F.coalesce(
        F.sum("_c").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (s.join(F.broadcast(offs.select("_pid", "_off")), "_pid")
            .select(*dim.columns, (F.col("_off") + F.col("_row")).alias(idx)))


def sample_join(rows: DataFrame, dim: DataFrame, seed: int, field: str, i: str = "i",
                keep: Sequence[str] | None = None) -> DataFrame:
    """Attaches to each row of ``rows`` one uniformly drawn row of ``dim``.

    The dimension is numbered, its size taken as a scalar subquery, and the drawn
    index joined; the numbered dimension is broadcast when proven small.
    """
    keep = list(keep or dim.columns)
    numbered = number_rows(dim).select(F.col("_idx").alias(f"_idx_{field}"), *keep)
    size = dim.agg(F.count(F.lit(1)).alias("_n")).scalar()
    drawn = rows.withColumn(f"_idx_{field}", draw(seed, field, i, size))
    side = F.broadcast(numbered) if has_at_most(dim, BROADCAST_ROW_LIMIT) else numbered
    return drawn.join(side, f"_idx_{field}", "left").drop(f"_idx_{field}")


def pick_label(seed: int, field: str, i: str, labels: Sequence[str], weights: Sequence[int] | None = None) -> Column:
    """A label drawn uniformly (or by integer ``weights``) from a literal list."""
    if weights is None:
        arr = F.array(*[F.lit(x) for x in labels])
        return F.element_at(arr, (draw(seed, field, i, len(labels)) + 1).cast("int"))
    expanded = [lab for lab, w in zip(labels, weights) for _ in range(w)]
    arr = F.array(*[F.lit(x) for x in expanded])
    return F.element_at(arr, (draw(seed, field, i, len(expanded)) + 1).cast("int"))


def uniform_int(seed: int, field: str, i: str, low: int, high: int) -> Column:
    """A whole number from ``low`` to ``high`` inclusive."""
    return F.lit(low) + draw(seed, field, i, high - low + 1)
