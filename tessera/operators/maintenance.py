"""Row-changing table operators on plain Parquet tables.

Each operator takes the current table contents and returns the new contents; the
caller writes them (see :mod:`tessera.sources.catalog`). None of them collects rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions.columns import ColumnLike, col


class MultipleMatchError(RuntimeError):
    """Two source rows matched one target row in an upsert."""


MULTIPLE_MATCH_MESSAGE = "upsert: more than one source row matches a target row"


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keyed upsert with ``MERGE`` semantics.

    * A target row whose key parts all equal a source row's (NULL equals nothing)
      takes every value of that source row, NULLs included.
    * Unmatched source rows are inserted (a NULL-key row therefore again on every run).
    * Other target rows stay; nothing is deleted.
    * Two source rows matching one target row fail the job (``raise_error`` inside the
      plan, so the check runs distributed).

    Values are chosen by presence markers, never by ``coalesce``, so a source NULL
    overwrites. Source columns are aligned to the target's by name.

    Rows with a NULL key part can never match, but a shuffle would send all of them to
    one task; they carry a hash of their values as an extra join key (``_salt``, 0 for
    complete keys), which spreads them without changing any match. The duplicate check
    counts source rows per key and salt, on the same partitioning as the join.
    """
    cols = target.columns
    src = source.select(*cols)
    complete_key = reduce(lambda x, y: x & y, [F.col(k).isNotNull() for k in keys])
    salt = F.when(complete_key, F.lit(0).cast("long")).otherwise(F.xxhash64(*[F.col(c) for c in cols]))
    w = Window.partitionBy(*keys, "_salt")
    t = target.withColumn("_salt", salt).withColumn("_in_t", F.lit(True)).alias("_t")
    s = (src.withColumn("_salt", salt).withColumn("_in_s", F.lit(True))
         .withColumn("_n_s", F.count(F.lit(1)).over(w)).alias("_s"))
    cond = reduce(lambda x, y: x & y, [F.col(f"_t.{k}") == F.col(f"_s.{k}") for k in keys] +
                  [F.col("_t._salt") == F.col("_s._salt")])
    joined = t.join(s, cond, "full_outer")
    matched = F.col("_t._in_t").isNotNull() & F.col("_s._in_s").isNotNull()
    check = F.when(matched & (F.col("_s._n_s") > 1), F.raise_error(F.lit(MULTIPLE_MATCH_MESSAGE)))
    take_source = F.col("_s._in_s").isNotNull()
    out = joined.select(
        *[F.when(take_source, F.col(f"_s.{c}")).otherwise(F.col(f"_t.{c}")).alias(c) for c in cols],
        check.alias("_check"))
    return out.where(F.col("_check").isNull()).drop("_check")


def update_where(df: DataFrame, cond: Column, values: Mapping[str, ColumnLike | object]) -> DataFrame:
    """``UPDATE ... SET ... WHERE cond``: rows where ``cond`` is true take ``values``;
    a NULL condition leaves the row unchanged."""
    hit = F.coalesce(cond, F.lit(False))
    out = []
    for c in df.columns:
        if c in values:
            v = values[c]
            v = v if isinstance(v, Column) else F.lit(v)
            out.append(F.when(hit, v.cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def update_latest(df: DataFrame, keys: Sequence[str], by: str,
                  values: Mapping[str, ColumnLike | object], selected: DataFrame | None = None) -> DataFrame:
    """Updates the rows at their key's greatest non-NULL ``by`` value, ties included.

    ``selected`` (a frame of key values) limits the update to some keys. The maxima
    are a pre-aggregated group-by joined back on the keys.
    """
    from tessera.operators.relational import broadcast_if_small

    scope = df
    if selected is not None:
        scope = df.join(broadcast_if_small(selected.select(*keys).distinct()), list(keys), "left_semi")
    maxima = (scope.groupBy(*keys).agg(F.max(by).alias("_max")).where(F.col("_max").isNotNull())
              .withColumn("_salt", F.lit(0).cast("long")))
    # rows with a NULL key never match; a salt spreads them over tasks in a shuffled join
    complete_key = reduce(lambda x, y: x & y, [F.col(k).isNotNull() for k in keys])
    salted = df.withColumn("_salt", F.when(complete_key, F.lit(0).cast("long"))
                           .otherwise(F.xxhash64(*[F.col(c) for c in df.columns])))
    marked = salted.join(broadcast_if_small(maxima), [*keys, "_salt"], "left")
    hit = F.col(by) == F.col("_max")
    return update_where(marked, hit, values).select(*df.columns)


def delete_keys(df: DataFrame, column: str, keys: DataFrame, key_column: str | None = None) -> DataFrame:
    """Removes rows whose ``column`` equals a value of ``keys`` (a distributed
    ``NOT IN`` written as an anti join); rows with a NULL value always stay."""
    key_column = key_column or column
    k = keys.select(F.col(key_column).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return df.join(k, F.col(column) == F.col("_k"), "left_anti")


def _pid_bits() -> int:
    # monotonically_increasing_id keeps the partition id in the upper 31 bits
    return 33


def assign_ids(new: DataFrame, start_after: ColumnLike | int, order: Sequence[Column],
               id_col: str = "id", checkpoint: bool = True) -> DataFrame:
    """Gives ``new`` rows the ids ``M+1 .. M+n`` in ``order``, where ``M`` is
    ``start_after`` (a number or a one-row scalar column expression built by the caller,
    e.g. from a max over the existing table).

    Distributed: the rows are range-sorted, each partition's row count is taken, and a
    partition's offset is the sum of the counts before it. Only the per-partition counts
    (one row per partition) are broadcast. The sorted frame is checkpointed so the count
    and the numbering read the same partitioning.
    """
    spark = new.sparkSession
    sorted_df = new.sort(*order).withColumn("_mid", F.monotonically_increasing_id())
    if checkpoint:
        from tessera.session import checkpoint_dir
        checkpoint_dir(spark)
        sorted_df = sorted_df.checkpoint(eager=True)
    bits = _pid_bits()
    with_part = (sorted_df.withColumn("_pid", F.shiftright(F.col("_mid"), bits))
                 .withColumn("_row", F.col("_mid").bitwiseAND(F.lit((1 << bits) - 1))))
    counts = with_part.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)))
    base = F.lit(start_after) if isinstance(start_after, int) else col(start_after)
    numbered = with_part.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
    cols = [c for c in new.columns if c != id_col]
    return numbered.select((base + F.col("_off") + F.col("_row") + 1).cast("long").alias(id_col), *cols)
