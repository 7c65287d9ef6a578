"""Relational building blocks used by the mart and the run-history analytics.

Every operator takes DataFrames and column names and returns a lazy DataFrame.
Skew-prone steps (latest row per key, group maxima) are written as aggregations,
which Spark pre-aggregates on the map side before the shuffle, so one hot key never
lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import ColumnLike, col

# Largest side that a product or lookup may broadcast. Sides are counted (with a
# bounded ``limit``) before they are broadcast; larger ones use a distributed join.
BROADCAST_ROW_LIMIT = 200_000


def has_at_most(df: DataFrame, n: int) -> bool:
    """True when ``df`` has at most ``n`` rows; reads at most ``n + 1`` of them."""
    return df.limit(n + 1).count() <= n


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` to the cluster's shared checkpoint folder and returns a frame that
    reads it back: a shared intermediate computed once, whose lineage no longer reaches
    the source tables (a lost executor does not recompute it)."""
    from tessera.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def union_all(*dfs: DataFrame) -> DataFrame:
    """``UNION ALL`` by position; the first frame names the columns."""
    return reduce(DataFrame.union, dfs)


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """``UNION`` by position: duplicates across and within inputs removed."""
    return union_all(*dfs).distinct()


def with_sentinel(df: DataFrame, column: str, value: str) -> DataFrame:
    """Adds one constant "no member" row to a one-column frame, then deduplicates."""
    sentinel = df.sparkSession.range(1).select(F.lit(value).cast(df.schema[column].dataType).alias(column))
    return df.select(column).unionByName(sentinel).distinct()


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint when it is proven to hold at most ``limit`` rows.

    Lookups derived from dimensions (or read from a checkpoint, which carries no size
    statistics) are counted before they are broadcast; a larger side is left to a
    shuffled join.
    """
    return F.broadcast(df) if has_at_most(df, limit) else df


def pair_with_all(df: DataFrame, small: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Every row of ``df`` paired with every row of ``small`` (a deliberate product).

    Used only where the model asks for all combinations (month scaffolds). ``small``
    is broadcast when it is proven to hold at most ``limit`` rows; otherwise the
    product is distributed over both sides.
    """
    if has_at_most(small, limit):
        return df.join(F.broadcast(small), how="cross")
    return df.crossJoin(small)


def _ordering(by: ColumnLike, nulls_first: bool, tie_break: Iterable[ColumnLike]) -> Column:
    """Struct whose maximum is the row that sorts first under
    ``ORDER BY by DESC NULLS FIRST|LAST, tie_break DESC``."""
    b = col(by)
    flag = b.isNull() if nulls_first else b.isNotNull()
    return F.struct(flag.alias("_f"), b.alias("_b"), *[col(t).alias(f"_t{i}") for i, t in enumerate(tie_break)])


def latest_per_key(df: DataFrame, keys: Sequence[str], by: ColumnLike,
                   tie_break: Sequence[ColumnLike] = ("id",), nulls_first: bool = True) -> DataFrame:
    """One newest row per key: greatest ``by`` (NULL first when ``nulls_first``), ties
    broken by the greatest ``tie_break`` values.

    Written as ``max_by`` over a struct, an aggregate with a map-side partial phase,
    so a key holding a large share of the rows is reduced before the shuffle.
    NULL keys form one group.
    """
    cols = df.columns
    winner = F.max_by(F.struct(*[F.col(c) for c in cols]), _ordering(by, nulls_first, tie_break))
    return df.groupBy(*keys).agg(winner.alias("_w")).select("_w.*")


def rows_at_group_max(df: DataFrame, keys: Sequence[str], by: str) -> DataFrame:
    """Rows whose ``by`` equals the greatest non-NULL ``by`` of their key; ties kept.

    The maximum is a pre-aggregated group-by; rows are matched back with an equi-join
    on the keys (adaptive execution splits a skewed key on the large side). Rows with
    a NULL key or NULL ``by`` never match.
    """
    maxima = df.groupBy(*keys).agg(F.max(by).alias("_max")).where(F.col("_max").isNotNull())
    joined = df.join(maxima, on=list(keys), how="inner")
    return joined.where(F.col(by) == F.col("_max")).drop("_max")


def consistent_groups(df: DataFrame, keys: Sequence[str], value: str, ignore_nulls: bool = False) -> DataFrame:
    """Groups (NULL keys together) with exactly one distinct ``value``.

    With ``ignore_nulls`` NULL values are not counted; a group whose values are all
    NULL then has none and is dropped. Otherwise NULL counts as a value of its own.
    Returns the keys, the single value and the group's row count.

    "One distinct value" is tested as minimum = maximum (with NULLs counted apart), which
    needs only mergeable partial aggregates, not a distinct count.
    """
    v = F.col(value)
    agg = (df.groupBy(*keys)
           .agg(F.min(v).alias("_min"), F.max(v).alias(value), F.count(v).alias("_vals"),
                F.count(F.lit(1)).alias("rows")))
    same = F.col("_min") == F.col(value)
    if ignore_nulls:
        one = (F.col("_vals") > 0) & same
    else:
        one = ((F.col("_vals") == F.col("rows")) & same) | (F.col("_vals") == 0)
    return agg.where(one).select(*keys, value, "rows")


def join_on(a: DataFrame, b: DataFrame, keys: Sequence[str], how: str = "left",
            null_safe: Sequence[str] = (), residual: Column | None = None,
            keep: Sequence[str] | None = None) -> DataFrame:
    """Equi-join on ``keys`` (NULL matches nothing) plus null-safe keys and an
    optional residual predicate inside ``ON``; output has ``a``'s columns followed by
    ``keep`` (default: ``b``'s non-key columns)."""
    aa, bb = a.alias("_a"), b.alias("_b")
    conds = [F.col(f"_a.{k}") == F.col(f"_b.{k}") for k in keys]
    conds += [F.col(f"_a.{k}").eqNullSafe(F.col(f"_b.{k}")) for k in null_safe]
    if residual is not None:
        conds.append(residual)
    cond = reduce(lambda x, y: x & y, conds)
    joined_keys = set(keys) | set(null_safe)
    keep = list(keep) if keep is not None else [c for c in b.columns if c not in joined_keys]
    return aa.join(bb, cond, how).select(*[F.col(f"_a.{c}") for c in a.columns],
                                          *[F.col(f"_b.{c}") for c in keep])


def join_semi(df: DataFrame, other: DataFrame, left_key: str, right_key: str | None = None) -> DataFrame:
    """Rows of ``df`` whose key equals some non-NULL key of ``other`` (``IN (subquery)``).
    Duplicates in ``other`` never multiply rows."""
    right_key = right_key or left_key
    keys = other.select(F.col(right_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return df.join(keys, F.col(left_key) == F.col("_k"), "left_semi")


def lookup_fallback(df: DataFrame, exact: DataFrame, coarse: DataFrame,
                    exact_keys: Sequence[str], coarse_keys: Sequence[str],
                    value_cols: Sequence[str], coarse_when: Column | None = None,
                    rows_distinct: bool = False, materialize_rows: bool = False) -> DataFrame:
    """Per-column fallback: each value column from the exact lookup, or from the coarse
    lookup where the exact value is NULL. One row can mix both lookups.

    Returns the *distinct* result (``coarse_when`` may refer to the row's columns as
    ``_a.<name>``). Lookups are deduplicated and broadcast when proven small.

    * Rows with no exact match take every value from the coarse lookup. Distinct rows
      paired with distinct coarse rows are distinct already, so this (usually largest)
      part needs no deduplication shuffle. ``rows_distinct`` declares that ``df`` has no
      repeated rows; otherwise it is made distinct first.
    * Rows with exact matches meet the coarse lookup only where an exact value is
      missing (the product is formed only where it can change a value), and are
      deduplicated.

    ``materialize_rows`` checkpoints ``df`` first, since both parts read it.
    """
    base_cols = df.columns
    rows = df if rows_distinct else df.distinct()
    if materialize_rows:
        rows = materialize(rows)
    ex = broadcast_if_small(exact.select(*exact_keys, *[F.col(c).alias(f"_e_{c}") for c in value_cols]).distinct())
    co = broadcast_if_small(coarse.select(*coarse_keys, *[F.col(c).alias(f"_c_{c}") for c in value_cols]).distinct())

    def with_coarse(left: DataFrame, extra: Column | None) -> DataFrame:
        pa, cc = left.alias("_a"), co.alias("_b")
        conds = [F.col(f"_a.{k}") == F.col(f"_b.{k}") for k in coarse_keys]
        if extra is not None:
            conds.append(extra)
        if coarse_when is not None:
            conds.append(coarse_when)
        return pa.join(cc, reduce(lambda x, y: x & y, conds), "left")

    exact_key_set = ex.select(*exact_keys).distinct()
    unmatched = join_on(rows, exact_key_set, exact_keys, how="left_anti", keep=[])
    from_coarse = with_coarse(unmatched, None).select(
        *[F.col(f"_a.{c}") for c in base_cols], *[F.col(f"_b._c_{c}").alias(c) for c in value_cols])

    matched = join_on(rows, ex, exact_keys, how="inner")
    complete = reduce(lambda x, y: x & y, [F.col(f"_a._e_{c}").isNotNull() for c in value_cols])
    mixed = with_coarse(matched, ~complete).select(
        *[F.col(f"_a.{c}") for c in base_cols],
        *[F.coalesce(F.col(f"_a._e_{c}"), F.col(f"_b._c_{c}")).alias(c) for c in value_cols]).distinct()
    return from_coarse.unionByName(mixed)


def expand_wildcard(rules: DataFrame, members: DataFrame, parent: str, child: str,
                    member_child: str | None = None) -> DataFrame:
    """Rules with a NULL ``child`` apply to every child of their parent.

    Rules with a child keep it; wildcard rules are left-joined to ``members`` on the
    parent and take the member's child (NULL when the parent has no member).
    """
    member_child = member_child or child
    fixed = rules.where(F.col(child).isNotNull())
    wild = rules.where(F.col(child).isNull()).drop(child)
    m = members.select(F.col(parent).alias("_p"), F.col(member_child).alias(child))
    expanded = wild.join(m, wild[parent] == m["_p"], "left").drop("_p")
    return fixed.unionByName(expanded.select(*fixed.columns))


def project(df: DataFrame, mapping: Mapping[str, ColumnLike | object]) -> DataFrame:
    """Selects, renames and adds constants: each output name maps to a source column name,
    a column expression, or a literal (``None`` gives a NULL column of text)."""
    out = []
    for name, source in mapping.items():
        if isinstance(source, Column):
            out.append(source.alias(name))
        elif isinstance(source, str) and source in df.columns:
            out.append(F.col(source).alias(name))
        elif source is None:
            out.append(F.lit(None).cast("string").alias(name))
        else:
            out.append(F.lit(source).alias(name))
    return df.select(*out)
