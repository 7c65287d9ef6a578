"""Column expressions shared by the mart, the views and the run-history analytics.

All of them are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_key(*cols: ColumnLike) -> Column:
    """Lower-case hex MD5 of the UTF-8 concatenation of ``cols`` with no separator.

    NULL when any part is NULL (``concat`` semantics). Parts are not delimited, so
    ('ab', 'c') and ('a', 'bc') give the same key; :func:`hash_key_delimited` avoids that.
    """
    return F.md5(F.concat(*[col(c) for c in cols]))


def hash_key_delimited(*cols: ColumnLike, sep: str = "\u001f", null: str = "\u0000") -> Column:
    """Null-safe MD5 key with a unit separator between parts, free of collisions
    between differently split values."""
    return F.md5(F.concat_ws(sep, *[F.coalesce(col(c), F.lit(null)) for c in cols]))


def access_code(c: ColumnLike, upper: bool = True) -> Column:
    """Row-level security code: the (upper-cased) value, or the text 'NULL'."""
    value = F.upper(col(c)) if upper else col(c)
    return F.coalesce(value, F.lit("NULL"))


def is_month(ym: ColumnLike) -> Column:
    """True for a ``yyyyMM`` text with a month from 01 to 12."""
    return col(ym).rlike(r"^[0-9]{4}(0[1-9]|1[0-2])$")


def shift_month(ym: ColumnLike, months: int) -> Column:
    """The ``yyyyMM`` month ``months`` away from ``ym`` (negative goes back).

    Month arithmetic works on the numbers, so January minus one gives December of
    the year before. Malformed months give NULL.
    """
    c = col(ym)
    index = F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 5, 2).cast("int") - 1 + F.lit(months)
    year = F.floor(index / 12).cast("int")
    month = F.pmod(index, F.lit(12)) + 1
    shifted = F.concat(F.lpad(year.cast("string"), 4, "0"), F.lpad(month.cast("string"), 2, "0"))
    return F.when(is_month(c), shifted)


def batch_number(ts: ColumnLike) -> Column:
    """A timestamp as the 14-digit number ``yyyyMMddHHmmss``."""
    return F.date_format(col(ts), "yyyyMMddHHmmss").cast("long")


def classify(cases: Iterable[tuple[Column, object]], default: object = None) -> Column:
    """Searched CASE: the value of the first true condition, else ``default``."""
    expr = None
    for cond, value in cases:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    if expr is None:
        return F.lit(default)
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))


def ts_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from a ``datetime`` or ISO text, or a column as is."""
    if isinstance(value, Column):
        return value
    if value is None:
        return F.localtimestamp()
    if isinstance(value, str):
        return F.to_timestamp_ntz(F.lit(value))
    return F.lit(value).cast("timestamp_ntz")


def add_seconds(ts: ColumnLike, seconds: ColumnLike) -> Column:
    """``ts`` plus a whole or fractional number of seconds."""
    return col(ts) + F.make_dt_interval(secs=col(seconds).cast("decimal(18,6)"))


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    micros = F.timestamp_diff("MICROSECOND", col(start), col(end))
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def eq_ignore_case(c: ColumnLike, value: str) -> Column:
    """Case-insensitive equality; NULL compares false."""
    return F.coalesce(F.lower(col(c)) == F.lit(value.lower()), F.lit(False))


def start_of_day(ts: ColumnLike) -> Column:
    """Midnight of the timestamp's day (the cut-off of a daily run window)."""
    return F.date_trunc("day", col(ts)).cast("timestamp_ntz")


def params_to_json(params: ColumnLike) -> Column:
    """A ``map<string,string>`` of job parameters as JSON text."""
    return F.to_json(col(params))


def params_from_json(text: ColumnLike) -> Column:
    """JSON text of job parameters as a ``map<string,string>``."""
    return F.from_json(col(text), "map<string,string>")
