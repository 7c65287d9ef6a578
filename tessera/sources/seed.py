"""Seed loading from a multi-table JSON document ``{table: [row, ...]}``.

The document is read as JSON with every primitive kept as text, so quoted and unquoted
numbers agree; the named table's array is exploded, its keys are checked against the
target columns, and each value is cast to its target type by name. The text
``current_timestamp`` in a timestamp column stands for the load time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

from tessera.functions.columns import ts_literal

LOAD_TIME_PLACEHOLDER = "current_timestamp"


class ColumnMismatchError(ValueError):
    """The keys of the seed rows differ from the target columns."""

    def __init__(self, extra: list[str], missing: list[str]):
        self.extra, self.missing = extra, missing
        super().__init__(f"keys not in the target: {extra}; target columns not in the keys: {missing}")


def conform_columns(found: list[str], target: StructType) -> None:
    """Raises :class:`ColumnMismatchError` with both differences when the column sets
    differ (compared case-insensitively)."""
    f = {c.lower() for c in found}
    t = {c.name.lower() for c in target.fields}
    if f != t:
        raise ColumnMismatchError(sorted(f - t), sorted(t - f))


def load_json_bundle(spark: SparkSession, path: str, table: str, schema: StructType, as_of=None) -> DataFrame:
    """Rows of ``table`` from the seed document(s) at ``path`` in the target ``schema``."""
    doc = spark.read.option("multiLine", "true").option("primitivesAsString", "true").json(path)
    if table not in doc.columns:
        raise ColumnMismatchError([], [f.name for f in schema.fields])
    rows = doc.select(F.explode(F.col(table)).alias("r")).select("r.*")
    conform_columns(rows.columns, schema)
    by_lower = {c.lower(): c for c in rows.columns}
    now = ts_literal(as_of)
    out = []
    for f in schema.fields:
        src = F.col(by_lower[f.name.lower()])
        if isinstance(f.dataType, (TimestampNTZType, TimestampType)):
            value = F.when(src == F.lit(LOAD_TIME_PLACEHOLDER), now).otherwise(F.to_timestamp_ntz(src))
            out.append(value.cast(f.dataType).alias(f.name))
        else:
            out.append(src.cast(f.dataType).alias(f.name))
    return rows.select(*out)
