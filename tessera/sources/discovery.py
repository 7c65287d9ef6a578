"""Schema discovery for landed table folders, reported against a known catalog.

Schemas come from the files' own metadata (Parquet footers, merged across files); the
report is a full outer join of found and known ``(table, column, type)`` rows, so it
scales with the number of columns, not rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CATALOG_SCHEMA = "table_name string, column_name string, data_type string"


def schema_rows(spark: SparkSession, schemas: Mapping[str, StructType]) -> DataFrame:
    """``(table_name, column_name, data_type)`` rows for a set of schemas, with Spark type
    names (``bigint``, ``decimal(12,6)``, ``timestamp_ntz`` ...)."""
    rows = [(t, f.name, f.dataType.simpleString()) for t, s in schemas.items() for f in s.fields]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def infer_schemas(spark: SparkSession, folders: Mapping[str, str], fmt: str = "parquet") -> dict[str, StructType]:
    """Schema of each landed folder (all files merged)."""
    out = {}
    for table, path in folders.items():
        reader = spark.read.format(fmt).option("recursiveFileLookup", "true")
        if fmt == "parquet":
            reader = reader.option("mergeSchema", "true")
        out[table] = reader.load(path).schema
    return out


def schema_changes(found: DataFrame, known: DataFrame) -> DataFrame:
    """Columns added (found only), deprecated (known only) or changed (type differs),
    matched case-insensitively and reported in lower case."""
    f = found.select(F.lower("table_name").alias("table_name"), F.lower("column_name").alias("column_name"),
                     F.col("data_type").alias("found_type"))
    k = known.select(F.lower("table_name").alias("table_name"), F.lower("column_name").alias("column_name"),
                     F.col("data_type").alias("known_type"))
    j = f.join(k, ["table_name", "column_name"], "full_outer")
    change = (F.when(F.col("known_type").isNull(), F.lit("added"))
              .when(F.col("found_type").isNull(), F.lit("deprecated"))
              .when(F.lower("found_type") != F.lower("known_type"), F.lit("changed")))
    return (j.select("table_name", "column_name", change.alias("change"), "known_type", "found_type")
            .where(F.col("change").isNotNull()))


def discover_schema(spark: SparkSession, folders: Mapping[str, str], known: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Infers the schemas of ``folders`` (table name -> path) and reports the changes
    against ``known`` (``table_name, column_name, data_type``)."""
    return schema_changes(schema_rows(spark, infer_schemas(spark, folders, fmt)), known)
