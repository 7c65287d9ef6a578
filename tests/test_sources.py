"""Round trips through files, catalog tables and a database, and the failure paths."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import os
import uuid

import pytest
from pyspark.sql.types import  StructType

from table_rows import rows
from tessera.sources import catalog, discovery, seed

AWKWARD = "txt string, amount decimal(38,16), ts timestamp_ntz"
AWKWARD_ROWS = [
    ("plain", decimal.Decimal("1.0000000000000001"), dt.datetime(2024, 1, 2, 3, 4, 5, 123456)),
    ('comma, "quote" and\nnew line', decimal.Decimal("-2.5"), None),
    ("中文 名称", None, dt.datetime(2024, 1, 1)),
    ("", decimal.Decimal("0"), dt.datetime(2024, 1, 1)),
    (None, decimal.Decimal("3"), dt.datetime(2024, 1, 1)),
    ("  leading space", decimal.Decimal("4"), dt.datetime(2024, 1, 1)),
]


def test_append_evolving_widens_and_rejects_type_conflicts(spark, scratch):
    tables = catalog.TableFolder(spark, scratch)
    tables.append_evolving("b", spark.createDataFrame([(1, "x")], "id long, a string"))
    out = tables.append_evolving("b", spark.createDataFrame([(2, "y", "new")], "id long, a string, extra string"))
    assert rows(out.select("id", "a", "extra")) == [(1, "x", None), (2, "y", "new")]
    with pytest.raises(catalog.SchemaConflictError):
        tables.append_evolving("b", spark.createDataFrame([("3", "z")], "id string, a string"))
    assert out.count() == 2


def test_snapshot_replaces_data_and_schema(spark, scratch):
    tables = catalog.TableFolder(spark, scratch)
    src = spark.createDataFrame([(1, "a", "x"), (1, "a", "x")], "k int, v string, old string")
    first = catalog.snapshot_tables({"Src": src}, tables, dt.datetime(2024, 7, 1))
    assert rows(first) == [("src", 2)]
    again = catalog.snapshot_tables({"Src": src.drop("old")}, tables, dt.datetime(2024, 7, 1), user="etl")
    assert rows(again) == [("src", 2)]
    table = tables.read("b_src")
    assert table.columns == ["k", "v", "created_by", "create_date"]
    assert rows(table.select("created_by").distinct()) == [("etl",)]


def test_external_table_is_created_once(spark, scratch):
    name = f"ext_{uuid.uuid4().hex[:8]}"
    location = os.path.join(scratch, "ext")
    catalog.create_external(spark.createDataFrame([(1,)], "a int"), name, location)
    out = catalog.create_external(spark.createDataFrame([(1,), (2,)], "a int"), name, location)
    assert rows(out) == [(1,)]
    assert glob.glob(os.path.join(location, "*.parquet"))


def test_json_seed_checks_columns_and_casts(spark, scratch):
    path = os.path.join(scratch, "seed.json")
    doc = {"dim_x": [{"id": "1", "n": 2, "at": "current_timestamp"}, {"id": 3, "n": None, "at": "2024-01-01T00:00:00"}],
           "other": [{"q": 1}]}
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(doc, fh)
    schema = StructType.fromDDL("id bigint, n int, at timestamp_ntz")
    out = seed.load_json_bundle(spark, path, "dim_x", schema, dt.datetime(2024, 7, 1))
    assert rows(out) == [(1, 2, dt.datetime(2024, 7, 1)), (3, None, dt.datetime(2024, 1, 1))]
    with pytest.raises(seed.ColumnMismatchError) as err:
        seed.load_json_bundle(spark, path, "dim_x", StructType.fromDDL("id bigint, name string"), None)
    assert err.value.extra == ["at", "n"] and err.value.missing == ["name"]


def test_schema_changes(spark, scratch):
    landed = os.path.join(scratch, "t")
    spark.createDataFrame([(1, 1.5, "x")], "ID long, amount double, note string").write.parquet(landed)
    known = discovery.schema_rows(spark, {"t": StructType.fromDDL("id bigint, amount decimal(12,6), gone string")})
    out = discovery.discover_schema(spark, {"t": landed}, known)
    assert rows(out) == [("t", "amount", "changed", "decimal(12,6)", "double"),
                         ("t", "gone", "deprecated", "string", None), ("t", "note", "added", None, "string")]
