"""SQL jobs, the mart refresh log and the user-sales job."""

from __future__ import annotations

import datetime as dt
import decimal
import os

from table_rows import rows
from tessera.plans import jobs
from tessera.sources.catalog import TableFolder

AS_OF = dt.datetime(2024, 7, 1, 8, 30, 0)


def test_refresh_logs_success_and_failure(spark, scratch):
    wh = TableFolder(spark, os.path.join(scratch, "mart"))
    ok = jobs.report_mart_refresh(spark, {}, wh, "daily", AS_OF,
                                  steps={"first": lambda: spark.createDataFrame([(1,)], "a int")})
    row = ok.first()
    assert (row["category_type"], row["sp_name"], row["batchno"], row["status"], row["message"]) == (
        "daily", "rpt_data_ctl", 20240701083000, "Successful", "rpt_data_ctl have completed")

    def broken():
        raise ValueError("step exploded")

    later = dt.datetime(2024, 7, 2)
    failed = jobs.report_mart_refresh(spark, {}, wh, "daily", later,
                                      steps={"first": lambda: spark.createDataFrame([(2,)], "a int"),
                                             "second": broken})
    row = failed.first()
    assert row["status"] == "Failed" and "step exploded" in row["message"]
    assert rows(wh.read("first")) == [(2,)]
    errors = wh.read("error_log")
    assert rows(errors.select("batchno", "status")) == [(20240702000000, "Failed")]
    assert rows(wh.read("proccess_log").select("status")) == [("Failed",), ("Successful",)]


def test_sql_job_strips_semicolons_and_binds_parameters(spark, scratch):
    src = spark.createDataFrame([("a", 1), ("b", 5)], "k string, v int")
    sink = os.path.join(scratch, "sink")
    out = jobs.run_sql_job(spark, {"src": src}, "select k, v * 2 as v2 from src where v > :cut ;  \n", sink,
                           params={"cut": 2})
    assert rows(out) == [("b", 10)]
    assert rows(spark.read.parquet(sink)) == [("b", 10)]


def test_sales_by_user_merges_namesakes_and_drops_orphans(spark):
    users = spark.createDataFrame([(1, "ann"), (2, "ann"), (3, "bob")], "user_id long, name string")
    sales = spark.createDataFrame([(1, 10.0), (2, 5.0), (3, -1.0), (9, 7.0), (3, 2.0)], "user_id long, amount double")
    out = jobs.sales_by_user(users, sales)
    assert [tuple(r) for r in out.collect()] == [("ann", 15.0), ("bob", 2.0)]


def test_clean_statement():
    assert jobs.clean_statement(" select 1 ;; \n") == "select 1"
    assert jobs.clean_statement("select ';' as s;") == "select ';' as s"


def test_city_sales_refresh_rewrites_only_recent_months(spark, scratch, tables_dir):
    from tessera.plans import mart
    from tessera.sources.tables import read_source

    city_schema = read_source(spark, tables_dir, "fact_ims_city").schema
    brand_schema = read_source(spark, tables_dir, "dim_brand").schema

    def city_row(ym, amount):
        values = {"ym": ym, "citycode": "I1", "brandcode": "B1", "defined_mkt": "M", "product": "p",
                  "imscity_amount": decimal.Decimal(amount), "imscity_qty": decimal.Decimal(1)}
        return tuple(values.get(f.name) for f in city_schema.fields)

    feed = spark.createDataFrame([city_row("202301", 4), city_row("202401", 5), city_row("202402", 6)], city_schema)
    brand = spark.createDataFrame([("B1", "brand one")], brand_schema)
    wh = TableFolder(spark, os.path.join(scratch, "wh"))
    old = mart.city_sales_source(feed.where("ym = '202301'"), brand, "")
    wh.replace_partitions("silver_fact_ims_city", old, ["ym"])
    old_dir = os.path.join(scratch, "wh", "silver_fact_ims_city", "ym=202301")
    before = {f: os.path.getmtime(os.path.join(old_dir, f)) for f in os.listdir(old_dir)}

    first = jobs.city_sales_refresh(spark, {"fact_ims_city": feed, "dim_brand": brand}, wh, "202312", AS_OF)
    expected = [("202301", "I1", 4), ("202401", "I1", 5), ("202402", "I1", 6)]
    assert rows(first.select("ym", "citycode", first["imscity_amount"].cast("int"))) == expected
    assert {f: os.path.getmtime(os.path.join(old_dir, f)) for f in os.listdir(old_dir)} == before

    again = jobs.city_sales_refresh(spark, {"fact_ims_city": feed, "dim_brand": brand}, wh, "202312", AS_OF)
    assert rows(again.select("ym", "citycode", again["imscity_amount"].cast("int"))) == expected
