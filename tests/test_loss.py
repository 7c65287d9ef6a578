"""Loads and refreshes keep every row and column they are given."""

from __future__ import annotations

import datetime as dt
import decimal
import gzip
import json
import os
from pyspark.sql.types import StructType
from table_rows import rows

from tessera.plans import history, jobs, mart
from tessera.sources.catalog import TableFolder
from tessera.sources.tables import read_source
from tessera.streaming.ingest import ingest_json_evolving

AS_OF = dt.datetime(2025, 1, 2, 3, 4, 5)


def test_refresh_keeps_recent_silver_rows_that_the_feed_lacks(spark, scratch, tables_dir):
    schema = read_source(spark, tables_dir, "fact_ims_city").schema

    def row(city):
        known = {"ym": "202401", "citycode": city, "brandcode": "B1", "defined_mkt": "M", "product": "p",
                 "imscity_amount": decimal.Decimal(5), "imscity_qty": decimal.Decimal(1)}
        return tuple(known.get(f.name) for f in schema.fields)

    brand = spark.createDataFrame([("B1", "brand one")], read_source(spark, tables_dir, "dim_brand").schema)
    wh = TableFolder(spark, os.path.join(scratch, "wh"))
    for city in ("I1", "I2"):
        gold = jobs.city_sales_refresh(spark, {"fact_ims_city": spark.createDataFrame([row(city)], schema), "dim_brand": brand},
                                       wh, "202312", AS_OF)
    assert rows(gold.select("citycode")) == [("I1",), ("I2",)]
    silver = wh.read_partitioned("silver_fact_ims_city", mart.city_sales_source(
        spark.createDataFrame([row("I1")], schema), brand, "202312").schema)
    assert rows(gold) == rows(mart.gold_city_sales(silver))


def test_json_stream_admits_new_fields_of_any_name_and_age(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)

    def land(name, content):
        path = os.path.join(landing, name)
        with open(path, "w") as f:
            f.write(json.dumps(content))
        os.utime(path, (1_600_000_000, 1_600_000_000))

    for name, content in (("1.json", {"a": "1"}), ("2.json", {"a": "2", "_x": "new"})):
        land(name, content)
        found = ingest_json_evolving(spark, landing, os.path.join(scratch, "bronze"), os.path.join(scratch, "ckpt"),
                                     StructType().add("a", "string"))
    assert rows(found.select("a", "_x")) == [("1", None), ("2", "new")]


def test_events_and_failures_follow_the_last_registration_and_attempt(spark):
    now = dt.datetime(2024, 1, 1)
    events = spark.createDataFrame([(1, "j", "r", now, None, "RUNNING"), (2, "other", "r", now, None, "RUNNING")],
                                   "id long, job_name string, run_id string, job_start_date timestamp_ntz, "
                                   "job_end_date timestamp_ntz, job_status string")
    dim_job = spark.createDataFrame([(1, "j", "t0", "x"), (2, "j", "t", "y")], "job_id long, job_name string, task_name string, job_type string")
    dim_task = spark.createDataFrame([(1, "t", "old"), (2, "t", "p")], "task_id long, task_name string, dag_name string")
    dags = spark.createDataFrame([("p",), ("p",), ("old",)], "dag_name string")
    found = history.enrich_run_events(events, dim_job, dim_task, dags)
    assert rows(found.select("id", "dag_name", "task_name", "job_type")) == [(1, "p", "t", "y")]
    runs = spark.createDataFrame([(1, "p", "t", "r1", now, "FAILED"), (2, "p", "t", "r1", now + dt.timedelta(1), "success"),
                                  (3, "p", "u", "r1", now, "FAILED")],
                                 "id long, dag_name string, task_name string, run_id string, start_date timestamp_ntz, status string")
    assert rows(history.failed_tasks(runs).select("task_name")) == [("u",)]
