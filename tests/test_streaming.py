"""Restart behaviour of the incremental file streams."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from table_rows import rows
from tessera.plans import jobs
from tessera.streaming import ingest

SCHEMA = "k string, v string"


def test_json_stream_admits_a_new_field(spark, scratch):
    landing, bronze, ckpt = (os.path.join(scratch, p) for p in ("landing", "bronze", "ckpt"))
    base = spark.createDataFrame([], "id long, name string").schema
    spark.createDataFrame([(1, "a")], "id long, name string").write.json(os.path.join(landing, "w1"))
    ingest.ingest_json_evolving(spark, landing, bronze, ckpt, base)
    spark.createDataFrame([(2, "b", "x")], "id long, name string, extra string").write.json(
        os.path.join(landing, "w2"))
    out = ingest.ingest_json_evolving(spark, landing, bronze, ckpt, base)
    assert rows(out.select("id", "name", "extra")) == [(1, "a", None), (2, "b", "x")]
    out = ingest.ingest_json_evolving(spark, landing, bronze, ckpt, base)
    assert out.count() == 2


def test_incremental_job_replaces_replayed_batches(spark, scratch):
    landing, sink, ckpt = (os.path.join(scratch, p) for p in ("landing", "sink", "ckpt"))
    schema = spark.createDataFrame([], "id long, s string").schema

    def run():
        src = ingest.stream_parquet(spark, landing, schema)
        ingest.run_incremental_job(spark, src, lambda b: jobs.sql_transform(
            b.sparkSession, "select id, upper(s) as s from src where s is not null;", {"src": b}), sink, ckpt)

    spark.createDataFrame([(1, "a"), (2, None)], "id long, s string").write.parquet(os.path.join(landing, "w1"))
    run()
    run()
    spark.createDataFrame([(3, "c")], "id long, s string").write.parquet(os.path.join(landing, "w2"))
    run()
    out = spark.read.parquet(sink).select("id", "s")
    assert rows(out) == [(1, "A"), (3, "C")]
    assert F is not None
