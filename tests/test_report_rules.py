"""Reports and run profiles on small cases worked out by hand or by a plain version. All rows are made up."""

from __future__ import annotations

import collections
import datetime as dt
import math
import random
from decimal import Decimal

from table_rows import rows
from tessera.functions.columns import hash_key
from tessera.plans import history, jobs, reports
from tessera.sources.catalog import TableFolder

START = dt.datetime(2024, 3, 1, 9, 0)


def test_coverage_runs_end_at_gaps_and_go_on_over_the_new_year(spark):
    months = {"r1": ["202311", "202312", "202401", "202403"], "r2": ["202312", "202402"], "r3": ["202403", "202413", " 202401", "2024-02"]}
    found = [("h", brand, rep, ym, "x") for rep, own in months.items() for ym in own for brand in ("b1", "B1")]
    found += [("h", None, "r1", "202405", "x"), (None, "b1", "r1", "202405", "x"), ("h", "b1", "r1", None, "x")]
    territory = spark.createDataFrame(found, "insid_aspen string, brandcode string, mr_code string, ym string, region string")
    assert rows(reports.coverage_history(territory)) == [
        ("h", "B1", "r1", "202311", "202401", 3), ("h", "B1", "r1", "202403", None, 1), ("h", "B1", "r2", "202312", "202312", 1),
        ("h", "B1", "r2", "202402", "202402", 1), ("h", "B1", "r3", "202403", None, 1)]


def test_failures_reach_everything_downstream_by_the_shortest_way(spark):
    edges = [("a", "b"), ("b", "c"), ("a", "c"), ("c", "a"), ("c", "d"), ("d", "dag_stop"), ("dag_start", "a"), ("d", "f"), ("d", "f"), ("f", "g")]
    edges = spark.createDataFrame([(*edge, "N" if edge == ("f", "g") else "Y") for edge in edges], "dependency_dag_name string, dag_name string, is_active string")
    runs = spark.createDataFrame([(1, "a", START, "Failed"), (2, "d", None, "FAILED"), (3, "d", START, "success"), (4, "c", START, "failed"),
                                  (5, "c", START, "success"), (6, "g", START, "failed")], "id long, dag_name string, execution_date timestamp_ntz, status string")
    assert rows(history.failure_impact(edges, runs)) == [("a", "b", 1), ("a", "c", 1), ("a", "d", 2), ("a", "f", 3), ("d", "f", 1)]


def test_duration_quantiles_are_exact_for_a_busy_job(spark):
    draw = random.Random(4)
    durations = {"busy": [Decimal(draw.randint(0, 5_000_000)) / 1_000_000 for _ in range(3000)] + [Decimal(2)] * 500 + [None] * 7,
                 "few": [Decimal(n) for n in (1, 2, 3, 10)], "one": [Decimal("0.000001")], "none": [None, None]}
    runs = spark.createDataFrame([(job, d) for job, own in durations.items() for d in own] + [(None, Decimal(1))], "job_name string, duration decimal(12,6)")
    want = []
    for job, own in sorted(durations.items()):
        timed = sorted(d for d in own if d is not None)
        want.append((job, len(own), len(timed), *(timed[math.ceil(q * len(timed) / 100) - 1] if timed else None for q in (50, 90, 95, 99)),
                     max(timed, default=None)))
    assert rows(history.job_duration_profile(runs)) == want


def test_a_batch_fails_by_the_last_run_of_a_job(spark):
    minute = dt.timedelta(minutes=1)
    runs = [(1, "d", "t", "a", START, START + minute, "failed"), (2, "d", "t", "a", START, None, "SUCCEEDED"),
            (3, "d", "t", "b", START + 5 * minute, None, "Timeout"), (4, "d", "t", "b", START + 60 * minute, None, "SUCCESS"),
            (5, "d", "t", "c", START + 9 * minute, START + 70 * minute, "ERROR"), (6, "d", None, "c", START, None, "ERROR")]
    runs = spark.createDataFrame(runs, "id long, dag_name string, task_name string, job_name string, job_start_date timestamp_ntz, "
                                       "job_end_date timestamp_ntz, job_status string")
    assert rows(history.load_errors(runs)) == [
        ("d", "t", 20240301090000, START, START + 70 * minute, "Failed", "Failed jobs: b, c")]


SALES = "ym string, brandcode string, insid string, amount decimal(20,4), qty decimal(20,4)"


def test_checked_sales_are_split_without_loss(spark, monkeypatch):
    monkeypatch.setattr(reports, "COPIES", 4)
    one = Decimal(1)
    feed = [("202401", "B", "H", one, one)] * 11 + [("202401", "b", "H", one, None)] * 9 + [(None, None, None, None, one), ("202413", "B", "H ", one, one)]
    feed += [("202402", "B", "H", one, one)]
    party = spark.createDataFrame([("H",), ("H",), (None,)], "insid string")
    faulty, clean = reports.check_hospital_sales(spark.createDataFrame(feed, SALES), party, spark.createDataFrame([("B",)], "brandcode string"))
    found = collections.Counter(tuple(r.reasons) for r in faulty.collect())
    assert found == {("repeat",): 10, ("brand", "measure"): 1, ("brand", "measure", "repeat"): 8, ("month", "hospital", "brand", "measure"): 1,
                     ("month", "hospital"): 1}
    assert collections.Counter(map(tuple, faulty.drop("reasons").union(clean).collect())) == collections.Counter(feed)


def test_late_sales_read_and_renew_only_their_months(spark, scratch):
    folder, sales = TableFolder(spark, scratch), f"late_{scratch.rsplit('-', 1)[-1].replace('_', 'x')}"
    loads = [[("202401", "B", "H", 1, 1), ("202402", "B", "H", 2, 1), (None, "B", "H", 4, 1)], [("202401", "B", "I", 5, None), ("", None, None, None, None)], []]
    for number, load in enumerate(loads):
        load = [tuple(Decimal(v) if isinstance(v, int) else v for v in row) for row in load]
        before = {f for f in folder.read("brand_sales").inputFiles() if "202402" in f} if number else set()
        jobs.late_sales_refresh(spark.createDataFrame(load, SALES), sales, folder)
        assert before <= set(folder.read("brand_sales").inputFiles())
    assert rows(folder.read("brand_sales").select("ym", "brandcode", "amount", "qty", "hospitals", "rows")) == [
        ("", None, None, None, 0, 1), ("202401", "B", Decimal(6), Decimal(1), 2, 2), ("202402", "B", Decimal(2), Decimal(1), 1, 1),
        (None, "B", Decimal(4), Decimal(1), 1, 1)]
    plan = spark.table(sales).where("month in ('ym=202402')")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and "InMemoryFileIndex(1 paths)" in plan


def test_a_sale_counts_once_for_each_access_code(spark):
    """However many links lead from a code to a fact."""
    keys = ("ym", "defined_mkt", "brandcode")
    hospital = spark.createDataFrame([("k1", "202401", "m", "b", Decimal(10)), ("k1", "202401", "m", "b", Decimal(10)), ("k2", "202401", "m", "b", None),
                                      (None, "202401", "m", "b", Decimal(99))],
                                     "key_cpa string, ym string, cpa_defined_mkt string, cpa_brandcode string, cpa_amount decimal(20,4)")
    city = spark.createDataFrame([("c1", "202401", "m", "b", "X", Decimal(3)), ("c2", "202401", "m", "b", "Y", Decimal(4)), (None, "202401", "m", "b", "X", Decimal(99))],
                                 "key_city string, ym string, defined_mkt string, brandcode string, ims_citycode string, imscity_amount decimal(38,16)")
    national = spark.createDataFrame([("n", "202401", "m", "b", Decimal(7)), ("n", "202402", "m", "b", Decimal(7))],
                                     "key_chpa string, ym string, defined_mkt string, brandcode string, imschpa_amount decimal(20,4)")
    links = spark.createDataFrame([("k1", "X", "R1", "202401"), ("k1", "Y", "R1", "202401"), ("k1", "X", "R1", "202401"), ("k2", "Z", "R2", "202401"),
                                   (None, "Y", "NULL", "202401"), ("k3", None, "R3", "202401")], "key_cpa string, place string, rsmcode_access string, ym string")
    links = links.selectExpr("*", "'m' as defined_mkt", "'b' as brandcode").withColumn("key_ims", hash_key(*keys, "place"))
    found = reports.secured_sales_report(hospital, city, national, links, spark.createDataFrame([("X",), ("Y",)], "citycode string"))
    assert rows(found.select("rsmcode_access", *keys, "hospital_amount", "city_amount", "national_amount")) == [
        ("NULL", "202401", "m", "b", None, Decimal(4), Decimal(7)), ("R1", "202401", "m", "b", Decimal(20), Decimal(7), Decimal(7)),
        ("R2", "202401", "m", "b", None, None, None)]
