"""Hand-worked mart, view and run-history cases on small frames built in the test."""

from __future__ import annotations

import datetime as dt
import decimal
import hashlib

import pytest
from pyspark.sql import functions as F

from table_rows import rows
from tessera.plans import history, mart
from tessera.sources.tables import read_source


@pytest.fixture(scope="module")
def make(spark, tables_dir):
    """Builds a frame with the schema of a source table from a few rows given as dicts."""
    def build(name, records):
        schema = read_source(spark, tables_dir, name).schema
        return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in records], schema)
    return build


def test_month_city_scaffold_pairs_every_month_with_every_city(make):
    cpa = make("fact_cpa", [{"ym": "202301"}])
    city = make("fact_ims_city", [{"ym": "202302", "citycode": "I1"}])
    out = mart.month_city_scaffold(cpa, city)
    assert rows(out) == [("202301", "I1"), ("202301", "NoIMSCity"), ("202302", "I1"), ("202302", "NoIMSCity")]


def test_link_dim_ims_gives_months_without_city_facts_null_attributes(make):
    cpa = make("fact_cpa", [{"ym": "202301"}])
    city = make("fact_ims_city", [{"ym": "202302", "citycode": "I1", "brandcode": "B1", "product": "p"}])
    out = mart.link_dim_ims(cpa, city).select("ym", "city_code", "brand_code", "product")
    assert rows(out) == [("202301", "I1", None, None), ("202301", "NoIMSCity", None, None),
                         ("202302", "I1", "B1", "p"), ("202302", "NoIMSCity", "B1", "p")]


def test_geography_places_include_both_codes(make):
    geo = make("dim_geography", [{"provincecode": "P1", "citycode": "C1", "ims_citycode": "I1"},
                                 {"provincecode": "P1", "citycode": "C2", "ims_citycode": None}])
    assert rows(mart.geography_places(geo)) == [("P1", "C1"), ("P1", "C2"), ("P1", "I1"), ("P1", None)]


def _org(ym, mr, dsm="D1", rsm="R1"):
    return {"ym": ym, "mr_code": mr, "mr": f"name {mr}", "team_name_cn": "T", "dsm_code": dsm, "dsm": f"d {dsm}",
            "region": "North", "rsm_code": rsm, "rsm": f"r {rsm}", "rsd_code": "S1", "rsd": "s", "nsd_code": "N1",
            "nsd": "n"}


def test_report_line_repeats_an_assignment_of_two_months(make):
    territory = make("dim_territory", [{"ym": "202301", "insid_aspen": "A1", "brandcode": "B1", "mr_code": "M1"},
                                       {"ym": "202302", "insid_aspen": "A1", "brandcode": "B1", "mr_code": "M1"}])
    org = make("dim_org", [_org("202301", "M1"), _org("202302", "M1")])
    party = make("dim_party", [{"insid": "H1", "insid_aspen": "A1", "citycode": "C1", "provincecode": "P1"}])
    mapping = make("mapping_rm_province", [{"provincecode": "P1", "city_code": None, "rsm_trtycode": "R1",
                                            "region": "North", "bu": "THR"}])
    geo = make("dim_geography", [{"provincecode": "P1", "citycode": "C1", "ims_citycode": "I1"}])
    out = mart.report_line_from_sources(territory, org, party, mapping, geo)
    got = rows(out.select("insid", "mr_code", "dsm_code", "rsm_code", "nsd_code"))
    assert got == [("H1", "M1", "D1", "R1", "N1"), ("H1", "M1", "D1", "R1", "N1")]


def test_report_line_keeps_a_territory_row_without_org(make):
    territory = make("dim_territory", [{"ym": "202301", "insid_aspen": "A1", "brandcode": "B1", "mr_code": "M9"}])
    org = make("dim_org", [_org("202301", "M1")])
    party = make("dim_party", [{"insid": "H1", "insid_aspen": "A1", "citycode": "C1", "provincecode": "P1"}])
    mapping = make("mapping_rm_province", [])
    geo = make("dim_geography", [])
    out = mart.report_line_from_sources(territory, org, party, mapping, geo)
    assert rows(out.select("insid", "mr_code", "dsm_code", "rsm_code")) == [("H1", None, None, None)]


def test_market_link_falls_back_to_the_city_line_for_each_representative(make, spark):
    cpa = make("fact_cpa", [{"ym": "202301", "defined_mkt": "M", "brandcode": "B1", "citycode": "C1",
                             "insid": "H9"}])
    city = make("fact_ims_city", [])
    party = make("dim_party", [{"insid": "H9", "insid_aspen": "A9"}])
    geo = make("dim_geography", [{"provincecode": "P1", "citycode": "C1", "ims_citycode": "I1"}])
    line = spark.createDataFrame(
        [("H1", "B1", "C1", "P1", "rep 1", "M1", "d", "D1", "T", "R1", "r", "North", "S1", "s", "N1", "n"),
         ("H2", "B1", "C1", "P1", "rep 2", "M2", "d", "D1", "T", "R1", "r", "North", "S1", "s", "N1", "n")],
        ", ".join(f"{c} string" for c in mart.REPORT_LINE_COLUMNS))
    out = mart.link_dim_main_mkt(cpa, city, party, geo, line)
    got = rows(out.select("ym", "citycode", "ims_citycode", "insid", "insid_aspen", "provincecode", "mr_code"))
    # the month has no city-feed rows, so its IMS link row (NULL market and brand) adds a scaffold row too
    assert got == [("202301", "C1", "I1", "H9", "A9", "P1", "M1"), ("202301", "C1", "I1", "H9", "A9", "P1", "M2"),
                   ("202301", "C1", "I1", None, None, "P1", None)]


def _md5(text):
    return hashlib.md5(text.encode("utf-8")).hexdigest()


# ------------------------------------------------------------------ run history

def _t(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def test_failed_tasks_keep_failed_and_force_succeeded(spark):
    task_runs = spark.createDataFrame(
        [(1, "d", "t1", "r", _t(1), "SUCCESS"), (2, "d", "t1", "r", _t(2), "FAILED"),
         (3, "d", "t2", "r", _t(2), "FORCE_SUCCESS"), (4, "d", "t3", "r", _t(2), "SUCCESS"),
         (5, "d", "t4", "r", _t(2), None), (6, "d", "t5", "r", _t(2), "RUNNING")],
        "id long, dag_name string, task_name string, run_id string, start_date timestamp_ntz, status string")
    assert rows(history.failed_tasks(task_runs).select("task_name", "status")) == [("t1", "FAILED"),
                                                                                    ("t2", "FORCE_SUCCESS")]


def test_dependency_readiness_cases(make):
    names = ["none", "ok", "mixed", "bad", "never"]
    dags = make("dim_dag", [{"dag_id": k, "dag_name": n} for k, n in enumerate(names)])
    edges = make("dim_dag_dependence", [
        {"dependence_id": 1, "dag_name": "none", "dependency_dag_name": "dag_start", "is_active": "Y"},
        {"dependence_id": 2, "dag_name": "ok", "dependency_dag_name": "u_ok", "is_active": "Y"},
        {"dependence_id": 3, "dag_name": "mixed", "dependency_dag_name": "u_ok", "is_active": "Y"},
        {"dependence_id": 4, "dag_name": "mixed", "dependency_dag_name": "u_run", "is_active": "Y"},
        {"dependence_id": 5, "dag_name": "bad", "dependency_dag_name": "u_fail", "is_active": "Y"},
        {"dependence_id": 6, "dag_name": "bad", "dependency_dag_name": "u_run", "is_active": "Y"},
        {"dependence_id": 7, "dag_name": "never", "dependency_dag_name": "u_none", "is_active": "Y"},
        {"dependence_id": 8, "dag_name": "ok", "dependency_dag_name": "u_fail", "is_active": "N"}])
    runs = make("fact_dag_details", [
        {"id": 1, "dag_name": "u_ok", "execution_date": _t(1), "status": "success"},
        {"id": 2, "dag_name": "u_run", "execution_date": _t(1), "status": "running"},
        {"id": 3, "dag_name": "u_fail", "execution_date": _t(1), "status": "FAILED"}])
    out = history.dependency_readiness(dags, edges, runs)
    assert rows(out) == [("bad", "blocked", 2), ("mixed", "waiting", 2), ("never", "blocked", 1),
                         ("none", "ready", 0), ("ok", "ready", 1)]


def _brute_force_retries(log, limit=1):
    by_job = {}
    for r in log:
        by_job.setdefault(r[1], []).append(r)
    out = []
    for job, rs in by_job.items():
        if job is None:
            continue
        # newest first: NULL start first, then later starts, then larger ids
        ordered = sorted(rs, key=lambda r: ((0 if r[2] is None else 1), -(r[2].timestamp() if r[2] else 0), -r[0]))
        k = 0
        for r in ordered:
            if r[3] in ("FAILED", "TIMEOUT", "ERROR"):
                k += 1
            else:
                break
        if ordered[0][3] in ("FAILED", "TIMEOUT", "ERROR") and k - 1 < limit:
            out.append((job, ordered[0][0], k - 1))
    return sorted(out)


def test_retry_candidates_match_brute_force(make):
    log = [(1, "j1", _t(1), "FAILED"), (2, "j1", _t(2), "FAILED"), (3, "j2", _t(1), "SUCCEEDED"),
           (4, "j2", _t(2), "ERROR"), (5, "j3", _t(1), "FAILED"), (6, "j3", None, "TIMEOUT"),
           (7, "j4", _t(3), "STOPPED"), (8, "j5", _t(3), "FAILED"), (9, "j5", _t(3), "SUCCEEDED"),
           (10, None, _t(4), "FAILED"), (11, "j6", _t(5), None), (12, "j6", _t(6), "FAILED")]
    runs = make("fact_job_details", [{"id": i, "job_name": j, "job_start_date": s, "job_status": st,
                                      "dag_name": "d", "task_name": "t"} for i, j, s, st in log])
    out = history.retry_candidates(runs).select("job_name", "id", "retries")
    assert rows(out) == _brute_force_retries(log)


def test_status_rollup_needs_exact_succeeded(make, spark):
    dags = make("dim_dag", [{"dag_id": 1, "dag_name": "a"}, {"dag_id": 2, "dag_name": "b"},
                            {"dag_id": 3, "dag_name": "c"}])
    latest = spark.createDataFrame([(1, "a", "j", "r", "SUCCEEDED", _t(1)), (2, "b", "j", "r", "SUCCESS", _t(1))],
                                   "id long, dag_name string, job_name string, run_id string, job_status string, "
                                   "last_update_date timestamp_ntz")
    assert rows(history.status_rollup(latest, dags)) == [("a", "SUCCESS", 1), ("b", "FAILED", 1), ("c", "SUCCESS", 0)]


def test_overdue_runs_use_per_job_intervals(make, spark):
    runs = make("fact_job_details", [{"id": 1, "job_name": "j", "job_status": "RUNNING", "job_start_date": _t(1)},
                                     {"id": 2, "job_name": "k", "job_status": "RUNNING", "job_start_date": _t(1)},
                                     {"id": 3, "job_name": "k", "job_status": "running", "job_start_date": _t(1)}])
    intervals = spark.createDataFrame([("j", 7200)], "job_name string, interval_seconds int")
    out = history.overdue_runs(runs, dt.datetime(2024, 1, 1, 2, 0, 1), intervals)
    assert rows(out.select("id", "overdue_seconds")) == [(1, 1), (2, 3601)]


def test_supersede_appends_one_running_row_per_started_pipeline(make, spark):
    runs = make("fact_dag_details", [{"id": 5, "dag_name": "p", "status": "running"},
                                     {"id": 9, "dag_name": "q", "status": "SUCCESS"}])
    started = spark.createDataFrame([("q",), ("p",)], "dag_name string")
    out = history.supersede_runs(runs, started, dt.datetime(2024, 7, 1))
    assert rows(out.select("id", "dag_name", "status")) == [(5, "p", "FORCE_SUCCESS"), (9, "q", "SUCCESS"),
                                                            (10, "p", "RUNNING"), (11, "q", "RUNNING")]


def test_job_parameters_newest_duplicate_wins(spark):
    params = spark.createDataFrame([(1, "j", "a", "old", "Y"), (2, "j", "a", "new", "Y"), (3, "j", "b", "x", "N"),
                                    (4, "j", "c", "y", "Y")],
                                   "params_id int, job_name string, param_name string, param_value string, "
                                   "is_active string")
    out = history.job_parameters(params).select("job_name", "params_json", "param_count").first()
    assert tuple(out) == ("j", '{"a":"new","c":"y"}', 2)


def test_lineage_endpoints_split_tags_without_trimming(make, spark):
    dags = make("dim_dag", [{"dag_id": 1, "dag_name": "h", "tag": "sales, mart"},
                            {"dag_id": 2, "dag_name": "g", "tag": None}])
    lineage = spark.createDataFrame([("dag_start", "h"), ("dag_start", "g"), ("h", "t"), ("t", "dag_stop")],
                                    "dependency_dag_name string, dag_name string")
    out = history.lineage_endpoints(dags, lineage)
    assert rows(out) == [("head", " mart", "h"), ("head", "sales", "h"), ("head", None, "g"), ("tail", None, "t")]


def test_status_messages_fill_the_active_template(make, spark):
    runs = make("fact_dag_details", [{"id": 1, "dag_name": "p", "status": "Succeeded", "last_update_date": _t(1)},
                                     {"id": 2, "dag_name": "q", "status": "RUNNING", "last_update_date": _t(1)}])
    # made-up templates for the test
    templates = spark.createDataFrame([("SUCCESS", "ok", "{dag_name} done", "Y"), ("SUCCESS", "old", "x", "N")],
                                      "email_type string, email_header string, email_body string, is_active string")
    assert rows(history.status_messages(runs, templates)) == [("p", "Succeeded", "ok", "p done")]
    assert F is not None


def test_territory_with_facts_adds_uncovered_sales_keys(make):
    territory = make("dim_territory", [{"ym": "202301", "insid_aspen": "A1", "brandcode": "B1", "mr_code": "M1"}])
    org = make("dim_org", [_org("202301", "M1")])
    party = make("dim_party", [{"insid": "H1", "insid_aspen": "A1", "citycode": "C1", "provincecode": "P1"}])
    cpa = make("fact_cpa", [{"brandcode": "B1", "citycode": "C1", "provincecode": "P1", "insid": "H1"},
                            {"brandcode": "B2", "citycode": "C2", "provincecode": "P2", "insid": "H9"},
                            {"brandcode": None, "citycode": "C3", "provincecode": "P3", "insid": "H8"}])
    city = make("fact_ims_city", [{"brandcode": "B3", "citycode": "I4"}])
    geo = make("dim_geography", [{"provincecode": "P4", "citycode": "C4", "ims_citycode": "I4"}])
    out = mart.territory_with_facts(territory, org, party, cpa, city, geo)
    got = rows(out.select("mr_code", "brandcode", "citycode", "provincecode", "insid"))
    # the covered sale has its assignment only; uncovered keys of both feeds keep brand and place
    assert got == [("M1", "B1", "C1", "P1", "H1"), (None, "B2", "C2", "P2", "H9"), (None, "B3", "I4", "P4", None)]


def test_silver_merge_updates_recent_rows_and_keeps_history(make, spark):
    def row(ym, amount, city="I1"):
        return {"ym": ym, "citycode": city, "brandcode": "B1", "defined_mkt": "M", "product": "p",
                "imscity_amount": decimal.Decimal(amount)}
    brand = make("dim_brand", [{"brandcode": "B1", "branddesc": "brand one"}])
    feed = make("fact_ims_city", [row("202401", 5), row("202402", 7)])
    schema = mart.city_sales_source(feed, brand, "").schema
    target = spark.createDataFrame([
        tuple(r.get(c) for c in schema.names) for r in
        [dict(row("202301", 1), branddesc="old"), dict(row("202401", 2), branddesc="old"),
         dict(row(None, 3), branddesc="old")]], schema)
    out = mart.silver_city_sales(target, feed, brand, "202312")
    got = rows(out.select("ym", F.col("imscity_amount").cast("int"), "branddesc"))
    assert got == [("202301", 1, "old"), ("202401", 5, "brand one"), ("202402", 7, "brand one"), (None, 3, "old")]


def test_load_audit_keeps_the_last_event_and_lists_failures(spark):
    events = spark.createDataFrame(
        [("mart", "step1", 1, _t(1, 1), "Running", "start"), ("mart", "step1", 1, _t(1, 2), "Successful", "done"),
         ("mart", "step2", 1, _t(1, 3), "Running", "start"), ("mart", "step2", 1, _t(1, 4), "Failed", "boom")],
        "category_type string, sp_name string, batchno long, event_time timestamp_ntz, status string, "
        "message string")
    log, errors = history.load_audit(events)
    assert rows(log.select("sp_name", "start_timestampt", "end_timestampt", "status", "message")) == [
        ("step1", _t(1, 1), _t(1, 2), "Successful", "done"), ("step2", _t(1, 3), _t(1, 4), "Failed", "boom")]
    assert rows(errors.select("sp_name", "error_message")) == [("step2", "boom")]
