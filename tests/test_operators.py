"""Hand-worked cases for the generic operators: NULLs, duplicates, ties and cycles."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from table_rows import rows, sort_key
from tessera.functions.columns import access_code, batch_number, hash_key, shift_month
from tessera.operators.lineage import DepthLimitExceeded, downstream_edges
from tessera.operators.maintenance import assign_ids, delete_keys, update_latest, update_where, upsert
from tessera.operators.relational import (consistent_groups, expand_wildcard, join_on, latest_per_key,
                                          lookup_fallback, rows_at_group_max, with_sentinel)
from tessera.operators.sampling import draw, number_rows


# ------------------------------------------------------------------ upsert

def test_upsert_updates_inserts_and_keeps(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    source = spark.createDataFrame([("b", None), ("c", 3)], "k string, v int")
    assert rows(upsert(target, source, ["k"])) == [("a", 1), ("b", None), ("c", 3)]


def test_upsert_null_keys_never_match(spark):
    target = spark.createDataFrame([(None, 1)], "k string, v int")
    source = spark.createDataFrame([(None, 2)], "k string, v int")
    assert rows(upsert(target, source, ["k"])) == [(None, 1), (None, 2)]


def test_upsert_two_unmatched_source_rows_are_both_inserted(spark):
    target = spark.createDataFrame([("a", 1)], "k string, v int")
    source = spark.createDataFrame([("z", 5), ("z", 6)], "k string, v int")
    assert rows(upsert(target, source, ["k"])) == [("a", 1), ("z", 5), ("z", 6)]


def test_upsert_fails_when_two_source_rows_match_one_target_row(spark):
    target = spark.createDataFrame([("a", 1)], "k string, v int")
    source = spark.createDataFrame([("a", 5), ("a", 6)], "k string, v int")
    with pytest.raises(Exception, match="more than one source row"):
        upsert(target, source, ["k"]).collect()


def test_upsert_is_idempotent_on_unique_keys(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    source = spark.createDataFrame([("b", 7), ("c", 3)], "k string, v int")
    once = upsert(target, source, ["k"])
    assert rows(upsert(once, source, ["k"])) == rows(once)


# ------------------------------------------------------------------ latest and maxima

RUNS = "id long, name string, ts timestamp_ntz, status string"


def _ts(h):
    return dt.datetime(2024, 1, 1, h)


def test_latest_per_key_puts_null_first_and_breaks_ties_by_id(spark):
    df = spark.createDataFrame([(1, "p", _ts(1), "old"), (2, "p", _ts(5), "a"), (3, "p", _ts(5), "b"),
                                (4, "q", _ts(2), "x"), (5, "q", None, "null-first"), (6, None, _ts(1), "n")], RUNS)
    out = latest_per_key(df, ["name"], "ts", ["id"])
    assert rows(out.select("name", "status")) == [("p", "b"), ("q", "null-first"), (None, "n")]


def test_rows_at_group_max_keeps_ties(spark):
    df = spark.createDataFrame([(1, "p", _ts(5), "a"), (2, "p", _ts(5), "b"), (3, "p", _ts(1), "c"),
                                (4, "q", None, "d")], RUNS)
    out = rows_at_group_max(df, ["name"], "ts")
    assert rows(out.select("id")) == [(1,), (2,)]


def test_update_latest_updates_every_tied_row(spark):
    df = spark.createDataFrame([(1, "p", _ts(5), "RUNNING"), (2, "p", _ts(5), "RUNNING"),
                                (3, "p", _ts(1), "RUNNING"), (4, "q", _ts(9), "RUNNING")], RUNS)
    chosen = spark.createDataFrame([("p",)], "name string")
    out = update_latest(df, ["name"], "ts", {"status": "SUCCESS"}, selected=chosen)
    assert rows(out.select("id", "status")) == [(1, "SUCCESS"), (2, "SUCCESS"), (3, "RUNNING"), (4, "RUNNING")]


def test_update_where_leaves_null_conditions_alone(spark):
    df = spark.createDataFrame([(1, None), (2, "x")], "id int, s string")
    out = update_where(df, F.col("s") == "x", {"s": "y"})
    assert rows(out) == [(1, None), (2, "y")]


def test_delete_keys_keeps_null_keys(spark):
    df = spark.createDataFrame([(1, "r1"), (2, None), (3, "r2")], "id int, run_id string")
    ids = spark.createDataFrame([("r1",), (None,)], "run_id string")
    assert rows(delete_keys(df, "run_id", ids)) == [(2, None), (3, "r2")]


# ------------------------------------------------------------------ groups, joins, lookups

def test_consistent_groups_counts_null_as_a_value_unless_ignored(spark):
    df = spark.createDataFrame([("a", "x"), ("a", None), ("b", "y"), ("b", "y"), ("c", None)], "k string, v string")
    assert rows(consistent_groups(df, ["k"], "v")) == [("b", "y", 2), ("c", None, 1)]
    assert rows(consistent_groups(df, ["k"], "v", ignore_nulls=True)) == [("a", "x", 2), ("b", "y", 2)]


def test_join_on_null_safe_key(spark):
    a = spark.createDataFrame([("m", None), ("m", "h1")], "g string, insid string")
    b = spark.createDataFrame([("m", None, "r1"), ("m", "h1", "r2")], "g string, insid string, rep string")
    out = join_on(a, b, ["g"], how="left", null_safe=["insid"], keep=["rep"])
    assert rows(out) == [("m", "h1", "r2"), ("m", None, "r1")]


def test_with_sentinel_adds_one_row(spark):
    df = spark.createDataFrame([("I1",), ("I1",), (None,)], "c string")
    assert rows(with_sentinel(df, "c", "NoIMSCity")) == [("I1",), ("NoIMSCity",), (None,)]


def test_expand_wildcard_covers_every_child(spark):
    rules = spark.createDataFrame([("P1", None, "R1"), ("P2", "C9", "R2"), ("P3", None, "R3")],
                                  "province string, city string, rsm string")
    places = spark.createDataFrame([("P1", "C1"), ("P1", "I1"), ("P1", None)], "province string, city string")
    out = expand_wildcard(rules, places, "province", "city")
    assert rows(out) == [("P1", "C1", "R1"), ("P1", "I1", "R1"), ("P1", None, "R1"), ("P2", "C9", "R2"),
                         ("P3", None, "R3")]


def _brute_force_fallback(xs, exact, coarse):
    """Every exact match (or none) times every coarse match (or none), coalesced, distinct."""
    out = set()
    for x in xs:
        es = [e for e in exact if e[0] == x[1] and e[0] is not None] or [(None, None, None)]
        cs = [c for c in coarse if c[0] == x[0] and c[0] is not None] or [(None, None, None)]
        for e in es:
            for c in cs:
                out.add((x[0], x[1], e[1] if e[1] is not None else c[1], e[2] if e[2] is not None else c[2]))
    return sorted(out, key=sort_key)


def test_lookup_fallback_matches_brute_force(spark):
    xs = [("c1", "h1"), ("c1", "h2"), ("c1", None), ("c2", "h3"), (None, "h1"), ("c1", "h1")]
    exact = [("h1", "m1", None), ("h1", "m2", "d2"), ("h2", "m3", "d3"), (None, "mx", "dx")]
    coarse = [("c1", "cm1", "cd1"), ("c1", "cm2", "cd1"), ("c2", None, "cd2"), (None, "z", "z")]
    df = spark.createDataFrame(xs, "city string, insid string")
    e = spark.createDataFrame(exact, "insid string, mr string, dsm string")
    c = spark.createDataFrame(coarse, "city string, mr string, dsm string")
    out = lookup_fallback(df, e, c, ["insid"], ["city"], ["mr", "dsm"])
    assert rows(out) == _brute_force_fallback(xs, exact, coarse)


# ------------------------------------------------------------------ ids, sampling, lineage

def test_assign_ids_are_consecutive_and_ordered(spark):
    new = spark.createDataFrame([(None, "b"), (None, "a"), (None, "c"), (None, None)], "id long, name string")
    out = assign_ids(new.repartition(3), 41, [F.col("name").asc_nulls_first()])
    assert rows(out.select("name", "id")) == sorted([(None, 42), ("a", 43), ("b", 44), ("c", 45)],
                                                    key=lambda r: (r[0] is None, str(r[0])))


def test_number_rows_and_draws_ignore_partitioning(spark):
    dim = spark.createDataFrame([(f"v{k}",) for k in range(50)], "v string")
    a = number_rows(dim.repartition(7)).select("v", "_idx")
    b = number_rows(dim.coalesce(1)).select("v", "_idx")
    assert rows(a) == rows(b)
    ids = spark.range(1, 200)
    d1 = ids.repartition(5).select("id", draw(7, "f", "id", 13).alias("d"))
    d2 = ids.coalesce(1).select("id", draw(7, "f", "id", 13).alias("d"))
    assert rows(d1) == rows(d2)


EDGES = "dependency_dag_name string, dag_name string"


def test_downstream_edges_diamond_with_one_seed(spark):
    edges = spark.createDataFrame([("a", "b"), ("a", "c"), ("b", "d"), ("c", "e"), ("d", "f"), ("e", "f"),
                                   ("g", "h")], EDGES)
    seed = edges.where(F.col("dag_name") == "b")
    assert rows(downstream_edges(seed, edges)) == [("a", "b"), ("b", "d"), ("d", "f")]


def test_downstream_edges_end_on_cycles(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("c", "d")], EDGES)
    seed = edges.where(F.col("dag_name") == "b")
    assert rows(downstream_edges(seed, edges)) == [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d")]


def test_downstream_edges_raise_at_the_depth_limit(spark):
    chain = spark.createDataFrame([(f"n{k}", f"n{k + 1}") for k in range(6)], EDGES)
    seed = chain.where(F.col("dag_name") == "n1")
    with pytest.raises(DepthLimitExceeded):
        downstream_edges(seed, chain, max_depth=2)


# ------------------------------------------------------------------ column functions

def test_column_functions(spark):
    df = spark.createDataFrame([("202301", "i1", None)], "ym string, c string, n string")
    r = df.select(shift_month("ym", -1), shift_month("ym", -12), shift_month(F.lit("2023-01"), -1),
                  hash_key("ym", "c"), hash_key("ym", "n"), access_code("c"), access_code("n"),
                  batch_number(F.lit(dt.datetime(2024, 7, 1, 8, 5, 9)).cast("timestamp_ntz"))).first()
    expected_key = hashlib.md5("202301i1".encode("utf-8")).hexdigest()
    assert tuple(r) == ("202212", "202201", None, expected_key, None, "I1", "NULL", 20240701080509)


def test_helper_columns(spark):
    from tessera.functions.columns import hash_key_delimited, params_from_json, params_to_json, start_of_day
    from tessera.operators.relational import project

    df = spark.createDataFrame([("ab", "c", dt.datetime(2024, 3, 5, 17, 45))], "a string, b string, ts timestamp_ntz")
    split = spark.createDataFrame([("a", "bc", None)], "a string, b string, ts timestamp_ntz")
    k1 = df.select(hash_key_delimited("a", "b")).first()[0]
    k2 = split.select(hash_key_delimited("a", "b")).first()[0]
    assert k1 != k2 and df.select(hash_key("a", "b")).first()[0] == split.select(hash_key("a", "b")).first()[0]
    assert df.select(start_of_day("ts")).first()[0] == dt.datetime(2024, 3, 5)
    m = df.select(F.create_map(F.lit("--k"), F.col("a")).alias("m"))
    back = m.select(params_from_json(params_to_json("m")).alias("m")).first()[0]
    assert back == {"--k": "ab"}
    out = project(df, {"x": "a", "y": F.upper("b"), "n": None, "one": 1})
    assert out.columns == ["x", "y", "n", "one"] and tuple(out.first()) == ("ab", "C", None, 1)
