"""Plan shape: no Python evaluation, no unplanned products, pruned scans."""

from __future__ import annotations

import pytest

from tessera.plans import entrypoints

MODELS = [n for n in dir(entrypoints) if not n.startswith("_") and callable(getattr(entrypoints, n))
          and n not in ("DataFrame", "SparkSession", "Tables", "materialize", "annotations")]
PRODUCTS = {"month_city_scaffold", "link_dim_ims", "market_scaffold", "link_dim_main_mkt", "view_link_ims",
            "view_link_market"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", MODELS)
def test_plan_has_no_python_and_no_unplanned_product(spark, tables_dir, name):
    plan = _plan(getattr(entrypoints, name)(spark, tables_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "CartesianProduct" not in plan
    if name not in PRODUCTS:
        assert "BroadcastNestedLoopJoin" not in plan


def test_scan_reads_only_the_needed_columns(spark, tables_dir):
    plan = _plan(entrypoints.distinct_hospitals_by_brand(spark, tables_dir))
    read_schema = plan[plan.index("ReadSchema:"):].split("\n")[0]
    assert "insid" in read_schema and "amount" not in read_schema and "product" not in read_schema


def test_month_cut_is_pushed_to_the_scan(spark, tables_dir):
    from tessera.plans import mart
    from tessera.sources.tables import Tables

    t = Tables(spark, tables_dir)
    plan = _plan(mart.city_sales_source(t.fact_ims_city, t.dim_brand, "202312"))
    assert "GreaterThan(ym,202312)" in plan


def test_link_models_do_not_rescan_the_facts(spark, tables_dir):
    for name in ("link_dim_main_mkt", "view_link_ims"):
        df = getattr(entrypoints, name)(spark, tables_dir)
        df.write.format("noop").mode("overwrite").save()
        plan = _plan(df)
        assert "fact_cpa.parquet" not in plan and "fact_ims_city.parquet" not in plan, name


def test_reports_read_their_log_or_fact_once_for_all_branches(spark, tables_dir):
    assert "fact_cpa.parquet" not in _plan(entrypoints.period_comparison_sales(spark, tables_dir))
    assert _plan(entrypoints.retry_candidates(spark, tables_dir)).count("fact_job_details.parquet") <= 1
