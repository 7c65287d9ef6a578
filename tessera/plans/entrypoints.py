"""Ready-to-run models over a folder of source tables.

Each function takes a session and the folder that holds the source tables as
``<name>.parquet`` and returns the model as a lazy DataFrame. They need no parameters
beyond the tables; models that need a cut-off month, tags, a load time or other inputs
are called directly from :mod:`tessera.plans.mart`, :mod:`tessera.plans.history` and
:mod:`tessera.plans.jobs` with those arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import history, mart, reports, views
from tessera.sources import catalog
from tessera.sources.tables import Tables


def _feed_keys(t: Tables) -> mart.FeedKeys:
    """Key sets of both feeds, each from one scan, checkpointed for the link models."""
    return mart.FeedKeys.of(t.fact_cpa, t.fact_ims_city, materialize_keys=True)


# ------------------------------------------------------------------ mart

def month_city_scaffold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every month seen in either sales feed paired with every IMS city and a no-city row: the grid
    the IMS link fills in."""
    t = Tables(spark, tables_dir)
    return mart.month_city_scaffold(t.fact_cpa, t.fact_ims_city)


def territory_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each territory row with the month's representative and district manager and the hospital's
    codes and place; the first step of the reporting line."""
    t = Tables(spark, tables_dir)
    return mart.territory_assignments(t.dim_territory, t.dim_org, t.dim_party)


def district_reps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """District-level assignment groups with a single coverage flag, with the representatives
    covering each district, hospital and brand attached again."""
    return mart.district_reps(territory_assignments(spark, tables_dir))


def regional_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regional-manager rules expanded to every city they cover, with each manager's director,
    national head and brands by month."""
    t = Tables(spark, tables_dir)
    return mart.regional_coverage(t.mapping_rm_province, t.dim_geography, t.dim_territory, t.dim_org)


def _stored(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Replaces the mart's table ``name`` below the session's warehouse folder and returns it."""
    return catalog.TableFolder(spark, f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/mart").replace(name, rows)


def dim_report_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five-level reporting line per hospital and brand, as the report filters and secures by
    it; replaces the mart's table."""
    return _stored(spark, "dim_report_line", _report_line(spark, tables_dir))


def _report_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return mart.report_line_from_sources(t.dim_territory, t.dim_org, t.dim_party, t.mapping_rm_province,
                                         t.dim_geography)


def territory_with_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Territory assignments extended with the hospital and city sales keys that no territory
    covers, to show coverage gaps."""
    t = Tables(spark, tables_dir)
    return mart.territory_with_facts(t.dim_territory, t.dim_org, t.dim_party, t.fact_cpa, t.fact_ims_city,
                                     t.dim_geography)


def link_dim_ims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IMS link: each month and IMS city with every product attribute combination reported that
    month; replaces the mart's table."""
    t = Tables(spark, tables_dir)
    return _stored(spark, "link_dim_ims", mart.link_dim_ims(t.fact_cpa, t.fact_ims_city, _feed_keys(t)))


def market_scaffold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month with each hospital-feed city (and its IMS city) and the markets and brands of that
    month."""
    t = Tables(spark, tables_dir)
    return mart.market_scaffold(t.fact_cpa, t.fact_ims_city, t.dim_geography, _feed_keys(t))


def link_dim_main_mkt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The market link (the model stores its distinct reporting-line lookup once); replaces the
    mart's table."""
    return _stored(spark, "link_dim_main_mkt", _market_link(spark, tables_dir))


def _market_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return mart.link_dim_main_mkt(t.fact_cpa, t.fact_ims_city, t.dim_party, t.dim_geography,
                                  _report_line(spark, tables_dir), _feed_keys(t))


# ------------------------------------------------------------------ views

def view_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar view: each month with its own, last year's and last month's period for period
    comparisons."""
    t = Tables(spark, tables_dir)
    return views.view_calendar(t.fact_cpa, t.fact_ims_city)


def view_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geography view of the places either feed uses; unknown codes keep empty attributes."""
    t = Tables(spark, tables_dir)
    return views.view_geo(t.fact_cpa, t.fact_ims_city, t.dim_geography)


def view_institution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hospital view: hospitals that have sales, without their grade."""
    t = Tables(spark, tables_dir)
    return views.view_institution(t.dim_party, t.fact_cpa)


def view_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand view: brands that occur in the IMS city feed."""
    t = Tables(spark, tables_dir)
    return views.view_product(t.dim_brand, t.fact_ims_city)


def view_fact_cpa(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hospital sales view keyed for the market link; identical sales rows collapse."""
    return views.view_fact_cpa(Tables(spark, tables_dir).fact_cpa)


def view_fact_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IMS city sales view keyed for the IMS link; the city becomes the IMS city code."""
    return views.view_fact_city(Tables(spark, tables_dir).fact_ims_city)


def view_link_ims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IMS link view with the keys that join it to the market link, national facts and city facts."""
    return views.view_link_ims_from_keys(_feed_keys(Tables(spark, tables_dir)))


def view_link_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market link view with its hospital and IMS keys and access columns. The link's inputs are
    checkpointed and it is built from them with broadcast joins only, so the view's two branches
    recompute it more cheaply than storing it would cost."""
    return views.view_link_market(_market_link(spark, tables_dir), link_is_distinct=True)


# ------------------------------------------------------------------ reports

def period_comparison_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand sales per month beside the same month last year and the previous month."""
    t = Tables(spark, tables_dir)
    return reports.period_comparison_sales(t.fact_cpa)


def sales_by_report_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hospital sales credited to each representative covering the hospital, brand and place."""
    return reports.sales_by_report_line(Tables(spark, tables_dir).fact_cpa, _report_line(spark, tables_dir))


def uncovered_hospital_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hospital sales in months where no territory assigns the hospital and brand to anyone."""
    t = Tables(spark, tables_dir)
    return reports.uncovered_hospital_sales(t.fact_cpa, t.dim_party, t.dim_territory)


def feed_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hospital-feed against IMS city-feed sales per month, IMS city and brand, to spot gaps between
    the feeds."""
    t = Tables(spark, tables_dir)
    return reports.feed_reconciliation(t.fact_cpa, t.fact_ims_city, t.dim_geography)


def market_share_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each brand's share of its market's IMS city sales amount per month."""
    return reports.market_share_by_month(Tables(spark, tables_dir).fact_ims_city)


def rep_district_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Representative-months whose org rows name exactly one district."""
    return reports.rep_district_consistency(Tables(spark, tables_dir).dim_org)


def distinct_hospitals_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct hospitals buying each brand per month."""
    return reports.distinct_hospitals_by_brand(Tables(spark, tables_dir).fact_cpa)


def distinct_hospitals_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct hospitals per brand and month, from mergeable sketches."""
    return reports.distinct_hospitals_approx(Tables(spark, tables_dir).fact_cpa)


def coverage_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From which month to which each representative covered a hospital and brand."""
    return reports.coverage_history(Tables(spark, tables_dir).dim_territory)


# ------------------------------------------------------------------ run history

def latest_job_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each job's most recently updated runs (ties kept), for registered pipelines."""
    t = Tables(spark, tables_dir)
    return history.latest_job_runs(t.fact_job_details, t.dim_dag)


def status_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pipeline's status rolled up from its jobs' latest runs."""
    t = Tables(spark, tables_dir)
    return history.status_rollup(history.latest_job_runs(t.fact_job_details, t.dim_dag), t.dim_dag)


def dependency_readiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each pipeline may start, from the latest runs of its active upstreams."""
    t = Tables(spark, tables_dir)
    return history.dependency_readiness(t.dim_dag, t.dim_dag_dependence, t.fact_dag_details)


def direct_dependents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active pipelines directly downstream of each pipeline whose latest run succeeded: the ones to
    trigger next."""
    t = Tables(spark, tables_dir)
    return history.direct_dependents(t.dim_dag_dependence, t.fact_dag_details)


def retry_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs whose latest run failed and that have retries left (default limit 1)."""
    return history.retry_candidates(Tables(spark, tables_dir).fact_job_details)


def failed_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tasks whose latest run neither succeeded nor is still running."""
    return history.failed_tasks(Tables(spark, tables_dir).fact_task_details)


def enrich_run_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job log's runs with the task and pipeline that their job is registered for."""
    t = Tables(spark, tables_dir)
    return history.enrich_run_events(t.fact_job_details, t.dim_job, t.dim_task, t.dim_dag)


def job_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each job's active parameters as one map."""
    return history.job_parameters(Tables(spark, tables_dir).dim_job_params)


def failure_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pipelines that each failed pipeline holds up, and how many steps away they are."""
    t = Tables(spark, tables_dir)
    return history.failure_impact(t.dim_dag_dependence, t.fact_dag_details)


def job_duration_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run count and exact duration quantiles of each job."""
    return history.job_duration_profile(Tables(spark, tables_dir).fact_job_details)
