"""Jobs: user SQL over named sources, the daily city-sales refresh, the mart refresh with
its process log, and the publication of the report views.

A SQL job is read -> one Spark SQL statement -> write, run in the caller's session: the
sources become temporary views under their names and parameters are bound by name
(``:after``), never spliced into the text.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import batch_number, ts_literal
from tessera.operators.relational import materialize
from tessera.plans import mart, views
from tessera.sources.catalog import TableFolder, snapshot_tables

PROCESS_LOG_SCHEMA = ("category_type string, sp_name string, batchno bigint, start_timestampt timestamp_ntz, "
                      "end_timestampt timestamp_ntz, status string, message string")
ERROR_LOG_SCHEMA = ("category_type string, sp_name string, batchno bigint, start_timestampt timestamp_ntz, "
                    "end_timestampt timestamp_ntz, status string, error_message string")
REFRESH_PROCEDURE = "rpt_data_ctl"
REFRESH_DONE_MESSAGE = "rpt_data_ctl have completed"


def clean_statement(sql: str) -> str:
    """The statement without trailing white space and semicolons."""
    s = sql.strip()
    while s.endswith(";"):
        s = s[:-1].rstrip()
    return s


def sql_transform(spark: SparkSession, sql: str, sources: Mapping[str, DataFrame],
                  params: Mapping[str, object] | None = None) -> DataFrame:
    """Runs one Spark SQL statement over ``sources`` registered under their names, with
    named parameters bound."""
    for name, df in sources.items():
        df.createOrReplaceTempView(name)
    return spark.sql(clean_statement(sql), args=dict(params or {}))


def run_sql_job(spark: SparkSession, sources: Mapping[str, DataFrame], sql: str, sink: str,
                sink_format: str = "parquet", params: Mapping[str, object] | None = None,
                mode: str = "overwrite", options: Mapping[str, str] | None = None) -> DataFrame:
    """Reads the sources, runs the statement and writes the result to ``sink`` in
    ``sink_format``; returns the written result."""
    result = sql_transform(spark, sql, sources, params)
    writer = result.write.mode(mode).format(sink_format)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(sink)
    reader = spark.read.format(sink_format).schema(result.schema)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(sink)


def sales_by_user(users: DataFrame, sales: DataFrame) -> DataFrame:
    """Positive sale amounts summed per user name, ascending by name; users sharing a name
    are merged, sales without a user dropped."""
    joined = sales.where(F.col("amount") > 0).join(users, "user_id", "inner")
    return joined.groupBy("name").agg(F.sum("amount").alias("total")).orderBy("name")


# ---------------------------------------------------------------- daily city sales

CITY_SALES_SOURCES = ("fact_ims_city", "dim_brand")


def city_sales_refresh(spark: SparkSession, sources: Mapping[str, DataFrame], warehouse: TableFolder,
                       after_ym: str, as_of=None, silver: str = "silver_fact_ims_city",
                       gold: str = "gold_fact_ims_city") -> DataFrame:
    """The daily city-sales job.

    1. Snapshot the sources to bronze (``b_<name>`` with audit columns).
    2. Collapse the bronze city feed to the merge key so every key has one source row,
       and upsert the recent rows into the silver table.
    3. Refresh the gold table with amount and quantity by month and city.
    Returns the gold table.

    Silver and gold are stored by month. The merge key contains the month and the
    increment holds only months after ``after_ym``, so only those months of silver can
    change: they are merged and rewritten by dynamic partition overwrite. Earlier months are
    neither read into the join nor rewritten. Gold, which is small, is totalled from the whole
    silver table, so it also follows corrections that older months got in other ways.
    """
    snapshot_tables(sources, warehouse, as_of).collect()
    bronze_city = warehouse.read("b_fact_ims_city").select(*mart.CITY_FACT_COLUMNS)
    bronze_brand = warehouse.read("b_dim_brand")
    feed = mart.sum_to_key(bronze_city, mart.MERGE_KEY, ("imscity_amount", "imscity_qty"))
    silver_schema = mart.city_sales_source(feed, bronze_brand, after_ym).schema
    recent = F.coalesce(F.col("ym") > F.lit(after_ym), F.lit(False))
    if warehouse.exists(silver):
        recent_silver = warehouse.read_partitioned(silver, silver_schema).where(recent)
    else:
        recent_silver = spark.createDataFrame([], silver_schema)
    merged_recent = mart.silver_city_sales(recent_silver, feed, bronze_brand, after_ym)
    warehouse.replace_partitions(silver, merged_recent, ["ym"])
    merged = warehouse.read_partitioned(silver, silver_schema)
    gold_schema = mart.gold_city_sales(merged).schema
    warehouse.replace_partitions(gold, mart.gold_city_sales(merged), ["ym"])
    return warehouse.read_partitioned(gold, gold_schema)


# ---------------------------------------------------------------- monthly sales totals

def late_sales_refresh(rows: DataFrame, sales: str, warehouse: TableFolder, totals: str = "brand_sales") -> None:
    """Adds hospital sales rows, some of them for old months, to the catalog table ``sales`` and renews
    the totals by month and brand of just the months that received rows.

    Both tables are stored by month, so only those months are read and replaced. Totals are made from
    stored and new rows together before the rows are added: a load that stopped in between can be
    repeated. Without rows nothing changes.
    """
    spark = rows.sparkSession
    # A folder can't tell a NULL month from an empty one, so folders have names of their own.
    rows = materialize(rows.withColumn("month", F.coalesce(F.concat(F.lit("ym="), "ym"), F.lit("none"))))
    months = [row.month for row in rows.select("month").distinct().collect()]
    if not months:
        return
    known = rows
    if spark.catalog.tableExists(sales):
        known = spark.table(sales).where(F.col("month").isin(months)).unionByName(rows)
    monthly = known.groupBy("month", "ym", "brandcode").agg(
        F.sum("amount").alias("amount"), F.sum("qty").alias("qty"), F.countDistinct("insid").alias("hospitals"), F.count("*").alias("rows"))
    warehouse.replace_partitions(totals, monthly, ["month"])
    rows.write.mode("append").partitionBy("month").saveAsTable(sales)


# ---------------------------------------------------------------- mart refresh

def _log_row(spark: SparkSession, category: str, start, end, status: str, message: str, schema: str) -> DataFrame:
    start_col = ts_literal(start)
    return spark.range(1).select(
        F.lit(category).alias("category_type"), F.lit(REFRESH_PROCEDURE).alias("sp_name"),
        batch_number(start_col).alias("batchno"), start_col.alias("start_timestampt"),
        ts_literal(end).alias("end_timestampt"), F.lit(status).alias("status"),
        F.lit(message).alias(schema.split(",")[-1].split()[0]))


def report_mart_refresh(spark: SparkSession, tables: Mapping[str, DataFrame], warehouse: TableFolder,
                        category: str, as_of, steps: Mapping[str, Callable] | None = None) -> DataFrame:
    """Rebuilds the reporting line, the IMS link and the market link in that order, each a
    full refresh read by the later steps, and appends the batch's process-log row (and,
    on failure, an error-log row). A failed step leaves earlier steps' tables refreshed.
    Returns the process-log row of this run."""
    t = tables

    @cache
    def keys() -> mart.FeedKeys:
        return mart.FeedKeys.of(t["fact_cpa"], t["fact_ims_city"], materialize_keys=True)

    default_steps: dict[str, Callable[[], DataFrame]] = {
        "dim_report_line": lambda: mart.report_line_from_sources(
            t["dim_territory"], t["dim_org"], t["dim_party"], t["mapping_rm_province"], t["dim_geography"]),
        "link_dim_ims": lambda: mart.link_dim_ims(t["fact_cpa"], t["fact_ims_city"], keys()),
        "link_dim_main_mkt": lambda: mart.link_dim_main_mkt(
            t["fact_cpa"], t["fact_ims_city"], t["dim_party"], t["dim_geography"], warehouse.read("dim_report_line"),
            keys()),
    }
    plan = dict(steps or default_steps)
    status, message = "Successful", REFRESH_DONE_MESSAGE
    try:
        for name, build in plan.items():
            warehouse.replace(name, build())
    except Exception as exc:
        status = "Failed"
        message = f"{type(exc).__name__}: {exc}"
    end = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    row = _log_row(spark, category, as_of, end, status, message, PROCESS_LOG_SCHEMA)
    row.write.mode("append").parquet(warehouse.path("proccess_log"))
    if status == "Failed":
        _log_row(spark, category, as_of, end, status, message, ERROR_LOG_SCHEMA).write.mode("append").parquet(
            warehouse.path("error_log"))
    return row


def report_views(tables: Mapping[str, DataFrame], national: DataFrame) -> dict[str, DataFrame]:
    """The nine report views over the source tables and a national feed."""
    t = tables
    report_line = mart.report_line_from_sources(t["dim_territory"], t["dim_org"], t["dim_party"],
                                                t["mapping_rm_province"], t["dim_geography"])
    keys = mart.FeedKeys.of(t["fact_cpa"], t["fact_ims_city"], materialize_keys=True)
    link_ims = mart.link_dim_ims(t["fact_cpa"], t["fact_ims_city"], keys)
    link_mkt = mart.link_dim_main_mkt(t["fact_cpa"], t["fact_ims_city"], t["dim_party"], t["dim_geography"],
                                      report_line, keys)
    return {
        "view_calendar": views.view_calendar(t["fact_cpa"], t["fact_ims_city"]),
        "view_geo": views.view_geo(t["fact_cpa"], t["fact_ims_city"], t["dim_geography"]),
        "view_institution": views.view_institution(t["dim_party"], t["fact_cpa"]),
        "view_product": views.view_product(t["dim_brand"], t["fact_ims_city"]),
        "view_fact_cpa": views.view_fact_cpa(t["fact_cpa"]),
        "view_fact_national": views.view_fact_national(national),
        "view_fact_city": views.view_fact_city(t["fact_ims_city"]),
        "view_link_ims": views.view_link_ims(link_ims),
        "view_link_market": views.view_link_market(link_mkt),
    }


def publish_report_views(spark: SparkSession, tables: Mapping[str, DataFrame], national: DataFrame) -> DataFrame:
    """Publishes the nine report views under their names (replacing earlier ones) and
    lists them with their row counts."""
    return views.publish_views(spark, report_views(tables, national))
