"""Reading the warehouse's source tables from a folder of Parquet files.

Every source table is stored as ``<root>/<name>.parquet``. Readers return lazy
DataFrames, so projections and filters of the callers reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MART_SOURCES = (
    "dim_brand",
    "dim_geography",
    "dim_party",
    "dim_org",
    "dim_territory",
    "mapping_rm_province",
    "fact_cpa",
    "fact_ims_city",
)

RUN_LOG_SOURCES = ("dim_dag", "dim_dag_dependence", "dim_task", "dim_job", "dim_job_params", "fact_dag_details",
                   "fact_job_details", "fact_task_details")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One source table under ``root``."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Attribute access to the tables of one folder: ``Tables(spark, root).fact_cpa``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_source(self.spark, self.root, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_source(self.spark, self.root, name)
