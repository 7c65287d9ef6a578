"""Tables on storage: a folder of Parquet tables, full refreshes, appends with schema
widening, external tables, and bronze snapshots of source tables.

Plain Parquet has no transactions: a replace is a single-writer overwrite and is not
atomic. A result that reads the table it replaces is checkpointed first (to the
cluster's shared checkpoint folder), which cuts its lineage to the old files.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.session import checkpoint_dir
from tessera.sources.files import DEFAULT_DIALECT, CsvDialect, read_csv_inferred, with_audit


class SchemaConflictError(ValueError):
    """A column's type in new data differs from its type in the table."""


class TableFolder:
    """Named Parquet tables below one root: ``<root>/<name>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(p):
            return False
        # A dynamic partition overwrite leaves no success marker, so data files count too.
        files = fs.listFiles(p, True)
        while files.hasNext():
            file = files.next().getPath().getName()
            if file == "_SUCCESS" or not file.startswith(("_", ".")):
                return True
        return False

    def read(self, name: str, merge_schema: bool = False) -> DataFrame:
        reader = self.spark.read
        if merge_schema:
            reader = reader.option("mergeSchema", "true")
        return reader.parquet(self.path(name))

    def _reads_itself(self, df: DataFrame, name: str) -> bool:
        target = self.path(name).replace("file://", "").replace("file:", "") + "/"
        return any(target in f.replace("file://", "").replace("file:", "") for f in df.inputFiles())

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Full refresh: data and schema replaced. Returns the stored table."""
        if self.exists(name) and self._reads_itself(df, name):
            checkpoint_dir(self.spark)
            df = df.checkpoint(eager=True)
        df.write.mode("overwrite").parquet(self.path(name))
        return self.read(name)

    def read_partitioned(self, name: str, schema: StructType) -> DataFrame:
        """A table stored by partition folders, read with its declared ``schema`` (so the
        partition values keep their declared types) in the declared column order."""
        return self.spark.read.schema(schema).parquet(self.path(name)).select(*schema.names)

    def replace_partitions(self, name: str, df: DataFrame, by: list[str]) -> None:
        """Replaces only the partitions (values of ``by``) that ``df`` holds rows for;
        other partitions stay as they are (dynamic partition overwrite). A result that
        reads the table is checkpointed first."""
        if self.exists(name) and self._reads_itself(df, name):
            checkpoint_dir(self.spark)
            df = df.checkpoint(eager=True)
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by)
         .parquet(self.path(name)))

    def create_empty(self, name: str, schema: StructType) -> None:
        """Creates the table with ``schema`` and no rows when it does not exist yet."""
        if not self.exists(name):
            self.spark.createDataFrame([], schema).write.mode("ignore").parquet(self.path(name))

    def insert(self, name: str, df: DataFrame) -> DataFrame:
        """Appends a result by position into an existing table."""
        target = self.read(name)
        cols = target.columns
        aligned = df.select(*[F.col(df.columns[i]).cast(target.schema[c].dataType).alias(c)
                              for i, c in enumerate(cols)])
        aligned.write.mode("append").parquet(self.path(name))
        return self.read(name)

    def append_evolving(self, name: str, df: DataFrame) -> DataFrame:
        """Appends by name; new columns widen the table (older rows read NULL), and a
        column whose type conflicts with the table's is rejected before anything is
        written."""
        if self.exists(name):
            current = self.read(name, merge_schema=True).schema
            known = {f.name.lower(): f.dataType for f in current.fields}
            for f in df.schema.fields:
                t = known.get(f.name.lower())
                if t is not None and t != f.dataType:
                    raise SchemaConflictError(
                        f"column {f.name}: table has {t.simpleString()}, new data {f.dataType.simpleString()}")
        df.write.mode("append").parquet(self.path(name))
        return self.read(name, merge_schema=True)


def overwrite_table(df: DataFrame, name: str) -> DataFrame:
    """Replaces a catalog table, data and schema; a result that reads the table is
    checkpointed first."""
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        checkpoint_dir(spark)
        df = df.checkpoint(eager=True)
    df.write.mode("overwrite").saveAsTable(name)
    return spark.table(name)


def load_csv_export(spark: SparkSession, path: str, name: str, dialect: CsvDialect = DEFAULT_DIALECT) -> DataFrame:
    """Loads a CSV export of unknown schema into catalog table ``name``, replacing its data and schema;
    the column types follow from the values."""
    return overwrite_table(read_csv_inferred(spark, path, dialect), name)


def create_external(df: DataFrame, name: str, path: str) -> DataFrame:
    """Creates table ``name`` stored at ``path`` only if it does not exist yet; an
    existing table is left unchanged."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        df.write.mode("ignore").option("path", path).saveAsTable(name)
    return spark.table(name)


def snapshot_tables(sources: Mapping[str, DataFrame], target: TableFolder, as_of=None, user: str = "system",
                    prefix: str = "b_") -> DataFrame:
    """Copies every source in full into ``<prefix><name>``, adding ``created_by`` and
    ``create_date``, replacing earlier data and schema. Each copy is one distributed read
    and write. Returns one row per source: its lower-case name and the rows written."""
    spark = target.spark
    counts = None
    for name, df in sources.items():
        written = target.replace(f"{prefix}{name.lower()}", with_audit(df, as_of, user))
        row = written.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name.lower()).alias("table_name"), "rows")
        counts = row if counts is None else counts.unionByName(row)
    if counts is None:
        return spark.createDataFrame([], "table_name string, rows bigint")
    return counts


def load_csv_strict(spark: SparkSession, path: str, schema: StructType, target: TableFolder, name: str,
                    dialect=None) -> DataFrame:
    """Loads CSV files with a declared schema into ``target/name``, all or nothing.

    Every line is parsed once in a validation pass (a no-op sink, so nothing is stored)
    before the table is touched; a malformed line fails the load and the table keeps its
    earlier contents.
    """
    from tessera.sources.files import DEFAULT_DIALECT, read_csv_strict

    df = read_csv_strict(spark, path, schema, dialect or DEFAULT_DIALECT)
    df.write.format("noop").mode("overwrite").save()
    return target.replace(name, df)


def read_table(spark: SparkSession, table: str, database: str | None = None) -> DataFrame:
    """A catalog table (``database.table`` when a database is given)."""
    return spark.table(f"{database}.{table}" if database else table)
