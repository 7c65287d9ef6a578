"""Incremental ingestion with Structured Streaming.

Every stream runs with ``trigger(availableNow=True)``: it processes whatever input is new
since the last run and stops, so a daily job is a stream that restarts. The checkpoint
records the files (or upstream commits) already processed, which makes reruns add
nothing and lets a restart after a stop continue where the last committed batch ended.
Sinks are append-only Parquet folders whose ``_spark_metadata`` log lists only committed
files, so a reader never sees a half-written batch.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tessera.sources.files import DEFAULT_DIALECT, TIMESTAMP_FORMAT, CsvDialect

PROVENANCE = ("processing_time", "source_file")


def _file_reader(spark: SparkSession, schema: StructType, max_files: int | None, recursive: bool = True):
    reader = spark.readStream.schema(schema)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader


def stream_csv(spark: SparkSession, path: str, schema: StructType, dialect: CsvDialect = DEFAULT_DIALECT,
               max_files: int | None = None) -> DataFrame:
    """New CSV files below ``path`` as a stream with a fixed schema (text columns by
    default: the payload is kept exactly as written). ``max_files`` caps the files of one
    micro-batch; all files are still read, over more batches."""
    return _file_reader(spark, schema, max_files).options(**dialect.read_options()).csv(path)


def stream_json(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """New line-delimited JSON files below ``path`` as a stream."""
    return _file_reader(spark, schema, max_files).option("timestampNTZFormat", TIMESTAMP_FORMAT).json(path)


def stream_parquet(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """New Parquet files below ``path`` as a stream."""
    return _file_reader(spark, schema, max_files).parquet(path)


def stream_table(spark: SparkSession, path: str, schema: StructType | None = None,
                 max_files: int | None = None) -> DataFrame:
    """Appends to an upstream table folder as a stream; the next layer reads each new
    file once (for a streaming sink, exactly its committed files)."""
    schema = schema or spark.read.parquet(path).schema
    return _file_reader(spark, schema, max_files, recursive=False).parquet(path)


def with_provenance(df: DataFrame) -> DataFrame:
    """``processing_time`` (the batch's processing time) and ``source_file`` (full path of
    the row's file) before the payload columns; replaces them if already present."""
    payload = [c for c in df.columns if c not in PROVENANCE]
    return df.select(F.current_timestamp().alias("processing_time"),
                     F.col("_metadata.file_path").alias("source_file"), *payload)


def with_processing_time(df: DataFrame) -> DataFrame:
    """Payload columns followed by the batch's processing time."""
    payload = [c for c in df.columns if c != "processing_time"]
    return df.select(*payload, F.current_timestamp().alias("processing_time"))


def _finish(q, max_batches: int | None) -> None:
    """Waits for the run to end, or stops it after ``max_batches`` micro-batches (the next
    run resumes from the last committed batch)."""
    if max_batches is None:
        q.awaitTermination()
    else:
        while q.isActive and len(q.recentProgress) < max_batches:
            q.awaitTermination(0.2)
        q.stop()
    if q.exception() is not None:
        raise q.exception()


def stream_to_table(df: DataFrame, target: str, checkpoint: str, max_batches: int | None = None) -> None:
    """Runs the stream over all available input, appending to the Parquet folder
    ``target``; returns when the run is finished (or stopped after ``max_batches``)."""
    q = (df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start(target))
    _finish(q, max_batches)


def read_sink(spark: SparkSession, target: str, merge_schema: bool = True) -> DataFrame:
    """The committed contents of a streaming sink folder."""
    return spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(target)


# ----------------------------------------------------------------------- schema memory

def _read_text(spark: SparkSession, path: str) -> str | None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def merge_new_fields(known: StructType, found: StructType) -> StructType:
    """``known`` plus the fields of ``found`` it lacks (as text), appended at the end."""
    names = {f.name.lower() for f in known.fields}
    extra = [StructField(f.name, f.dataType, True)
             for f in found.fields if f.name.lower() not in names]
    return StructType(list(known.fields) + extra)


def learned_schema(spark: SparkSession, landing: str, schema_file: str, base: StructType) -> StructType:
    """The schema remembered in ``schema_file``, widened by new fields of the landed JSON files.

    All files are looked at, whatever their modification time, as a file may arrive with an old
    one. A file that can't be read fails the run, so the stream never passes over its fields.
    """
    saved = _read_text(spark, schema_file)
    known = StructType.fromJson(json.loads(saved)["schema"]) if saved else base
    reader = spark.read.option("recursiveFileLookup", "true").option("primitivesAsString", "true")
    try:
        found = reader.json(landing).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":  # raised for a folder without files
            raise
        found = StructType([])
    widened = merge_new_fields(known, StructType([f for f in found.fields if f.name != "_corrupt_record"]))
    _write_text(spark, schema_file, json.dumps({"schema": widened.jsonValue()}))
    return widened


def ingest_json_evolving(spark: SparkSession, landing: str, target: str, checkpoint: str, base: StructType,
                         transform: Callable[[DataFrame], DataFrame] = with_provenance) -> DataFrame:
    """One run of an evolving JSON stream into bronze: the learned schema (kept next to
    the checkpoint) admits fields that appear in later files; the sink widens, earlier
    rows read NULL for new columns; each file is read once across runs and restarts."""
    schema = learned_schema(spark, landing, checkpoint.rstrip("/") + "_schema.json", base)
    stream_to_table(transform(stream_json(spark, landing, schema)), target, checkpoint)
    return read_sink(spark, target)


def run_incremental_job(spark: SparkSession, source: DataFrame, job: Callable[[DataFrame], DataFrame],
                        sink: str, checkpoint: str, max_batches: int | None = None) -> None:
    """Job bookmark: each run applies ``job`` to input not processed before.

    ``source`` is a file stream. Each micro-batch's result overwrites the sink partition
    named by its batch id, so a batch replayed after a failure replaces its own output
    instead of adding it again (``foreachBatch`` is at-least-once).
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        job(batch).write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch_id={batch_id}")

    q = (source.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    _finish(q, max_batches)
