"""Prepares a table of documents for language-model training, in stages.

Each stage is a function of (session, documents, folder of the tables) that returns a DataFrame.
``run`` writes every stage's rows as Parquet and hands them, read again, to the next stage, so a
lost executor or a failed stage costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import byte_bpe, decontamination, personal_data, similarity_join, toxicity
from tessera.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that the toxicity classifier rejects."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return toxicity.keep_civil(docs, toxicity.fit_toxicity(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return similarity_join.keep_one_of_each_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that hold passages of the evaluation sets."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    masked = personal_data.mask_personal_data(docs, personal_data.fit_spans(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each text, with the number of bytes that they decode to."""
    ranks = byte_bpe.read_ranks()
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks), ranks)
    return decoded.select("doc_id", "n_tokens", "ids", F.octet_length("decoded").alias("n_bytes"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies the stages to the folder's documents and returns the last one's rows."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
