"""The operators applied, with production settings, to the tables of a folder.

Each function takes the session and the folder that holds ``documents``, ``benchmark``,
``labels`` and ``pages`` as Parquet, and returns one row per document unless it says otherwise.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    byte_bpe,
    byte_network,
    decontamination,
    fill_in_middle,
    licenses,
    main_text,
    personal_data,
    repeats,
    repetition,
    similarity_join,
    token_files,
    toxicity,
)
from tessera.session import scratch_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document and benchmark text that overlap."""
    return decontamination.find_overlaps(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document and license that a notice in it names."""
    return licenses.find_licenses(read(spark, tables_dir, "documents"), licenses.templates(spark))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the base spans of personal data in each text, their checksum, and all spans."""
    docs = read(spark, tables_dir, "documents")
    found = personal_data.find_personal_data(docs, personal_data.fit_spans(docs))

    def named(kind: str) -> Callable[[Column], Column]:
        return lambda span: F.concat_ws(":", F.lit(kind), span["start"], span["end"])

    def listed(prefix: str) -> Column:
        return F.concat_ws(",", *(F.transform(f"{prefix}_{kind}", named(kind)) for kind in personal_data.KINDS))

    return found.select("doc_id", *(F.size(f"base_{kind}").cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS),
                        F.sha2(listed("base"), 256).alias("base_sha256"), listed("all").alias("spans"))


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and checksum of each text's byte-level BPE ids, and the checksum of what they decode to."""
    ranks = byte_bpe.read_ranks()
    encoded = byte_bpe.encode_texts(read(spark, tables_dir, "documents"), ranks)
    return byte_bpe.decode_ids(encoded, ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def repetition_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition measures of each text and whether the quality rules keep it."""
    return repetition.quality_rules(read(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each text by the n-gram classifier fitted on the labelled documents."""
    docs = read(spark, tables_dir, "documents")
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, read(spark, tables_dir, "labels")))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each text by the byte network fitted on the labelled documents."""
    docs = read(spark, tables_dir, "documents")
    return byte_network.score_quality(docs, byte_network.fit_quality(docs, read(spark, tables_dir, "labels")))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to and the number of its links."""
    return similarity_join.similarity_classes(read(spark, tables_dir, "documents"))


def without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of words that each text loses as repeated passages, and the checksum of the rest."""
    return repeats.remove_repeats(read(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, number and checksum of each text's token ids, as read back from compressed files."""
    path = scratch_path(spark, "tokens")
    token_files.write_tokens(read(spark, tables_dir, "documents"), path, token_files.read_tokenizer())
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def infilling_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each text is cut and rearranged for infilling, with checksums of the result and of the text
    restored from it."""
    cut = fill_in_middle.fill_in_middle(read(spark, tables_dir, "documents"))
    restored = fill_in_middle.restored(F.col("output"), F.col("form"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored, 256).alias("restored_sha256"))


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    return main_text.extract_main_text(read(spark, tables_dir, "pages"))
