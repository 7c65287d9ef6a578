"""Run a function of (ids, texts) over the documents of a table, one Arrow batch at a time."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StringType, StructType

# Rows handed to a function at once. Their results, such as lists of token ids, take many times the text's size.
SLICE_ROWS = 500
# Bytes of an Arrow batch. Texts are long, and executor and worker each hold a batch of every task.
BATCH_BYTES = 6 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Let Python workers import this package from the folder where the session's process has it.

    Also bounds the session's Arrow batches to ``BATCH_BYTES``, unless the session sets its own bound.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    folder = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    environment = spark.sparkContext.environment
    known = environment.get("PYTHONPATH", "").split(os.pathsep)
    if folder not in known:
        environment["PYTHONPATH"] = os.pathsep.join([folder, *filter(None, known)])


def numbered(docs: DataFrame, *named: str) -> tuple[DataFrame, list[str]]:
    """The rows under the names c0, c1 and so on, which no new column takes, and those of ``named`` columns."""
    return docs.toDF(*(f"c{i}" for i in range(len(docs.columns)))), [f"c{docs.columns.index(name)}" for name in named]


def map_texts(docs: DataFrame, work: Callable[[list[bytes | None]], dict], schema: str | StructType,
              id_col: str = "doc_id", text_col: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """One output row per document: its id, the ``carry`` columns and what ``work`` returns.

    ``work`` gets the bytes of some texts (UTF-8, or a binary column as it is) and returns a
    column of equal length for each name in ``schema``. No other column is read.
    """
    prepare_workers(docs.sparkSession)
    kept = [id_col, *carry]
    own = docs.schema[text_col].dataType
    # Texts that are carried along anyway are sent once.
    at = kept.index(text_col) if text_col in kept and isinstance(own, (StringType, BinaryType)) else len(kept)
    text = docs[text_col] if isinstance(own, BinaryType) else docs[text_col].cast("string")
    source = docs.select(*kept, *([text.alias("_text")] if at == len(kept) else []))
    out = StructType(source.schema.fields[:len(kept)])
    for field in (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields:
        out.add(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(low, SLICE_ROWS)
                found = work(part.column(at).cast(pa.binary()).to_pylist())
                columns = [*part.columns[:len(kept)], *(pa.array(found[name]) for name in out.names[len(kept):])]
                yield pa.RecordBatch.from_arrays(columns, names=out.names)
        # The next task of this worker may run other code, beside an executor that needs the memory.
        pa.default_memory_pool().release_unused()

    return source.mapInArrow(run, out)
