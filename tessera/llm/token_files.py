"""Token ids of a corpus in compressed files, written by Spark and read back.

A file is Parquet with one row for each run of documents: their ids and lengths, the coded blocks
of their token ids (see ``range_coder``) and the blocks' checksums. Rows are ordered by ``part``
and ``run``, and the documents in them by id.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tessera.llm import range_coder
from tessera.llm.arrow import prepare_workers
from tessera.llm.words import grouped, split_words

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
# Texts of one row: about as many bytes, whose blocks are coded side by side.
RUN_BYTES = 8 << 20
# Texts split into words at once; their arrays stay in a core's cache.
GROUP_BYTES = 1 << 19
# New words of letters that the tokenizer gets as one text.
JOINED_WORDS = 2000
# Encoded words that a process remembers.
KNOWN_WORDS = 1_000_000

BYTES = np.arange(256)
CAPITAL = (BYTES >= 65) & (BYTES <= 90)
LETTER = CAPITAL | (BYTES >= 97) & (BYTES <= 122)
DIGIT = (BYTES >= 48) & (BYTES <= 57)
MARK = (BYTES > 32) & (BYTES < 127) & ~LETTER & ~DIGIT
# A mark before a letter ends there, but an apostrophe may start an ending such as 's.
ENDING_MARK = MARK & (BYTES != 39)


def plain_words(texts: list[bytes]) -> list[bytes]:
    """The texts in lower case with a space between ASCII letters and marks, so that more words repeat.

    The tokenizer ignores case and parts letters from marks, so the ids stay the same. A capital
    before a non-ASCII byte stays: it may join an accent that the small letter joins differently.
    """
    buffer = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    now, after = buffer[:-1], buffer[1:]
    lower = buffer.copy()
    lower[:-1] += (CAPITAL[now] & (after < 128)).view(np.uint8) << 5
    letter = LETTER[buffer]
    cut = np.flatnonzero(letter[:-1] & MARK[after] | ENDING_MARK[now] & letter[1:]) + 1
    plain = np.insert(lower, cut, 32).tobytes()
    ends = np.cumsum([len(text) + 1 for text in texts])
    ends += np.searchsorted(cut, ends)
    return [plain[start:end - 1] for start, end in zip([0, *ends[:-1].tolist()], ends.tolist())]


class WordEncoder:
    """Encodes texts word by word; the tokenizer never joins what white space separates.

    Distinct words go to the tokenizer once and their ids are reused. Words of letters alone go there
    many at a time, because the last id of each tells where it ends.
    """

    def __init__(self, definition: str) -> None:
        # Spark runs a task on each core; threads of the tokenizer's own would only contend.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer, self.bare = Tokenizer.from_str(definition), Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        # Small ASCII letters need neither normalizing nor splitting.
        self.bare.normalizer, self.bare.pre_tokenizer = normalizers.Sequence([]), pre_tokenizers.WhitespaceSplit()
        vocabulary, suffix = self.tokenizer.get_vocab(), self.tokenizer.model.end_of_word_suffix
        self.is_last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.is_last[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = True
        self.forget()

    def forget(self) -> None:
        self.hashes, self.order = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.ends = np.zeros(0, np.uint16), np.zeros(1, np.int64)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each known word, -1 for others."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.order[at], -1)

    def learn(self, words: dict[int, str]) -> None:
        """Encode and remember new words, given by their hashes."""
        small, letters, others = {}, {}, {}
        for key, word in words.items():
            (others if not word.isalpha() else small if word.isascii() and word.islower() else letters)[key] = word
        keys, ids, sizes = [], [], []
        for tokenizer, some in ((self.bare, small), (self.tokenizer, letters)):
            items = list(some.items())
            for at in range(0, len(items), JOINED_WORDS):
                run = items[at:at + JOINED_WORDS]
                text = " ".join([word for _, word in run])
                found = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint16)
                last = np.flatnonzero(self.is_last[found])
                if len(last) == len(run):
                    keys += [key for key, _ in run]
                    ids.append(found)
                    sizes.append(np.diff(last, prepend=-1))
                else:  # normalizing split a word, as it does with a dotted capital I
                    others.update(run)
        found = [e.ids for e in self.tokenizer.encode_batch_fast(list(others.values()), add_special_tokens=False)]
        ids.append(np.fromiter(chain.from_iterable(found), np.uint16))
        sizes.append(np.array([len(each) for each in found], np.int64))
        hashes = np.array([*keys, *others], np.uint64)
        self.ids = np.concatenate([self.ids, *ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate(sizes))])
        self.hashes = np.concatenate([self.hashes, hashes])
        self.order = np.concatenate([self.order, np.arange(len(self.ends) - 1 - len(hashes), len(self.ends) - 1)])
        order = np.argsort(self.hashes, kind="stable")
        self.hashes, self.order = self.hashes[order], self.order[order]

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``END_ID``, and the number of ids of each."""
        if len(self.hashes) > KNOWN_WORDS:
            self.forget()
        groups = []
        unseen: dict[int, str] = {}
        for _, run in grouped(texts, GROUP_BYTES):
            words = split_words(plain_words(run))
            hashes, first, place = np.unique(words.hash, return_index=True, return_inverse=True)
            groups.append((words, hashes, place))
            new = self.numbers(hashes) < 0
            for key, at in zip(hashes[new].tolist(), first[new].tolist()):
                if key not in unseen:
                    unseen[key] = words.buffer[words.start[at]:words.end[at]].tobytes().decode("utf-8", "replace")
        if unseen:
            self.learn(unseen)
        ids, lengths = [], []
        for words, hashes, place in groups:
            number = self.numbers(hashes)[place]
            size = self.ends[number + 1] - self.ends[number]
            count = len(words.offsets) - 1
            own = np.bincount(words.text, size, count).astype(np.int64) + 1
            out = np.full(own.sum(), END_ID, np.uint16)
            place = np.ones(len(out), bool)
            place[np.cumsum(own) - 1] = False
            before = np.cumsum(size) - size
            out[place] = self.ids[np.repeat(self.ends[number] - before, size) + np.arange(size.sum())]
            ids.append(out)
            lengths.append(own)
        return np.concatenate(ids), np.concatenate(lengths)


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> WordEncoder:
    """The encoder of the tokenizer in use, which keeps its known words from task to task."""
    return WordEncoder(definition)


def read_tokenizer(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """Content of a tokenizer's file (some megabytes), read once where the job is planned."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def write_tokens(docs: DataFrame, path: str, definition: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the token ids of all texts to a new folder in ascending order of document ids.

    ``END_ID`` follows each text; a NULL or empty text has it alone. NULL ids come first, and rows
    that share an id stand in a fixed order.
    """
    prepare_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    schema = StructType.fromDDL("part int, run int, ids array<long>, lengths array<int>, blocks array<binary>, checksums array<long>")
    schema["ids"].dataType = ArrayType(docs.schema[id_col].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = encoder_of(shared.value)
        part, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            for first, texts_of_run in grouped(texts, RUN_BYTES):
                ids, lengths = encoder.encode(texts_of_run)
                blocks, checksums = range_coder.encode(ids)
                columns = [part, number, batch.column(0).slice(first, len(lengths)).to_pylist(), lengths.tolist(), blocks, checksums]
                types = [pa.int32(), pa.int32(), pa.list_(batch.column(0).type), pa.list_(pa.int32()), pa.list_(pa.binary()),
                         pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(columns, types)], names=schema.names)
                number += 1

    text = docs[text_col].cast("string")
    ordered = docs.select(docs[id_col], text.alias("_text")).orderBy(F.col(id_col).asc_nulls_first(), F.xxhash64("_text"))
    ordered.mapInArrow(run, schema).write.parquet(path)


def read_tokens(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """The documents of a written folder: id, ``start`` (ids of all documents before), ``n_tokens``
    and ``tokens`` (little-endian unsigned 32-bit integers, packed). Damaged blocks raise an error."""
    prepare_workers(spark)
    files = spark.read.parquet(path)
    sizes = files.select("part", "run", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("size"))
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size"))
    before_part = parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    starts = sizes.join(before_part, "part").select("part", "run", (F.col("before") + F.sum("size").over(
        Window.partitionBy("part").orderBy("run")) - F.col("size")).alias("start"))
    schema = StructType().add(id_col, files.schema["ids"].dataType.elementType).add("start", "long").add(
        "n_tokens", "long").add("tokens", "binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, ids, lengths, blocks, checksums = (column[row].as_py() for column in batch.columns)
                tokens = range_coder.decode(blocks, checksums, sum(lengths))
                ends = np.cumsum([0, *lengths])
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids, batch.column(1).type.value_type), pa.array(start + ends[:-1]), pa.array(lengths, pa.int64()),
                    pa.array([tokens[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())], names=schema.names)

    return files.join(starts, ["part", "run"]).select("start", "ids", "lengths", "blocks", "checksums").mapInArrow(run, schema)
