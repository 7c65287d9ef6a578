"""Byte-level BPE encoding and decoding by tree reduction.

A text is halved until its parts are short, the parts are encoded alone, and neighbours are
joined. A join re-encodes a window around the boundary. The window grows until both its ends
are seams: places before a blank that follows a visible character. The split pattern never
matches across a seam, whatever surrounds it, so tokens outside the window are final.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from tessera.llm.arrow import map_texts

# Split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
LEAF_CHARS = 4096
FIRST_WINDOW = 32

_codecs: dict[bytes, tuple] = {}


def _codec(ranks: bytes) -> tuple[Callable[[str], list[int]], list[bytes]]:
    """Encoder and token bytes for the content of a rank file, made once in each process."""
    if ranks not in _codecs:
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        tokens = [b""] * (max(table.values()) + 1)
        for token, rank in table.items():
            tokens[rank] = token
        _codecs[ranks] = encoding.encode_ordinary, tokens
    return _codecs[ranks]


def is_seam(text: str, at: int) -> bool:
    """Whether the split pattern always cuts before text[at]."""
    return text[at] in " \n" and not text[at - 1].isspace()


def encode_tree(text: str, encode: Callable[[str], list[int]], leaf: int = LEAF_CHARS) -> list[int]:
    """Token ids of a text, equal to ``encode(text)``, by encoding halves and joining them."""
    if len(text) <= leaf:
        return encode(text)
    middle = len(text) // 2
    left = encode_tree(text[:middle], encode, leaf)
    right = encode_tree(text[middle:], encode, leaf)
    return join_tokens(text, middle, left, right, encode)


def join_tokens(text: str, middle: int, left: list[int], right: list[int],
                encode: Callable[[str], list[int]]) -> list[int]:
    """Tokens of the whole text from those of text[:middle] and text[middle:]."""
    if is_seam(text, middle):
        return left + right
    low, high, reach = middle - 1, middle + 1, FIRST_WINDOW
    while low > 0 and not is_seam(text, low) or high < len(text) and not is_seam(text, high):
        while low > max(0, middle - reach) and not is_seam(text, low):
            low -= 1
        while high < min(len(text), middle + reach) and not is_seam(text, high):
            high += 1
        reach *= 2
    redone = len(encode(text[low:middle])), len(encode(text[middle:high]))
    return left[:len(left) - redone[0]] + encode(text[low:high]) + right[redone[1]:]


def decode_tree(ids: np.ndarray, tokens: list[bytes], leaf: int = LEAF_CHARS) -> bytes:
    """Bytes of a token sequence, concatenated up the same kind of tree."""
    if len(ids) <= leaf:
        return b"".join([tokens[i] for i in ids.tolist()])
    middle = len(ids) // 2
    return decode_tree(ids[:middle], tokens, leaf) + decode_tree(ids[middle:], tokens, leaf)


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """Content of a rank file (about a megabyte), read once where the job is planned."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers, packed) of each text.

    A NULL or empty text has no tokens. Repeated rows stay. Special tokens are ordinary text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def work(texts: list[bytes | None]) -> dict[str, list]:
        encode = _codec(shared.value)[0]
        found = [encode_tree((text or b"").decode("utf-8", "replace"), encode) for text in texts]
        return {"n_tokens": [len(ids) for ids in found], "ids": [np.array(ids, "<u4").tobytes() for ids in found]}

    return map_texts(docs, work, "n_tokens long, ids binary", id_col, text_col)


def decode_ids(encoded: DataFrame, ranks: bytes, id_col: str = "doc_id", ids_col: str = "ids",
               carry: tuple[str, ...] = ("n_tokens", "ids")) -> DataFrame:
    """Adds ``decoded``, the UTF-8 bytes that the packed ids stand for; no ids give no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def work(packed: list[bytes | None]) -> dict[str, list]:
        tokens = _codec(shared.value)[1]
        return {"decoded": [decode_tree(np.frombuffer(ids or b"", "<u4"), tokens) for ids in packed]}

    return map_texts(encoded, work, "decoded binary", id_col, ids_col, carry)
