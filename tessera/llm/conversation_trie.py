"""Prefix trie of conversations: which beginnings they share, and how much text sharing them saves.

A node is a distinct sequence of first turns. Conversations are sorted by their turns and cut into
ranges; every range builds a ternary search tree over its dictionary-encoded turns and sums up each
subtree. Only nodes on the edge of a range can go on in another one. Their parts are merged in Spark.

Turns deeper than ``TREE_DEPTH`` are never gathered: they stay rows, so a conversation of any length
and any number of copies fits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tessera.llm.arrow import prepare_workers
from tessera.llm.components import stored
from tessera.operators.relational import broadcast_if_small

# Turns of a conversation that the search trees cover; deeper ones are merged as rows.
TREE_DEPTH = 512
# Turns after which a task starts its next tree, to bound its memory.
TREE_TURNS = 100_000
CODE = 32  # characters of a turn's code

ENTRY = pa.schema({"path": pa.string(), "sizes": pa.list_(pa.int32()), "conv": pa.int64(), "n": pa.int64(), "ends": pa.string(),
                   "longer": pa.bool_()})
# ``via`` names a conversation that passes an edge node. Other nodes are complete and have none.
PART = pa.schema({"via": pa.int64(), "key": pa.string(), "depth": pa.int64(), "conv": pa.int64(), "parent": pa.string(),
                  "parent_conv": pa.int64(), "size": pa.int64(), "n": pa.int64(), "children": pa.int64(), "leaves": pa.int64(),
                  "saved": pa.int64(), "ends": pa.string()})


def _rows(found: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*found) if found else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, schema.types)], schema=schema)


def _end_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry for all conversations with the same path, with the checksum of their ids.

    Rows come sorted by path and id, so the checksum runs along and no group is held in memory.
    """
    last = digest = None
    for batch in batches:
        done = []
        for path, longer, conv, sizes in zip(*(batch.column(name).to_pylist() for name in ("path", "longer", "conv", "sizes"))):
            if longer:
                done.append((path, sizes, conv, 1, None, True))
            elif last and last[0] == path:
                last[3] += 1
                digest.update(b",%d" % conv)
            else:
                if last:
                    done.append((*last, digest.hexdigest(), False))
                last, digest = [path, sizes, conv, 1], hashlib.sha256(b"%d" % conv)
        yield _rows(done, ENTRY)
    if last:
        yield _rows([(*last, digest.hexdigest(), False)], ENTRY)


def _entries(ended: DataFrame) -> DataFrame:
    dealt = ended.repartition("path").sortWithinPartitions("path", "conv")
    return dealt.select("path", "longer", "conv", "sizes").mapInArrow(_end_together, from_arrow_schema(ENTRY))


def _medians(n: int) -> Iterator[int]:
    """0 to n-1, the middle of every range before its halves, which keeps a search tree balanced."""
    ahead = [(0, n)]
    while ahead:
        low, high = ahead.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ahead += [(middle + 1, high), (low, middle)]


def tree_parts(entries: list[tuple]) -> list[tuple]:
    """The trie nodes (rows of ``PART``) of a sorted range of entries.

    A node's smaller and larger siblings hang below ``less`` and ``more``, its first child below
    ``down``. Nodes come after their parents, so one pass from the last to the first sums subtrees.
    """
    paths = [[path[i:i + CODE] for i in range(0, len(path), CODE)] for path, *_ in entries]
    codes = sorted({code for path in paths for code in path})
    number = {code: i for i, code in enumerate(codes)}
    less, more, down, turn, parent, depth, size = [0], [0], [0], [-1], [-1], [0], [0]
    last = [0] * len(entries)
    for i in _medians(len(entries)):
        at = 0
        for code, length in zip(paths[i], entries[i][1]):
            want, side, near = number[code], down, at
            while node := side[near]:
                if want == turn[node]:
                    break
                side, near = (less if want < turn[node] else more), node
            else:
                node = side[near] = len(turn)
                for column, value in ((less, 0), (more, 0), (down, 0), (turn, want), (parent, at), (depth, depth[at] + 1),
                                      (size, length)):
                    column.append(value)
            at = node
        last[i] = at

    count = len(turn)
    n, children, leaves, saved = ([0] * count for _ in range(4))
    conv, ends, edge = [None] * count, [None] * count, [False] * count
    passing = [i for i, entry in enumerate(entries) if entry[5] or i in (0, len(entries) - 1)]
    for i, (_, _, first, members, digest, _) in enumerate(entries):
        at = last[i]
        n[at] += members
        conv[at] = first if conv[at] is None else min(conv[at], first)
        ends[at] = digest or ends[at]
    for i in passing:
        at = last[i]
        while at >= 0 and not edge[at]:
            edge[at] = True
            at = parent[at]
    for node in range(count - 1, 0, -1):
        above = parent[node]
        n[above] += n[node]
        conv[above] = conv[node] if conv[above] is None else min(conv[above], conv[node])
        if not edge[node]:
            leaves[node] = leaves[node] or 1
            saved[node] += (n[node] - 1) * size[node]
            children[above] += 1
            leaves[above] += leaves[node]
            saved[above] += saved[node]

    key, found = {}, []
    for i in passing:
        digest, line, at = hashlib.md5(), [], last[i]
        while at >= 0:
            line.append(at)
            at = parent[at]
        for node in reversed(line):
            digest.update(codes[turn[node]].encode() if node else b"")
            known = node in key
            key[node] = digest.hexdigest()
            # A node's numbers go with the first conversation that passes it; they are summed later.
            own = (None, 0, 0, 0, 0, None) if known else (conv[node], n[node], children[node], leaves[node], saved[node], ends[node])
            found.append((entries[i][2], key[node], depth[node], own[0], None, None, size[node], *own[1:]))
    for node in range(count):
        if not edge[node]:
            above = parent[node]
            found.append((None, None, depth[node], conv[node], key.get(above), None if edge[above] else conv[above], size[node],
                          n[node], children[node], leaves[node], saved[node], ends[node]))
    return found


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, turns = [], 0
    for batch in batches:
        for entry in zip(*(column.to_pylist() for column in batch.columns)):
            waiting.append(entry)
            turns += 1 + len(entry[1])
            if turns >= TREE_TURNS:
                yield _rows(tree_parts(waiting), PART)
                waiting, turns = [], 0
    if waiting:
        yield _rows(tree_parts(waiting), PART)


def _merged(parts: DataFrame, ends: DataFrame) -> DataFrame:
    """Whole edge nodes from their parts, with sums over their subtrees.

    Every node's own numbers are given to one conversation that passes it. Summed from the end of
    that conversation towards its start, and then over all conversations that pass a node, they
    count everything below the node once.
    """
    line = Window.partitionBy("via").orderBy("depth")
    passed = parts.withColumn("parent", F.lag("key").over(line))
    nodes = passed.unionByName(ends, allowMissingColumns=True).groupBy("key").agg(
        *(F.max(name).alias(name) for name in ("depth", "parent", "size", "ends")), F.min("conv").alias("conv"), F.min("via").alias("via"),
        *(F.sum(name).alias(name) for name in ("n", "children", "leaves", "saved")))
    below = nodes.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("edges"))
    children = F.col("children") + F.coalesce("edges", F.lit(0))
    nodes = stored(nodes.join(below, "key", "left").select(
        "via", "key", "depth", "conv", "parent", "n", "ends", children.alias("children"),
        (F.col("leaves") + (children == 0).cast("long")).alias("leaves"),
        (F.col("saved") + (F.col("n") - 1) * F.col("size")).alias("saved")))
    numbers = nodes.select("via", "key", "depth", "leaves", "saved", F.lit(False).alias("pass")).union(
        parts.select("via", "key", "depth", F.lit(0), F.lit(0), F.lit(True)))
    upwards = Window.partitionBy("via").orderBy(F.desc("depth"))
    sums = numbers.select("key", "pass", *(F.sum(name).over(upwards).alias(name) for name in ("leaves", "saved"))).where("pass")
    return nodes.drop("leaves", "saved", "via").join(
        sums.groupBy("key").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")), "key")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text") -> DataFrame:
    """A row for each distinct beginning of conversations, from the empty one (``depth`` 0) on.

    ``conv_id`` is its smallest conversation, ``parent_conv_id`` that of the beginning one turn
    shorter (NULL for the empty one), ``n_convs`` the number of conversations that start with it,
    ``n_children`` and ``n_leaves`` the beginnings one turn longer and those that nothing continues.
    ``saved_tokens`` is how many bytes of text are stored once instead of repeatedly in it and below
    it. ``ends_sha256`` is the checksum of the ids of conversations that end there.

    Turns are ordered by ``turn_col``, NULL first; equal places by content. A NULL role or text is
    empty, repeated rows are turns of their own, and rows without a conversation id are left out.
    ``conversations`` may list ids (``id_col``), so that those without turns count too. No rows give
    no nodes.
    """
    prepare_workers(turns.sparkSession)
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in (role_col, text_col))
    coded = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"),
        # The role's length keeps role and text apart.
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("code"), F.octet_length(text).alias("size"))
    order = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "code")
    placed = coded.withColumn("depth", F.row_number().over(order))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = stored(placed.select("conv", "code", "size", "depth", F.concat_ws(
        ":", *(F.bit_xor(F.xxhash64(F.lit(seed), "depth", "code")).over(so_far) for seed in (1, 2))).alias("key")))

    shallow = F.when(F.col("depth") <= TREE_DEPTH, F.struct("depth", "code", "size"))
    paths = placed.groupBy("conv").agg(F.sort_array(F.collect_list(shallow)).alias("turns"), F.max("depth").alias("length"))
    paths = paths.select("conv", F.array_join("turns.code", "").alias("path"), F.col("turns.size").alias("sizes"),
                         (F.col("length") > TREE_DEPTH).alias("longer"))
    if conversations is not None:
        silent = conversations.select(F.col(id_col).cast("long").alias("conv")).where("conv is not null").distinct().join(
            placed.select("conv").distinct(), "conv", "left_anti")
        paths = paths.union(silent.select("conv", F.lit(""), F.array().cast("array<int>"), F.lit(False)))
    entries = stored(_entries(paths))
    parts = stored(entries.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(_trees, from_arrow_schema(PART)))

    deep = placed.where(F.col("depth") > TREE_DEPTH)
    lasting = deep.groupBy("conv").agg(F.max_by("key", "depth").alias("path"))
    deep_ends = _entries(lasting.select("conv", "path", F.array().cast("array<int>").alias("sizes"), F.lit(False).alias("longer")))
    edges = parts.where("via is not null").drop("parent", "parent_conv").unionByName(deep.select(
        F.col("conv").alias("via"), "key", "depth", "conv", "size", F.lit(1).alias("n"),
        *(F.lit(0).alias(name) for name in ("children", "leaves", "saved")), F.lit(None).cast("string").alias("ends")))
    merged = stored(_merged(edges, deep_ends.select(F.col("path").alias("key"), "ends")))

    whole = parts.where("via is null").select(*(column := ["depth", "conv", "parent", "parent_conv", "n", "children", "leaves", "saved", "ends"]))
    below = whole.where("parent is not null").union(merged.withColumn("parent_conv", F.lit(None).cast("long")).select(*column))
    above = broadcast_if_small(merged.select(F.col("key").alias("parent"), F.col("conv").alias("above")))
    nodes = whole.where("parent is null").union(
        below.join(above, "parent", "left").withColumn("parent_conv", F.col("above")).select(*column))
    return nodes.select(
        F.col("conv").alias("conv_id"), F.col("depth").cast("long").alias("depth"), F.col("parent_conv").alias("parent_conv_id"),
        F.col("n").alias("n_convs"), F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"), F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
