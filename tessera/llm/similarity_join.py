"""Joins documents whose sets of word 5-grams overlap, with a forest of MinHash signatures.

Texts with the same set collapse into one node first. Each tree of the forest is a trie over the
values of the nodes' signatures; nodes with a common prefix share a branch. The longest common
prefixes come first: in crowded branches, neighbours in the order of their signatures are compared,
which connects most of a dense group with work in proportion to its size. Prefixes are then
shortened to ``ROWS`` values, where next to no similar pair is missed, and there only nodes that
are not connected yet are compared. Every candidate is verified on the full sets.

Pairs of small branches are rows; a crowded branch is cut into blocks, and each two blocks are
compared in one go. A pair is compared only in the first tree whose branch it shares. Numbers of
links, if asked for, are counted within the classes found; this takes all pairs of a dense group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.arrow import map_texts, numbered, prepare_workers
from tessera.llm.components import components, stored
from tessera.llm.native import BLOCK_ROWS
from tessera.llm.words import grouped, mix, split_words

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# A pair at the threshold shares no prefix of 4 values with probability (1 - 0.8**4)**24, three in a million.
TREES = 24
ROWS = 4
# Trees in whose order neighbours are compared. More move more text; fewer leave more to the shorter prefixes.
SORTED_TREES = 3

# The pairs of a branch with at most this many nodes are rows; larger branches are compared in blocks.
SMALL_BRANCH = 12
# Nodes and bytes of text that a block holds on average at most.
BLOCK_NODES = 500
BLOCK_BYTES = 2 << 20
# Candidates whose signatures agree this far below the threshold are not verified; a pair at the
# threshold falls below by chance about once in a million.
SLACK = 0.2
# Keys, of eight bytes each, that are broadcast at most; more are joined by a shuffle.
BROADCAST_KEYS = 1_000_000
# Pairs of texts that one step of the verification holds.
PAIR_ROWS = 500

FUNCTIONS = mix(np.arange(1, TREES * ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def shingle_sets(texts: list[bytes | None]) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's word 5-grams; a shorter text has one of all its words."""
    sets = []
    for _, run in grouped(texts):
        words = split_words(run)
        at, hashes = words.windows(SHINGLE_WORDS)
        ends = np.searchsorted(words.text[at], np.arange(len(run)), "right")
        starts = np.concatenate([[0], ends[:-1]])
        firsts = np.searchsorted(words.text, np.arange(len(run) + 1))
        for i, (low, high) in enumerate(zip(starts, ends)):
            own = hashes[low:high]
            if low == high:
                short = words.hash[firsts[i]:firsts[i + 1]]
                own = mix(np.array([sum(int(h) * (2 * k + 1) for k, h in enumerate(short)) % (1 << 64)], np.uint64)
                          + np.uint64(len(short)))
            sets.append(np.unique(own))
    return sets


def node_of(shingles: np.ndarray) -> bytes:
    """128-bit key of a set."""
    return np.array([mix(shingles).sum(dtype=np.uint64), mix(shingles ^ FUNCTIONS[0]).sum(dtype=np.uint64)]).tobytes()


def _sign(texts: list[bytes | None]) -> dict[str, list]:
    nodes, keys, sketches = [], [], []
    for own in shingle_sets(texts):
        nodes.append(node_of(own))
        values = np.fromiter(((own ^ f).min() for f in FUNCTIONS), np.uint64, len(FUNCTIONS))
        values = mix(values ^ FUNCTIONS).reshape(TREES, ROWS)
        sums = (values * np.arange(1, 2 * ROWS, 2, dtype=np.uint64)).sum(1, dtype=np.uint64)
        keys.append(mix(sums + np.arange(TREES, dtype=np.uint64)).view(np.int64))
        sketches.append((values & np.uint64(255)).astype(np.uint8).tobytes())
    return {"node": nodes, "keys": keys, "sketch": sketches, "n_bytes": [len(text or b"") for text in texts]}


def _candidates(x_keys: np.ndarray, y_keys: np.ndarray, x_sketch: np.ndarray, y_sketch: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Which pairs of a branch are to be verified: it is the first they share, and their signatures are similar."""
    same = x_keys == y_keys
    first = np.take_along_axis(np.broadcast_to(y_keys, same.shape), same.argmax(1)[:, None], 1)[:, 0]
    return (first == key) & ((x_sketch == y_sketch).mean(1) >= MIN_SIMILARITY - SLACK)


def _matrix(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """A column of lists or binary values of equal length as rows of numbers."""
    if pa.types.is_binary(column.type):
        return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _branches(nodes: DataFrame) -> DataFrame:
    """``key`` and ``size`` of the branches with several nodes."""
    # Most branches hold one node. Only keys are shuffled to find the others.
    return stored(nodes.select(F.explode("keys").alias("key")).groupBy("key").agg(F.count("*").alias("size")).where("size > 1"))


def _small(keys: DataFrame) -> DataFrame:
    """The table, to be broadcast if it has few rows."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def _small_pairs(nodes: DataFrame, branches: DataFrame) -> DataFrame:
    """Candidates ``a`` < ``b`` of the small branches."""
    small = _small(branches.where(F.col("size") <= SMALL_BRANCH))
    places = nodes.select("node", "keys", "sketch", F.explode("keys").alias("key")).join(small, "key")
    together = places.groupBy("key").agg(F.collect_list(F.struct("node", "keys", "sketch")).alias("all"))
    pairs = together.select("key", "all", F.explode("all").alias("x")).select("key", "x", F.explode("all").alias("y")).where(
        F.col("x.node") < F.col("y.node")).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"), "key", F.col("x.keys").alias("k"),
                                                  F.col("y.keys").alias("l"), F.col("x.sketch").alias("p"), F.col("y.sketch").alias("q"))

    def alike(batches):
        for batch in batches:
            if batch.num_rows:
                k, l = (_matrix(batch.column(i), np.int64) for i in (3, 4))
                p, q = (_matrix(batch.column(i), np.uint8) for i in (5, 6))
                yield batch.select(["a", "b"]).filter(pa.array(_candidates(k, l, p, q, batch.column(2).to_numpy())))

    prepare_workers(nodes.sparkSession)
    return pairs.mapInArrow(alike, "a binary, b binary")


def _neighbours(dense: DataFrame, crowded: DataFrame) -> DataFrame:
    """Links ``a`` - ``b`` between nodes that follow each other in the order of their signatures.

    A branch's nodes are spread over as many tasks as their number needs. A run of linked
    neighbours is returned as links to its first node.
    """
    places = dense.select("node", "sketch", F.col("_own"), F.posexplode(F.slice("keys", 1, SORTED_TREES)).alias("tree", "key")).join(
        crowded.select("key"), "key")
    # The values below a tree's prefix are those of the next trees.
    deeper = F.expr(f"substring(sketch, {ROWS} * (tree + 1) + 1, {2 * ROWS})")
    order = ["key", "deeper", "node"]
    ordered = places.select("key", deeper.alias("deeper"), "node", "_own").repartitionByRange(*order).sortWithinPartitions(*order)

    def linked(batches):
        last_key, last, first = None, None, None
        for batch in batches:
            keys, nodes = batch.column(0).to_pylist(), batch.column(2).to_pylist()
            edges = []
            for key, node, own in zip(keys, nodes, shingle_sets(batch.column(3).cast(pa.binary()).to_pylist())):
                shared = len(np.intersect1d(last, own, assume_unique=True)) if key == last_key else -1
                if shared >= 0 and shared >= MIN_SIMILARITY * (len(last) + len(own) - shared):
                    edges.append((first, node))
                else:
                    first = node
                last_key, last = key, own
            yield pa.RecordBatch.from_arrays([pa.array([edge[i] for edge in edges], pa.binary()) for i in (0, 1)], names=["a", "b"])

    prepare_workers(dense.sparkSession)
    return ordered.mapInArrow(linked, "a binary, b binary").distinct()


def compare_blocks(table: pa.Table, within: bool) -> pa.Table:
    """Links between two blocks of a branch, or inside one.

    ``within`` counts the links of nodes of one component: a row (``a``, NULL, ``linked``) for each
    node with links, where ``linked`` is the number of documents at their other ends. Otherwise only
    nodes of different components are compared, each two components until a link joins them: rows
    (``a``, ``b``, NULL) of two components.
    """
    low, high, key = (table.column(name)[0].as_py() for name in ("low", "high", "key"))
    part, copies = (table.column(name).to_numpy() for name in ("part", "copies"))
    nodes = table.column("node").to_pylist()
    keys, sketches = _matrix(table.column("keys"), np.int64), _matrix(table.column("sketch"), np.uint8)
    sets = shingle_sets(table.column("_own").cast(pa.binary()).to_pylist())
    sizes = np.array([len(own) for own in sets])
    codes = np.split(np.unique(np.concatenate(sets), return_inverse=True)[1], np.cumsum(sizes)[:-1])
    marks = np.zeros(sizes.sum(), np.int32)
    names = table.column("component").to_pylist()
    group = np.unique(np.array(names, object), return_inverse=True)[1]
    linked, edges = np.zeros(len(nodes), np.int64), []
    for x in np.flatnonzero(part == low):
        others = np.flatnonzero((part == high) & ((group == group[x]) == within))
        if low == high:
            others = others[others > x]
        others = others[_candidates(keys[x], keys[others], sketches[x], sketches[others], key)]
        if not len(others):
            continue
        marks[codes[x]] = 1
        shared = np.add.reduceat(marks[np.concatenate([codes[y] for y in others])], np.cumsum(sizes[others]) - sizes[others])
        marks[codes[x]] = 0
        others = others[shared >= MIN_SIMILARITY * (sizes[x] + sizes[others] - shared)]
        if within:
            linked[x] += copies[others].sum()
            linked[others] += copies[x]
        else:
            joined, at = np.unique(group[others], return_index=True)
            edges += [(names[x], names[y]) for y in others[at]]
            group[np.isin(group, joined)] = group[x]
    ends = np.flatnonzero(linked)
    return pa.table({"a": pa.array([nodes[x] for x in ends] + [a for a, _ in edges], pa.binary()),
                     "b": pa.array([None] * len(ends) + [b for _, b in edges], pa.binary()),
                     "linked": pa.array(linked[ends].tolist() + [None] * len(edges), pa.int64())})


def _block_count(size: str, n_bytes: str) -> Column:
    """Blocks for so many nodes and bytes of text; none for no nodes."""
    return F.ceil(F.greatest(F.col(size) / BLOCK_NODES, F.col(n_bytes) / BLOCK_BYTES)).cast("int")


def _crowded_links(dense: DataFrame, crowded: DataFrame, labels: DataFrame, within: bool) -> DataFrame:
    """What ``compare_blocks`` finds in the crowded branches, for nodes of the components ``labels``.

    Between components, the largest one of a branch is not compared with itself. Its nodes are
    repeated only for each block of the others, so a branch that is nearly connected costs little.
    """
    known = dense.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    own = known.select("component", "n_bytes", F.explode("keys").alias("key")).join(crowded.select("key"), "key").groupBy("key", "component").agg(
        F.count("*").alias("size"), F.sum("n_bytes").alias("bytes"))
    if within:
        cells = own.where("size > 1").select("key", "component", F.lit(0).alias("mains"), _block_count("size", "bytes").alias("rest"))
        joined, main, side = ["key", "component"], F.lit(False), F.col("component")
    else:
        largest = F.max(F.struct("size", "component", "bytes"))
        cells = own.groupBy("key").agg(largest.alias("main"), F.sum("size").alias("size"), F.sum("bytes").alias("bytes")).where(
            "size > main.size").select("key", F.col("main.component").alias("largest"), _block_count("main.size", "main.bytes").alias("mains"),
                                       F.expr("size - main.size").alias("size"), F.expr("bytes - main.bytes").alias("bytes")).select(
            "key", "largest", "mains", _block_count("size", "bytes").alias("rest"))
        joined, main, side = ["key"], F.col("component") == F.col("largest"), F.lit(None).cast("binary")
    # Blocks of the largest component have numbers below zero.
    draw = F.xxhash64("node")
    places = known.select("*", F.explode("keys").alias("key")).join(_small(stored(cells)), joined).withColumn("is_main", main).withColumn(
        "part", F.when(F.col("is_main"), -1 - F.pmod(draw, F.col("mains"))).otherwise(F.pmod(draw, F.col("rest"))).cast("int"))
    others = F.sequence(F.when(F.col("is_main"), F.lit(0)).otherwise(-F.col("mains")), F.col("rest") - 1)
    places = places.select("*", side.alias("side"), F.explode(others).alias("other")).select(
        "key", "side", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
        "part", "node", "component", "keys", "sketch", "copies", "_own")
    prepare_workers(dense.sparkSession)
    return places.groupBy("key", "side", "low", "high").applyInArrow(
        lambda table: compare_blocks(table, within), "a binary, b binary, linked long")


def _node(texts: list[bytes | None]) -> dict[str, list]:
    return {"_node": [node_of(own) for own in shingle_sets(texts)]}


def _texts(docs: DataFrame, wanted: DataFrame, text_col: str) -> DataFrame:
    """A text, ``_own``, of each wanted ``_node``."""
    if wanted.count() <= BLOCK_ROWS:
        wanted = F.broadcast(wanted)
    return map_texts(docs.select(F.col(text_col).cast("string").alias("_own")), _node, "_node binary", "_own", "_own").join(
        wanted, "_node", "left_semi").groupBy("_node").agg(F.first(F.coalesce("_own", F.lit(""))).alias("_own"))


def _verified(docs: DataFrame, pairs: DataFrame, text_col: str) -> DataFrame:
    """The candidate pairs whose full sets reach the threshold."""
    texts = _texts(docs, pairs.select(F.col("a").alias("_node")).union(pairs.select("b")).distinct(), text_col)
    both = pairs.join(texts.select(F.col("_node").alias("a"), F.col("_own").alias("p")), "a").join(
        texts.select(F.col("_node").alias("b"), F.col("_own").alias("q")), "b").select("a", "b", "p", "q")

    def similar(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, PAIR_ROWS):
                part = batch.slice(at, PAIR_ROWS)
                p, q = (shingle_sets(part.column(i).cast(pa.binary()).to_pylist()) for i in (2, 3))
                shared = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(p, q)])
                total = np.array([len(x) + len(y) for x, y in zip(p, q)]) - shared
                yield part.select(["a", "b"]).filter(pa.array(shared >= MIN_SIMILARITY * total))

    return both.mapInArrow(similar, "a binary, b binary")


def _dense(docs: DataFrame, nodes: DataFrame, crowded: DataFrame, text_col: str) -> DataFrame:
    """The nodes of the crowded branches with their texts."""
    own = nodes.select("node", F.explode("keys").alias("key")).join(crowded, "key").select(F.col("node").alias("_node")).distinct()
    return stored(nodes.join(_texts(docs, stored(own), text_col).withColumnRenamed("_node", "node"), "node").select(
        "node", "keys", "sketch", "copies", "n_bytes", "_own"))


def _classes(docs: DataFrame, id_col: str, text_col: str, count_links: bool) -> tuple[DataFrame, DataFrame]:
    """The node of each document, and each node's class (smallest id in it) and, if asked for, number of links."""
    members = stored(map_texts(docs, _sign, "node binary, keys array<long>, sketch binary, n_bytes long", id_col, text_col))
    nodes = members.groupBy("node").agg(F.first("keys").alias("keys"), F.first("sketch").alias("sketch"), F.first("n_bytes").alias("n_bytes"),
                                        F.count("*").alias("copies"), F.min(id_col).alias("first_id"))
    nodes = stored(nodes)
    branches = _branches(nodes)
    pairs = stored(_verified(docs, stored(_small_pairs(nodes, branches)), text_col))
    crowded = _small(branches.where(F.col("size") > SMALL_BRANCH))
    dense = _dense(docs, nodes, crowded, text_col)
    labels = components(pairs.union(_neighbours(dense, crowded)))
    joined = components(_crowded_links(dense, crowded, labels, within=False).select("a", "b")).select(
        F.col("node").alias("component"), F.col("component").alias("whole"))
    known = nodes.select("node", "copies", "first_id").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    known = known.join(joined, "component", "left").withColumn("component", F.coalesce("whole", "component")).drop("whole")
    firsts = known.groupBy("component").agg(F.min("first_id").alias("class_id"), F.sum("copies").alias("class_size"))
    labels = known.select("node", "component")
    found = known.join(firsts, "component").select("node", "component", "class_id", "class_size", "copies")
    if not count_links:
        return members, found.drop("copies")
    ends = pairs.select(F.col("a").alias("node"), F.col("b").alias("other")).union(pairs.select("b", "a"))
    degree = ends.join(nodes.select(F.col("node").alias("other"), "copies"), "other").select("node", F.col("copies").alias("linked")).union(
        _crowded_links(dense, crowded, labels, within=True).select("a", "linked")).groupBy("node").agg(F.sum("linked").alias("linked"))
    return members, found.join(degree, "node", "left").select(
        "node", "component", "class_id", "class_size", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"))


def similarity_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The class of near duplicates of each document, one row per row.

    ``class_id`` is the smallest id of all documents connected by links of at least
    ``MIN_SIMILARITY``; ``class_size`` counts them and ``n_links`` is the number of other documents
    at least as similar to it, copies included. NULL and empty texts are copies of each other.
    """
    members, classes = _classes(docs, id_col, text_col, count_links=True)
    return members.select(id_col, "node").join(classes, "node").select(id_col, "class_id", "class_size", "n_links")


def keep_one_of_each_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near duplicates and, of each class, the one with the smallest id.

    NULL and empty texts are copies of each other, so one of them stays; a NULL id counts as the largest.
    """
    _, classes = _classes(docs, id_col, text_col, count_links=False)
    repeated = stored(classes.where("class_size > 1").select(F.col("node").alias("_node"), F.col("component").alias("group")))
    if repeated.count() <= BLOCK_ROWS:
        repeated = F.broadcast(repeated)
    rows, (own_id, text) = numbered(docs, id_col, text_col)
    marked = map_texts(rows, _node, "_node binary", "c0", text, tuple(rows.columns[1:])).join(repeated, "_node", "left")
    first = F.struct(F.col(own_id).isNull(), own_id, F.xxhash64(text))
    chosen = marked.where("group is not null").groupBy("group").agg(F.min_by(F.struct(*rows.columns), first).alias("row")).select("row.*")
    return marked.where("group is null").select(*rows.columns).union(chosen).toDF(*docs.columns)
