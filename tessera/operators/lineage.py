"""Recursive traversal of a dependency edge table (a distinct recursive union).

Spark SQL's recursive CTE keeps duplicates (``UNION ALL``) and caps the depth, so the
closure is a DataFrame loop: join the frontier to the edges, drop edges already found
with an anti join, and checkpoint the new edges of each round. Every ``COMPACT_ROUNDS`` rounds
the edges found so far are written as one set, so the plan stays small.
The loop stops on an empty frontier, which also ends cycles, and raises at a depth
limit instead of returning a partial answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir


COMPACT_ROUNDS = 16


class DepthLimitExceeded(RuntimeError):
    """The traversal did not finish within the allowed number of rounds."""


def downstream_edges(seed: DataFrame, edges: DataFrame, src: str = "dependency_dag_name",
                     dst: str = "dag_name", max_depth: int = 1000) -> DataFrame:
    """Distinct ``(src, dst)`` edges reachable downstream of ``seed`` edges.

    ``seed`` and ``edges`` carry ``src`` and ``dst`` columns. In each round every edge
    whose ``src`` is the ``dst`` of an edge found in the previous round is added,
    until no new edge appears.
    """
    spark = seed.sparkSession
    checkpoint_dir(spark)
    all_edges = edges.select(src, dst).where(F.col(src).isNotNull() & F.col(dst).isNotNull()).distinct()
    found = seed.select(src, dst).distinct().checkpoint(eager=True)
    frontier = found
    depth = 0
    while True:
        nodes = frontier.select(F.col(dst).alias("_node")).distinct()
        step = all_edges.join(nodes, all_edges[src] == nodes["_node"], "left_semi")
        new = step.join(found, [src, dst], "left_anti").checkpoint(eager=True)
        if new.isEmpty():
            return found
        depth += 1
        if depth > max_depth:
            raise DepthLimitExceeded(f"lineage deeper than {max_depth} levels")
        found = found.unionByName(new)
        if depth % COMPACT_ROUNDS == 0:
            found = found.checkpoint(eager=True)
        frontier = new


def shortest_hops(sources: DataFrame, edges: DataFrame, src: str = "dependency_dag_name", dst: str = "dag_name",
                  max_depth: int = 1000) -> DataFrame:
    """``source``, ``node`` and ``hops``, the fewest edges between them, for every node that can be
    reached from each of the one-column ``sources``.

    All sources advance together. A round joins only the pairs found in the round before to the
    edges and drops known pairs, which also ends cycles. A source is not listed as its own node.
    """
    checkpoint_dir(sources.sparkSession)
    steps = edges.select(F.col(src).alias("node"), F.col(dst).alias("next")).where("node is not null and next is not null")
    steps = steps.distinct().checkpoint()
    start = sources.select(F.col(sources.columns[0]).alias("source")).where("source is not null").distinct()
    frontier = found = start.select("source", F.col("source").alias("node"), F.lit(0).alias("hops")).checkpoint()
    depth = 0
    while not frontier.isEmpty():
        depth += 1
        if depth > max_depth:
            raise DepthLimitExceeded(f"lineage deeper than {max_depth} levels")
        ahead = frontier.join(steps, "node").select("source", F.col("next").alias("node")).distinct()
        frontier = ahead.join(found, ["source", "node"], "left_anti").select("source", "node", F.lit(depth).alias("hops")).checkpoint()
        found = found.union(frontier)
        if depth % COMPACT_ROUNDS == 0:
            found = found.checkpoint()
    return found.where("hops > 0")
