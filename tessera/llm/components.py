"""Connected components of a table of links, by propagating the smallest label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """The rows computed once and kept in the shared checkpoint folder, safe from lost executors."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all nodes of the links ``a`` - ``b``.

    Each round, every node takes the smallest label among itself and its neighbours and passes it
    to the node that is its label so far, so that whole groups move at once. Then it takes the label
    which its new label has by now. Long chains need few rounds, and so little of Spark's driver,
    which keeps notes of every task. Only counts reach it.
    """
    # Merge joins keep the rounds' tables off Spark's driver, which would collect them to broadcast them.
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct()).hint("merge")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
    changed = 1
    while changed:
        near = both.join(labels.select(F.col("node").alias("b"), "component"), "b").select(
            F.col("a").alias("node"), "component", F.lit(None).alias("own"))
        lower = near.union(labels.select("node", "component", F.col("component").alias("own"))).groupBy("node").agg(
            F.min("component").alias("low"), F.max("own").alias("component"))
        told = lower.select(F.explode(F.array(
            F.struct("node", "low", "component"),
            F.struct(F.col("component").alias("node"), "low", F.lit(None).cast(labels.schema["component"].dataType).alias("component")),
        )).alias("told")).select("told.*").groupBy("node").agg(F.min("low").alias("low"), F.max("component").alias("component"))
        ahead = told.select(F.col("node").alias("low"), F.col("low").alias("ahead")).hint("merge")
        moved = stored(told.join(ahead, "low").select(
            "node", F.col("ahead").alias("component"), (F.col("ahead") != F.col("component")).alias("moved")))
        changed = moved.where("moved").limit(1).count()
        labels = moved.select("node", "component")
    return labels
