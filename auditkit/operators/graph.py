"""Connected components of a table of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditkit.session import checkpoint_root


def _with_least(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Each link with its first node's least neighbour ``m``.

    The join is on a struct of the node: on the node itself it would rely on the
    partitioning of ``least``, and a node that many others hang on could not be split.
    """
    key = F.struct("u").alias("node")
    return edges.select(key, "u", "v").join(least.select(key, "m"), "node").drop("node")


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Rows ``(node, root)`` for every linked node; ``root`` is the smallest node of its component.

    Nodes can be of any type that has an order. Each round hangs every node's
    larger neighbours on its smallest one, then every node and its smaller
    neighbours on the smallest of those, which halves path lengths; the table
    never grows beyond one row per link. Rounds are cut with reliable
    checkpoints, so a lost executor costs no more than one round. Self-links,
    nulls and repeated links are allowed; an empty table gives an empty result.
    """
    checkpoint_root(links.sparkSession)
    edges = links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v")) \
        .where("u > v").distinct().checkpoint()
    state = None
    while True:
        # Larger neighbours of each node move to the node's smallest neighbour.
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = _with_least(both.where("v > u"), least).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Each node's smaller neighbours, and the node, move to the smallest of them.
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        moved = _with_least(edges, least).select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        edges = moved.where("u > v").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("root"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)
