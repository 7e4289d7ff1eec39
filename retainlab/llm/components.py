"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lowest(edges: DataFrame) -> DataFrame:
    """Each edge's neighbour b next to the least neighbour of a (or a itself)."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    return edges.join(least, "a").select("a", "b", F.least("a", "m").alias("m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """The members (node, root) of every component with an edge; root is its least node.

    ``edges`` has two columns of the same type.  Rounds of large and small
    stars hang ever more nodes below the least one they are linked with, until
    nothing changes; the rounds grow with the logarithm of a component's
    length.  Each round's edges are written to the checkpoint folder.  Rows
    with a null end and loops don't count.
    """
    a, b = edges.columns
    current = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct().checkpoint()
    before = None
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _lowest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = _lowest(large)
        current = (small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                   .unionByName(small.select("a", F.col("m").alias("b"))).distinct().checkpoint())
        now = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            break
        before = now
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()
