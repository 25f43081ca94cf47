"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.session import run_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a``, ``b``).

    The component is named by its smallest node.  Alternating star steps:
    the larger neighbours of each node are linked to the smallest node
    around it, then the node and its smaller neighbours are.  Both keep
    components as they are, and the number of rounds grows with the
    logarithm of a component's size.  Each round is written to the shared
    folder, so a lost executor costs one round at most.
    """
    spark = edges.sparkSession
    folder = run_dir(spark, "components")
    edges = edges.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    state, rounds = None, 0
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _star(both, F.col("b") > F.col("a"))
        edges = _star(edges, F.lit(True)).distinct()
        path = f"{folder}/{rounds}"
        edges.write.parquet(path)
        edges = spark.read.schema(edges.schema).parquet(path)
        # Wrapping sums of hashes tell whether the edges are still the same.
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state, rounds = now, rounds + 1
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _star(edges: DataFrame, moved) -> DataFrame:
    """Link the neighbours ``b`` of each ``a`` that are ``moved``, and ``a``, to the smallest of them all."""
    smallest = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    linked = (edges.where(moved).join(smallest, "a")
              .select(F.col("b").alias("a"), F.col("least").alias("b")))
    own = smallest.select("a", F.col("least").alias("b"))
    return linked.unionByName(own).where(F.col("a") != F.col("b"))
