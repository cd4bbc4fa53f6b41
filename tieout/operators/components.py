"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.session import scratch_folder


EDGES_PER_FILE = 1 << 20


def _local_stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace each batch's edges by one link from every node to the smallest node it reaches there."""
    for batch in batches:
        above = {}

        def top(node):
            while node in above:
                above[node] = above.get(above[node], above[node])
                node = above[node]
            return node

        for pair in zip(batch.a, batch.b, strict=True):
            low, high = sorted(map(top, pair))
            if low != high:
                above[high] = low
        yield pd.DataFrame({"a": pd.Series(list(above), dtype=batch.a.dtype),
                            "b": pd.Series([top(n) for n in above], dtype=batch.b.dtype)})


def _hook(edges: DataFrame, upward: bool) -> DataFrame:
    """Link every node's larger (``upward``) or smaller neighbours to its smallest neighbour.

    The smallest neighbour is a grouped minimum joined back, so a node with
    most of the edges is reduced map-side and its join partition can split.
    """
    if upward:
        near = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    met = near.join(low, "a")
    if upward:
        out = met.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = met.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            low.select("a", F.col("low").alias("b")))
    return out.filter("a <> b").distinct()


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``; the component is its smallest node.

    Links are first shortened within each batch of edges.  Then two star
    operations alternate until the edge set stops changing, in a number of rounds
    that grows with the logarithm of the longest chain.  Each round is written
    under the shared checkpoint folder, in as many files as its edges fill.  Edges
    with a NULL end and self-loops are ignored; an empty edge table gives an empty
    result.
    """
    folder = scratch_folder(spark, "components")
    edges = edges.select("a", "b").filter("a <> b").distinct()
    schema = edges.schema
    edges.write.parquet(f"{folder}/links")
    edges = spark.read.schema(schema).parquet(f"{folder}/links")
    files = edges.count() // EDGES_PER_FILE + 1
    edges = edges.coalesce(files).mapInPandas(_local_stars, schema)
    before, step = None, 0
    while True:
        edges.coalesce(files).write.parquet(f"{folder}/{step}")
        edges = spark.read.schema(schema).parquet(f"{folder}/{step}")
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            break
        before, step = mark, step + 1
        edges = _hook(_hook(edges, upward=True), upward=False)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
