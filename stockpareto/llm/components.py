"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from stockpareto.session import materialize


def _stored(links: DataFrame) -> tuple[DataFrame, dict]:
    """The links, written, with their number and a digest, both taken while they are written."""
    state = Observation()
    digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return materialize(links.observe(state, F.count(F.lit(1)).alias("n"), digest.alias("digest")), "links"), state.get


def _large_star(links: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return (both.filter("b > a").join(least.hint("merge"), "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a != b")
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that has a link to another node.

    ``links`` has two columns of one orderable type, in any order of the ends;
    null ends, self links and repeats are ignored.  A component is named by its
    smallest node.  Each round replaces links by links to smaller nodes and
    never adds any, so a node with very many neighbours costs no more than its
    links; the table is written to the shared checkpoint folder every round.  The
    joins never broadcast: tables of links grow with the graph, and a broadcast one
    passes through the driver, again in every round.
    """
    a, b = (F.col(c) for c in links.columns)
    links, state = _stored(links.filter(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    before = None
    while state != before:
        before = state
        links, state = _stored(_small_star(_large_star(links)))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
