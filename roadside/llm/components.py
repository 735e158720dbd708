"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadside.session import written_once


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of each node of ``edges`` (two bigint columns ``a``, ``b``).

    Returns one row per node that an edge between two different nodes
    touches: ``node`` and ``root``, the smallest node of its component.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours and itself.
    Both keep components whole and turn each into a star around its smallest
    node, in a number of rounds that grows with the logarithm of the longest
    chain.  Neighbours are only ever reduced to a minimum, never gathered, and
    each round is written to the shared checkpoint folder.
    """
    links = written_once(
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .distinct(),
        "links",
    )
    state = _state(links)
    while True:
        both = links.unionAll(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low"))
        large = (
            both.join(lowest, "node")
            .where("root > node")
            .select(F.col("root").alias("node"), F.least("node", "low").alias("root"))
            .distinct()
        )
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = (
            large.join(lowest, "node")
            .select(F.explode(F.array("node", "root")).alias("node"), F.col("low").alias("root"))
            .where("node <> root")
            .distinct()
        )
        links = written_once(small, "links")
        before, state = state, _state(links)
        if state == before:
            return links


def _state(links: DataFrame) -> tuple:
    """Count and order-free checksum of the links."""
    return tuple(
        links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root")), F.sum(F.hash("node", "root").cast("long"))).first()
    )
