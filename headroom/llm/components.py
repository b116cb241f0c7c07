"""Connected components of a large graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.llm.tables import checkpointed


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v") % 1_000_003)).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every node that has a link to another.

    ``links`` has the columns ``u`` and ``v`` (long, or any ordered type);
    repeated links, links in either direction, self links and links with a
    NULL end are fine (the last two are ignored). Returns ``node`` and
    ``component``; an empty table gives an empty table.

    Alternates two steps until nothing changes: every node points its larger
    neighbours, then its smaller ones, at the smallest node of its
    neighbourhood. Each step only groups and joins on single nodes, the
    number of links never grows, and long chains shrink geometrically.
    """
    edges = links.where(F.col("u") != F.col("v")).select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    edges = checkpointed(edges.distinct())
    before = _fingerprint(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.where(F.col("v") > F.col("u")).join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = larger.where(F.col("u") != F.col("v")).distinct()
        smallest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        smaller = smaller.unionByName(smallest.select("u", F.col("m").alias("v")))
        edges = checkpointed(smaller.where(F.col("u") != F.col("v")).distinct())
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    nodes = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct()
