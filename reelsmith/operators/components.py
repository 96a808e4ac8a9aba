"""Groups of everything that is connected over links, however long the chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsmith.session import stored


def _hang_larger(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.min("low").alias("least"))
    return both.join(least, "node").filter("low > node").select(
        F.col("low").alias("node"), F.least("node", "least").alias("low")).distinct()


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("low").alias("least"))
    others = links.join(least, "node").filter("low > least").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return least.withColumnRenamed("least", "low").unionByName(others).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node of its component for every linked node but that smallest one.

    ``links`` has ``node`` and ``low``, numbers or texts; links of a node to itself are
    ignored. Each round rehangs links towards smaller nodes, which at least halves long
    chains, until every component is a star. Rounds are written to shared storage.
    """
    current = stored(links.filter("node <> low").select(
        F.greatest("node", "low").alias("node"), F.least("node", "low").alias("low")).distinct(), "links")
    before = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return current.select("node", F.col("low").alias("component"))
        before = state
        current = stored(_hang_smaller(_hang_larger(current)), "links")


def components_by_keys(members: DataFrame) -> DataFrame:
    """Smallest member reachable over shared keys, for every member but that smallest one.

    ``members`` has a row per ``member`` and ``key``; null keys connect nothing. Members of a key are linked to
    its smallest one only, so a common key doesn't multiply rows.
    """
    keyed = stored(members.select("member", "key").dropna().distinct(), "members")
    least = keyed.groupBy("key").agg(F.min("member").alias("low"), F.max("member").alias("high")).filter("high > low")
    return connected_components(keyed.join(least, "key").select(F.col("member").alias("node"), "low"))
