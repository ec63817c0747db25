"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitrating.session import ensure_checkpoint_dir


def _state(links: DataFrame) -> tuple:
    """A fingerprint of a set of links: one row, whatever their number."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low")), F.sum(F.col("low").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` that has a link to another.

    ``a`` and ``b`` are whole-number columns; a link counts in both directions, and links
    with a NULL end or from a node to itself don't count. Each round hooks every node's
    neighbours to the smallest one, first those above it and then those below, until each
    component is a star around its smallest node. The number of links never grows, and the
    rounds grow with the logarithm of the longest path. Only one summary row per round
    reaches the driver, and each round is checkpointed.
    """
    ensure_checkpoint_dir(links.sparkSession)
    ends = links.filter(F.col(a) != F.col(b))
    now = ends.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint(eager=True)
    before, state = None, _state(now)
    while state != before:
        both = now.select(F.col("high").alias("node"), F.col("low").alias("other")).union(now.select("low", "high"))
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        above = both.filter("other > node").join(least, "node")
        hooked = above.select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct()
        below = hooked.join(hooked.groupBy("high").agg(F.min("low").alias("least")), "high")
        moved = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
        now = below.select(moved.alias("high"), F.col("least").alias("low")).distinct().checkpoint(eager=True)
        before, state = state, _state(now)
    stars = now.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.union(now.select("low", "low").distinct())
