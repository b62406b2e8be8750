"""Connected components of a large graph, by alternating star operations.

Every round first links all larger neighbours of a node to the smallest one
around it, then does the same for the smaller neighbours. Chains fold up to
half their length each time, so a graph settles in a number of rounds that
grows with the logarithm of its size. Rounds run until nothing changes. Each
is two grouped minimums and two joins over the links, whatever the degree of a
node, and is checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import checkpoint_root


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link each ``v`` to the smallest value around its ``u``, given rows (u, v)."""
    least = links.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
    joined = links.join(least, "u")
    return joined.select(F.col("v").alias("a"), F.col("low").alias("b")).union(
        joined.select(F.col("u").alias("a"), F.col("low").alias("b"))
    )


def _round(links: DataFrame) -> DataFrame:
    both = links.selectExpr("a as u", "b as v").union(links.selectExpr("b as u", "a as v"))
    large = _to_smallest(both).filter("a > b").distinct()
    return _to_smallest(large.selectExpr("a as u", "b as v")).filter("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to, for every node of ``links``.

    ``links`` has two columns of one orderable type, in either direction.
    Links to null or to the node itself say nothing; a node that has no others
    is absent from the result.
    """
    checkpoint_root(links.sparkSession)
    first, second = links.columns
    current = links.select(
        F.greatest(first, second).alias("a"), F.least(first, second).alias("b")
    ).filter(F.col(first).isNotNull() & F.col(second).isNotNull() & (F.col("a") > F.col("b")))
    current = current.distinct().checkpoint(eager=True)
    state = None
    while True:
        total = current.agg(
            F.count(F.lit(1)), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0))
        ).first()
        if tuple(total) == state:
            break
        state = tuple(total)
        current = _round(current).checkpoint(eager=True)
    stars = current.selectExpr("a as node", "b as component")
    return stars.union(stars.select("component", "component").distinct())
