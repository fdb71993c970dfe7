"""Linked groups: connected components, and the splitting of large groups into tiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import storage_root


def components(links: DataFrame) -> DataFrame:
    """Group the ends of links: (``node``, ``component``), with the least reachable node as component.

    ``links`` has two integer columns.  Every pass ties each node to the least
    of its neighbours and its neighbours to that one (Kiveris et al., 2014), so
    the number of passes grows with the logarithm of the longest chain.  Nulls
    and links of a node with itself are ignored; no links give no rows.
    """
    storage_root(links.sparkSession)
    a, b = links.columns
    stars = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint())
    state = _state(stars)
    while True:
        both = stars.union(stars.select("low", "high")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("high"), F.col("m").alias("low"))
        stars = small.union(least).where("high != low").distinct().checkpoint()
        before, state = state, _state(stars)
        if state == before:
            return (stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
                    .union(stars.select("low", "low").distinct()))


#: Rows of a few numbers that may be sent to every executor.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Narrow ``rows``, marked to be sent to every executor if they are at most ``BROADCAST_ROWS``; more are joined by a shuffle."""
    return F.broadcast(rows) if rows.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else rows


def _state(links: DataFrame):
    return links.agg(F.count("*"), F.bit_xor(F.xxhash64(*links.columns))).first()


def tiles(members: DataFrame, group: str, order: str, key: str, size: str, most: int, ratio: float) -> DataFrame:
    """Spread each group's members over tiles so that any two members that can match meet in one.

    The members of a group, in order of ``order`` and ``key``, are cut into
    blocks of about ``most`` by their summed ``size``.  A tile is a block with
    itself, or with a later block if their ``order`` values come within the
    factor ``ratio``.  Most groups fit one block and so make one tile.
    Returns ``members`` with ``tile`` (struct of the two block numbers) and
    ``block``, a row for each tile that the member belongs to.
    """
    before = Window.partitionBy(group).orderBy(order, key).rowsBetween(Window.unboundedPreceding, 0)
    blocked = members.withColumn("block", F.floor((F.sum(size).over(before) - F.col(size)) / most))
    ranges = blocked.groupBy(group, "block").agg(F.min(order).alias("low"), F.max(order).alias("high"))
    pairs = (ranges.toDF(group, "a", "low", "high")
             .join(ranges.toDF(group, "b", "low_b", "high_b"), group)
             .where((F.col("a") <= F.col("b")) & (F.col("low_b") * ratio <= F.col("high")))
             .select(group, F.struct("a", "b").alias("tile"),
                     F.explode(F.array_distinct(F.array("a", "b"))).alias("block")))
    return blocked.join(pairs, [group, "block"])
