"""Mix sources to target weights: how often to take each document, 0, 1 or 2 times.

A source's target over its size says how many copies of each of its documents
are wanted on average.  The fractions are rounded by the pivotal method: two
documents trade fractional words, by chance, until one of them has a whole
number of copies, which keeps both the source's word total and every
document's expected copies.  Groups of documents round in parallel; each
leaves at most one fractional document, and these meet in ever fewer groups
until a source has one left.  So the words taken from a source miss its target
by less than one document.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import storage_root

#: Documents that one group rounds, about.
GROUP = 4096
#: With more sources than this, their table is joined by shuffle instead of sent to every executor.
FEW_SOURCES = 200_000
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, most_copies: int) -> DataFrame:
    """(``number``, ``source``, ``source_size``, ``target``) for each source.

    Sources in code-point order, null last, get ``weights`` in turn and divide
    ``share`` of all words by them.  No target exceeds ``most_copies`` times
    the source's size; what is over goes to the others by weight.
    """
    spark = sizes.sparkSession
    ordered = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).orderBy(F.col("source").asc_nulls_last())
    numbered = ordered.rdd.zipWithIndex().map(lambda x: (x[1], x[0][0], x[0][1]))
    sources = (spark.createDataFrame(numbered, f"number long, source {sizes.schema['source'].dataType.simpleString()}, source_size long")
               .withColumn("weight", F.array(*map(F.lit, weights))[(F.col("number") % len(weights)).cast("int")])
               .withColumn("most", most_copies * F.col("source_size")).checkpoint())
    wanted = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, before = 0.0, None
    while level != before:  # words for each unit of weight; it only rises
        full = F.col("weight") * F.lit(level) >= F.col("most") if before is not None else F.lit(False)
        taken, free = sources.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        before, level = level, (wanted - (taken or 0)) / free if free else level
    return sources.select("number", "source", "source_size",
                          F.least(F.col("weight") * F.lit(level), F.col("most").cast("double")).alias("target"))


def _round(group: pd.DataFrame) -> pd.DataFrame:
    """Pair the group's fractional documents until at most one is left."""
    group = group.sort_values(["order", "id", "size"], kind="stable", na_position="last").reset_index(drop=True)
    part, sizes, chance = group.part.to_numpy(copy=True), group["size"].to_numpy(), group.chance.to_numpy()
    held = None
    for i in range(len(part)):
        if not 0 < part[i] < 1:
            continue
        if sizes[i] == 0:  # no words to trade
            part[i] = 0.0
            continue
        if held is None:
            held = i
            continue
        a, b = sizes[held], sizes[i]
        up = min((1 - part[held]) * a, part[i] * b)
        down = min(part[held] * a, (1 - part[i]) * b)
        if chance[i] * (up + down) < down:  # words move to the held document
            done = (1.0, part[i] - up / b) if (1 - part[held]) * a <= part[i] * b else (part[held] + up / a, 0.0)
        else:
            done = (0.0, part[i] + down / b) if part[held] * a <= (1 - part[i]) * b else (part[held] - down / a, 1.0)
        part[held], part[i] = done
        held = i if 0 < part[i] < 1 else held if 0 < part[held] < 1 else None
    group["part"] = part
    return group


def mix(documents: DataFrame, *, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, most_copies: int = 2,
        key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How many words the mix takes from each document.

    Returns ``key``, ``size`` (words; null text has none), ``source_size``,
    ``target`` (the source's), ``copies`` and ``taken`` (copies times size).
    Chance comes from hashes of the keys, so a rerun takes the same documents.
    """
    storage_root(documents.sparkSession)
    sizes = documents.select(F.col(key).alias("id"), F.col(source).alias("source"),
                             F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size")).checkpoint()
    targets = source_targets(sizes, weights, share, most_copies)
    if targets.count() <= FEW_SOURCES:
        targets = F.broadcast(targets)
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    counts = sizes.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    rows = (sizes.join(targets, sizes.source.eqNullSafe(targets.source)).drop("source")
            .withColumn("whole", F.floor(wanted)).withColumn("part", wanted - F.col("whole"))
            .withColumn("order", F.xxhash64("id", F.lit(1))).withColumn("chance", F.pmod(F.xxhash64("id", F.lit(2)), F.lit(1 << 40)) / (1 << 40)))
    groups = max(1, -(-counts // GROUP))
    settled = []
    while True:
        rows = (rows.groupBy("number", F.pmod("order", F.lit(groups)).alias("group"))
                .applyInPandas(_round, rows.schema).checkpoint())
        fractional = (F.col("part") > 0) & (F.col("part") < 1)
        if groups == 1:
            settled.append(rows.withColumn("part", F.when(fractional, (F.col("chance") < F.col("part")).cast("double"))
                                           .otherwise(F.col("part"))))
            break
        settled.append(rows.where(~fractional))
        rows, groups = rows.where(fractional), -(-groups // GROUP)
    out = settled[0]
    for more in settled[1:]:
        out = out.union(more)
    copies = F.col("whole") + F.col("part").cast("long")
    return out.select(F.col("id").alias(key), "size", "source_size", "target", copies.alias("copies"),
                      (copies * F.col("size")).alias("taken"))
