"""Near-duplicate vectors by sorted projection passes.

In each pass, random hyperplanes turn every vector into a string of bits, and
all vectors are sorted by it.  Close vectors share long prefixes and so stand
near each other; each is compared with the next few.  Another pass has other
hyperplanes, so a pair missed by one, or cut by the edge of a partition, is met
in the next.  The more vectors there are, the longer the prefix that a pair must
share to stand near, so the number of passes grows with the table.  Pairs that pass the exact test are united across the passes, and
links are then counted among all members of a group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.groups import components, tiles
from fleetlens.session import storage_root

#: Vectors in a block of a group; a tile compares two blocks at most.
BLOCK = 4096
BITS = 63
#: Passes over small tables, whose vectors may be far from evenly spread.
LEAST_PASSES = 24


def passes_for(vectors: int, least: float, window: int, recall: float) -> int:
    """Passes after which a pair with cosine ``least`` among evenly spread vectors was met with chance ``recall``.

    A hyperplane leaves a pair on one side with chance 1 - angle / pi, and a
    pair is met if it shares the bits that leave half a ``window`` of vectors
    together on average; half, as some prefixes have far more than others.
    """
    bits = max(0.0, np.log2(2 * max(1, vectors) / window))
    met = (1 - np.arccos(np.clip(least, -1, 1)) / np.pi) ** bits
    return max(LEAST_PASSES, int(np.ceil(np.log(1 - recall) / np.log1p(-min(met, 1 - 1e-9)))))


def _unit(values: np.ndarray, dimension: int) -> np.ndarray:
    rows = values.reshape(-1, dimension).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that squares of tiny or huge numbers stay in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _united(unit: np.ndarray, window: int, least: float) -> np.ndarray:
    """For each row, a row that it is tied to, so that all linked window neighbours hang together."""
    parent = np.arange(len(unit))

    def top(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for step in range(1, min(window, len(unit) - 1) + 1):
        near = np.flatnonzero(np.einsum("ij,ij->i", unit[:-step], unit[step:]) >= least)
        for i in near[parent[near] != parent[near + step]]:
            a, b = top(i), top(i + step)
            parent[max(a, b)] = min(a, b)
    return parent


def vector_links(vectors: DataFrame, *, least: float = 0.9, recall: float = 0.99, window: int = 48, key: str = "vec_id",
                 vector: str = "embedding") -> DataFrame:
    """Link vectors of one length whose cosine is at least ``least``.

    Returns ``key``, ``n_links`` (other vectors linked directly) and
    ``component_id`` (the least key that links reach).  A vector that is null,
    empty or zero, or has a component that is null or not finite, has no links.
    Equal vectors are folded to one and count as often as they occur.  A lone
    pair that is just close enough is found with chance ``recall`` if the
    vectors are evenly spread; closer pairs and those in groups more often.
    """
    storage_root(vectors.sparkSession)
    numbers = F.col(vector)
    finite = ~F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(finite & F.exists(numbers, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(key).alias("id"), F.when(usable, numbers).alias("vector"))
    known = F.col("vector").isNotNull()
    rows = rows.withColumns({"h1": F.when(known, F.xxhash64("vector")), "h2": F.when(known, F.xxhash64(F.lit(1), "vector"))})
    distinct = (rows.where("vector is not null").groupBy("h1", "h2")
                .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
                .withColumn("dimension", F.size("vector")).checkpoint())
    passes = passes_for(distinct.count(), least, window, recall)
    id_type = rows.schema["id"].dataType.simpleString()
    value_type = distinct.schema["vector"].dataType.simpleString()

    def project(batches):
        for batch in batches:
            sizes = batch.column("dimension").to_numpy()
            for dimension in np.unique(sizes):
                part = batch.filter(pa.array(sizes == dimension))
                unit = _unit(part.column("vector").flatten().to_numpy(), dimension)
                for number in range(passes):
                    planes = np.random.default_rng([number, dimension]).standard_normal((dimension, BITS))
                    bits = (unit @ planes > 0) @ (1 << np.arange(BITS, dtype=np.int64)[::-1])
                    yield pa.RecordBatch.from_arrays(
                        [part.column("id"), part.column("dimension"), pa.array(np.full(len(bits), number, np.int32)), pa.array(bits),
                         part.column("vector")], ["id", "dimension", "pass", "bits", "vector"])

    def compare(batches):
        kept = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if kept is None else [kept, batch]).combine_chunks()
            batch = table.to_batches()[0]
            run = batch.column("dimension").to_numpy().astype(np.int64) * passes + batch.column("pass").to_numpy()
            edges = np.flatnonzero(np.diff(run, prepend=-1, append=-1))
            for start, end in zip(edges, edges[1:]):
                part = batch.slice(start, end - start)
                tied = _united(_unit(part.column("vector").flatten().to_numpy(), run[start] // passes), window, least)
                some = np.flatnonzero(tied != np.arange(len(tied)))
                yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(some)), part.column("id").take(pa.array(tied[some]))],
                                                 ["a", "b"])
            kept = batch.slice(max(0, batch.num_rows - window))

    order = ["dimension", "pass", "bits"]
    ties = (distinct.select("id", "dimension", "vector")
            .mapInArrow(project, f"id {id_type}, dimension int, pass int, bits long, vector {value_type}")
            .repartitionByRange(*order, "id").sortWithinPartitions(*order, "id").mapInArrow(compare, f"a {id_type}, b {id_type}"))
    groups = components(ties.distinct()).toDF("id", "component").checkpoint()

    def count(tile: pd.DataFrame) -> pd.DataFrame:
        unit = _unit(np.concatenate(tile.vector.to_numpy()), len(tile.vector.iloc[0]))
        first = (tile.block == tile.tile.iloc[0]["a"]).to_numpy()
        alone = tile.tile.iloc[0]["a"] == tile.tile.iloc[0]["b"]
        linked = unit[first] @ unit[first if alone else ~first].T >= least
        copies, links = tile.copies.to_numpy(), np.zeros(len(tile), np.int64)
        if alone:
            np.fill_diagonal(linked, False)
            links = linked @ copies
        else:
            links[first], links[~first] = linked @ copies[~first], copies[first] @ linked
        return pd.DataFrame({"id": tile.id, "links": links})

    members = distinct.join(groups, "id").select("component", "id", F.lit(1).alias("one"))
    found = (tiles(members, "component", "one", "id", "one", BLOCK, 0.0).join(distinct.select("id", "copies", "vector"), "id")
             .groupBy("component", "tile").applyInPandas(count, f"id {id_type}, links long").groupBy("id").agg(F.sum("links").alias("links")))
    known = (distinct.select("h1", "h2", "copies", F.col("id").alias("first")).join(groups.withColumnRenamed("id", "first"), "first", "left")
             .join(found.withColumnRenamed("id", "first"), "first", "left"))
    return (rows.select("id", "h1", "h2").join(known, ["h1", "h2"], "left")
            .select(F.col("id").alias(key), F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
                    F.coalesce("component", "first", "id").alias("component_id")))
