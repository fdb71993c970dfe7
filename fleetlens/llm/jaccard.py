"""Exact join of documents whose sets of word n-grams are alike by Jaccard similarity.

1. Candidates.  A set's shingles are ordered by hash and cut into blocks at
   fixed hash values.  Two alike sets differ in fewer shingles than there are
   blocks, so they have some blocks in common; each block is the key of an
   index list.  Unlike lists of single shingles, such a list stays short when
   a phrase or passage is common, and it skips all sets of an unfit size.
   Shingles of widespread passages are left out of the blocks: sets that have
   only these in common would otherwise chain most of the corpus together.
2. Groups.  Sets that share a list are grouped; a large group is cut into
   tiles of bounded size by set size (``groups.tiles``).
3. Answers.  In a tile, the overlap of a set with every other comes from the
   tile's index lists, of which only the positions of sets of fitting size are
   read.  Where an answered set is close, its overlaps are corrected by the lists
   of the shingles in which the two differ.

Equal sets are folded to one before step 2, so copies cost next to nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.groups import broadcast_if_small, components, tiles
from fleetlens.llm.textscan import mixed, shingles, text_slices
from fleetlens.session import storage_root

#: One block more for so many that may differ, so that few sets have more empty blocks than can be passed over: equal
#: empty blocks say nothing, and their lists would tie most of the corpus together.
SPARE = 8
#: Text bytes over which shingles are counted at once, and how many widespread ones are left out of the blocks at most.
#: Which ones are left out changes the work, never the result.
COUNTED_BYTES, MOST_COMMON = 1 << 22, 1 << 17
#: Shingles in a block of a group; a tile holds two blocks at most.
BLOCK_SHINGLES = 1 << 19


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Every text's distinct shingle hashes in ascending order, and each text's bounds in them.

    A text of fewer than ``width`` words has all its words as its one shingle.
    """
    hashes, row, texts = shingles(column, width)
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(row[new], np.arange(texts + 1))


class _Blocks:
    """How sets of one range of sizes are cut into blocks.

    Range ``r`` holds the sizes from ``least(r)`` up to ``least(r + 1)``, so an
    alike smaller set lies in the same range or the one below.
    """

    def __init__(self, likeness: Fraction):
        self.likeness = likeness
        self.starts = [1]
        while self.starts[-1] < 1 << 40:
            self.starts.append(int(self.starts[-1] / likeness) + 1)
        self.starts = np.array(self.starts)

    def range_of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, sizes, side="right") - 1

    def differing(self, sizes: np.ndarray) -> np.ndarray:
        """The most shingles in which two alike sets differ that have ``sizes`` shingles together."""
        likeness = self.likeness.numerator / self.likeness.denominator
        return (sizes * (1 - likeness) / (1 + likeness) + 1e-6).astype(np.int64)

    def count(self, sizes: np.ndarray, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Blocks for each range, how many of them the set needs, and how many of those may be empty and passed over.

        Of the first d + e + 1 blocks, sets that differ in d shingles share
        e + 1.  What a set may differ in depends on its own size, so a small
        one of its range needs fewer lists; any it may match needs these too.
        """
        most = self.starts[ranges + 1] - 1
        differing = self.differing(2 * most)
        spare = np.where(differing == 0, 0, 1 + differing // SPARE)
        largest = np.minimum(most, (sizes / float(self.likeness) + 1e-6).astype(np.int64))
        return differing + 1 + spare, self.differing(sizes + largest) + 1 + spare, spare


def _nodes(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash of every set as a whole."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes))])
    return mixed(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _common(texts: DataFrame, width: int) -> np.ndarray:
    """The shingles that several texts share in many places of the corpus, in ascending order, ``MOST_COMMON`` at most."""
    def count(batches):
        for rows in text_slices(batches, size=COUNTED_BYTES):
            hashes, met = [], set()
            for part in text_slices([rows]):
                own, bounds = shingle_sets(part.column("text"), width)
                for i, node in enumerate(_nodes(own, bounds).tolist()):
                    if node not in met:  # a copied text is no passage that several texts share
                        met.add(node)
                        hashes.append(own[bounds[i]:bounds[i + 1]])
            found, texts = np.unique(np.concatenate(hashes), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found[texts > 1].view(np.int64)), pa.array(texts[texts > 1])], ["shingle", "texts"])

    found = (texts.mapInArrow(count, "shingle long, texts long").groupBy("shingle").agg(F.sum("texts").alias("texts"))
             .where("texts > 4").orderBy(F.desc("texts"), "shingle").limit(MOST_COMMON).toArrow())
    return np.sort(found.column("shingle").to_numpy().view(np.uint64))


def _signatures(hashes: np.ndarray, bounds: np.ndarray, blocks: _Blocks, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row of set, index list) for the blocks that every set needs."""
    sizes = np.diff(bounds)
    row = np.repeat(np.arange(len(sizes)), sizes)
    if len(common):
        rare = common[np.minimum(np.searchsorted(common, hashes), len(common) - 1)] != hashes
        hashes, row = hashes[rare], row[rare]
    rows, keys = [], []
    content = mixed(hashes + np.uint64(77))
    some = np.flatnonzero(sizes)
    own = blocks.range_of(np.maximum(sizes, 1))
    for up in (0, 1):
        ranges = own + up
        count, needed, spare = (np.where(sizes > 0, x, 0) for x in blocks.count(sizes, ranges))
        offset = np.concatenate([[0], np.cumsum(count)])
        block = ((hashes >> np.uint64(32)) * count[row].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        at = offset[row] + block
        sums = np.zeros(offset[-1] + 1, np.uint64)
        starts = np.flatnonzero(np.diff(at, prepend=-1))
        filled = np.zeros(offset[-1], bool)
        if len(starts):
            sums[at[starts]] = np.add.reduceat(content, starts)
            filled[at[starts]] = True
        owner = np.repeat(np.arange(len(sizes)), count)
        number = np.arange(offset[-1]) - offset[owner]
        needs = number < needed[owner]
        empty = np.bincount(owner[needs & ~filled], minlength=len(sizes))
        kept = needs & (filled | (empty > spare)[owner])
        keys.append(mixed(sums[:-1] + mixed(number.astype(np.uint64) + (ranges[owner].astype(np.uint64) << np.uint64(32))))[kept])
        rows.append(owner[kept])
    return np.concatenate(rows) if len(some) else np.zeros(0, np.int64), np.concatenate(keys)


def _answers(sets: list[np.ndarray], likeness: Fraction) -> Iterator[tuple[int, np.ndarray]]:
    """For every set, the positions of sets in the list that are alike, itself and all smaller ones included.

    ``sets`` is in order of size.  Index lists hold positions in that order, so
    the sets of fitting size stand together in each list.
    """
    sizes = np.array([len(s) for s in sets])
    terms, listed = np.unique(np.concatenate(sets), return_inverse=True)
    listed = np.sort(listed * len(sets) + np.repeat(np.arange(len(sets)), sizes))
    top, bottom = likeness.numerator, likeness.denominator

    def overlaps(shingles: np.ndarray, low: int, high: int) -> np.ndarray:
        term = np.searchsorted(terms, shingles) * len(sets)
        start = np.searchsorted(listed, term + low)
        length = np.searchsorted(listed, term + high) - start
        at = np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())
        return np.bincount(listed[at] % len(sets) - low, minlength=high - low)

    pivot, known, low, high = None, None, 0, 0
    for i, own in enumerate(sets):
        if i < high and 4 * known[i - low] > 3 * max(len(pivot), len(own)):
            found = (known + overlaps(np.setdiff1d(own, pivot, assume_unique=True), low, high)
                     - overlaps(np.setdiff1d(pivot, own, assume_unique=True), low, high))
        else:
            low = int(np.searchsorted(sizes * bottom, top * len(own)))
            high = int(np.searchsorted(sizes * top, bottom * len(own), side="right"))
            pivot, known = own, overlaps(own, low, high)
            found = known
        yield i, low + np.flatnonzero(found * bottom >= top * (sizes[low:high] + len(own) - found))


def _joined(width: int, likeness: Fraction):
    def join(tile: pd.DataFrame) -> pd.DataFrame:
        """Ties that connect what is alike in a tile, at most one for each set."""
        hashes, bounds = shingle_sets(pa.array(tile.text, pa.string()), width)
        order = np.argsort(np.diff(bounds), kind="stable")
        ids, label = tile.id.to_numpy()[order], np.arange(len(order))
        for _, alike in _answers([hashes[bounds[k]:bounds[k + 1]] for k in order], likeness):
            met = np.unique(label[alike])
            if len(met) > 1:
                label[np.isin(label, met)] = met[0]
        return pd.DataFrame({"a": ids, "b": ids[label]})[label != np.arange(len(order))]
    return join


def alike_groups(documents: DataFrame, *, width: int = 5, likeness: Fraction = Fraction(8, 10),
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents linked, directly or through others, by alike shingle sets.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case; sets link when their intersection is at least ``likeness`` of
    their union.  Returns ``key``, ``n_shingles`` and ``component_id``, the
    least key of the document's group.  A document without words, or null, has
    an empty set and stays alone.
    """
    storage_root(documents.sparkSession)
    texts = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))

    def describe(batches):
        for rows in text_slices(batches):
            hashes, bounds = shingle_sets(rows.column("text"), width)
            sizes, node = np.diff(bounds), _nodes(hashes, bounds)
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array(sizes), pa.array(node, mask=sizes == 0)], ["id", "n", "node"])

    def index(batches):
        blocks = _Blocks(likeness)
        for rows in text_slices(batches):
            hashes, bounds = shingle_sets(rows.column("text"), width)
            row, lists = _signatures(hashes, bounds, blocks, common)
            yield pa.RecordBatch.from_arrays([rows.column("id").take(pa.array(row)), pa.array(lists.view(np.int64))],
                                             ["id", "list"])

    common = _common(texts, width)
    id_type = texts.schema["id"].dataType.simpleString()
    sets = texts.mapInArrow(describe, f"id {id_type}, n long, node long").checkpoint()
    distinct = sets.where("node is not null").groupBy("node").agg(F.min("id").alias("id"), F.first("n").alias("n"))
    listed = texts.mapInArrow(index, f"id {id_type}, list long")
    leader = F.min("id").over(Window.partitionBy("list"))
    rough = components(listed.select("id", leader.alias("leader")).where("id != leader").distinct())
    # Copies of one set share all lists; only the first of them goes on.
    members = distinct.join(rough.toDF("id", "group"), "id")
    several = members.groupBy("group").count().where("count > 1").select("group")
    tiled = tiles(members.join(several, "group").select("group", "id", "n"), "group", "n", "id", "n", BLOCK_SHINGLES,
                  float(likeness)).checkpoint()
    # Most texts are in no group: where its members are few enough, only their texts move.
    ties = (texts.join(broadcast_if_small(tiled), "id").groupBy("group", "tile")
            .applyInPandas(_joined(width, likeness), f"a {id_type}, b {id_type}"))
    linked = components(ties)
    firsts = (distinct.join(linked.toDF("id", "component"), "id", "left")
              .select("node", F.coalesce("component", "id").alias("component")))
    return (sets.join(firsts, "node", "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id")))
