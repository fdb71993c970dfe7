"""Find benchmark items copied or paraphrased in training documents.

Runs of a few words (seeds) that a document shares with an item mark where to
look, and a Smith-Waterman alignment of the item's words with that passage
says how much of the item is there.  Only an item's rarest seeds mark it, those
that the fewest other items hold: wording that many questions share, such as
their beginning, is no sign of any of them.  How many documents hold a seed does
not matter, so an item that leaked a million times is found in each.
Everyday wording marks many passages that hold no item; those with too few of
the item's words to reach the wanted score are passed over without aligning.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.textscan import PLAIN, Rolling, Words, row_of, text_slices

#: Words of items looked for in one pass over the corpus; more items take more passes.
WORDS_A_PASS = 1_000_000


class _Items:
    """Items as word hashes, and an index from seeds to places in them."""

    def __init__(self, ids: pa.Array, texts: pa.Array, seed: int):
        words = Words(texts, PLAIN)
        self.ids, self.seed = ids, seed
        self.hashes, self.bounds = words.hashes, words.bounds
        grams = Rolling(words.hashes).grams(seed)
        at = np.arange(len(grams))
        row = row_of(words.bounds, at)
        at = at[at + seed <= words.bounds[row + 1]]
        order = np.argsort(grams[at], kind="stable")
        self.place, found = at[order], grams[at][order]
        rare = self._rare(found)
        self.place, found = self.place[rare], found[rare]
        self.seeds, self.first = np.unique(found, return_index=True)
        self.last = np.append(self.first[1:], len(found))
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.seeds >> np.uint64(42)] = True
        self.vocabularies = {}

    def _rare(self, seeds: np.ndarray) -> np.ndarray:
        """Which places' seeds are held by no more items than the rarest quarter of their item's seeds."""
        item, seed = row_of(self.bounds, self.place), np.unique(seeds, return_inverse=True)[1]
        holders = np.bincount(np.unique(seed * len(self.bounds) + item) // len(self.bounds))[seed]
        order = np.lexsort((holders, item))
        first = np.searchsorted(item[order], np.arange(len(self.bounds)))
        quarter = np.minimum(first[:-1] + (np.diff(first) - 1) // 4, max(0, len(order) - 1))
        return holders <= holders[order][quarter][item] if len(order) else np.zeros(0, bool)

    def hits(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Word positions in the texts where a seed begins, and which seed."""
        grams = Rolling(words.hashes).grams(self.seed)
        at = np.flatnonzero(self.maybe[grams >> np.uint64(42)])
        which = np.minimum(np.searchsorted(self.seeds, grams[at]), max(0, len(self.seeds) - 1))
        real = (self.seeds[which] == grams[at]) if len(self.seeds) else np.zeros(len(at), bool)
        at, which = at[real], which[real]
        inside = at + self.seed <= words.bounds[row_of(words.bounds, at) + 1]
        return at[inside], which[inside]

    def vocabulary(self, item: int) -> tuple[np.ndarray, np.ndarray]:
        """The item's distinct words, and how often it has each."""
        if item not in self.vocabularies:
            self.vocabularies[item] = np.unique(self.hashes[self.bounds[item]:self.bounds[item + 1]], return_counts=True)
        return self.vocabularies[item]

    def most(self, item: int, passage: np.ndarray) -> int:
        """How many words the item and a passage have in common in any order; no alignment scores more."""
        words, count = self.vocabulary(item)
        passage = np.sort(passage)
        return int(np.minimum(np.searchsorted(passage, words, side="right") - np.searchsorted(passage, words), count).sum())


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Best local alignment of two word sequences: score, and where it ends in either.

    An equal word counts 1, an unequal, added or missing one -1.
    """
    steps = np.arange(len(passage) + 1)
    above, best = np.zeros(len(passage) + 1, np.int64), (0, 0, 0)
    for i, word in enumerate(item, 1):
        row = np.maximum(above - 1, 0)
        row[1:] = np.maximum(row[1:], above[:-1] + np.where(passage == word, 1, -1))
        above = np.maximum.accumulate(row + steps) - steps
        end = int(above.argmax())
        if above[end] > best[0]:
            best = int(above[end]), i, end
    return best


def leaks(documents: DataFrame, items: DataFrame, *, seed: int = 4, least: float = 0.5, key: str = "doc_id",
          text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Documents that hold an item, or most of one, with small edits.

    Returns a row for each document and item: both keys, ``similarity`` (the
    alignment's score over the item's words, at least ``least``) and
    ``last_word``, the number of the document's word that the copy ends with.
    Letter case and ASCII punctuation don't count.  Items of fewer than
    ``seed`` words, empty and null texts match nothing.
    """
    items = items.select(F.col(item_key).alias("item"), F.col(item_text).alias("text")).where("text is not null")
    documents = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = ceil(total / 2 / WORDS_A_PASS) or 1
    kinds = f"{key} {documents.schema['id'].dataType.simpleString()}, {item_key} {items.schema['item'].dataType.simpleString()}"
    found = [_leaks(documents, items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == i), seed, least, kinds)
             for i in range(passes)]
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def _leaks(documents: DataFrame, items: DataFrame, seed: int, least: float, kinds: str) -> DataFrame:
    wanted = items.toArrow()  # WORDS_A_PASS bounds them
    index = _Items(wanted.column("item").combine_chunks(), wanted.column("text").combine_chunks(), seed)

    def search(batches):
        for part in text_slices(batches):
            words = Words(part.column("text"), PLAIN)
            at, which = index.hits(words)
            length = index.last[which] - index.first[which]
            entry = np.repeat(index.first[which] - np.cumsum(length) + length, length) + np.arange(length.sum())
            at, place = np.repeat(at, length), index.place[entry]
            text_row = row_of(words.bounds, at)
            item = row_of(index.bounds, place)
            begins = at - (place - index.bounds[item])
            order = np.lexsort((begins, item, text_row))
            row, item, begins = text_row[order], item[order], begins[order]
            size = index.bounds[item + 1] - index.bounds[item]
            room = size - np.ceil(least * size).astype(np.int64)  # words added or missing that still leave the wanted score
            new = np.ones(len(row), bool)
            new[1:] = (row[1:] != row[:-1]) | (item[1:] != item[:-1]) | (begins[1:] - begins[:-1] > size[1:] // 4)
            first, last = np.flatnonzero(new), np.flatnonzero(np.append(new[1:], True)[:len(new)])
            low = np.maximum(words.bounds[row[first]], begins[first] - room[first])
            high = np.minimum(words.bounds[row[first] + 1], begins[last] + (size + room)[first])
            best = {}
            for text, i, size, low, high in zip(*(x.tolist() for x in (row[first], item[first], size[first], low, high))):
                passage = words.hashes[low:high]
                if index.most(i, passage) < least * size:
                    continue
                score, _, end = align(index.hashes[index.bounds[i]:index.bounds[i + 1]], passage)
                if score >= least * size and score > best.get((text, i), (0,))[0]:
                    best[text, i] = score, score / size, low + end - words.bounds[text]
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array([row for row, _ in best], pa.int64())),
                 index.ids.take(pa.array([i for _, i in best], pa.int64())),
                 pa.array([v[1] for v in best.values()], pa.float64()),
                 pa.array([int(v[2]) for v in best.values()], pa.int64())], names)

    names = [k.split()[0] for k in kinds.split(", ")] + ["similarity", "last_word"]
    return documents.mapInArrow(search, f"{kinds}, similarity double, last_word long")
