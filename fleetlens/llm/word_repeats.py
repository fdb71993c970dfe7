"""Remove passages that stand in an earlier document, by suffix automata.

The passages that can repeat are dealt to shards by their anchor.  A shard
reads its passages in order of document and streams each through a suffix
automaton of those before it; a stretch that the automaton follows for a whole
window repeats.  Automata of whole corpus parts would have to be sent to every
executor and would grow with the corpus, so the passages come to them instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.repeats import leading_digits, open_windows, packed, without
from fleetlens.llm.textscan import Rolling

#: Neighbouring windows that may share an anchor.
SPREAD = 9
#: Passages with one anchor that an automaton takes in; beyond, their windows are dealt out one by one.
PASSAGES = 2000


class SuffixAutomaton:
    """All runs of symbols of the sequences added so far."""

    def __init__(self):
        self.next, self.link, self.length = [{}], [-1], [0]

    def _state(self, after: dict, link: int, length: int) -> int:
        self.next.append(after)
        self.link.append(link)
        self.length.append(length)
        return len(self.length) - 1

    def _split(self, state: int, symbol: int) -> int:
        """The state for ``state``'s longest run and then ``symbol``, made from a longer one if need be."""
        after = self.next[state][symbol]
        if self.length[after] == self.length[state] + 1:
            return after
        own = self._state(dict(self.next[after]), self.link[after], self.length[state] + 1)
        self.link[after] = own
        while state >= 0 and self.next[state].get(symbol) == after:
            self.next[state][symbol] = own
            state = self.link[state]
        return own

    def add(self, sequence: list[int]) -> None:
        last = 0
        for symbol in sequence:
            if symbol in self.next[last]:
                last = self._split(last, symbol)
                continue
            new, state = self._state({}, 0, self.length[last] + 1), last
            while state >= 0 and symbol not in self.next[state]:
                self.next[state][symbol] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, symbol)
            last = new

    def matched(self, sequence: list[int]) -> Iterator[int]:
        """For each place, how many symbols up to it are a known run, at most."""
        state = size = 0
        for symbol in sequence:
            while state and symbol not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if symbol in self.next[state]:
                state, size = self.next[state][symbol], size + 1
            yield size


def _stream(window: int):
    def stream(batches):
        """Rows come sorted by shard, document and start."""
        shard = automaton = document = None
        waiting: list[list[int]] = []
        for rows in batches:
            found = []
            for i, (gram, part, own, words) in enumerate(zip(*(rows.column(c).to_pylist() for c in ("gram", "shard", "id", "words")))):
                if (gram, part) != shard:
                    shard, automaton, document, waiting = (gram, part), SuffixAutomaton(), own, []
                if own != document:  # a document does not repeat itself
                    for passage in waiting:
                        automaton.add(passage)
                    document, waiting = own, []
                found += [(i, end + 1 - window) for end, size in enumerate(automaton.matched(words)) if size >= window]
                waiting.append(words)
            row, offset = np.array(found, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [rows.column("id").take(pa.array(row)), pa.array(rows.column("start").to_numpy()[row] + offset)], ["id", "start"])
    return stream


def remove_repeated_words(documents: DataFrame, *, window: int = 13, passages: int = PASSAGES, key: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """Cut each word that a window of words covers which also stands in a document with a smaller key.

    Words are runs of characters other than ASCII white space, compared as they
    are.  Returns for every document ``key``, ``size`` in words, ``kept`` (the
    words left, joined by one space) and ``removed`` (stretches as start and
    end).  Texts of fewer than ``window`` words stay whole; null has no words.
    """
    texts = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    runs = leading_digits(texts, window, min(SPREAD, window), words=True)

    def deal(symbols, bounds, ids, row, first, count, gram, alike):
        crowded = alike > passages  # equal windows still meet: their hash picks the shard
        pieces = np.where(crowded, count, 1)
        at = np.repeat(first - np.cumsum(pieces) + pieces, pieces) + np.arange(pieces.sum())
        size = np.repeat(np.where(crowded, window, count - 1 + window), pieces)
        shards = np.repeat(np.where(crowded, 1 + alike * SPREAD // passages, 1), pieces)
        row, gram = np.repeat(row, pieces), np.repeat(gram, pieces)
        shard = Rolling(symbols)(at, at + window) % shards.astype(np.uint64)
        offsets = np.concatenate([[0], np.cumsum(size)])
        inner = np.repeat(at - offsets[:-1], size) + np.arange(offsets[-1])
        return pa.RecordBatch.from_arrays(
            [pa.array(gram), pa.array(np.where(shards > 1, shard, 0).astype(np.int64)), ids.take(pa.array(row)), pa.array(at - bounds[row]),
             pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(symbols.view(np.int64)[inner]))],
            ["gram", "shard", "id", "start", "words"])

    own = packed(texts)
    id_type = texts.schema["id"].dataType.simpleString()
    found = (open_windows(own, runs, True, deal, f"gram long, shard long, id {id_type}, start long, words array<long>")
             .repartition("gram", "shard").sortWithinPartitions("gram", "shard", "id", "start")
             .mapInArrow(_stream(window), f"id {id_type}, start long"))
    return without(own, runs, found, window, True, key)
