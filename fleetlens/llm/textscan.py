"""Whole-column passes over text: words, rolling hashes and locally chosen anchors.

The functions work on the bytes of many texts at once, so a task's cost is a
few array passes instead of a Python step for each word.  Nothing here crosses
from one text into the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once.  A longer text is still handled whole.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: For comparing wording: letters in lower case, ASCII punctuation as space.
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[65:91] += 32
PLAIN[[c for c in range(128) if not chr(c).isalnum()]] = 32
#: A-Z in lower case, all else unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_slices(batches, text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of Arrow batches in runs of about ``size`` text bytes."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string or binary column, and where each text begins and the last ends."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread hash values over all 64 bits."""
    values = values ^ (values >> np.uint64(31))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(32)
    return values


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    base = int(_BASE)
    inverse = np.uint64(pow(base, -1, 1 << 64))
    ones = np.ones(length, np.uint64)
    up, down = ones.copy(), ones
    up[1:], down[1:] = _BASE, inverse
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class Rolling:
    """Hashes of any runs of a symbol sequence, from one pass over it."""

    def __init__(self, symbols: np.ndarray):
        size = 1 << max(16, int(len(symbols)).bit_length())
        up, self.down = _powers(size)
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * up[:len(symbols)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.down[start])

    def grams(self, length: int) -> np.ndarray:
        """The hash of the ``length`` symbols from every position that has them."""
        n = max(0, len(self.sums) - length)
        return mixed((self.sums[length:] - self.sums[:n]) * self.down[:n])


def byte_symbols(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[data]


class Words:
    """Words (runs of bytes other than ASCII white space) of many texts.

    ``start`` and ``end`` are byte positions, ``hashes`` the words' hashes, and
    ``bounds[i]:bounds[i + 1]`` are the words of text ``i``.
    """

    def __init__(self, column: pa.Array, table: np.ndarray | None = None):
        self.data, text_bounds = text_bytes(column)
        data = self.data if table is None else table[self.data]
        space = np.ones(len(data) + 2, bool)
        space[1:-1] = _SPACE[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[text_bounds] = True
        self.start = np.flatnonzero(~space[1:] & (space[:-1] | edge))
        self.end = np.flatnonzero(~space[:-1] & (space[1:] | edge))
        self.bounds = np.searchsorted(self.start, text_bounds)
        self.hashes = Rolling(byte_symbols(data))(self.start, self.end)


def shingles(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The hash of every run of ``width`` words, with its text's row, and the number of texts.

    A-Z count as lower case.  A text of fewer words has all its words as its one shingle.
    """
    words = Words(column, LOWER)
    count = np.diff(words.bounds)
    each = np.maximum(count - width + 1, np.minimum(count, 1))
    row = np.repeat(np.arange(len(count)), each)
    first = words.bounds[row] + np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each)
    return Rolling(words.hashes)(first, np.minimum(first + width, words.bounds[row + 1])), row, len(count)


def row_of(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Which text each position lies in."""
    return np.searchsorted(bounds, positions, side="right") - 1


def anchors(grams: np.ndarray, spread: int) -> np.ndarray:
    """From every position with ``spread`` hashes ahead, where the least of them stands, the first of equals."""
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while 2 * width <= spread:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < spread:
        least = np.minimum(least[:width - spread], least[spread - width:])
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def anchored_windows(symbols: np.ndarray, bounds: np.ndarray, depth: int, spread: int):
    """Runs of neighbouring windows that share an anchor.

    A window is ``depth`` consecutive symbols of one text.  Its anchor is the
    run of ``depth - spread + 1`` symbols in it with the least hash, the first
    of equals, so equal windows have equal anchors at equal distances wherever
    they stand.  Returns arrays: the text's row, the first window's start in
    its text, the number of windows, the anchor's hash, and a hash of all
    symbols that the run's windows cover and of the anchor's place in them.
    """
    rolling = Rolling(symbols)
    grams = rolling.grams(depth - spread + 1)
    if len(grams) < spread:
        none = np.zeros(0, np.int64)
        return none, none, none, none, none
    anchor = anchors(grams, spread)
    cut = np.ones(len(anchor) + 1, bool)
    cut[1:-1] = anchor[1:] != anchor[:-1]
    ends = np.maximum(bounds[1:] - depth + 1, bounds[:-1])
    for edges in (bounds, ends):
        cut[edges[edges < len(cut)]] = True
    edges = np.flatnonzero(cut)
    start, count = edges[:-1], np.diff(edges)
    row = row_of(bounds, start)
    inside = start + depth <= bounds[row + 1]
    start, count, row = start[inside], count[inside], row[inside]
    anchor = anchor[start]
    span = rolling(start, start + count - 1 + depth)
    span = mixed(span + (anchor - start).astype(np.uint64) * np.uint64(1 << 20) + count.astype(np.uint64))
    return row, start - bounds[row], count, grams[anchor].view(np.int64), span.view(np.int64)
