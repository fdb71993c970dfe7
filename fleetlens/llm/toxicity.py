"""Toxicity of texts by a small bidirectional recurrent network with attention.

A text is read in overlapping windows of words, and scores as high as its worst
window.  A word enters as a learned vector, if it is common in the labelled
texts, and as the mean of its letters' vectors.  Gated recurrent units read
each window both ways, attention weighs their states, and a logistic unit
judges the weighted mean.  Training and scoring are numpy code; scoring runs
many windows side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.textscan import PLAIN, Words

WINDOW, STRIDE = 32, 24
WORD, LETTER, STATE = 8, 8, 8
#: Places in a word that letters are told apart by; later letters share the last.
PLACES = 8
#: Vectors that pairs of neighbouring letters, told apart by place, are dealt to.
LETTERS = 1 << 14
#: Windows scored side by side.
BATCH = 2048
_F = np.float32


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return _F(0.5) * np.tanh(_F(0.5) * x) + _F(0.5)


class WordTable:
    """The distinct words of some texts: vocabulary numbers, letters, and where they stand."""

    def __init__(self, texts: pa.Array, vocabulary: np.ndarray):
        words = Words(texts, PLAIN)
        self.bounds = words.bounds
        self.hashes, first, self.of = np.unique(words.hashes, return_index=True, return_inverse=True)
        start, size = words.start[first], (words.end - words.start)[first]
        self.number = np.minimum(np.searchsorted(vocabulary, self.hashes), max(0, len(vocabulary) - 1))
        known = vocabulary[self.number] == self.hashes if len(vocabulary) else np.zeros(len(self.hashes), bool)
        self.number = np.where(known, self.number + 1, 0)  # 0: not in the vocabulary
        self.ends = np.cumsum(size)
        place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        letters = PLAIN[words.data[np.repeat(start, size) + place]].astype(np.int64)
        before = np.where(place > 0, np.roll(letters, 1), 0)
        self.letter = ((before * 256 + letters) * PLACES + np.minimum(place, PLACES - 1)) * 40503 % LETTERS
        self.size = size

    def letters_of(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The letters of the chosen distinct words, one word after the other, and where each word's begin."""
        size = self.size[chosen]
        begin = np.cumsum(size) - size
        return self.letter[np.repeat(self.ends[chosen] - size - begin, size) + np.arange(size.sum())], begin

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each window's text, first word and number of words; together they hold every word."""
        count = np.diff(self.bounds)
        pieces = np.where(count > 0, 1 + np.maximum(0, -(-(count - WINDOW) // STRIDE)), 0)
        text = np.repeat(np.arange(len(count)), pieces)
        start = (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * STRIDE
        return text, self.bounds[text] + start, np.minimum(WINDOW, count[text] - start)


@dataclass
class Network:
    """Weights by name, and the vocabulary as sorted word hashes."""

    vocabulary: np.ndarray
    weights: dict[str, np.ndarray]

    def inputs(self, table: WordTable, chosen: np.ndarray) -> np.ndarray:
        """The vectors of the chosen distinct words, at least one."""
        letters, begin = table.letters_of(chosen)
        means = np.add.reduceat(self.weights["letters"][letters], begin) / table.size[chosen, None].astype(_F)
        return np.concatenate([self.weights["words"][table.number[chosen]], means], axis=1)

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return np.matmul(vectors, self.weights["own"]) + self.weights["bias"]

    def read(self, x: np.ndarray, sizes: np.ndarray, keep: bool = False):
        """Judge windows from their projected words ``x`` (2 directions, step, window, 3 gates)."""
        w = self.weights
        steps, count = x.shape[1], x.shape[2]
        inside = (np.arange(steps)[:, None] < sizes).astype(_F)
        states, trace = np.zeros((2, steps, count, STATE), _F), []
        h = np.zeros((2, count, STATE), _F)
        for t in range(steps):
            mask = np.stack([inside[t], inside[steps - 1 - t]])[:, :, None]
            own = np.stack([x[0, t], x[1, steps - 1 - t]])
            past = h @ w["past"]
            gates = _sigmoid(own[..., :2 * STATE] + past[..., :2 * STATE])
            z, r, q = gates[..., :STATE], gates[..., STATE:], past[..., 2 * STATE:]
            n = np.tanh(own[..., 2 * STATE:] + r * q)
            if keep:
                trace.append((h, z, r, q, n, mask))
            h = h + mask * (1 - z) * (n - h)
            states[0, t], states[1, steps - 1 - t] = h
        both = np.concatenate([states[0], states[1]], axis=2)
        weight = np.exp(np.clip(both @ w["attend"], -30, 30)) * inside
        weight /= np.maximum(weight.sum(axis=0), _F(1e-9))
        mean = (weight[..., None] * both).sum(axis=0)
        chance = _sigmoid(mean @ w["judge"] + w["offset"])
        return (chance, both, weight, mean, trace) if keep else chance

    def score_windows(self, table: WordTable, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        scores = [np.zeros(0, _F)]
        if len(start):
            projected = self.project(self.inputs(table, np.arange(len(table.size))))
        for i in range(0, len(start), BATCH):
            part = slice(i, i + BATCH)
            at = np.minimum(start[part] + np.arange(size[part].max())[:, None], len(table.of) - 1)
            scores.append(self.read(projected[:, table.of[at]], size[part]))
        return np.concatenate(scores)

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        """The score of each text's worst window; 0 for a text without words."""
        table = WordTable(texts, self.vocabulary)
        text, start, size = table.windows()
        score = np.zeros(len(texts))
        np.maximum.at(score, text, self.score_windows(table, start, size))
        return score

    def score(self, text: Column | str) -> Column:
        """From 0 to 1, how likely a text is toxic.  Null and empty texts score 0."""
        @F.pandas_udf("double")
        def toxicity(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in texts:
                ends = np.cumsum(batch.str.len().fillna(0).to_numpy()) // (1 << 19)
                cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1), len(batch)]
                yield pd.Series(np.concatenate([self.score_texts(pa.array(batch.iloc[a:b], pa.string())) for a, b in zip(cuts, cuts[1:])]))
        return toxicity(text)


def _gradients(net: Network, table: WordTable, start: np.ndarray, size: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
    """Of the mean logistic loss, by back-propagation through time."""
    w = net.weights
    at = np.minimum(start + np.arange(WINDOW)[:, None], len(table.of) - 1)
    used, place = np.unique(table.of[at], return_inverse=True)
    place = place.reshape(at.shape)
    vectors = net.inputs(table, used)
    chance, both, weight, mean, trace = net.read(net.project(vectors)[:, place], size, keep=True)
    wrong = (chance - wanted) / len(wanted)
    d = {"judge": mean.T @ wrong, "offset": np.array(wrong.sum(), _F), "past": np.zeros_like(w["past"])}
    d_mean = wrong[:, None] * w["judge"]
    d_attend = weight * ((both - mean) * d_mean).sum(axis=2)
    d["attend"] = np.einsum("tb,tbi->i", d_attend, both)
    d_both = weight[..., None] * d_mean + d_attend[..., None] * w["attend"]
    d_x = np.zeros((2, WINDOW, len(wanted), 3 * STATE), _F)
    d_h = np.zeros((2, len(wanted), STATE), _F)
    for t in reversed(range(WINDOW)):
        h, z, r, q, n, mask = trace[t]
        d_h += np.stack([d_both[t, :, :STATE], d_both[WINDOW - 1 - t, :, STATE:]])
        change = d_h * mask
        d_n = change * (1 - z) * (1 - n * n)
        d_gates = np.concatenate([change * (h - n) * z * (1 - z), d_n * q * r * (1 - r)], axis=2)
        d_past = np.concatenate([d_gates, d_n * r], axis=2)
        own = np.concatenate([d_gates, d_n], axis=2)
        d_x[0, t], d_x[1, WINDOW - 1 - t] = own
        d["past"] += h.transpose(0, 2, 1) @ d_past
        d_h = d_h - change * (1 - z) + d_past @ w["past"].transpose(0, 2, 1)
    d_projected = np.zeros((2, len(used), 3 * STATE), _F)
    for way in (0, 1):
        np.add.at(d_projected[way], place, d_x[way])
    d["own"], d["bias"] = vectors.T @ d_projected, d_projected.sum(axis=1, keepdims=True)
    d_vectors = np.einsum("duj,dij->ui", d_projected, w["own"])
    d["words"], d["letters"] = np.zeros_like(w["words"]), np.zeros_like(w["letters"])
    np.add.at(d["words"], table.number[used], d_vectors[:, :WORD])
    letters, _ = table.letters_of(used)
    np.add.at(d["letters"], letters, np.repeat(d_vectors[:, WORD:] / table.size[used, None].astype(_F), table.size[used], axis=0))
    return d


def train_network(texts: list[str], toxic: np.ndarray, *, common: int = 10, epochs: int = 8, seed: int = 3) -> Network:
    """Fit to whole texts of which only some words are toxic.

    Words in at least ``common`` texts get vectors of their own, which start
    from how much likelier the word is in toxic texts.  A toxic text shows the
    window that its words make most suspicious, a clean one that and another,
    and later the one that the network gets most wrong.
    """
    rng = np.random.default_rng(seed)
    table = WordTable(pa.array(texts, pa.string()), np.zeros(0, np.uint64))
    row = np.repeat(np.arange(len(texts)), np.diff(table.bounds))
    pairs = np.unique(row * len(table.hashes) + table.of)
    held = np.bincount(pairs % len(table.hashes), minlength=len(table.hashes))
    bad = np.bincount(pairs % len(table.hashes), weights=toxic[pairs // len(table.hashes)], minlength=len(table.hashes))
    odds = (np.log((bad + 3) / (toxic.sum() + 6)) - np.log((held - bad + 3) / ((1 - toxic).sum() + 6))) * (held >= common)
    vocabulary = table.hashes[held >= common]

    def normal(*shape: int, scale: float) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(_F)

    net = Network(vocabulary, {
        "words": normal(len(vocabulary) + 1, WORD, scale=0.1), "letters": normal(LETTERS, LETTER, scale=0.3),
        "own": normal(2, WORD + LETTER, 3 * STATE, scale=0.3), "bias": np.zeros((2, 1, 3 * STATE), _F),
        "past": normal(2, STATE, 3 * STATE, scale=0.3), "attend": normal(2 * STATE, scale=0.1),
        "judge": normal(2 * STATE, scale=0.3), "offset": np.array(-1.0, _F)})
    net.weights["words"][1:, 0] += np.clip(odds[held >= common], -2, 4)
    table = WordTable(pa.array(texts, pa.string()), vocabulary)
    text, start, size = table.windows()
    summed = np.concatenate([[0], np.cumsum(np.maximum(odds[table.of], 0) ** 2)])

    def worst_of(suspicion: np.ndarray) -> np.ndarray:
        order = np.lexsort((-suspicion, text))
        return order[np.flatnonzero(np.diff(text[order], prepend=-1))]

    worst = worst_of(summed[start + size] - summed[start])
    clean = np.flatnonzero(toxic[text] == 0)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.weights.items()}
    step = 0
    for epoch in range(epochs):
        if epoch >= epochs // 2:  # clean texts now show what the network takes for toxic
            mistaken = worst_of(net.score_windows(table, start, size))
            worst = np.where(toxic[text[worst]] == 1, worst, mistaken)
        shown = rng.permutation(np.concatenate([worst, rng.choice(clean, min(len(clean), len(worst)), replace=False)]))
        for i in range(0, len(shown), 128):
            part, step = shown[i:i + 128], step + 1
            rate = 0.01 * (1 - epoch / epochs) / (1 - 0.9 ** step) * np.sqrt(1 - 0.999 ** step)
            for name, slope in _gradients(net, table, start[part], size[part], toxic[text[part]].astype(_F)).items():
                mean, square = moments[name]
                mean += _F(0.1) * (slope - mean)
                square += _F(0.001) * (slope * slope - square)
                net.weights[name] -= (_F(rate) * mean / (np.sqrt(square) + _F(1e-7))).astype(_F)
    return net


def fit_toxicity(documents: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "toxic",
                 per_class: int = 1500, most_chars: int = 20_000) -> Network:
    """Train on at most ``per_class`` texts of either label (1 toxic, 0 not), those with the least hash of their key.

    Texts over ``most_chars`` are passed over.  Without texts of both labels
    there is nothing to learn, and the network scores every text near 0.
    """
    chosen = [labels.where(F.col(label) == value).select(key, F.col(label).alias("is_toxic"))
              .orderBy(F.xxhash64(key), key).limit(per_class) for value in (0, 1)]
    sample = (documents.select(key, F.col(text).alias("sample_text")).where(F.length("sample_text").between(1, most_chars))
              .join(F.broadcast(chosen[0].union(chosen[1])), key).orderBy(F.xxhash64(key), key).select("sample_text", "is_toxic").toPandas())
    if sample.is_toxic.nunique() < 2:
        net = train_network(["a", "b"], np.array([0, 1]), epochs=0)
        net.weights["offset"] = np.array(-30.0, _F)
        return net
    return train_network(sample.sample_text.tolist(), sample.is_toxic.to_numpy())
