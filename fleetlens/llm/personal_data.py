"""Personal data in text: fixed patterns, and a skip-chain field for their other mentions.

Patterns find e-mail and IP addresses, card and phone numbers.  A document
often names the same thing again in a form that no pattern accepts: a phone
number without its country sign, the name part of an address.  A conditional
random field therefore labels every identifier-like token of the document.
Neighbouring tokens share potentials, and so do distant tokens with the same
letters or digits; loopy message passing makes their labels agree.  What the
patterns found is given, so the field only adds to it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
_NONE = len(KINDS)
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_SIGN = re.compile("[0-9@]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"\S+")

Span = tuple[int, int, int]  # start, end, number of the kind


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each kind, in order of start and kind.

    A match that fails its check (IP parts up to 255, a card's check digit, the
    number of digits) is dropped; no shorter one is tried.
    """
    if not _SIGN.search(text):
        return []
    found, last = [], 0
    for m in _DOMAIN.finditer(text):  # back from the sign, so that long words cost no repeated search
        start = m.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append((start, m.end(), 0))
            last = m.end()
    found += [(*m.span(), 1) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if 14 <= m.end() - m.start() and 14 <= len(digits := re.sub("[^0-9]", "", m[0])) <= 19 and _luhn(digits):
            found.append((*m.span(), 2))
    found += [(*m.span(), 3) for m in _PHONE.finditer(text) if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], s[2]))


def _tokens(text: str, known: list[Span]) -> list[Span]:
    """The pattern spans, and every other token with a digit or a known address's name, as (start, end, kind)."""
    names = {text[s:e].split("@")[0].lower() for s, e, kind in known if kind == 0}
    tokens, taken = list(known), np.zeros(len(text) + 1, bool)
    for start, end, _ in known:
        taken[start:end] = True
    for m in _TOKEN.finditer(text):
        word = m[0].strip(".,;:!?\"'()[]<>")
        start = m.start() + m[0].find(word)
        if word and not taken[m.start():m.end()].any() and (_SIGN.search(word) or word.lower() in names):
            tokens.append((start, start + len(word), _NONE))
    return sorted(tokens)


def _look(word: str) -> list[float]:
    """What a token looks like, for the field's own potentials."""
    digits, letters = sum(c.isdigit() for c in word), sum(c.isalpha() for c in word)
    return [1.0, "@" in word, word[0] == "+", letters == 0, digits == 0, 4 <= digits < 10, 10 <= digits < 14, digits >= 14,
            word.count(".") == 3, word.count("-") > 1, letters > 0 and digits > 0, "=" in word, len(word) > 24]


def _keys(word: str) -> set[str]:
    """Tokens that share a key mean the same thing: the last digits, or an address's name."""
    digits = re.sub("[^0-9]", "", word)
    keys = {"d" + digits[-7:]} if len(digits) >= 7 else set()
    name = word.split("@")[0].lower()
    return keys | ({"n" + name} if len(name) >= 4 and any(c.isalpha() for c in name) else set())


def _links(text: str, tokens: list[Span]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of neighbours, and pairs of each token with the latest and the first of the same key."""
    chain = [(i - 1, i) for i in range(1, len(tokens)) if tokens[i][0] - tokens[i - 1][1] <= 2]
    first, latest, skip = {}, {}, set()
    for i, (start, end, _) in enumerate(tokens):
        for key in _keys(text[start:end]):
            if key in first:
                skip |= {(first[key], i), (latest[key], i)}
            first.setdefault(key, i)
            latest[key] = i
    return np.array(chain, int).reshape(-1, 2), np.array(sorted(skip), int).reshape(-1, 2)


@dataclass(frozen=True)
class SkipChainField:
    """Fitted potentials: a token's look by label, and pairs of labels along either kind of link."""

    look: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def added(self, text: str, known: list[Span], rounds: int = 10) -> list[Span]:
        """Further mentions in a document, none of which overlaps a pattern's span."""
        tokens = _tokens(text, known)
        if len(tokens) == len(known):
            return []
        own = np.array([_look(text[s:e]) for s, e, _ in tokens], float) @ self.look
        for i, (_, _, kind) in enumerate(tokens):
            if kind != _NONE:
                own[i] = np.where(np.arange(_NONE + 1) == kind, 0.0, -50.0)
        chain, skip = _links(text, tokens)
        ends = np.concatenate([chain, chain[:, ::-1], skip, skip[:, ::-1]])
        if not len(ends):
            return []
        half = [len(chain), len(chain), len(skip), len(skip)]
        pair = np.repeat(np.stack([self.chain, self.chain.T, self.skip, self.skip.T]), half, axis=0)
        back = np.concatenate([np.arange(half[0]) + half[0], np.arange(half[0]),
                               np.arange(half[2]) + 2 * half[0] + half[2], np.arange(half[2]) + 2 * half[0]])
        messages = np.zeros((len(ends), _NONE + 1))
        for _ in range(rounds):
            belief = own.copy()
            np.add.at(belief, ends[:, 1], messages)
            out = (belief[ends[:, 0]] - messages[back])[:, :, None] + pair
            top = out.max(axis=1, keepdims=True)
            new = np.log(np.exp(out - top).sum(axis=1)) + top[:, 0]
            messages = 0.5 * messages + 0.5 * (new - new.max(axis=1, keepdims=True))
        belief = own.copy()
        np.add.at(belief, ends[:, 1], messages)
        best = belief.argmax(axis=1)
        return [(s, e, int(best[i])) for i, (s, e, kind) in enumerate(tokens) if kind == _NONE and best[i] != _NONE]

    def spans(self, text: Column | str) -> Column:
        """All spans of a text: array of (kind, start, end in characters, whether a pattern found it)."""
        @F.pandas_udf("array<struct<kind:string,start:long,end:long,pattern:boolean>>")
        def find(texts: pd.Series) -> pd.Series:
            return pd.Series([[{"kind": KINDS[k], "start": s, "end": e, "pattern": base} for s, e, k, base in self._all(t)]
                              for t in texts], dtype=object)
        return find(text)

    def _all(self, text: str | None) -> list[tuple[int, int, int, bool]]:
        known = pattern_spans(text or "")
        more = self.added(text, known) if text and _SIGN.search(text) else []
        return sorted([(*s, True) for s in known] + [(*s, False) for s in more], key=lambda s: (s[0], s[2]))

    def masked(self, text: Column | str) -> Column:
        """The text with each stretch of personal data replaced by its kind, like ``<email>``; null stays null."""
        @F.pandas_udf("string")
        def mask(texts: pd.Series) -> pd.Series:
            return texts.map(self._mask, na_action="ignore")
        return mask(text)

    def _mask(self, text: str) -> str:
        parts, done = [], 0
        for start, end, kind, _ in self._all(text):
            if start >= done:
                parts += [text[done:start], f"<{KINDS[kind]}>"]
            done = max(done, end)
        return "".join([*parts, text[done:]])


def _shorter(kind: int, word: str) -> str:
    """How a text might name the same thing again."""
    digits = re.sub("[^0-9]", "", word)
    return (word.split("@")[0].upper(), "-".join(word.split(".")), "-".join(re.findall("..?.?.?", digits)), digits)[kind]


def fit_field(documents: DataFrame, *, key: str = "doc_id", text: str = "text", most: int = 500, most_chars: int = 20_000) -> SkipChainField:
    """Learn the potentials from at most ``most`` texts that look as if they held personal data.

    The texts are those whose ``key`` has the least hash, none over
    ``most_chars``.  The patterns label them; to show how things are named
    again, each finding is repeated twice at the text's end in a shorter form.
    What else shares a finding's digits or name is left out, as its label is not
    known.  The potentials maximise the pseudo-likelihood: each label's chance
    given its neighbours' labels.
    """
    fit = (documents.select(F.xxhash64(key).alias("h"), F.col(text).alias("t"))
           .where(F.length("t") <= most_chars).where(F.col("t").rlike("@[a-z]|[0-9]{3}")))
    least = [h for (h,) in fit.select("h").orderBy("h").limit(most).collect()]  # only numbers are sorted, not texts
    sample = fit.where(F.col("h") <= least[-1]).select("t").limit(most).collect() if least else []
    looks, labels, given = [], [], []
    for (own,) in sample:
        known = pattern_spans(own)
        again = own
        for start, end, kind in known:
            again += 2 * (" and " + _shorter(kind, own[start:end]))
        tokens = _tokens(again, known)
        kinds = np.array([kind for _, _, kind in tokens])
        for i, (start, _, _) in enumerate(tokens):
            if start > len(own):  # the repetition has its finding's label
                same = [j for j in range(len(known)) if _shorter(known[j][2], own[slice(*known[j][:2])]).strip("-")
                        in again[start:tokens[i][1]]]
                kinds[i] = known[same[0]][2] if same else _NONE
        named = set().union(*(_keys(own[start:end]) for start, end, _ in known))
        sure = [kind != _NONE or start > len(own) or not named & _keys(again[start:end]) for (start, end, _), kind in zip(tokens, kinds)]
        near = np.zeros((len(tokens), 2, _NONE + 1))
        for which, pairs in enumerate(_links(again, tokens)):
            for a, b in pairs:
                near[a, which, kinds[b]] += sure[b]
                near[b, which, kinds[a]] += sure[a]
        looks += [_look(again[s:e]) for (s, e, _), used in zip(tokens, sure) if used]
        labels += kinds[sure].tolist()
        given += near.reshape(len(tokens), -1)[sure].tolist()
    n = _NONE + 1
    x = np.column_stack([np.array(looks, float).reshape(len(labels), -1), np.array(given).reshape(len(labels), 2 * n)]) if labels \
        else np.zeros((0, len(_look("0")) + 2 * n))
    weights, wanted = np.zeros((x.shape[1], n)), np.eye(n)[np.array(labels, int)]
    step = 4.0 / max(1.0, (x ** 2).sum(axis=1).mean()) if len(x) else 0.0
    for _ in range(800 if len(x) else 0):
        scores = x @ weights
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        weights -= step * (x.T @ (chance - wanted) / len(x) + 1e-4 * weights)
    looks_end = x.shape[1] - 2 * n
    chain, skip = weights[looks_end:looks_end + n], weights[looks_end + n:]
    return SkipChainField(weights[:looks_end], (chain + chain.T) / 2, (skip + skip.T) / 2)
