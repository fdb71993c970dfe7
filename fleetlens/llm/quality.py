"""Text quality by compression: which of two dictionaries makes a text smaller?

One Zstandard dictionary is built from text labelled good and one from text
labelled bad.  A text is cut into pieces, each piece is compressed with either
dictionary, and the difference of the summed sizes, divided by their sum, is
turned into the chance that the text is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes compressed at once, so that a long text leans on the dictionary throughout.
PIECE = 512
DICTIONARY_BYTES = 110 * 1024


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(dictionary)
    content.precompute_compress(level=1)
    return zstandard.ZstdCompressor(dict_data=content, write_checksum=False, write_content_size=False,
                                    write_dict_id=False)


def _difference(text: str | None, good, bad) -> float:
    """From -1 (only the bad dictionary helps) to 1; 0 for empty text."""
    data = (text or "").encode()
    pieces = [data[i:i + PIECE] for i in range(0, len(data), PIECE)]
    with_good = sum(len(good.compress(p)) for p in pieces)
    with_bad = sum(len(bad.compress(p)) for p in pieces)
    return (with_bad - with_good) / max(1, with_bad + with_good)


@dataclass(frozen=True)
class CompressionQuality:
    """A fitted classifier: two dictionaries, and the slope and offset of its calibration."""

    good: bytes
    bad: bytes
    slope: float
    offset: float

    @property
    def learned(self) -> bool:
        """Whether there were enough labelled texts to tell good from bad."""
        return bool(self.good)

    def chance(self, difference):
        return 1 / (1 + np.exp(-np.clip(self.slope * difference + self.offset, -50, 50)))

    def score(self, text: Column | str) -> Column:
        """The chance from 0 to 1 that a text is good.  Null counts as empty text."""
        if not self.learned:
            return F.lit(float(self.chance(0.0)))
        model = self

        @F.pandas_udf("double")
        def quality(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            good, bad = _compressor(model.good), _compressor(model.bad)
            for batch in texts:
                yield pd.Series(model.chance(np.array([_difference(t, good, bad) for t in batch])), dtype="float64")

        return quality(text)


def fit_quality(documents: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text",
                label: str = "quality", per_class: int = 1500, most_chars: int = 20_000) -> CompressionQuality:
    """Learn from at most ``per_class`` labelled texts of each class.

    ``labels`` has ``key`` and ``label`` (1 good, 0 bad).  The sample is the
    rows with the least hash of their key; texts over ``most_chars`` are passed
    over.  Two thirds of it build the dictionaries, the rest calibrates, each
    class weighted by its share of all labels.  With hardly any text of a class
    there is nothing to tell apart: every text scores the share of good labels,
    or 0.5 without labels, and the model is not ``learned``.
    """
    rows = [labels.where(F.col(label) == value).select(key, F.col(label).alias("is_good"))
            .orderBy(F.xxhash64(key), key).limit(per_class) for value in (0, 1)]
    texts = documents.select(key, F.col(text).alias("sample_text"))
    sample = (texts.where(F.length("sample_text").between(1, most_chars))
              .join(F.broadcast(rows[0].union(rows[1])), key)
              .orderBy(F.xxhash64(key), key).select("sample_text", "is_good").toPandas())
    parts = {value: list(sample.sample_text[sample.is_good == value].str.encode("utf-8")) for value in (0, 1)}
    share = {0: 0, 1: 0} | {int(r[0]): r[1] for r in labels.where(F.col(label).isin(0, 1)).groupBy(label).count().collect()}
    if min(map(len, parts.values())) < 12:
        with np.errstate(divide="ignore"):
            return CompressionQuality(b"", b"", 0.0, float(np.log(share[1]) - np.log(share[0])) if any(share.values()) else 0.0)
    build = {value: [t[i:i + PIECE] for t in part[len(part) // 3:] for i in range(0, len(t), PIECE)]
             for value, part in parts.items()}
    bad, good = (zstandard.train_dictionary(DICTIONARY_BYTES, build[value]).as_bytes() for value in (0, 1))
    held = [(t.decode(), value) for value, part in parts.items() for t in part[:len(part) // 3]]
    compressors = _compressor(good), _compressor(bad)
    x = np.array([_difference(t, *compressors) for t, _ in held])
    return CompressionQuality(good, bad, *_logistic(x, np.array([value for _, value in held]), share))


def _logistic(x: np.ndarray, y: np.ndarray, share: dict[int, int]) -> tuple[float, float]:
    """Slope and offset by Newton steps on a slightly regularised logistic loss; ``share`` weighs the classes."""
    weight = np.where(y == 1, share[1] / (y == 1).sum(), share[0] / (y == 0).sum()) / sum(share.values())
    scale = x.std() or 1.0
    design, beta = np.column_stack([x / scale, np.ones_like(x)]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -50, 50)))
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + 1e-4 * np.eye(2)
        beta -= np.linalg.solve(curve, design.T @ (weight * (p - y)) + 1e-4 * beta)
    return float(beta[0] / scale), float(beta[1])
