"""Short fingerprints whose likeness estimates how much two texts have in common.

One-permutation MinHash: every shingle is hashed once, the hash picks a bin,
and a bin keeps its least hash.  A bin that no shingle reached borrows from a
filled one, chosen for that bin alone (optimal densification), so short texts
compare as well as long ones.  A fingerprint holds four bits of each bin, as
one hexadecimal digit; the likeness allows for digits that agree by chance.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.textscan import mixed, shingles, text_slices

DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


@lru_cache(maxsize=2)
def _ranks(bins: int) -> np.ndarray:
    """Each bin's own order of all bins, in which it looks for a filled one."""
    order = np.broadcast_to(np.arange(bins, dtype=np.uint16), (bins, bins))
    return np.random.default_rng(bins).permuted(order, axis=1)


def digits_of(column: pa.Array, bins: int, width: int) -> np.ndarray:
    """The fingerprints of all texts as rows of character codes."""
    hashes, row, texts = shingles(column, width)
    least = np.full(texts * bins, _EMPTY)
    np.minimum.at(least, row * bins + ((hashes >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64), hashes)
    least = least.reshape(texts, bins)
    unfilled = least == _EMPTY
    for text in np.flatnonzero(unfilled.any(axis=1) & ~unfilled.all(axis=1)):
        empty, filled = np.flatnonzero(unfilled[text]), np.flatnonzero(~unfilled[text])
        least[text, empty] = least[text, filled[_ranks(bins)[np.ix_(empty, filled)].argmin(axis=1)]]
    # Each bin mixes hashes in its own way, so that a borrowed hash agrees by chance in one bin, not in all at once.
    return DIGITS[(mixed(least + np.arange(bins, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) & np.uint64(15)).astype(np.uint8)]


def fingerprint(text: Column | str, *, bins: int = 512, width: int = 5) -> Column:
    """The text's fingerprint: ``bins`` hexadecimal digits from its runs of ``width`` words.

    Equal texts have equal fingerprints; letter case and the kind of white
    space don't count.  Null, empty and blank texts share one fingerprint.
    """
    @F.arrow_udf("string")
    def find(texts: pa.Array) -> pa.Array:
        slices = text_slices([pa.RecordBatch.from_arrays([texts], ["text"])])  # hashing takes many times a text's own memory
        digits = b"".join([digits_of(part.column(0), bins, width).tobytes() for part in slices])
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * bins
        return pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(digits))
    return find(text)


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated Jaccard similarity, 0 to 1, of the texts behind two fingerprints of one length; null for a null one."""
    @F.arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        known = np.array(left.is_valid()) & np.array(right.is_valid())
        size = len(next((x for x in left if x.is_valid), b"").as_py()) if known.any() else 1
        codes = [np.frombuffer("".join(x.filter(pa.array(known)).to_pylist()).encode(), np.uint8).reshape(-1, size) for x in (left, right)]
        out = np.zeros(len(left))
        out[known] = np.maximum(0.0, ((codes[0] == codes[1]).mean(axis=1) - 1 / 16) * 16 / 15)
        return pa.array(out, mask=~known)
    return compare(a, b)


#: Rows that a range of keys holds, and how many ranges there are at most; a longer range is sorted with spilling.
RANGE_ROWS, MOST_RANGES = 2000, 10_000


def _ranges(rows: DataFrame, key: str) -> list[int]:
    """Keys that cut the rows into ranges of about equal numbers; the last is the greatest key."""
    n, greatest = rows.agg(F.count(key), F.max(key)).first()
    if not n:
        return []
    cuts = min(MOST_RANGES, 1 + n // RANGE_ROWS)
    found = rows.agg(F.percentile_approx(key, [i / cuts for i in range(1, cuts)] or [1.0], 10 * MOST_RANGES)).first()[0]
    return sorted({*found, greatest})


def with_next_text(documents: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``text`` and ``next_text``: the text of the next row by descending ``key``, the first one's after the last.

    ``key`` is an integer; a null one comes last, and equal ones follow the
    order of their texts.  Texts move once: rows are dealt out by ranges of
    keys, and the row after a range's last goes to both ranges.
    """
    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(key).alias("key"), F.col(text).alias("text"))
    cuts = _ranges(rows, "id")
    greatest = F.split(F.lit(",".join(map(str, cuts))), ",").cast("array<long>") if cuts else F.array().cast("array<long>")
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(cuts).bit_length()))] or [F.lit(1)])
    below = F.aggregate(steps, F.lit(0), lambda low, step: F.when(F.get(greatest, low + step - 1) < F.col("id"), low + step).otherwise(low))
    after = F.when(F.get(greatest, F.col("range")) == F.col("id"), (F.col("range") + 1) % max(1, len(cuts)))
    places = F.array_compact(F.array(F.struct(F.col("range").alias("place"), F.lit(True).alias("own")),
                                     F.when(after.isNotNull(), F.struct(after.alias("place"), F.lit(False).alias("own")))))
    dealt = rows.withColumn("range", below).select("id", "key", "text", F.inline(places))
    order = Window.partitionBy("place").orderBy(F.desc("own"), F.desc_nulls_last("id"), "text")
    return (dealt.withColumn("next_text", F.lead("text").over(order)).where("own")
            .select(F.col("key").alias(key), F.col("text").alias(text), "next_text"))
