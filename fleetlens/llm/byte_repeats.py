"""Remove byte strings that stand earlier in the corpus, by a depth-limited radix sort of suffixes.

Suffixes are told apart only up to the length that counts as a repeat, digit by
digit from the front of the order: first by anchor, then by all that a run of
neighbouring suffixes covers, then, for what is still undecided, by what a few
suffixes have in common, and last by the suffix itself.  Each pass takes up only suffixes that share the digits before
with others, and suffixes still equal after the last are the repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.repeats import leading_digits, open_windows, packed, without
from fleetlens.llm.textscan import Rolling, anchors

#: Neighbouring suffixes that may share an anchor.
SPREAD = 64
#: Neighbouring suffixes of an undecided run that travel together.
PART = 16


def remove_repeated_bytes(documents: DataFrame, *, depth: int = 100, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut each byte that a ``depth``-byte string covers which also starts earlier.

    Earlier means in a document with a smaller key, or before in the same one.
    Returns for every document ``key``, ``size`` in UTF-8 bytes, ``kept`` (the
    bytes left) and ``removed`` (stretches as start and end).  Texts shorter
    than ``depth`` stay whole; null is an empty text.
    """
    texts = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    spread, part = min(SPREAD, depth), min(PART, depth)
    runs = leading_digits(texts, depth, spread, words=False)

    def parts(symbols, bounds, ids, row, first, count):
        """Cut runs at fixed distances from the anchor, so that equal suffixes lie in parts with an equal ``core``."""
        rolling = Rolling(symbols)
        anchor = anchors(rolling.grams(depth - spread + 1), spread)[first]
        farthest, nearest = anchor - first, anchor - first - count + 1
        pieces = farthest // part - nearest // part + 1
        run = np.repeat(np.arange(len(first)), pieces)
        band = (farthest // part)[run] - np.arange(len(run)) + np.repeat(np.cumsum(pieces) - pieces, pieces)
        middle = anchor[run] - band * part
        core = rolling(middle, middle - part + 1 + depth)
        start = anchor[run] - np.minimum(farthest[run], band * part + part - 1)
        size = anchor[run] - np.maximum(nearest[run], band * part) - start + 1
        offsets = np.concatenate([[0], np.cumsum(size)])
        at = np.repeat(start - offsets[:-1], size) + np.arange(offsets[-1])
        return pa.RecordBatch.from_arrays(
            [pa.array(core.view(np.int64)), ids.take(pa.array(row[run])), pa.array(start - bounds[row[run]]),
             pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(rolling(at, at + depth).view(np.int64)))], ["core", "id", "start", "suffixes"])

    own = packed(texts)
    id_type = texts.schema["id"].dataType.simpleString()
    equal = Window.partitionBy("core", "suffix").orderBy("id", "start")
    last = (open_windows(own, runs, False, parts, f"core long, id {id_type}, start long, suffixes array<long>")
            .withColumn("alike", F.count("*").over(Window.partitionBy("core"))).where("alike > 1")
            .select("core", "id", "start", F.posexplode("suffixes").alias("after", "suffix"))
            .select("core", "suffix", "id", (F.col("start") + F.col("after")).alias("start")))
    repeated = last.withColumn("number", F.row_number().over(equal)).where("number > 1").select("id", "start")
    return without(own, runs, repeated, depth, False, key)
