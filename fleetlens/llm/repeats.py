"""Which windows of a corpus repeat: the steps that removal by bytes and by words share.

A window is a fixed number of consecutive symbols of one document.  Moving
every window through a shuffle would move the corpus many times over.  Instead,
windows travel in runs that share an anchor (``textscan.anchored_windows``): a
run is settled at once where an equal run stands earlier, and only runs at the
edge of a repeat are taken apart.  Texts behind equal hashes are not compared,
so all hashes have 64 bits: a common phrase can have millions of surroundings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.textscan import SLICE_BYTES, Words, anchored_windows, byte_symbols, text_bytes, text_slices
from fleetlens.session import storage_root

#: A run's place is its first window's start times RUN, plus its number of windows times OWN.  Adjacent equal runs share
#: a place; the number of windows in the first of them is then added.
RUN, OWN = 1 << 32, 1 << 8
#: Runs that one place holds at most, so that their windows stay below RUN.
CHAIN = 1 << 16


def symbols_of(column: pa.Array, words: bool) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all texts, bytes or words, and each text's bounds in them."""
    if words:
        found = Words(column)
        return found.hashes, found.bounds
    data, bounds = text_bytes(column)
    return byte_symbols(data), bounds


def _chained(row: np.ndarray, start: np.ndarray, count: np.ndarray, gram: np.ndarray, span: np.ndarray):
    """Which runs begin a chain of adjacent equal ones, as text that repeats a word gives them, and each chain's windows."""
    new = np.ones(len(row), bool)
    new[1:] = ((row[1:] != row[:-1]) | (start[1:] != start[:-1] + count[:-1]) | (gram[1:] != gram[:-1]) | (span[1:] != span[:-1]))
    new[::CHAIN] = True
    first = np.flatnonzero(new)
    return first, np.add.reduceat(count, first) if len(first) else count


def leading_digits(texts: DataFrame, depth: int, spread: int, words: bool) -> DataFrame:
    """Sort runs of windows by anchor, then by all they cover: ``id, settled, open`` for documents that have either.

    ``texts`` is (``id``, ``text``).  ``settled`` has the places of runs that
    equal an earlier one, in a document with a smaller id or, for bytes,
    earlier in the same one.  ``open`` has those of runs that share only their
    anchor with some unequal run, for words with the anchor and the number of
    runs ``alike`` in it.  Runs with an anchor of their own hold no repeat and
    end here.  Adjacent equal runs of a document travel as one.
    """
    storage_root(texts.sparkSession)

    def runs(batches):
        for rows in text_slices(batches):
            row, start, count, gram, span = anchored_windows(*symbols_of(rows.column("text"), words), depth, spread)
            first, every = _chained(row, start, count, gram, span)
            own = np.where((every > count[first]) & (not words), count[first], 0)  # words of one document don't repeat each other
            yield pa.RecordBatch.from_arrays(
                [pa.array(gram[first], pa.int64()), pa.array(span[first].view(np.int64)), rows.column("id").take(pa.array(row[first])),
                 pa.array(start[first] * RUN + every * OWN + own)], ["gram", "span", "id", "place"])

    id_type = texts.schema["id"].dataType.simpleString()
    equal, same_anchor = Window.partitionBy("gram", "span").orderBy("id", "place"), Window.partitionBy("gram")
    repeated = F.col("id") > F.first("id").over(equal) if words else F.row_number().over(equal) > 1
    own = F.col("place") % OWN
    settled = F.when(F.col("repeated"), F.col("place")).when(own > 0, F.col("place") + own * (RUN - OWN - 1))
    undecided = F.when(~F.col("repeated") & (F.col("low") != F.col("high")), F.struct("place", *["gram", "alike"] * words))
    return (texts.mapInArrow(runs, f"gram long, span long, id {id_type}, place long").repartition("gram")
            .withColumn("repeated", repeated)
            .withColumns({"low": F.min("span").over(same_anchor), "high": F.max("span").over(same_anchor)}
                         | ({"alike": F.count("*").over(same_anchor)} if words else {}))
            .select("id", settled.alias("settled"), undecided.alias("open")).where("settled is not null or open is not null")
            .groupBy("id").agg(F.collect_list("settled").alias("settled"), F.collect_list("open").alias("open"))
            .checkpoint())


def packed(texts: DataFrame) -> DataFrame:
    """The texts compressed, for joins: (``id``, ``data``)."""
    def pack(batches):
        compressor = zstandard.ZstdCompressor(level=3, write_checksum=False)
        for rows in text_slices(batches):
            data = [None if text is None else compressor.compress(text) for text in rows.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(data, pa.binary())], ["id", "data"])

    return texts.mapInArrow(pack, f"id {texts.schema['id'].dataType.simpleString()}, data binary")


def _unpacked(batches):
    """The rows of Arrow batches with ``data`` as text again, a few at once."""
    reader = zstandard.ZstdDecompressor()
    for rows in text_slices(batches, "data", SLICE_BYTES // 3):
        data = [None if own is None else reader.decompress(own) for own in rows.column("data").to_pylist()]
        yield rows.set_column(rows.schema.get_field_index("data"), "data", pa.array(data, pa.large_binary()))


def open_windows(texts: DataFrame, runs: DataFrame, words: bool, emit, schema: str) -> DataFrame:
    """Take apart the ``open`` runs with the ``packed`` texts at hand.

    ``emit`` gets a batch's symbols, bounds and ids, and each run's row, first
    window and number of windows, for words also its anchor and ``alike``; it
    returns rows of ``schema``.
    """
    def take_apart(batches):
        # Chosen here and not in the join, so that both joins with the texts share one shuffle of them.
        some = (batch.filter(pc.greater(pc.list_value_length(batch.column("open")), 0)) for batch in batches)
        for rows in _unpacked(some):
            symbols, bounds = symbols_of(rows.column("data"), words)
            listed = rows.column("open")
            row = np.repeat(np.arange(rows.num_rows), listed.value_lengths().to_numpy())
            place, *more = (field.to_numpy() for field in listed.flatten().flatten())
            own = place % OWN
            yield emit(symbols, bounds, rows.column("id"), row, bounds[row] + place // RUN,
                       np.where(own > 0, own, place % RUN // OWN), *more)

    return texts.join(runs, "id", "left").mapInArrow(take_apart, schema)


def _stretches(places: np.ndarray, depth: int) -> np.ndarray:
    """Maximal stretches, as rows of start and end, that runs of windows cover."""
    places = np.sort(places)
    start = places // RUN
    reach = np.maximum.accumulate(start + places % RUN // OWN - 1 + depth)
    first = np.append(True, start[1:] > reach[:-1])
    return np.column_stack([start[first], reach[np.append(first[1:], True)]])


def without(texts: DataFrame, runs: DataFrame, windows: DataFrame, depth: int, words: bool, key: str) -> DataFrame:
    """Cut the repeats out of the ``packed`` texts.

    ``windows`` are those of open runs that turned out to repeat, as (``id``,
    ``start``).  Returns every text's ``key``, its ``size`` in symbols,
    ``kept`` (the rest in UTF-8; words joined by one space) and ``removed``
    (maximal stretches as start and end).
    """
    single = windows.groupBy("id").agg(F.collect_list(F.col("start") * RUN + OWN).alias("single"))
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def cut(batches):
        for rows in _unpacked(batches):
            sizes, kept, removed = [], [], []
            for data, *listed in zip(rows.column("data").to_pylist(), rows.column("settled"), rows.column("single")):
                symbols = (data or b"").split() if words else data or b""
                places = [x.values.to_numpy() for x in listed if x.is_valid and len(x)]
                spans = _stretches(np.concatenate(places), depth).tolist() if places else []
                rest, done = [], 0
                for start, end in spans:
                    rest.append(symbols[done:start])
                    done = end
                rest.append(symbols[done:])
                sizes.append(len(symbols))
                kept.append(b" ".join(word for part in rest for word in part) if words else b"".join(rest))
                removed.append([{"start": start, "end": end} for start, end in spans])
            yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()),
                                              pa.array(removed, pa.list_(span))], [key, "size", "kept", "removed"])

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.join(runs, "id", "left").join(single, "id", "left").mapInArrow(
        cut, f"{key} {id_type}, size long, kept binary, removed array<struct<start:long,end:long>>")


def length(removed: str) -> Column:
    """How many symbols the stretches in a column ``removed`` hold."""
    return F.aggregate(removed, F.lit(0).cast("long"), lambda total, s: total + s.end - s.start)
