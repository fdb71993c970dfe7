"""Align the tokens that two tokenizers make of the same text, and count which tokens stand for each other.

Both token lists of a text cover the same bytes.  Where a token of either list
ends at the same byte, both lists are cut; the tokens between two cuts form a
group, and every token of one list is linked to every token of the other in it.

No token reaches from a word over the space after it, so both lists are also
cut there, and each different stretch between such spaces is aligned once for a
slice of documents.  A slice keeps its links beside the distinct pairs of ids in
them: only those travel to be counted over the corpus, and their counts back.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, chain, compress

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.textscan import text_slices
from fleetlens.session import new_run_folder

#: How byte-level BPE cuts a text into the pieces that it encodes one by one.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Where a text is taken apart: at a space after anything but white space, unless it ends the text.
STRETCHES = re.compile(r"(?<=\S) (?!\Z)")
#: Text bytes in a slice; the more, the fewer stretches are aligned again in another one.
SLICE = 1 << 22
#: Ids of either tokenizer stay below this.
IDS = 1 << 24


def _byte_of_sign() -> dict[str, int]:
    """The printable sign that stands for each byte in byte-level vocabularies, read backwards."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokens:
    """A byte-level BPE tokenizer from its JSON file's content; strings of special tokens are plain text."""

    def __init__(self, content: bytes):
        made = json.loads(content)
        special, byte = {t["content"] for t in made["added_tokens"]}, _byte_of_sign()
        ranks = {bytes(byte[c] for c in word): i for word, i in made["model"]["vocab"].items() if word not in special}
        self.encoding = tiktoken.Encoding("bytes", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for word, i in ranks.items():
            self.bytes[i] = word
        self.lengths = np.array(list(map(len, self.bytes)))

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + text) for text in texts]


class PieceTokens:
    """A SentencePiece tokenizer from its model file's content; it puts a space before each text itself."""

    def __init__(self, content: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        words = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        self.bytes = [bytes([int(w[1:-1], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", w) else w.replace("▁", " ").encode() for w in words]
        self.lengths = np.array(list(map(len, self.bytes)))
        if any(re.search(r"\S ", w.replace("▁", " ")) for w in words):
            raise ValueError("a piece of this model reaches over the end of a word")

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.processor.encode(texts, num_threads=1)


@lru_cache(maxsize=4)
def _loaded(kind: type, content: bytes):
    return kind(content)


def cuts(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """How many tokens of either list stand before each byte at which both lists have a token's end.

    ``a`` and ``b`` are the tokens' lengths in bytes.
    """
    ends_a = {end: i for i, end in enumerate(accumulate(a), 1)}
    ends_b = {end: i for i, end in enumerate(accumulate(b), 1)}
    common = sorted(ends_a.keys() & ends_b.keys())
    return [ends_a[end] for end in common], [ends_b[end] for end in common]


@lru_cache(maxsize=1)
def _names(ids: int) -> list[str]:
    """Every id with what follows it in a group's text: a comma, a bar after the first list, or a semicolon after the second."""
    return [f"{i}{sign}" for sign in ",|;" for i in range(ids)]


def _words(a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> list[str]:
    """The groups as text, like ``a1,a2|b1;a3|b2;``, in one piece for each token."""
    ids = int(max(a.max(initial=0), b.max(initial=0))) + 1
    ids = 1 << ids.bit_length()
    size_a, size_b = np.diff(cuts_a, prepend=0), np.diff(cuts_b, prepend=0)
    out = np.empty(len(a) + len(b), np.int64)
    at_a, at_b = np.arange(len(a)) + np.repeat(cuts_b - size_b, size_a), np.arange(len(b)) + np.repeat(cuts_a, size_b)
    out[at_a], out[at_b] = a, b
    out[at_a[cuts_a - 1]] += ids
    out[at_b[cuts_b - 1]] += 2 * ids
    return list(map(_names(ids).__getitem__, out.tolist()))


def _pairs(a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All links of the groups: the group's number and both ids as one number, and how many links each stands for."""
    size_a, size_b = np.diff(cuts_a, prepend=0), np.diff(cuts_b, prepend=0)
    group_a = np.repeat(np.arange(len(cuts_a)), size_a)
    # A long group names few ids many times: equal ones of a side are counted first.
    key_a, n_a = np.unique(group_a * IDS + a, return_counts=True)
    key_b, n_b = np.unique(np.repeat(np.arange(len(cuts_b)), size_b) * IDS + b, return_counts=True)
    start = np.searchsorted(key_b, np.arange(len(cuts_b) + 1) * IDS)
    group = key_a // IDS
    width = (start[1:] - start[:-1])[group]
    left = np.repeat(np.arange(len(key_a)), width)
    right = np.arange(len(left)) + np.repeat(start[group] - np.cumsum(width) + width, width)
    return group[left], (key_a % IDS)[left] * IDS + (key_b % IDS)[right], n_a[left] * n_b[right]


@dataclass(frozen=True)
class Alignment:
    """Aligned documents in slices, and how many documents hold each pair of ids linked.

    ``slices`` has a row for each slice of documents; ``pairs`` has ``a``, ``b``,
    ``documents`` (how many hold the pair) and ``best`` (whether no pair with this
    ``a`` is in more).
    """

    slices: DataFrame
    pairs: DataFrame
    key: str

    def documents(self) -> DataFrame:
        """A row for each document.

        Returns the key; ``n_a`` and ``n_b`` tokens; ``n_groups``; ``n_links``;
        ``n_best``, the links with ``best`` pairs; ``count_sum``, the sum of
        ``documents`` over the links; and ``groups_sha256``, the digest of the
        groups' ids written like ``a1,a2|b1;a3|b2`` (empty without tokens).
        """
        known = self.pairs.select((F.col("a").cast("long") * IDS + F.col("b")).alias("pair"), "documents", "best")
        wanted = self.slices.select(F.col("slice").alias("of"), F.explode("pairs").alias("pair"))
        counted = wanted.join(known, "pair").select("of", "pair", "documents", "best")
        fields = self.slices.schema["done"].dataType.elementType.fields
        kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields)

        def add(one: pa.Table, counts: pa.Table) -> pa.Table:
            done, *links = (one.column(name).combine_chunks().flatten() for name in ("done", "row", "at", "times"))
            row, at, times = (x.to_numpy() for x in links)
            order = np.argsort(counts.column("pair").to_numpy())  # as in ``pairs``
            count = counts.column("documents").to_numpy()[order]
            best = counts.column("best").to_numpy(zero_copy_only=False)[order]
            out = dict(zip([f.name for f in fields], done.flatten()))
            total, top = np.zeros(len(out["n_a"]), np.int64), np.zeros(len(out["n_a"]), np.int64)
            if len(row):
                np.add.at(total, row, times * count[at])
                np.add.at(top, row, times * best[at])
            return pa.table(out | {"n_best": top, "count_sum": total})

        both = self.slices.groupBy("slice").cogroup(counted.groupBy("of"))
        return both.applyInArrow(add, f"{kinds}, n_best long, count_sum long").select(
            F.col("id").alias(self.key), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def align(documents: DataFrame, byte_tokenizer: str, piece_tokenizer: str, *, key: str = "doc_id", text: str = "text") -> Alignment:
    """Align every whole text's tokens of a byte-level BPE (its JSON file) and of a SentencePiece model.

    Both encode the text with a space before it.  Texts that are null or empty,
    or that a tokenizer doesn't give back byte for byte, have no tokens.  Rows
    with equal keys count as documents of their own.
    """
    spark = documents.sparkSession
    files = spark.read.format("binaryFile").load([byte_tokenizer, piece_tokenizer]).select("path", "content").collect()
    by_name = {r.path.rsplit("/", 1)[-1]: bytes(r.content) for r in files}
    models = spark.sparkContext.broadcast([by_name[p.rsplit("/", 1)[-1]] for p in (byte_tokenizer, piece_tokenizer)])
    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))

    def tokenized(batches):
        tokenizers = _loaded(ByteTokens, models.value[0]), _loaded(PieceTokens, models.value[1])
        for part in text_slices(batches, size=SLICE):
            number = defaultdict()
            number.default_factory = number.__len__
            texts = [[number[s] for s in STRETCHES.split(t)] if t else [] for t in part.column("text").to_pylist()]
            yield _slice(part.column("id"), texts, _Stretches(list(number), *tokenizers))

    id_type = rows.schema["id"].dataType.simpleString()
    done = f"array<struct<id: {id_type}, n_a: long, n_b: long, n_groups: long, n_links: long, groups_sha256: string>>"
    folder = new_run_folder(spark, "token_alignment")
    (rows.mapInArrow(tokenized, f"done {done}, pairs array<long>, holders array<int>, row array<int>, at array<int>, times array<long>")
     .withColumn("slice", F.monotonically_increasing_id())
     # Parquet holds a row group in memory, both to write and to read it, and a slice is megabytes wide.
     .write.option("parquet.block.row.count.limit", 1).parquet(folder))
    slices = spark.read.parquet(folder)
    counted = (slices.select(F.inline(F.arrays_zip("pairs", "holders"))).groupBy("pairs").agg(F.sum("holders").alias("documents"))
               .select(F.floor(F.col("pairs") / IDS).cast("int").alias("a"), (F.col("pairs") % IDS).cast("int").alias("b"), "documents"))
    most = counted.groupBy("a").agg(F.max("documents").alias("most"))
    return Alignment(slices, counted.join(most, "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).alias("best")), key)


class _Stretches:
    """Aligned stretches of text: whether both tokenizers give each back, its numbers of tokens and groups, its groups as text, and its links."""

    def __init__(self, texts: list[str], first: ByteTokens, second: PieceTokens):
        a, b = first.encode(texts), second.encode(texts)
        # A byte-level tokenizer gives back every text.
        self.whole = np.array([b"".join([second.bytes[i] for i in ids]) == b" " + text.encode() for text, ids in zip(texts, b)], bool)
        size = np.array([(len(x), len(y)) if whole else (0, 0) for x, y, whole in zip(a, b, self.whole)], np.int64).reshape(-1, 2)
        a, b = (np.fromiter(chain.from_iterable(compress(ids, self.whole)), np.int64) for ids in (a, b))
        cut = [np.array(x, np.int64) for x in cuts(first.lengths[a].tolist(), second.lengths[b].tolist())]
        ends = size.cumsum(axis=0)
        groups = np.diff(np.searchsorted(cut[0], ends[:, 0], side="right"), prepend=0)  # every stretch ends with a cut
        self.counts = np.column_stack([size, groups])
        words, until = _words(a, b, *cut), ends.sum(axis=1).tolist()
        self.text = ["".join(words[i:j]) for i, j in zip([0, *until], until)]
        group, self.pair, self.times = _pairs(a, b, *cut)
        self.start = np.searchsorted(group, np.concatenate([[0], groups.cumsum()]))


def _slice(ids: pa.Array, texts: list[list[int]], stretches: _Stretches) -> pa.RecordBatch:
    """One row for a slice: its documents, its distinct pairs, how many documents hold each, and every document's links."""
    texts = [own if stretches.whole[own].all() else [] for own in texts]
    size = np.array([len(own) for own in texts])
    row, stretch = np.repeat(np.arange(len(texts)), size), np.array([s for own in texts for s in own], np.int64)
    counts = np.zeros((len(texts), 3), np.int64)
    np.add.at(counts, row, stretches.counts[stretch])
    digests = [hashlib.sha256("".join([stretches.text[s] for s in own])[:-1].encode()).hexdigest() if own else "" for own in texts]

    pairs, number = np.unique(stretches.pair, return_inverse=True)
    held, repeats = np.unique(row * max(1, len(stretches.text)) + stretch, return_counts=True)
    row, stretch = np.divmod(held, max(1, len(stretches.text)))
    width = np.diff(stretches.start)[stretch]
    link = np.repeat(stretches.start[stretch] - np.cumsum(width) + width, width) + np.arange(width.sum())
    held, where = np.unique(np.repeat(row, width) * max(1, len(pairs)) + number[link], return_inverse=True)
    times = np.zeros(len(held), np.int64)
    np.add.at(times, where, np.repeat(repeats, width) * stretches.times[link])
    row, at = np.divmod(held, max(1, len(pairs)))
    links = np.zeros(len(texts), np.int64)
    np.add.at(links, row, times)

    done = pa.StructArray.from_arrays([ids, *map(pa.array, (*counts.T, links)), pa.array(digests, pa.string())],
                                      ["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
    lists = [done, pa.array(pairs), pa.array(np.bincount(at, minlength=len(pairs)).astype(np.int32)),
             pa.array(row.astype(np.int32)), pa.array(at.astype(np.int32)), pa.array(times)]
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists],
                                      ["done", "pairs", "holders", "row", "at", "times"])
