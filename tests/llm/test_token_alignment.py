"""Aligned tokens against a plain count over all documents.  All texts are made up for the tests."""

import hashlib
import os
from collections import Counter, defaultdict
from urllib.parse import urlparse

from pyarrow.parquet import ParquetFile
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from corpora import SCHEMA, documents, odd_texts
from fleetlens.llm import token_alignment
from fleetlens.llm.queries import aligned_tokens
from fleetlens.llm.token_alignment import ByteTokens, align

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = ["<|endoftext|> and <s> </s><unk>", "  two  spaces \n\n\ttab ", "▁ a sign that one tokenizer reads as a space", "naïve café 東京都 🚗🚗🚗 �",
       "\x00\x01", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaa" * 40, "don't we'LL 12345678 ... !!!!", " ", " x　y z"]


def _groups(text, byte_tokens, pieces, sizes):
    a = byte_tokens.encode(" " + text, add_special_tokens=False).ids
    b = pieces.encode(text)
    words = [pieces.id_to_piece(i) for i in b]
    whole = b"".join(bytes([int(w[3:-1], 16)]) if pieces.is_byte(i) else w.replace("▁", " ").encode() for i, w in zip(b, words))
    if not text or whole != (" " + text).encode():
        return []
    groups, own, at = [], ([], []), [0, 0]
    left = [list(a), list(b)]
    lengths = [[sizes[i] for i in a], [1 if pieces.is_byte(i) else len(w.replace("▁", " ").encode()) for i, w in zip(b, words)]]
    while left[0] or left[1]:
        side = 0 if at[0] <= at[1] and left[0] else 1
        own[side].append(left[side].pop(0))
        at[side] += lengths[side].pop(0)
        if at[0] == at[1]:
            groups.append(own)
            own = ([], [])
    return groups


def test_the_query_against_plain_counting(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_alignment, "text_slices", lambda batches, size: (b.slice(i, 4) for b in batches for i in range(0, b.num_rows, 4)))
    texts = odd_texts()[:14] + ODD + ["<|endoftext|> and <s> </s><unk>"]
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    byte_tokens = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    byte_tokens.encode_special_tokens = True
    sizes = {i: len(word) for word, i in byte_tokens.get_vocab().items()}
    groups = [_groups(t or "", byte_tokens, SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model"), sizes) for t in texts]
    links = [Counter((a, b) for g in own for a in g[0] for b in g[1]) for own in groups]
    held = Counter(pair for own in links for pair in own)
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    want = {i: (sum(len(g[0]) for g in own), sum(len(g[1]) for g in own), len(own), sum(links[i].values()),
                sum(n for p, n in links[i].items() if held[p] == most[p[0]]), sum(n * held[p] for p, n in links[i].items()),
                hashlib.sha256(";".join("|".join(",".join(map(str, side)) for side in g) for g in own).encode()).hexdigest() if own else "")
            for i, own in enumerate(groups)}
    got = {r.doc_id: tuple(r)[1:] for r in aligned_tokens(spark, scratch).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect()}
    assert got == want and any(want[i][0] == 0 for i in range(14, 20))


def test_byte_tokens_equal_those_of_the_file_s_own_library():
    own = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    own.encode_special_tokens = True
    with open(f"{FOLDER}/byte_bpe_50k.json", "rb") as file:
        tokens = ByteTokens(file.read())
    texts = [t for t in odd_texts() + ODD if t] + ["".join(map(chr, range(start, start + 400))) for start in range(1, 0xd000, 401)]
    assert tokens.encode(texts) == [own.encode(" " + t, add_special_tokens=False).ids for t in texts]


def test_every_slice_is_stored_in_a_row_group_of_its_own(spark, scratch, monkeypatch):
    """A row group is held in memory whole, so one with many slices would grow with the part of the table that a task reads."""
    monkeypatch.setattr(token_alignment, "text_slices", lambda batches, size: (b.slice(i, 1) for b in batches for i in range(b.num_rows)))
    aligned = align(documents(spark, [f"text {i}" for i in range(12)]).coalesce(1), f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model")
    stored = [ParquetFile(urlparse(f).path).metadata for f in aligned.slices.inputFiles()]
    assert sum(m.num_rows for m in stored) == 12
    assert {m.row_group(i).num_rows for m in stored for i in range(m.num_row_groups)} == {1}


def test_an_empty_table_has_no_tokens(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert aligned_tokens(spark, scratch).collect() == []
