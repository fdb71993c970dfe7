"""Operators with one right answer, against brute force over small documents."""

import hashlib
import random
import re
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpora import documents, odd_texts
from fleetlens.llm.byte_repeats import remove_repeated_bytes
from fleetlens.llm.groups import components, tiles
from fleetlens.llm.jaccard import alike_groups
from fleetlens.llm.mixture import mix
from fleetlens.llm.personal_data import KINDS, fit_field, pattern_spans
from fleetlens.llm.repeats import symbols_of
from fleetlens.llm.textscan import anchored_windows
from fleetlens.llm.url_trees import judge
from fleetlens.llm.vector_groups import vector_links
from fleetlens.llm.word_repeats import remove_repeated_words


def _joined(links, nodes):
    top = {n: n for n in nodes}

    def find(x):
        while top[x] != x:
            x = top[x]
        return x
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        top[b] = a
    return {n: find(n) for n in nodes}


def _kept(symbols, window, seen, within):
    covered, own = [False] * len(symbols), []
    for i in range(len(symbols) - window + 1):
        piece = tuple(symbols[i:i + window])
        if piece in seen:
            covered[i:i + window] = [True] * window
        (seen.add if within else own.append)(piece)
    seen.update(own)
    return [s for s, gone in zip(symbols, covered) if not gone]


@pytest.mark.parametrize("depth", [20, 100])
def test_repeated_bytes(spark, depth):
    texts, seen = odd_texts(), set()
    got = {r.doc_id: bytes(r.kept) for r in remove_repeated_bytes(documents(spark, texts), depth=depth).collect()}
    assert got == {i: bytes(_kept((t or "").encode(), depth, seen, True)) for i, t in enumerate(texts)}


@pytest.mark.parametrize("window, passages", [(13, 2000), (13, 2), (5, 2000)])
def test_repeated_words(spark, window, passages):
    texts, seen = odd_texts(), set()
    got = {r.doc_id: bytes(r.kept) for r in remove_repeated_words(documents(spark, texts), window=window, passages=passages).collect()}
    assert got == {i: b" ".join(_kept((t or "").encode().split(), window, seen, False)) for i, t in enumerate(texts)}


@pytest.mark.parametrize("remove, words, depth, spread", [(remove_repeated_bytes, False, 100, 64), (remove_repeated_words, True, 13, 9)])
def test_texts_with_half_a_hash_in_common_stay_whole(spark, remove, words, depth, spread):
    """Of many surroundings of one phrase, two whose hashes agree in the upper 32 bits."""
    phrase = " ".join(f"common{i}" for i in range(11)) if words else "the same in all of them ".ljust(86, "-")
    texts = [f"{i:06d} {phrase} {i * 7919 % 1000003:06d}" for i in range(300_000)]
    row, _, _, gram, span = anchored_windows(*symbols_of(pa.array(texts), words), depth, spread)
    half = span.view(np.uint64) >> np.uint64(32)
    order = np.lexsort((half, gram))
    a, b = order[:-1], order[1:]
    clash = np.flatnonzero((gram[a] == gram[b]) & (half[a] == half[b]) & (span[a] != span[b]))[0]
    pair = [texts[row[a[clash]]], texts[row[b[clash]]]]
    assert [bytes(r.kept).decode() for r in remove(documents(spark, pair)).orderBy("doc_id").collect()] == pair


@pytest.mark.parametrize("width, likeness", [(3, Fraction(9, 10)), (5, Fraction(8, 10)), (2, Fraction(1, 2))])
def test_alike_groups(spark, width, likeness):
    texts, sets = odd_texts(), {}
    for i, t in enumerate(texts):
        w = re.sub(b"[A-Z]", lambda m: m[0].lower(), (t or "").encode()).split()
        sets[i] = {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and len(sets[a] & sets[b]) >= likeness * len(sets[a] | sets[b])]
    want = _joined(links, sets)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in alike_groups(documents(spark, texts), width=width, likeness=likeness).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in sets}


def test_long_documents_just_alike(spark):
    """Sets of 3000 words of which 333 differ are alike by 80%; with 334 they are not."""
    texts = []
    for pair in range(40):
        words = [f"w{pair}x{i}" for i in range(3000)]
        changed = 333 + pair % 2
        texts += [" ".join(words), " ".join([f"v{pair}x{i}" for i in range(changed)] + words[changed:])]
    got = {r.doc_id: r.component_id for r in alike_groups(documents(spark, texts), width=1).collect()}
    assert got == {i: i - 1 if i % 4 == 1 else i for i in range(80)}


def test_components_and_tiles(spark):
    links = [(i, i + 1) for i in range(40) if i % 10] + [(5, 5), (7, 3), (None, 2)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {n: c for n, c in _joined([x for x in links if x[0] is not None], range(1, 41)).items() if n in got} and len(got) == 40
    members = spark.createDataFrame([(1, i, 10 + i) for i in range(9)], "g int, k int, n int")
    meetings = defaultdict(set)
    for r in tiles(members, "g", "n", "k", "n", 40, 0.8).collect():
        meetings[tuple(r.tile)].add(r.k)
    assert len(meetings) > 1 and all(any({a, b} <= m for m in meetings.values()) for a in range(9) for b in range(a, 9) if 10 + a >= 0.8 * (10 + b))


def test_vector_links(spark):
    draw = np.random.default_rng(4)
    rows = [(draw.standard_normal(8) + 3 * (i % 5 == 0)).tolist() for i in range(60)]
    rows += [rows[0], rows[0], None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8, [1e30] * 8]
    df = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")
    usable = {i: np.float32(r).astype(float) for i, r in enumerate(rows) if r and None not in r and np.isfinite(r).all() and any(r)}
    cosine = {(a, b): x @ y / np.linalg.norm(x) / np.linalg.norm(y) for a, x in usable.items() for b, y in usable.items() if a != b}
    links = [pair for pair, c in cosine.items() if c >= 0.9]
    want = _joined(links, range(len(rows)))
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_links(df).collect()}
    assert got == {i: (sum(a == i for a, _ in links), want[i]) for i in range(len(rows))}


def test_lone_pairs_in_a_large_table_are_found(spark):
    """A window of 1 makes 20,000 vectors as hard as a million are for the usual one."""
    draw = np.random.default_rng(7)
    unit = draw.standard_normal((20_000, 32))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    aside = unit[1::20] - (unit[1::20] * unit[::20]).sum(axis=1, keepdims=True) * unit[::20]
    unit[1::20] = 0.901 * unit[::20] + np.sqrt(1 - 0.901 ** 2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum() - len(unit)
    df = spark.createDataFrame(list(enumerate(unit.tolist())), "vec_id long, embedding array<double>")
    found = vector_links(df, window=1).agg(F.sum("n_links")).first()[0]
    assert links >= 2000 and 0.98 * links <= found <= links


def test_the_mix_meets_its_targets_and_repeats_itself(spark):
    docs = documents(spark, odd_texts() * 6)
    rows = mix(docs).collect()
    assert sorted(rows) == sorted(mix(docs.repartition(5)).collect())
    sources = {r.doc_id: r.source for r in docs.collect()}
    by_source = defaultdict(list)
    for r in rows:
        assert r.taken == r.copies * r.size and 0 <= r.copies <= 2
        by_source[sources[r.doc_id]].append(r)
    assert sum(own[0].target for own in by_source.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    for own in by_source.values():
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own)


def test_patterns_and_further_mentions(spark):
    texts = ["Call +1 (586) 555-8430 or 5865558430; mail jo.smith@mail.example.com, JO.SMITH there.", "300.1.1.1 and 10.0.0.255, a@b@c.de",
             "4018709761430345, 4018709761430346, 12", "nothing 3.5 here", "", None] * 20
    found = [[(text[s:e], KINDS[k]) for s, e, k in pattern_spans(text)] for text in texts[:3]]
    assert found == [[("+1 (586) 555-8430", "phone"), ("jo.smith@mail.example.com", "email")],
                     [("10.0.0.255", "ip"), ("b@c.de", "email")], [("4018709761430345", "card")]]
    docs = documents(spark, texts)
    masked = [r[0] for r in docs.select(fit_field(docs).masked("text")).limit(6).collect()]
    assert masked[0] == "Call <phone> or <phone>; mail <email>, <email> there."
    assert masked[3:] == texts[3:6]


def test_address_rules(spark):
    urls = ["http://A.Example.org/es/1", "https://example.org/en/12?q=1#x", "http://b.org/", "http://b.org", "x.com/fr/", None, "ftp://c.com/de/1", "http://notexample.org/es/"]
    rules = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("block", "com", "/de/")]
    rows = {r.page_id: r for r in judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    assert [rows[i].rule for i in range(8)] == ["example.org/es/", "example.org/en/1", "org/", None, None, None, "com/de/", "org/"]
    assert [rows[i].verdict for i in (0, 1, 2, 6, 7)] == ["block", "block", "allow", "block", "allow"]
    assert (rows[0].host, rows[1].path, rows[4].host, rows[5].path) == ("a.example.org", "/en/12", "", "")
    assert {r.verdict for r in rows.values()} <= {"allow", "block"}


def test_kept_text_of_copies_is_empty(spark):
    text = odd_texts()[0]
    rows = remove_repeated_bytes(documents(spark, [text, text])).orderBy("doc_id").collect()
    assert hashlib.sha256(rows[0].kept).digest() == hashlib.sha256(text.encode()).digest() and rows[1].kept == b""


def test_patterns_against_plain_expressions():
    """Random strings of the characters that matter, all made up."""
    draw = random.Random(8)
    wanted = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
              (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(p) < 256 for p in m.split("."))),
              (r"[0-9]([\x20-]?[0-9])+", lambda m, d: 14 <= len(d) <= 19 and sum(sum(map(int, str(int(c) * (1 + i % 2)))) for i, c in enumerate(d[::-1])) % 10 == 0),
              (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 10 <= len(d) <= 15)]
    for i in range(4000):
        text = "".join(draw.choice(("ab1.@-", "0123456789", "12. ", "+12 ()-.5", "25.0 "))[draw.randrange(4)] for _ in range(draw.randrange(60)))
        text += draw.choice(["", " 4018709761430345", "@ex.org", " 10.0.0.1", "+1 555 010 7788 "])
        found = [(*m.span(), kind) for kind, (pattern, holds) in enumerate(wanted) for m in re.finditer(pattern, text)
                 if holds(m[0], re.sub("[^0-9]", "", m[0]))]
        assert pattern_spans(text) == sorted(found, key=lambda s: (s[0], s[2])), text


def test_a_number_named_twice_is_found_without_any_pattern(spark):
    """All numbers and addresses are made up."""
    docs = documents(spark, [f"Call +1 (586) 555-{i} or write to reader{i}@mail.example.com, order {i} of {7 * i} at 10:30." for i in range(1000, 1100)])
    field = fit_field(docs)
    texts = ["Ring 5865558430 now, I said 5865558430.", "Order 12345 of 2024 came at 10:30; order 12345.", "page 1234567 of 1234567"]
    assert [r[0] for r in documents(spark, texts).orderBy("doc_id").select(field.masked("text")).collect()] == ["Ring <phone> now, I said <phone>.", *texts[1:]]
