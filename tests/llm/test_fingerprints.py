"""Fingerprints and their likeness against exact sets, and the query on odd texts.  All texts are made up for the tests."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpora import SCHEMA, documents, odd_texts, words
from fleetlens.llm import fingerprints
from fleetlens.llm.fingerprints import fingerprint, likeness, with_next_text
from fleetlens.llm.queries import document_fingerprints


def _set(text, width=5):
    w = (text or "").encode().lower().split()
    return {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()


def test_likeness_estimates_jaccard_similarity(spark):
    base, rows = words(1, 600), []
    for i in range(80):
        size = (12, 60, 600)[i % 3]
        own = base[:size]
        rows.append((" ".join(own), " ".join(own[:size * (i % 11) // 10] + words(100 + i, size))))
    rows += [("one", "two"), ("a b c", "a b d"), ("same words", "Same\n words"), ("", None), ("", "x")]
    got = [r[0] for r in spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "i int, a string, b string")
           .select(likeness(fingerprint("a"), fingerprint("b")).alias("near"), "i").orderBy("i").collect()]
    sets = [(_set(a), _set(b)) for a, b in rows]
    true = np.array([len(a & b) / len(a | b) if a | b else 1.0 for a, b in sets])
    assert np.abs(np.array(got) - true).max() < 0.12 and np.abs(np.array(got) - true).mean() < 0.025


@pytest.mark.parametrize("rows", [3, 2000])
def test_edited_texts_take_their_end_from_the_next_document(spark, scratch, monkeypatch, rows):
    """Ranges of 3 keys make most neighbours stand in different ranges."""
    monkeypatch.setattr(fingerprints, "RANGE_ROWS", rows)
    texts = odd_texts()
    documents(spark, texts).withColumn("doc_id", F.col("doc_id") * 1000 - 7000).write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in document_fingerprints(spark, scratch).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        own, after = text or "", texts[i - 1] or ""
        kept = len(own) - len(own) // 3
        edited, row = own[:kept] + after[:len(own) // 3], got[i * 1000 - 7000]
        assert (row.n_chars, row.edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        both = _set(own) | _set(edited)
        assert abs(row.near_edited - (len(_set(own) & _set(edited)) / len(both) if both else 1.0)) < 0.12


def test_rows_without_or_with_equal_keys_follow_each_other(spark):
    rows = [(1, "c"), (1, "b"), (2, None), (None, "z"), (None, "y")]
    got = sorted((r.k is None, -(r.k or 0), r.t or "", r.next_text) for r in with_next_text(spark.createDataFrame(rows, "k int, t string"), key="k", text="t").collect())
    assert [r[2:] for r in got] == [("", "b"), ("b", "c"), ("c", "y"), ("y", "z"), ("z", None)]


def test_an_empty_table_has_no_fingerprints(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert document_fingerprints(spark, scratch).collect() == []
