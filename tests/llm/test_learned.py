"""Learned operators by held-out accuracy, leaks by planted copies, and every stage on odd and on empty tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpora import SCHEMA, documents, odd_texts, words
from fleetlens.llm.decontaminate import leaks
from fleetlens.llm.quality import fit_quality
from fleetlens.llm.toxicity import fit_toxicity


def _labelled(spark, good, bad):
    docs = documents(spark, [text for pair in zip(good, bad) for text in pair])
    return docs, docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("label"))


def _accuracy(docs, labels, score, flip=False):
    held = docs.where("doc_id % 10 >= 8").withColumn("score", score).join(labels, "doc_id")
    right = (F.col("score") >= 0.5) == (F.col("label") == (0 if flip else 1))
    return held.agg(F.avg(right.cast("double"))).first()[0]


def test_quality_on_held_out_texts(spark):
    good = [" ".join(words(s, 150)) for s in range(150)]
    docs, labels = _labelled(spark, good, [" ".join(w + "***" for w in words(s + 999, 150)) for s in range(150)])
    model = fit_quality(docs, labels.where("doc_id % 10 < 8").select("doc_id", (1 - F.col("label")).alias("quality")))
    assert _accuracy(docs, labels, model.score("text"), flip=True) > 0.95
    scores = [r[0] for r in documents(spark, ["", None]).select(model.score("text")).collect()]
    assert scores[0] == scores[1] and 0 <= scores[0] <= 1


@pytest.mark.parametrize("good, bad, score", [(30, 10, 0.75), (10, 30, 0.25), (5, 0, 1.0), (0, 0, 0.5)])
def test_too_few_labels_drop_nothing(spark, scratch, good, bad, score):
    docs = documents(spark, [" ".join(words(s, 50)) for s in range(40)] + [None])
    labels = docs.where(F.col("doc_id") < good + bad).select("doc_id", (F.col("doc_id") < good).cast("int").alias("quality"))
    labels.write.parquet(f"{scratch}/labels.parquet")
    assert [r[0] for r in docs.select(fit_quality(docs, labels).score("text")).collect()] == pytest.approx([score] * 41)
    assert corpus_pipeline.keep_good(spark, docs, scratch).count() == 41


def test_toxicity_on_held_out_texts(spark):
    clean = [words(s, 90) for s in range(200)]
    toxic = [own[:s % 80] + ["youfool"] + own[s % 80:] for s, own in enumerate(words(s + 999, 90) for s in range(200))]
    docs, labels = _labelled(spark, map(" ".join, clean), map(" ".join, toxic))
    model = fit_toxicity(docs, labels.where("doc_id % 10 < 8").withColumnRenamed("label", "toxic"))
    assert _accuracy(docs, labels, model.score("text")) > 0.9
    assert [r[0] for r in documents(spark, ["", None, " \n"]).select(model.score("text")).collect()] == [0.0] * 3


def test_leaks_are_found_with_edits_and_only_they(spark):
    item = words(5, 40)
    edited = item[:10] + ["other"] + item[11:25] + item[26:]
    texts = [" ".join(words(6, 100) + item + words(7, 50)), " ".join(edited).upper(), " ".join(item[:12]), " ".join(words(8, 300)), None, ""]
    items = spark.createDataFrame([(1, " ".join(item)), (2, "too short"), (3, None)], "item_id long, text string")
    rows = {r.doc_id: r for r in leaks(documents(spark, texts * 30), items).where("doc_id < 6").collect()}
    assert set(rows) == {0, 1} and rows[0].similarity == 1 and rows[0].last_word == 140 and 0.8 < rows[1].similarity < 1


def test_widespread_leaks_with_few_whole_seeds_are_found(spark):
    """Copies with every sixth word replaced, and copies of just over half an item, in many documents each."""
    item = words(5, 40)
    edited = [f"other{i}" if i % 6 == 3 else word for i, word in enumerate(item)]
    texts = [" ".join(words(s, 30) + (edited if s % 2 else item[:22]) + words(s + 500, 30)) for s in range(100, 220)]
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    rows = {r.doc_id: r.similarity for r in leaks(documents(spark, texts), items).collect()}
    assert set(rows) == set(range(120)) and min(rows.values()) >= 0.5


def test_wording_that_many_questions_share_is_no_leak(spark):
    """Documents that hold only the beginning of 2000 made-up questions; one also holds a whole question."""
    stem = "which of the following is true about"
    items = spark.createDataFrame([(i, f"{stem} {' '.join(f'own{i}x{k}' for k in range(5))}") for i in range(2000)], "item_id long, text string")
    texts = [f"{' '.join(words(s, 30))} {stem} {' '.join(words(s + 50, 30))}" for s in range(50)] + [f"so {stem} {' '.join(f'own7x{k}' for k in range(5))} then"]
    assert [(r.doc_id, r.item_id) for r in leaks(documents(spark, texts), items).collect()] == [(50, 7)]


@pytest.mark.parametrize("texts", [odd_texts() * 2, []])
def test_every_stage_takes_odd_and_empty_tables(spark, scratch, texts):
    docs = documents(spark, texts) if texts else spark.createDataFrame([], SCHEMA)
    docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality")).write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, " ".join(words(2, 40)))] if texts else [], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[1:]:
        out = stage(spark, docs, scratch)
        rows = out.count()
        assert rows <= docs.count() and (rows > 0) == bool(texts)
        if name != "mixture":
            assert out.columns == docs.columns
    assert corpus_pipeline.keep_good(spark, docs, scratch).columns == docs.columns
