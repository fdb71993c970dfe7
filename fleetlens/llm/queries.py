"""Ready-made corpus queries over a folder of tables, each taking ``(spark, folder)``."""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.byte_repeats import remove_repeated_bytes
from fleetlens.llm.decontaminate import leaks
from fleetlens.llm.fingerprints import fingerprint, likeness, with_next_text
from fleetlens.llm.jaccard import alike_groups
from fleetlens.llm.mixture import mix
from fleetlens.llm.personal_data import KINDS, fit_field
from fleetlens.llm.quality import fit_quality
from fleetlens.llm.repeats import length
from fleetlens.llm.token_alignment import align
from fleetlens.llm.toxicity import fit_toxicity
from fleetlens.llm.url_trees import judge
from fleetlens.llm.vector_groups import vector_links
from fleetlens.llm.whitening import fit_whitening, usable
from fleetlens.llm.word_repeats import remove_repeated_words


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from three of four folds: ``held_out`` marks the fourth.

    Empty and null texts are scored too, at the model's neutral point.
    """
    held_out = _fold(4) == 2
    documents = _table(spark, folder, "documents")
    model = fit_quality(documents, _table(spark, folder, "labels").where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), model.score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of 3-word shingles are alike by at least 90%."""
    return alike_groups(_table(spark, folder, "documents"), width=3, likeness=Fraction(90, 100))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item or an edited copy of one, with the share of it that they hold."""
    return leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes from each document, sources weighing 5, 2, 1 in turn."""
    return (mix(_table(spark, folder, "documents"), weights=(5, 2, 1), share=1.5, most_copies=2)
            .select("doc_id", "size", "source_size", "target", "taken", "copies"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of the patterns' findings, and all spans.

    Spans read ``kind:start:end`` in characters, end exclusive, in order of start and kind.
    """
    documents = _table(spark, folder, "documents")
    found = documents.select("doc_id", fit_field(documents).spans("text").alias("found"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(known, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("found", lambda s: s.pattern)
    return found.select("doc_id", *map(count, KINDS), F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def byte_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 100-byte strings that stand earlier in the corpus."""
    return (remove_repeated_bytes(_table(spark, folder, "documents"), depth=100)
            .select("doc_id", F.col("size").alias("n_bytes"), length("removed").alias("n_removed"),
                    F.array_size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")))


def word_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 13-word passages that stand in an earlier one."""
    return (remove_repeated_words(_table(spark, folder, "documents"), window=13)
            .select("doc_id", F.col("size").alias("n_words"), length("removed").alias("n_removed"),
                    F.sha2("kept", 256).alias("kept_sha256")))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors linked by a cosine of at least 0.9; the first of each group is ``kept``."""
    return (vector_links(_table(spark, folder, "embeddings"), least=0.9)
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


#: Verdict, host and start of path of the addresses with a known verdict.
ADDRESS_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def address_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to use each page, judged by its address."""
    return judge(_table(spark, folder, "pages"), ADDRESS_RULES)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four of five folds: ``held_out`` marks the fifth."""
    held_out = _fold(5) == 0
    documents = _table(spark, folder, "documents")
    model = fit_toxicity(documents, _table(spark, folder, "labels").where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), model.score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, and how it fares when the last third of the text is replaced.

    The replacement comes from the next document by descending id.
    ``near_edited`` and ``near_next`` are the likeness to the edited text and to
    the next document.  A null text counts as empty.
    """
    texts = with_next_text(_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    size = F.length("text")
    replaced = F.floor(size / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - replaced), F.substring("next_text", F.lit(1), replaced))
    prints = texts.select("doc_id", size.cast("long").alias("n_chars"), "text", edited.alias("edited"), "next_text").select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), fingerprint("text").alias("fingerprint"),
        fingerprint("edited").alias("edited_fingerprint"), fingerprint("next_text").alias("next_fingerprint"))
    return prints.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                         likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
                         likeness("fingerprint", "next_fingerprint").alias("near_next"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The eight strongest components of every usable vector, scaled to variance 1.

    Vectors are taken in steps of 1/1024, as whole numbers.  ``deviation`` is
    the exact squared distance from the mean times the squared number ``n`` of
    vectors, null where it exceeds a long.
    """
    stepped = F.transform("embedding", lambda c: F.try_add(F.floor(c.cast("double") * 1024), F.lit(100_000)))  # also tried on vectors that are not used
    vectors = usable(_table(spark, folder, "embeddings"), "embedding").select("vec_id", stepped.alias("x"))
    model = fit_whitening(vectors, vector="x")
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")

    def far(x: Column, s: Column) -> Column:
        away = F.try_subtract(F.try_multiply(F.lit(model.rows).cast("long"), x), s)
        return F.try_multiply(away, away)

    deviation = F.aggregate(F.zip_with("x", F.lit(model.sums), far), F.lit(0).cast("long"), F.try_add)
    shares = F.get(F.lit(model.explained.tolist()), F.col("at"))
    return (vectors.select("vec_id", deviation.alias("deviation"), model.whitened("x").alias("w"))
            .select("vec_id", "deviation", F.posexplode("w").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), "deviation", "whitened",
                    shares.alias("explained"), F.lit(model.identity_error).alias("identity_error")))


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level BPE and of a SentencePiece model line up in every document.

    ``tokenizers`` is the folder with both files, by default the one that
    ``TOKENIZER_DIR`` names.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    return align(_table(spark, folder, "documents"), f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model").documents()
