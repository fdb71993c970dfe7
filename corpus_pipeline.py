"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the label and
benchmark tables, and all but the last return the columns of ``docs``.  ``run``
stores every stage's result, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.decontaminate import leaks
from fleetlens.llm.groups import broadcast_if_small
from fleetlens.llm.jaccard import alike_groups
from fleetlens.llm.mixture import mix
from fleetlens.llm.personal_data import fit_field
from fleetlens.llm.quality import fit_quality
from fleetlens.session import new_run_folder


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents whose text is likelier bad than the labelled good ones allow (score under 0.7).

    Too few labels to learn from are no ground to drop any.
    """
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(model.score("text") >= 0.7) if model.learned else docs


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group alike in 80% of its 5-word shingles."""
    groups = alike_groups(docs)
    copies = broadcast_if_small(groups.where("doc_id != component_id").select("doc_id").checkpoint())
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark item, edited or not."""
    found = leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put a placeholder where a text names an e-mail or IP address, a card or a phone number."""
    masked = docs.withColumn("text", fit_field(docs).masked("text"))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, with how many ``copies`` of each and the words that makes."""
    plan = mix(docs).where("copies > 0").select("doc_id", "copies", "taken")
    return docs.drop("copies", "taken").join(plan, "doc_id")


STAGES = [
    ("quality", keep_good),
    ("near_copies", drop_near_copies),
    ("benchmark", drop_benchmark_copies),
    ("personal_data", mask_personal_data),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``folder``'s documents."""
    root = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
