"""From raw documents to training batches, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is written
as Parquet and read again as the next stage's ``docs``. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.exact_dedup import drop_exact_duplicates
from leadflow.llm.jobs import read
from leadflow.llm.mixing import mixed_documents
from leadflow.llm.packing import pack
from leadflow.llm.quality import learn_quality, with_quality
from leadflow.llm.simhash import drop_near_duplicates
from leadflow.sources.scratch import Scratch


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labels in ``folder``, takes for good ones."""
    model = learn_quality(docs, read(spark, folder, "labels"))
    name = "_score" + "_" * max(map(len, docs.columns))  # can't clash with a column
    return with_quality(docs, model, name=name).where(F.col(name) >= 0.5).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of texts with nearly equal fingerprints."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; ``n_chars`` follows a text cut at its source's target."""
    mixed = mixed_documents(docs)
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else mixed


def batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Batches of pieces of similar length."""
    return pack(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix),
    ("packing", batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents`` in ``folder``; the result of each is written to the session's shared folder."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = read(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.save(stage(spark, docs, folder), f"stage-{number}")
    return docs
