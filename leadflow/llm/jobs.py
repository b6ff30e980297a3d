"""Runnable jobs over a folder of corpus tables: each takes a session and the folder and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .embedding_dedup import near_duplicate_vectors
from .exact_dedup import exact_duplicates
from .language_id import learn_languages, vocabulary, with_language
from .mixing import mix_sources
from .packing import pack
from .pii import find_personal_data
from .quality import learn_quality, with_quality
from .secrets import find_secrets
from .simhash import near_duplicates
from .substring_dedup import without_repeated_passages


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """A fixed fold of each document, 0 to ``folds`` - 1; NULL for a NULL id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from four fifths of them: doc_id, held_out, lang_pred, score."""
    docs = read(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = learn_languages(docs.where(~held_out), vocabulary())
    found = with_language(docs.select("doc_id", "text"), model, name="found")
    return found.select("doc_id", held_out.alias("held_out"), "found.lang_pred", "found.score")


def mix_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix of sources takes from every document."""
    return mix_sources(read(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read(spark, folder, "documents"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Training batches of documents of similar length."""
    return pack(read(spark, folder, "documents"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates: which document of each group of equal texts stays."""
    return exact_duplicates(read(spark, folder, "documents"))


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from two thirds of the labels: doc_id, held_out, score, predicted."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = learn_quality(docs, labels.where(~held_out))
    scored = with_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def find_document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document."""
    return find_secrets(read(spark, folder, "documents"))


def find_document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(read(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all vectors."""
    return near_duplicate_vectors(read(spark, folder, "embeddings"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat in a passage elsewhere, and the digest of the others."""
    left = without_repeated_passages(read(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
