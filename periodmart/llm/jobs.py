"""Jobs over a folder of tables: each takes (spark, folder) and returns a
DataFrame with the whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodmart.llm import (
    importance,
    line_dedup,
    mixing,
    packing,
    rules,
    simhash,
    substring_dedup,
    token_files,
    vectors,
)
from periodmart.session import fresh_folder


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without the multi-line passages that an earlier
    document has."""
    found = line_dedup.line_dedup(_documents(spark, folder))
    return found.select("row.doc_id", F.col("kept_text").alias("text"), "n_removed")


def without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur
    more than once."""
    found = substring_dedup.substring_dedup(_documents(spark, folder), length=400)
    # A cut may split a character, which the text then shows as U+FFFD.
    text = F.make_valid_utf8(F.col("kept").cast("string")).alias("text")
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), text)


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    found = simhash.near_duplicates(_documents(spark, folder), shingle=3, distance=2)
    return found.withColumn("fingerprint", simhash.hexadecimal(F.col("fingerprint")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in the training sequences."""
    return packing.pack(_documents(spark, folder))


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that resampling towards labelled good text keeps."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return importance.resample(_documents(spark, folder), labels).select("row.doc_id", "log_weight")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix of sources takes of each document."""
    found = mixing.copies(_documents(spark, folder), cycle=(3, 1, 2), volume=1.5, most=2.0)
    return found.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures, verdict and cleaned text of each document."""
    return rules.judge(_documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "removed_lines", "removed_share", "cleaned",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest others of every twentieth vector."""
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    return vectors.nearest_neighbours(embeddings, embeddings.where("vec_id % 20 = 0"), k=20)


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document in new token files, as read
    back from them."""
    path = fresh_folder(spark, "token-files")
    token_files.write_token_files(_documents(spark, folder), path)
    found = token_files.read_documents(spark, path)
    return found.select("doc_id", "start", "n_tokens", token_files.checksum("ids").alias("ids_crc32"))
