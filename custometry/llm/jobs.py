"""Corpus jobs over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custometry.llm.decontamination import find_benchmark_passages
from custometry.llm.exact_dedup import group_equal_texts
from custometry.llm.language_id import identify_languages
from custometry.llm.language_model import score_texts
from custometry.llm.licenses import scan_licenses
from custometry.llm.line_dedup import drop_shared_lines
from custometry.llm.mixing import mix_sources
from custometry.llm.near_dedup import link_near_duplicates
from custometry.llm.pieces import encode_pieces
from custometry.llm.vector_dedup import link_vectors


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped per document and the digest of the text that stays."""
    return (drop_shared_lines(read_documents(spark, data_dir))
            .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts and the one of each that stays."""
    docs = read_documents(spark, data_dir).withColumn(
        "text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
    return (group_equal_texts(docs, carry=["text_sha256"])
            .select("doc_id", "keep_id", "group_size", "kept", "text_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mix of sources takes from each document."""
    return (mix_sources(read_documents(spark, data_dir), carry=["doc_id"])
            .select("doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document; a quarter of them is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_documents(spark, data_dir)
    return (identify_languages(docs, docs.where(~held_out))
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"))


def subword_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subword ids of each document under merge dropout, and whether they decode to its text."""
    return (encode_pieces(read_documents(spark, data_dir).select("doc_id", "text"), lossless_col="lossless")
            .select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), "lossless"))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents; the smallest id of each group stays."""
    return link_near_duplicates(read_documents(spark, data_dir))


def vector_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings; the smallest id of each group stays."""
    return link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of each document; a tenth of them is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    docs = read_documents(spark, data_dir)
    return (score_texts(docs, docs.where(~held_out))
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in each document."""
    return (scan_licenses(read_documents(spark, data_dir))
            .select("doc_id", "n_sentences", F.array_sort(F.array_distinct("matches.license")).alias("licenses"), "matches"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that repeat a passage of the benchmark, and the items they come from."""
    found = find_benchmark_passages(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
