"""The corpus pipeline: from raw documents to subword ids, in five written stages.

Each stage takes (spark, docs, data_dir), works on all that the stage before it
kept, and returns a DataFrame; ``run`` writes each result as Parquet and reads it
again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custometry.llm.language_id import identify_languages
from custometry.llm.line_dedup import drop_shared_lines
from custometry.llm.mixing import take_mix
from custometry.llm.near_dedup import link_near_duplicates
from custometry.llm.pieces import encode_pieces
from custometry.session import new_work_path


def drop_unreadable(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter and set ``lang`` of the others to the language of their text.

    Where the text leaves it open, a given label stays. Without any labelled
    document no language can be told; documents with letters then stay as they are.
    """
    found = identify_languages(docs, docs, carry=docs.columns).where(F.col("carried.text").rlike(r"\p{L}"))
    told = F.when(F.col("lang_pred") != "und", F.col("lang_pred"))
    lang = F.when(F.col("ambiguous"), F.coalesce("carried.lang", told)).otherwise(told)
    return found.select(*[lang.alias(c) if c == "lang" else F.col(f"carried.{c}") for c in docs.columns])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep lines that documents share only once; documents left without text go."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    return (drop_shared_lines(docs, carry=others)
            .where((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .select(docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    rejected = link_near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    return take_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the subword ids to train on."""
    return encode_pieces(docs)


STAGES = [
    ("language identification", drop_unreadable),
    ("line deduplication", drop_repeated_lines),
    ("near deduplication", keep_one_of_near_duplicates),
    ("source mixing", mix),
    ("subword encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = new_work_path(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number + 1}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
