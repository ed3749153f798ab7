"""Clean a training corpus: from raw documents to token ids.

Each stage takes the documents that the one before kept and returns those it
keeps, with their columns; the last one returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import bpe, decontamination, exact_dedup, near_dedup, quality
from marketlake.llm.documents import NO_ID, table, text_tag
from marketlake.session import scratch_path


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``kept`` names by id and tag; of rows landed twice, one.

    Each row travels whole, so its columns may have any names.
    """
    whole = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
                        text_tag(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("tag"), F.struct("*").alias("row"))
    return whole.join(kept.select("id", "tag"), ["id", "tag"], "left_semi").dropDuplicates(["id", "tag"]).select("row.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the classifier, fitted on the labelled ones, finds good.

    Null texts are judged as empty ones are, and rows landed twice alike.
    """
    model = quality.train(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    return quality.keep_good(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of the documents that are equal but for white space.

    So one document without any text stays, null or empty.
    """
    return _only(docs, exact_dedup.mark_exact_copies(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by near copies.

    Null texts and those without words are in no group and stay; of rows landed twice one does.
    """
    return _only(docs, near_dedup.link_near_copies(docs).where("first"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents without any passage of the benchmark.

    Null and empty texts have none and stay; of rows landed twice one does.
    """
    found = decontamination.find_benchmark_overlap(docs, table(spark, sf_dir, "benchmark"))
    return _only(docs, found.where("NOT contaminated"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left; null and empty texts have none."""
    ids = F.when(F.col("n_tokens") > 0, F.split("ids", " ")).otherwise(F.array().cast("array<string>"))
    return bpe.encode_texts(docs).select("doc_id", "n_tokens", ids.cast("array<int>").alias("ids"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written to the shared scratch folder and read again."""
    docs = table(spark, sf_dir, "documents")
    for place, (name, stage) in enumerate(STAGES):
        docs = stage(spark, docs, sf_dir)
        if place < len(STAGES) - 1:
            path = scratch_path(spark, name.replace(" ", "-"))
            docs.write.parquet(path)
            docs = spark.read.parquet(path)
    return docs
