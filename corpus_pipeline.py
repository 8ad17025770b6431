"""Prepares a text corpus for training: filters it, removes copies and benchmark passages, mixes its sources and writes token files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.llm import decontamination, near_dedup, quality_rules, source_mixing, token_files
from fundscope.session import checkpoint_dir


def _with_row_key(docs: DataFrame) -> DataFrame:
    """Documents with a key of id and text, by which rows that share an id, or have none, are told apart."""
    return docs.withColumn("row_key", F.xxhash64("doc_id", "text"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the fixed limits and the learned quality rules."""
    judged = quality_rules.judge(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return judged.where("kept").select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates, and all that have no near-duplicate; repeated rows once."""
    keyed = _with_row_key(docs)
    groups = near_dedup.near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text")).select(F.col("doc_id").alias("row_key"), "component_id").distinct()
    first = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row_key")).alias("first")
    kept = keyed.select("doc_id", "row_key").join(groups, "row_key").groupBy("component_id").agg(first).select("first.row_key")
    return keyed.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select(docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a ten-word passage of a benchmark item."""
    keyed = _with_row_key(docs)
    _, spans = decontamination.find_passages(keyed.select(F.col("row_key").alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return keyed.join(spans.select(F.col("doc_id").alias("row_key")).distinct(), "row_key", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as many times as the mix takes it: not at all, once, or repeated.

    Documents that the mix takes in part count as taken if that is half of them or more.
    """
    report, _ = source_mixing.mix(docs)
    copies = (report.where("size > 0").select("doc_id", "order", F.round(F.col("taken") / F.col("size")).cast("int").alias("copies"))
              .where("copies > 0").distinct())
    keyed = docs.select(F.struct("*").alias("document"), F.col("doc_id").alias("id"), F.xxhash64("doc_id", "text").alias("key"))
    return (keyed.join(copies, keyed["id"].eqNullSafe(copies["doc_id"]) & (keyed["key"] == copies["order"]))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*"))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the documents; returns where each one lies in them."""
    return token_files.encode_corpus(docs, token_files.default_tokenizer())


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is written to the checkpoint folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
