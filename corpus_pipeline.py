"""From raw documents to tokens: clean, deduplicate, decontaminate and encode a corpus.

``run(spark, base)`` takes the ``documents`` table in a folder through all
stages. What a stage returns is written to the shared folder before the next
one reads it, so a job that loses executors repeats parts of one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.byte_pairs import encode_and_check, share_ranks
from feedwright.llm.decontamination import find_contamination
from feedwright.llm.near_duplicates import group_near_duplicates
from feedwright.llm.quality_rules import judge_documents
from feedwright.llm.repeated_lines import drop_repeated_lines
from feedwright.session import new_run_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that pass the quality rules, from hosts that mostly do."""
    return judge_documents(docs).filter("kept").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("bigint")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Of near-duplicates the document with the least id; those without an id come last.

    Rows are told apart by id and text, so another text with the same id stays.
    Of rows that repeat both, one stays.
    """
    rows = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    if not rows.groupBy("doc_id", "row_key").count().filter("count > 1").isEmpty():
        path = f"{new_run_dir(spark, 'distinct-rows')}/documents"
        rows.dropDuplicates(["doc_id", "row_key"]).write.parquet(path)
        rows = spark.read.parquet(path)
    groups = group_near_duplicates(rows, key="row_key").select(F.col("doc_id").alias("row_key"), "component_id")
    least = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key"))
    kept = (rows.select("row_key", "doc_id").join(groups, "row_key")
                .groupBy("component_id").agg(least.alias("least")).select("least.row_key"))
    return rows.join(kept, "row_key", "left_semi").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    benchmark = spark.read.parquet(f"{base}/benchmark.parquet")
    return find_contamination(docs, benchmark).filter("overlap.n_hit = 0").select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Tokens of every document, and whether they decode to its text again."""
    ranks = share_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return encode_and_check(docs, ranks).select(
        "doc_id", "lang", "source", "tokens", F.floor(F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens"),
        (F.col("decoded_sha256") == F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)).alias("intact"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """The result of all stages over the ``documents`` table of the folder ``base``."""
    docs, folder = spark.read.parquet(f"{base}/documents.parquet"), new_run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
