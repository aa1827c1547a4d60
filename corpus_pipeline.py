"""Prepare a corpus of documents for language-model training, stage by stage.

Every stage reads what the one before it wrote, so a stopped run can go on
from the last whole stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneledger.llm import bpe, decontaminate, line_templates, near_duplicates, quality
from tuneledger.llm.text import read_table
from tuneledger.session import new_work_dir


def _measured(documents: DataFrame) -> DataFrame:
    """``n_chars`` brought up to date after a stage that changes texts."""
    return documents.withColumn("n_chars", F.length("text").cast("long"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the page furniture of their host."""
    return _measured(quality.keep_good(docs))


def drop_template_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without recurring template lines; those with nothing else go."""
    cleaned = line_templates.drop_templates(docs)
    left = cleaned.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
    return _measured(left.select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return near_duplicates.keep_one(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids."""
    return bpe.encode_documents(docs, bpe.tokenizer_file())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", drop_template_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is a table in the shared work folder."""
    folder = new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
