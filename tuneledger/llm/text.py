"""Shared helpers for documents: reading tables, words, and keys that name a row by its content."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: What separates words: the six ASCII white-space characters.
WORD_BREAK = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """One Parquet table of a folder, by any path that Spark can read."""
    return spark.read.parquet(f"{source.rstrip('/')}/{table}.parquet")


def split_words(text: Column) -> Column:
    """Words of a text in order; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")


def equal_runs(numbers: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Each run of equal neighbours: their number, where it starts and where it ends (exclusive)."""
    starts = np.flatnonzero(np.diff(numbers, prepend=numbers[:1] - 1))
    return zip(numbers[starts].tolist(), starts, np.append(starts[1:], len(numbers)))


def row_key(*columns: str) -> list[Column]:
    """Two columns that name a row by its content, so that joins survive NULL and repeated ids."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("row_id"),
        F.xxhash64(*columns).alias("row_hash"),
    ]
