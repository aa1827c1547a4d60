"""Toxicity scores by FTRL-proximal logistic regression over hashed n-grams.

Features are words, word pairs and pairs with one word skipped, present or
not. Per-coordinate learning rates suit rare features, and the L1 term leaves
few weights, which every task holds as one small array.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneledger.llm.text import read_table

BITS = 20
TOKEN = re.compile(r"[^\W\d_]+")
EPOCHS = 5
ALPHA, BETA, L1, L2 = 1.0, 1.0, 3.0, 0.1


class Hasher:
    """Feature numbers of texts; remembers word hashes up to a bound."""

    def __init__(self) -> None:
        self.known: dict[str, int] = {}

    def __call__(self, text: str) -> np.ndarray:
        words = TOKEN.findall(text.lower())
        known = self.known
        if len(known) > 500_000:
            known.clear()
        try:
            hashes = list(map(known.__getitem__, words))
        except KeyError:
            known |= {word: zlib.crc32(word.encode()) for word in words if word not in known}
            hashes = list(map(known.__getitem__, words))
        one = np.array(hashes, np.uint64)
        first, pair = one * np.uint64(0x9E3779B97F4A7C15), one * np.uint64(0xC2B2AE3D27D4EB4F)
        near = first[:-1] + pair[1:]
        skip = (first[:-2] ^ np.uint64(0xFF51AFD7ED558CCD)) + pair[2:] * np.uint64(5)
        return (np.concatenate([first, near, skip]) >> np.uint64(64 - BITS)).astype(np.int64)


def _weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    return np.where(np.abs(z) <= L1, 0.0, -(z - np.sign(z) * L1) / ((BETA + np.sqrt(n)) / ALPHA + L2))


def _fit(rows: pd.DataFrame) -> pd.DataFrame:
    """Weights from the sample; feature -1 is the intercept, which has no L1 term."""
    hasher = Hasher()
    rows = rows.sort_values("place")
    examples = [(np.unique(hasher(text or "")).astype(np.int32), float(label)) for text, label in zip(rows["text"], rows["label"])]
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    bias, seen = 0.0, 1.0
    for _ in range(EPOCHS):
        for features, label in examples:
            weights = _weights(z[features], n[features])
            error = 1 / (1 + np.exp(-np.clip(bias + weights.sum(), -30, 30))) - label
            step = (np.sqrt(n[features] + error * error) - np.sqrt(n[features])) / ALPHA
            z[features] += error - step * weights
            n[features] += error * error
            seen += error * error
            bias -= ALPHA * error / np.sqrt(seen)
    weights = _weights(z, n)
    kept = np.flatnonzero(weights)
    return pd.DataFrame({"feature": np.append(kept, -1), "weight": np.append(weights[kept], bias)})


def train(documents: DataFrame, labels: DataFrame, max_documents: int = 10_000) -> tuple[float, np.ndarray]:
    """Intercept and weights learned from ``labels`` (doc_id, label 0 or 1) and the documents' texts.

    At most ``max_documents`` labelled documents are used, those with the
    smallest id hashes, so that one task can learn them in order. Without any label all weights are zero. NULL labels and ids are left out.
    """
    sample = (
        labels.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", "label", F.xxhash64("doc_id").alias("place"))
        .orderBy("place", "doc_id", "label")
        .limit(max_documents)
    )
    # The broadcast side has at most max_documents rows of three numbers.
    fitted = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .groupBy()
        .applyInPandas(lambda rows: _fit(rows), "feature long, weight double")
        .toPandas()  # at most 2**BITS rows, whatever the input
    )
    weights = np.zeros(1 << BITS)
    learned = fitted[fitted["feature"] >= 0]
    weights[learned["feature"].to_numpy(np.int64)] = learned["weight"]
    return float(fitted.loc[fitted["feature"] < 0, "weight"].sum()), weights


def score(documents: DataFrame, bias: float, weights: np.ndarray) -> DataFrame:
    """doc_id and ``score``, the probability of being toxic, for every row; empty and NULL texts get the intercept's."""
    shared = documents.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, learned = Hasher(), shared.value
        for batch in batches:
            totals = np.full(batch.num_rows, bias)
            for i, text in enumerate(batch.column("text")):
                features = hasher(text.as_py() or "")
                totals[i] += learned[np.unique(features[learned[features] != 0])].sum(dtype=np.float64)
            scores = 1 / (1 + np.exp(-np.clip(totals, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(apply, "doc_id long, score double")


def held_out(doc_id: Column | str) -> Column:
    """True for the quarter of ids on which no model is trained."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learned from the ``labels`` that are not held out."""
    documents = read_table(spark, source, "documents")
    labels = read_table(spark, source, "labels").where(~held_out("doc_id")).select("doc_id", F.col("toxic").alias("label"))
    return score(documents, *train(documents, labels)).select(
        "doc_id",
        F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )
