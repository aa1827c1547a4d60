"""Ranked lexical search that scores equal documents once.

Only terms of the items matter, so each document shrinks to a vector of how
often it holds them. Documents with the same vector and the same length norm
have the same score for every item. They form one class, which is scored once
and stands for its members, by ascending doc_id.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tuneledger.llm.text import read_table
from tuneledger.session import ensure_checkpoint_dir

#: Weight of a document's length, in percent.
LENGTH_PERCENT = 25
#: Characters of items that are searched for in one pass over the documents.
ITEM_CHARS = 4_000_000
#: Cells of the matrix of classes by terms that a task fills at once.
CELLS = 4_000_000

#: Lower case for A-Z, a space for every other ASCII character that is no letter or digit, all else as it is.
FOLDED = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)


def terms(text: str | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII; A-Z in lower case."""
    return (text or "").encode().translate(FOLDED).split()


def _blocks(items: DataFrame) -> Iterator[list[Row]]:
    """The items in lists of bounded size; the driver never holds more than one."""
    block, held = [], 0
    for row in items.select("item_id", "text").distinct().toLocalIterator():
        block.append(row)
        held += len(row.text or "")
        if held >= ITEM_CHARS:
            yield block
            block, held = [], 0
    if block:
        yield block


def _vectors(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, ``length`` in terms, and ``vector``: numbers of the known terms, ascending, then how often each occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, vectors = [], []
            for text in batch.column("text"):
                words = terms(text.as_py())
                found = sorted(Counter(filter(None, map(vocabulary.get, words))).items())
                lengths.append(len(words))
                vectors.append(np.array(found, np.int32).T.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(vectors, pa.binary())],
                ["doc_id", "length", "vector"],
            )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    return rows.mapInArrow(count, "doc_id long, length long, vector binary").where("length > 0")


def _holders(vectors: DataFrame, size: int) -> dict[int, int]:
    """For each known term, how many documents hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for vector in batch.column("vector"):
                total[np.frombuffer(vector.as_buffer(), np.int32).reshape(2, -1)[0]] += 1
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "documents"])

    counts = vectors.select("vector").mapInArrow(count, "term long, documents long")
    return dict(counts.groupBy("term").agg(F.sum("documents")).collect())


def _search(documents: DataFrame, items: list[Row], id_type: str, top: int) -> DataFrame:
    """The ``top`` documents of each item of one block."""
    spark = documents.sparkSession
    wanted = [terms(row.text) for row in items]
    # Terms count from 1, as the lookup above takes 0 for a term of no item.
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*wanted)), 1)}
    size = len(vocabulary) + 1
    vectors = _vectors(documents, vocabulary).checkpoint()
    corpus = vectors.agg(F.count("*").alias("documents"), F.coalesce(F.sum("length"), F.lit(0)).alias("terms")).first()
    held = _holders(vectors, size)
    weights = np.array([math.floor(1000 * math.log((2 * corpus.documents + 2) / (2 * held.get(i, 0) + 1))) for i in range(size)])
    # What a term counts for in each item: its weight times its uses there.
    uses = np.zeros((size, len(items)), np.int64)
    for item, found in enumerate(wanted):
        np.add.at(uses[:, item], [vocabulary[term] for term in found], 1)
    gains = uses * weights[:, None]
    # Sums below 2**53 are exact in floating point, where matrix products are fast.
    exact = np.float64 if 1_000_000 * int(np.abs(gains).sum(axis=0).max(initial=0)) < 1 << 53 else np.int64
    gains = gains.astype(exact)

    norm = 100 - LENGTH_PERCENT + F.expr(f"({LENGTH_PERCENT} * length * {corpus.documents}L) div {max(corpus.terms, 1)}L")
    place = Window.partitionBy("norm", "vector").orderBy("doc_id")
    # Grouping hashes the vectors and then compares them whole. A class needs no more members than ranks.
    classes = (
        vectors.where(F.length("vector") > 0)
        .select("doc_id", norm.alias("norm"), "vector")
        .withColumn("place", F.row_number().over(place))
        .where(F.col("place") <= top)
        .groupBy("norm", "vector")
        .agg(F.sort_array(F.collect_list("doc_id")).alias("members"))
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((3, 0), np.int64)
        step = max(CELLS // size, 1)
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                norms = part.column("norm").to_numpy()
                found = [np.frombuffer(vector.as_buffer(), np.int32).reshape(2, -1) for vector in part.column("vector")]
                rows = np.repeat(np.arange(len(found)), [own.shape[1] for own in found])
                term, times = np.concatenate(found, axis=1).astype(np.int64)
                impact = np.zeros((len(found), size), exact)
                impact[rows, term] = (1_000_000_000 * times) // (1000 * times + 12 * norms[rows])
                scores = impact @ gains
                if len(found) > top:
                    least = np.partition(scores, len(found) - top, axis=0)[len(found) - top]
                    rows, item = np.nonzero((scores > 0) & (scores >= least))
                else:
                    rows, item = np.nonzero(scores > 0)
                members = part.column("members")
                sizes = members.value_lengths().to_numpy()
                place = np.arange(sizes[rows].sum()) - np.repeat(np.cumsum(sizes[rows]) - sizes[rows], sizes[rows])
                owner = np.repeat(rows, sizes[rows])
                doc_ids = members.flatten().to_numpy()[(np.cumsum(sizes) - sizes)[owner] + place]
                values = np.repeat(scores[rows, item].astype(np.int64), sizes[rows])
                best = _first(np.concatenate([best, [np.repeat(item, sizes[rows]), values, doc_ids]], axis=1), top)
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in best], ["item", "score", "doc_id"])

    scored = classes.mapInArrow(score, "item long, score long, doc_id long")
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id")
    names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(items)], f"item long, item_id {id_type}")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(names, "item").select("item_id", "rank", "doc_id", "score")


def _first(found: np.ndarray, top: int) -> np.ndarray:
    """Of columns (item, score, doc_id) the first ``top`` of each item: highest scores, then lowest ids."""
    found = found[:, np.lexsort((found[2], -found[1], found[0]))]
    starts = np.searchsorted(found[0], found[0])
    return found[:, np.arange(found.shape[1]) - starts < top]


def search(documents: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` documents (doc_id, text) for each of ``items`` (item_id, text): item_id, rank, doc_id, score.

    A term counts more the fewer documents hold it, and less the longer the
    document; terms that an item repeats count as often. Only scores above 0
    are ranked, equal ones by ascending doc_id. NULL and empty texts hold no
    term, so they neither find nor are found. Rows without a doc_id take no
    part. Documents that share an id are ranked each for itself, as are items
    that share an id; items repeated as a whole are ranked once.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    id_type = items.schema["item_id"].dataType.simpleString()
    ranked = [_search(documents, block, id_type, top) for block in _blocks(items)]
    none = documents.sparkSession.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, ranked or [none])


def benchmark_matches(spark: SparkSession, source: str) -> DataFrame:
    """The documents that match each item of the ``benchmark`` table best."""
    return search(read_table(spark, source, "documents"), read_table(spark, source, "benchmark"))
