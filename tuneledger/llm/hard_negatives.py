"""Hard negatives from candidate lists that clusters of anchors share.

Anchors that point in similar directions form a cluster. Each cluster sorts
the candidates once, by the highest inner product that any direction within
its widest angle could reach. All members walk that one list, and each stops
as soon as the bound proves that nothing further on can enter its result.

One walk finds each anchor's positives. Their scores set the range in which a
second walk looks for negatives: similar enough to be hard, and not so similar
that they may be mislabelled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tuneledger.session import ensure_checkpoint_dir

#: Vectors are compared as whole numbers: components times this, rounded down.
SCALE = 256
#: Anchors served by one pass over the candidates.
ANCHORS = 20_000
#: Candidates that are sorted into one shared list, and those that members score at a time.
LIST, STRIDE = 20_000, 1_000
#: A task's candidates; each task walks the lists of all clusters.
TASK_ROWS = 100_000
REFINEMENTS = 5
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _usable(rows: DataFrame) -> DataFrame:
    """Id, label and vector of the rows that have all three, with finite components only."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>").alias("vector")
    )


def _whole(column: pa.Array, length: int) -> np.ndarray:
    """The vectors of a column as whole numbers, which floating point holds exactly."""
    return np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length))


def _directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


@dataclass
class Wishes:
    """What is looked for: for each wish the first ``top`` rows whose score lies from ``low`` to ``high``.

    ``anchor`` is the place of its anchor in ``vectors``; ``alike`` says
    whether rows must have the anchor's label or another one.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    cluster: np.ndarray
    centres: np.ndarray
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    alike: bool
    top: int

    def walk(self, found: np.ndarray, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """``found`` (wish, score, id) with what the given rows add."""
        lengths = np.linalg.norm(rows, axis=1)
        from_centre = np.arccos(np.clip(self.centres @ _directions(rows).T, -1, 1))
        own = np.arccos(np.clip((_directions(self.vectors) * self.centres[self.cluster]).sum(axis=1), -1, 1))
        sizes = np.linalg.norm(self.vectors, axis=1)
        for cluster in np.unique(self.cluster[self.anchor]):
            wishes = np.flatnonzero(self.cluster[self.anchor] == cluster)
            widest = own[self.cluster == cluster].max()
            bound = lengths * np.cos(np.maximum(from_centre[cluster] - widest, 0))
            order = np.argsort(-bound, kind="stable")
            for start in range(0, len(order), STRIDE):
                least = self._least(found, wishes)
                # The small surplus covers what the rounding of angles may take from the bound.
                highest = sizes[self.anchor[wishes]] * bound[order[start]]
                wishes = wishes[highest + 1e-6 * (1 + np.abs(highest)) >= least]
                if not len(wishes):
                    break
                part = order[start : start + STRIDE]
                anchors, place = np.unique(self.anchor[wishes], return_inverse=True)
                scores = (self.vectors[anchors] @ rows[part].T)[place]
                fits = (scores >= self._least(found, wishes)[:, None]) & (scores <= self.high[wishes, None])
                wish, row = np.nonzero(fits)
                anchor = self.anchor[wishes[wish]]
                right = ((labels[part[row]] == self.labels[anchor]) == self.alike) & (ids[part[row]] != self.ids[anchor])
                wish, row = wish[right], row[right]
                if len(wish):
                    new = np.array([wishes[wish], scores[wish, row], ids[part[row]]]).astype(np.int64)
                    found = self._first(np.concatenate([found, new], axis=1))
        return found

    def _least(self, found: np.ndarray, wishes: np.ndarray) -> np.ndarray:
        """The lowest score that can still enter the result of each wish."""
        ends = np.searchsorted(found[0], wishes, side="right")
        full = ends - np.searchsorted(found[0], wishes) >= self.top
        least = self.low[wishes].astype(np.float64)
        least[full] = found[1, ends[full] - 1]
        return least

    def _first(self, found: np.ndarray) -> np.ndarray:
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        return found[:, np.arange(found.shape[1]) - np.searchsorted(found[0], found[0]) < self.top]


def _clusters(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cluster of each vector, and the directions of the centres, by spherical k-means."""
    directions = _directions(vectors)
    count = int(len(vectors) ** 0.5)
    centres = directions[np.linspace(0, len(vectors) - 1, count).astype(int)]
    for _ in range(REFINEMENTS):
        nearest = (directions @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, directions)
        centres = np.where(np.linalg.norm(sums, axis=1, keepdims=True) > 0, _directions(sums), centres)
    return (directions @ centres.T).argmax(axis=1), centres


def _search(candidates: DataFrame, wishes: Wishes) -> DataFrame:
    """``wish``, ``rank``, ``score`` and ``vec_id`` of what each wish finds among all candidates."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((3, 0), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, LIST):
                part = batch.slice(start, LIST)
                rows = _whole(part.column("vector"), wishes.vectors.shape[1])
                found = wishes.walk(found, part.column("vec_id").to_numpy(), part.column("label").to_numpy(), rows)
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in found], ["wish", "score", "vec_id"])

    order = Window.partitionBy("wish").orderBy(F.col("score").desc(), "vec_id")
    found = candidates.mapInArrow(walk, "wish long, score long, vec_id long")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wishes.top)


def _mine(candidates: DataFrame, anchors: pa.Table, positives: int, negatives: int, percents: tuple[int, int]) -> DataFrame:
    """The negatives of the anchors of one block."""
    ids, labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    vectors = _whole(anchors["vector"].combine_chunks(), len(anchors["vector"][0]))
    cluster, centres = _clusters(vectors)
    anything = np.full(len(ids), np.inf)
    near = Wishes(ids, labels, vectors, cluster, centres, np.arange(len(ids)), -anything, anything, True, positives)
    pairs = _search(candidates, near).orderBy("wish", "rank").toArrow()
    anchor, score = pairs["wish"].to_numpy(), pairs["score"].to_numpy()
    # The whole numbers within the range: its lower end rounded up, its upper end down.
    low, high = -(-percents[0] * score // 100), percents[1] * score // 100
    hard = Wishes(ids, labels, vectors, cluster, centres, anchor, low, high, False, negatives)
    known = pa.table(
        {"wish": np.arange(len(anchor)), "anchor_id": ids[anchor], "positive_id": pairs["vec_id"], "positive_score": score}
    )
    return (
        _search(candidates, hard)
        .join(candidates.sparkSession.createDataFrame(known), "wish")
        .select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        )
    )


def mine(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, percents: tuple[int, int] = (30, 90)
) -> DataFrame:
    """Hard negatives among ``vectors`` for each of ``anchors`` and its positives; both have vec_id, embedding and label.

    An anchor's positives are the ``positives`` rows of its own label with the
    highest inner products. For each of them, the ``negatives`` highest rows
    of other labels are returned whose score is within ``percents`` of the
    positive's. Equal scores go by ascending vec_id. A row is never compared
    with itself, which its id tells.

    Rows without an id, a label or a vector, or with a NULL or infinite
    component, take no part, nor do vectors shorter than the longest anchor.
    Of anchors that share an id one is taken; other rows that share one count
    each for itself.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    chosen = _usable(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*").checkpoint()
    size = chosen.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("length")).first()
    fitting = F.size("vector") == (size.length or 0)
    usable = _usable(vectors).where(fitting)
    tasks = max(usable.count() // TASK_ROWS, spark.sparkContext.defaultParallelism)
    candidates = usable.repartition(tasks, "vec_id").checkpoint()
    blocks = size.rows // ANCHORS + 1
    found = [spark.createDataFrame([], RESULT)]
    for block in range(blocks):
        own = chosen.where(fitting & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)).toArrow()
        if own.num_rows:
            found.append(_mine(candidates, own, positives, negatives, percents))
    return reduce(DataFrame.unionByName, found)
