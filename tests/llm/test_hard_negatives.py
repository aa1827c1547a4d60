"""Mined negatives against a plain Python version, on small made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tuneledger.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, wish int"


def usable(rows: list[tuple]) -> list[tuple]:
    out = []
    for ident, vector, label in rows:
        if None not in (ident, vector, label) and len(vector) == 6 and all(x is not None and math.isfinite(x) for x in vector):
            out.append((ident, [math.floor(256 * x) for x in vector], label))
    return out


def expected(rows: list[tuple], anchors: list[int], positives: int, negatives: int) -> set[tuple]:
    rows, found = usable(rows), set()
    for anchor, own, label in [row for row in rows if row[0] in anchors]:
        scores = sorted((-sum(map(lambda a, b: a * b, own, other)), ident, kind) for ident, other, kind in rows if ident != anchor)
        for score, positive, _ in [row for row in scores if row[2] == label][:positives]:
            within = [row for row in scores if row[2] != label and 30 * -score <= 100 * -row[0] <= 90 * -score]
            found |= {(anchor, positive, i, ident, -score, -other) for i, (other, ident, _) in enumerate(within[:negatives], 1)}
    return found


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    # Sixteenths are exact as floats; few distinct values make many ties.
    points = [[rng.randint(-9, 9) / 16 for _ in range(6)] for _ in range(12)]
    out = [(i, [x + rng.randint(-2, 2) / 16 for x in rng.choice(points)], rng.randint(0, 3)) for i in range(700)]
    # One vector on many rows, and rows that take no part.
    out += [(1000 + i, [0.5, 0.25, 0.0, -0.5, 0.125, 0.5], i % 4) for i in range(300)]
    out += [(2000, None, 1), (2010, [0.5] * 6, None), (2020, [0.5, None, 0.5, 0.5, 0.5, 0.5], 1), (2030, [math.nan] * 6, 1)]
    return [*out, (2040, [math.inf] * 6, 1), (2050, [0.5] * 3, 1), (2060, [], 1), (2070, [0.0] * 6, 1), (None, [0.5] * 6, 1)]


def test_negatives_equal_brute_force(spark, rows, monkeypatch):
    # Several blocks of anchors.
    monkeypatch.setattr(hard_negatives, "ANCHORS", 40)
    vectors = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA).repartition(5)
    found = hard_negatives.mine(vectors, vectors.where("vec_id % 10 = 0"), positives=3, negatives=4).collect()
    anchors = [row[0] for row in rows if row[0] is not None and row[0] % 10 == 0]
    assert len(found) == len(set(found))
    assert {tuple(row) for row in found} == expected(rows, anchors, 3, 4)


def test_empty_tables(spark, rows):
    none = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(*row, "x", 1) for row in rows[:3]], SCHEMA)
    assert hard_negatives.mine(none, none).count() == 0
    assert hard_negatives.mine(some, none).count() == 0
    assert hard_negatives.mine(none, some).count() == 0


def test_walks_that_end_early_lose_nothing(monkeypatch):
    rng = np.random.default_rng(5)
    # Tight bundles of vectors, as only those let a walk end early.
    bundles = rng.normal(size=(8, 16))
    vectors = np.floor(256 * (bundles[rng.integers(0, 8, 3000)] + 0.05 * rng.normal(size=(3000, 16))))
    labels, ids = rng.integers(0, 2, 3000), np.arange(3000)
    cluster, centres = hard_negatives._clusters(vectors[:200])
    anything = np.full(200, np.inf)
    wishes = hard_negatives.Wishes(
        ids[:200], labels[:200], vectors[:200], cluster, centres, np.arange(200), -anything, anything, False, 5
    )
    found = []
    for stride in (7, 10_000):
        monkeypatch.setattr(hard_negatives, "STRIDE", stride)
        found.append(wishes.walk(np.zeros((3, 0), np.int64), ids, labels, vectors))
    assert found[0].shape == (3, 1000) and (found[0] == found[1]).all()
    scored = []
    monkeypatch.setattr(hard_negatives, "STRIDE", 7)
    monkeypatch.setattr(wishes, "_least", lambda *args, own=wishes._least: scored.append(1) or own(*args))
    wishes.walk(np.zeros((3, 0), np.int64), ids, labels, vectors)
    assert len(scored) < len(centres) * 3000 / 7
