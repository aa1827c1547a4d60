"""Basket mining, sketches and the reporting chain against brute-force answers."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections import Counter
from dataclasses import replace
from decimal import Decimal

import pytest

from tuneledger import jobs

from tests.conftest import data_dir, duck

CLEAN_BASKETS_SQL = """
WITH clean_lines AS (
  SELECT * FROM (SELECT DISTINCT * FROM invoice_line)
  QUALIFY track_id IS NULL OR invoice_id IS NULL
       OR row_number() OVER (PARTITION BY invoice_id, track_id ORDER BY invoice_line_id) = 1
)
SELECT l.invoice_id, list(DISTINCT t.genre_id)
FROM clean_lines l JOIN invoice i USING (invoice_id) JOIN track t USING (track_id)
WHERE t.genre_id IS NOT NULL
GROUP BY l.invoice_id
"""


def brute_force_sets(basket_sets: list[frozenset], min_support: float) -> dict[frozenset, int]:
    counts: Counter = Counter()
    for basket in basket_sets:
        items = sorted(basket)
        for size in range(1, len(items) + 1):
            for subset in itertools.combinations(items, size):
                counts[frozenset(subset)] += 1
    need = min_support * len(basket_sets)
    return {s: c for s, c in counts.items() if c >= need}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder_baskets(request):
    folder = data_dir(request.param)
    rows = duck(folder).execute(CLEAN_BASKETS_SQL).fetchall()
    return folder, [frozenset(genres) for _, genres in rows]


def test_frequent_genre_sets_match_brute_force(spark, folder_baskets):
    folder, basket_sets = folder_baskets
    want = brute_force_sets(basket_sets, 0.01)
    got = jobs.frequent_genre_sets(spark, folder).collect()
    assert {frozenset(r.genres): r.invoices for r in got} == want
    n = len(basket_sets)
    for r in got:
        assert r.genres == sorted(r.genres)
        assert r.set_size == len(r.genres)
        assert math.isclose(r.support, r.invoices / n)


def test_genre_association_rules_match_brute_force(spark, folder_baskets):
    folder, basket_sets = folder_baskets
    freq = brute_force_sets(basket_sets, 0.01)
    n = len(basket_sets)
    want = {}
    for s, count in freq.items():
        if len(s) < 2:
            continue
        for c in s:
            a = s - {c}
            confidence = count / freq[a]
            if confidence >= 0.3:
                want[(tuple(sorted(a)), c)] = (count / n, confidence, confidence / (freq[frozenset([c])] / n))
    got = jobs.genre_association_rules(spark, folder).collect()
    assert {(tuple(r.antecedent), r.consequent) for r in got} == set(want)
    for r in got:
        support, confidence, lift = want[(tuple(r.antecedent), r.consequent)]
        assert math.isclose(r.support, support)
        assert math.isclose(r.confidence, confidence)
        assert math.isclose(r.lift, lift)


def test_approx_top_tracks_within_error(spark):
    folder = data_dir("sf0.01")
    exact = duck(folder).execute(
        "SELECT track_id, COUNT(*) FROM invoice_line WHERE track_id IS NOT NULL GROUP BY 1 ORDER BY 2 DESC"
    ).fetchall()
    n = sum(c for _, c in exact)
    counts = dict(exact)
    kth = exact[19][1]
    got = jobs.approx_top_tracks(spark, folder).collect()
    assert len(got) == 20
    for r in got:
        assert abs(r.approx_lines - counts[r.track_id]) <= 0.001 * n
        assert counts[r.track_id] >= kth - 0.002 * n
    chosen = {r.track_id for r in got}
    assert all(t in chosen for t, c in exact if c > kth + 0.002 * n)


def test_approx_distinct_buyers_within_error(spark):
    folder = data_dir("sf0.01")
    exact = dict(
        duck(folder).execute(
            "SELECT t.genre_id, COUNT(DISTINCT i.customer_id) FROM invoice_line l "
            "JOIN invoice i USING (invoice_id) JOIN track t USING (track_id) "
            "WHERE t.genre_id IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    got = {r.genre_id: r.approx_buyers for r in jobs.approx_distinct_buyers_per_genre(spark, folder).collect()}
    assert set(got) == set(exact)
    for genre, count in exact.items():
        assert abs(got[genre] - count) <= max(0.05 * count, 5)
