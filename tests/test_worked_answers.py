"""Reports over small made-up stores, against answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tuneledger.operators import catalog, quality

from tests.compare import same_rows
from tests.stores import small_store

AS_OF = "2026-01-01"


def invoice(number, customer, day, total, country="USA"):
    return (number, customer, dt.datetime.fromisoformat(day), country, Decimal(total), None)


@pytest.fixture(scope="module")
def buyers(spark):
    """Missing states, cities and names, a state stored as 'N.A', purchases around the cutoff, unknown buyers."""
    people = [
        (1, "Ann", "Lee", None, "Oslo", None, "Norway", None),
        (2, "Bo", None, None, "Rome", "N.A", "Italy", None),
        (3, "Cy", "Orr", None, "Rome", "N.A", "Italy", None),
        (4, "Di", "Fox", None, "Rome", None, "Italy", None),
        (5, "Ed", "Gum", None, None, "X", "Italy", None),
        (6, "Flo", "Hay", None, "Lyon", "R", "France", None),
        (7, "Gus", "Ivy", None, "Lyon", "R", "France", None),
        (8, "Hal", "Jay", None, "Lyon", "R", "France", None),
    ]
    invoices = [
        invoice(1, 1, "2023-01-01", "50"),
        invoice(2, 1, "2024-12-31 23:59:59", "25.01"),
        invoice(3, 2, "2025-01-01", "99.99"),
        invoice(4, 4, "2024-01-01", "100"),
        invoice(5, 5, "2020-01-01", "10"),
        invoice(6, 6, "2024-06-01", "60"),
        invoice(7, 6, "2025-06-01", "60.01"),
        invoice(8, 6, "2025-06-02", "0"),
        invoice(9, 7, "2024-12-31", "5"),
        invoice(10, 8, "2024-12-30", "8"),
        invoice(11, 8, "2024-12-30", "8.01"),
        invoice(12, 99, "2020-01-01", "1000"),
        invoice(13, None, "2020-01-01", "1000"),
    ]
    return small_store(spark, store_customer=people, invoice=invoices)


@pytest.fixture(scope="module")
def sales(spark):
    """Repeated and re-keyed lines, equally named tracks, and lines whose invoice, buyer, artist or genre is missing."""
    lines = [
        (1, 1, 10, 2), (1, 1, 10, 2), (2, 1, 10, 5), (3, 1, 11, 2), (4, 1, 12, 3), (5, 1, 13, 9), (6, 1, 14, 9),
        (7, 2, 10, 50), (8, 3, 10, 50), (9, 4, 11, 50), (10, 77, 10, 5), (11, 1, None, 1), (12, 5, 15, 1),
    ]
    tracks = [(10, "Song", 1, 1), (11, "Song", 1, 1), (12, "Tune", 1, 2), (13, "Lost", 2, 1), (14, "Odd", 1, 7), (15, "Air", 1, 2)]
    return small_store(
        spark,
        store_customer=[(1, "Ann", "Lee", None, None, None, "USA", None)],
        invoice=[
            invoice(1, 1, "2025-01-01", "1"),
            invoice(2, 1, "2025-01-01", "1", "usa"),
            invoice(3, 99, "2025-01-01", "1"),
            invoice(4, 1, "2025-01-01", "1", None),
            invoice(5, 1, "2025-01-01", "1"),
        ],
        invoice_line=[(line, number, track, Decimal(1), units) for line, number, track, units in lines],
        track=[(*track, None, 1000, Decimal(1)) for track in tracks],
        album=[(1, "One", 1, None), (2, "Two", 9, None)],
        artist=[(1, "Ada")],
        genre=[(1, "Rock"), (2, None)],
    )


def check(report, want):
    ok, why = same_rows(report.collect(), want)
    assert ok, why


def test_top_tracks(sales):
    want = [
        (12, "Tune", 3, None, "Ada", 1),
        (10, "Song", 2, "Rock", "Ada", 1),
        (11, "Song", 2, "Rock", "Ada", 1),
        (15, "Air", 1, None, "Ada", 1),
    ]
    check(catalog.top_tracks(sales), want)
    check(catalog.top_tracks(sales, n=2), want[:2])


def test_track_popularity(sales):
    want = [("Rock", "One", "Ada", 4, 1), (None, "One", "Ada", 1, 2), (None, "One", "Ada", 1, 2)]
    check(catalog.track_popularity(sales), want)


def test_playlists_match_without_case_accents_and_spaces(spark):
    names = ["Café", "\tCAFE ", "café", "Cafe au lait", "Й", "и", "Straße", "STRASSE", None, None, "", " ", "Ａ", "a", "Å"]
    store = small_store(spark, playlist=list(enumerate(names)))
    kept = [r.playlist_id for r in quality.dedup_playlists_folded(store).orderBy("playlist_id").collect()]
    assert kept == [0, 3, 4, 6, 8, 9, 10, 12, 13]
