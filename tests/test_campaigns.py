"""Campaign and similarity reports over small made-up stores, against hand-worked answers and brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from decimal import Decimal

import pytest

from tuneledger.operators import catalog
from tests.stores import small_store

PRICE = Decimal("1.00")


def person(number, country="USA"):
    return (number, "A", "B", None, None, None, country, None)


def invoice(number, customer, day):
    return (number, customer, dt.datetime.fromisoformat(day), "USA", PRICE, dt.datetime.fromisoformat(day))


def test_only_genres_that_exist_promote_an_album(spark):
    store = small_store(
        spark,
        store_customer=[person(1)],
        invoice=[invoice(1, 1, "2024-01-01")],
        invoice_line=[(1, 1, 1, PRICE, 3), (2, 1, 2, PRICE, 1)],
        track=[(1, "t", 1, 99, None, 1, PRICE), (2, "t", 2, 1, None, 1, PRICE)],
        album=[(1, "sells in an unknown genre", None, None), (2, "sells less", None, None)],
        genre=[(1, "Rock")],
    )
    picks = [(row.album_id, row.best_genre_id, row.best_genre_revenue) for row in catalog.album_promotion_picks(store).orderBy("pick_rank").collect()]
    assert picks == [(2, 1, PRICE), (1, None, 0)]
