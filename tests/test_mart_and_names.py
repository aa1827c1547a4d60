"""The sales mart across rebuilds and stopped builds, and names brought to one spelling, on small made-up stores."""

from __future__ import annotations

import datetime as dt
import unicodedata
from decimal import Decimal

from tuneledger.functions.columns import fold_name
from tuneledger.session import new_work_dir
from tuneledger.sources.names import conform_store_names

from tests.stores import small_store

PRICE = Decimal("1.00")


def sales(spark, *days):
    """One line sold on each day, and one line of an invoice that does not exist."""
    invoices = [(i, 1, dt.datetime.fromisoformat(day), None, PRICE, None) for i, day in enumerate(days)]
    lines = [(i, i, 1, PRICE, 1) for i in range(len(days))] + [(900, 900, 900, PRICE, 1)]
    return small_store(spark, invoice=invoices, invoice_line=lines)


def test_names_get_one_spelling(spark):
    places = [("USA", "Malmö"), ("usa ", "malmo"), ("USA", "MALMÖ"), (" Perú", "Lima"), ("peru", "LIMA "), (None, "lima"), (None, None)]
    people = [(i, "A", "B", None, city, None, country, None) for i, (country, city) in enumerate(places, 1)]
    store = small_store(
        spark,
        store_customer=people,
        artist=[(3, "Björk"), (5, "BJORK "), (7, "Other"), (9, None), (10, None)],
        album=[(1, "a", 5, None), (2, "b", 3, None), (3, "c", None, None), (4, "d", 77, None)],
    )
    target = new_work_dir(spark, "names")
    log = conform_store_names(store, target)
    assert sorted(map(tuple, log.collect())) == [
        ("album", 1, "artist_id", "5", "3"),
        ("artist", 5, "artist_id", "5", "3"),
        ("store_customer", 2, "city", "malmo", "Malmö"),
        ("store_customer", 2, "country", "usa ", "USA"),
        ("store_customer", 3, "city", "MALMÖ", "Malmö"),
        ("store_customer", 4, "country", " Perú", "Perú"),
        ("store_customer", 5, "city", "LIMA ", "Lima"),
        ("store_customer", 5, "country", "peru", "Perú"),
    ]
    written = {name: spark.read.parquet(f"{target}/{name}.parquet") for name in ("store_customer", "artist", "album")}
    assert [written[name].count() for name in written] == [7, 4, 4]
    assert [written[name].columns for name in written] == [store.table(name).columns for name in written]
    assert conform_store_names(store.with_tables(**written), new_work_dir(spark, "names")).count() == 0


def test_korean_names_match_however_they_are_spelled(spark):
    composed = "한국 가요"
    names = [composed, unicodedata.normalize("NFD", composed), "한국가요"]
    rows = spark.createDataFrame([(name,) for name in names], "name string").select(fold_name("name").alias("key")).collect()
    assert rows[0] == rows[1] != rows[2]
