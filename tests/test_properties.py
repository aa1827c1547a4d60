"""Whole-report properties: totals that must agree, and independence from input layout."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tuneledger.operators import catalog, customers
from tuneledger.sources.store import open_store

from tests.compare import same_rows
from tests.conftest import data_dir

AS_OF = "2026-01-01"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def store(spark, request):
    return open_store(spark, data_dir(request.param))


def test_customer_counts_add_up(store):
    total = store.store_customer.count()
    for report in (customers.customers_by_country, customers.customers_by_state, customers.customers_by_city):
        assert report(store).agg(F.sum("no_of_customers")).first()[0] == total


def test_genre_shares_sum_to_100(store):
    shares = [r.sales_percentage for r in catalog.genre_sales_share(store).collect()]
    if shares:
        assert math.isclose(sum(float(s) for s in shares), 100.0, abs_tol=0.01 * len(shares))


def test_rollup_total_equals_location_revenue(store):
    rollup = customers.revenue_location_rollup(store)
    overall = rollup.filter(F.col("level") == "all").collect()
    assert len(overall) == 1
    by_location = customers.revenue_by_location(store).agg(F.sum("total_sale"), F.sum("invoices_no")).first()
    assert overall[0]["total_sale"] == by_location[0]
    assert overall[0]["invoices_no"] == by_location[1]


@pytest.mark.parametrize("seed", [1, 2])
def test_reports_ignore_input_order_and_partitioning(store, seed):
    shuffled = store.with_tables(
        invoice_line=store.invoice_line.orderBy(F.rand(seed)).repartition(7),
        invoice=store.invoice.repartition(5, "billing_country"),
        store_customer=store.store_customer.orderBy(F.rand(seed + 10)),
    )
    for report in (catalog.genre_sales_share, catalog.track_popularity, customers.purchase_gap_stats):
        ok, why = same_rows(report(shuffled).collect(), report(store).collect())
        assert ok, f"{report.__name__}: {why}"
