"""Streams and batch upserts equal their batch answers, across restarts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tuneledger import jobs
from tuneledger.plans import merge
from tuneledger.sources.schemas import schema_of
from tuneledger.sources.store import scan_table

from tests.compare import same_rows
from tests.conftest import data_dir

PARTS = 4


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    """The odd invoice and invoice_line tables landed as several files in load order.

    The last invoice file repeats rows of the first (a re-delivery).
    """
    folder = str(tmp_path_factory.mktemp("landing"))
    invoice = scan_table(spark, data_dir("odd"), "invoice")
    bounds = invoice.select(F.percentile_approx("loaded_at", [i / PARTS for i in range(1, PARTS)])).first()[0]
    edges = [None, *bounds, None]
    for i in range(PARTS):
        part = invoice
        if edges[i] is not None:
            part = part.filter(F.col("loaded_at") > F.lit(edges[i]))
        if edges[i + 1] is not None:
            part = part.filter(F.col("loaded_at") <= F.lit(edges[i + 1]))
        part.coalesce(1).write.parquet(f"{folder}/invoice/{i}")
    first = invoice.filter(F.col("loaded_at") <= F.lit(edges[1])).limit(50)
    first.coalesce(1).write.parquet(f"{folder}/invoice/{PARTS}")
    lines = scan_table(spark, data_dir("odd"), "invoice_line")
    for i in range(PARTS):
        lines.filter(F.col("invoice_line_id") % PARTS == i).coalesce(1).write.parquet(f"{folder}/lines/{i}")
    lines.limit(40).coalesce(1).write.parquet(f"{folder}/lines/{PARTS}")
    return folder


def _files(path: str):
    import glob

    return sorted(glob.glob(f"{path}/*/*.parquet"), key=lambda p: int(p.split("/")[-2]))


@pytest.fixture(scope="module")
def arrivals(landing, tmp_path_factory):
    """Landing folders holding the files flat, named in arrival order."""
    import shutil

    out = {}
    for name in ("invoice", "lines"):
        folder = tmp_path_factory.mktemp(f"arrive-{name}")
        for n, path in enumerate(_files(f"{landing}/{name}")):
            shutil.copy(path, folder / f"{n:03d}.parquet")
        out[name] = str(folder)
    return out


def _invoices(spark):
    return scan_table(spark, data_dir("odd"), "invoice")


def test_upsert_merge_keeps_latest_row_across_restarts(spark, tmp_path):
    invoices = _invoices(spark)
    # Made-up corrections: later loads of existing invoices with a new total.
    fixes = invoices.limit(30).withColumn("total", (F.col("total") + 1).cast("decimal(12,2)")).withColumn(
        "loaded_at", F.col("loaded_at") + F.expr("INTERVAL 3 DAYS")
    )
    feed = invoices.unionByName(fixes)
    want = feed.groupBy("invoice_id").agg(F.max_by(F.struct(*feed.columns), "loaded_at").alias("r")).select("r.*")

    daily = str(tmp_path / "daily")
    merge.upsert_invoices(spark, feed, daily, days_per_write=200, max_batches=350, compact_every=3)
    assert merge.last_applied(spark, daily).batch == 350
    merge.upsert_invoices(spark, feed, daily, days_per_write=900, compact_every=3)
    assert merge.last_applied(spark, daily).base > 0
    applied_again = merge.upsert_invoices(spark, feed, daily, days_per_write=900, compact_every=3)
    assert applied_again == 0
    ok, why = same_rows(merge.read_current(spark, daily).collect(), want.collect())
    assert ok, why

    one_shot = str(tmp_path / "one")
    merge.upsert_invoices(spark, feed, one_shot, days_per_write=100000)
    assert merge.last_applied(spark, one_shot).batch == feed.select(F.to_date("loaded_at")).distinct().count()
    ok, why = same_rows(merge.read_current(spark, one_shot).collect(), want.collect())
    assert ok, why


def test_upsert_merge_day_by_day_on_a_small_feed(spark, tmp_path):
    feed = _invoices(spark).filter(F.col("loaded_at") < F.lit("2019-03-01"))
    target = str(tmp_path / "t")
    merge.upsert_invoices(spark, feed, target)
    days = feed.select(F.to_date("loaded_at")).distinct().count()
    assert merge.last_applied(spark, target).batch == days
    ok, why = same_rows(merge.read_current(spark, target).collect(), feed.collect())
    assert ok, why


def test_upsert_takes_rows_that_reach_an_applied_day_later(spark, tmp_path):
    # Made-up extracts of one day: the second adds an invoice loaded in the evening.
    day = _invoices(spark)
    morning = day.limit(1).withColumn("invoice_id", F.lit(1).cast("long")).withColumn("loaded_at", F.expr("TIMESTAMP_NTZ '2024-05-01 08:00:00'"))
    evening = day.limit(1).withColumn("invoice_id", F.lit(2).cast("long")).withColumn("loaded_at", F.expr("TIMESTAMP_NTZ '2024-05-01 20:00:00'"))
    target = str(tmp_path / "same_day")
    assert merge.upsert_invoices(spark, morning, target) == 1
    assert merge.upsert_invoices(spark, morning.unionByName(evening), target) == 1
    assert merge.upsert_invoices(spark, morning.unionByName(evening), target) == 0
    assert {r.invoice_id for r in merge.read_current(spark, target).collect()} == {1, 2}


def test_a_backfill_reads_its_source_twice_however_many_writes_it_takes(spark, tmp_path):
    # Made-up invoices over 12 days: each loaded on two days, one twice on a day, some without an id, customer or country.
    start = dt.datetime(2024, 5, 1)
    rows = [
        (i or None, i % 5 or None, start, "USA" if i % 3 else None, Decimal(i + day), start + dt.timedelta(days=day, hours=hour))
        for i in range(60)
        for day, hour in ((i % 11, 1), (i % 11 + 1, 2), *([(i % 11 + 1, 3)] if i == 7 else []))
    ]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    made = spark.createDataFrame(rows, schema_of("invoice"))
    target = str(tmp_path / "t")
    assert merge.upsert_invoices(spark, made.mapInArrow(counted, made.schema), target, compact_every=5) == 12
    assert read.value <= 2 * len(rows)
    newest = {row[0]: row for row in sorted(rows, key=lambda row: row[5])}
    assert {tuple(row) for row in merge.read_current(spark, target).collect()} == set(newest.values())
    assert merge.last_applied(spark, target).batch == 12


@pytest.mark.parametrize("files", [None, 3])
def test_stream_jobs_read_a_table_of_one_file_or_a_folder(spark, tmp_path, files):
    # Made-up invoices and lines; the third invoice is late.
    day = dt.datetime(2024, 5, 1, 12)
    invoices = [(i, i % 2, day, "USA", Decimal(i), day + dt.timedelta(days=30 * (i == 3))) for i in range(1, 7)]
    lines = [(i, i, 1, Decimal(1), 1) for i in range(1, 7)]
    for table, rows in (("invoice", invoices), ("invoice_line", lines)):
        path = f"{tmp_path}/{table}.parquet"
        frame = spark.createDataFrame(rows, schema_of(table))
        if files:
            frame.repartition(files).write.parquet(path)
        else:
            frame.toPandas().to_parquet(path, coerce_timestamps="us")
    source = str(tmp_path)
    assert {r.invoice_id for r in jobs.invoice_stream_ingest(spark, source).collect()} == {1, 2, 4, 5, 6}
    assert [r.invoices for r in jobs.stream_daily_country_revenue(spark, source).collect()] == [5]
    assert {(r.customer_id, r.invoices) for r in jobs.stream_customer_last_purchase(spark, source).collect()} == {(0, 3), (1, 3)}
    assert jobs.stream_invoice_line_dedup(spark, source).count() == 6
    assert jobs.stream_lapse_alerts(spark, source).count() == 0
