"""Global-order helpers give the same answers as per-key windows, with a hot key."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tuneledger.operators.quality import repeated_ids
from tuneledger.plans import frames, merge
from tuneledger.plans.frames import running_order, with_previous

from tests.compare import same_rows
from tests.stores import small_store


def _skewed(spark):
    # Made-up rows: key 1 holds most of them, a few other keys are small, and
    # some rows repeat exactly.
    rows = [(1, i, i % 17) for i in range(1200)]
    rows += [(k, i, i) for k in range(2, 40) for i in range(k % 5)]
    rows += [(1, 5, 5), (1, 5, 5), (7, 1, 1), (None, 3, 3), (None, 3, 3)]
    return spark.createDataFrame(rows, "k INT, id INT, v INT").repartition(16)


def test_with_previous_matches_lag(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        df = _skewed(spark).dropDuplicates()
        got = with_previous(df, ["k", "id", "v"], ["k", "v"]).select("k", "id", "v", "prev_k", "prev_v")
        order = Window.orderBy(F.col("k").asc_nulls_first(), "id", "v")
        want = df.select("k", "id", "v", F.lag("k").over(order), F.lag("v").over(order))
        ok, why = same_rows(got.collect(), want.collect())
        assert ok, why
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_repeated_ids_match_self_join(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        df = _skewed(spark)
        got = repeated_ids(df, ["k"], "id")
        a, b = df.alias("a"), df.alias("b")
        want = a.join(b, (F.col("a.k") == F.col("b.k")) & (F.col("a.id") > F.col("b.id"))).select("a.id")
        ok, why = same_rows(got.collect(), want.collect())
        assert ok, why
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_orders_hold_with_spare_columns_and_no_reuse(spark):
    # Many range partitions, none merged, no shared exchange, and a column that only one use needs.
    conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.exchange.reuse": "false",
    }
    before = {key: spark.conf.get(key) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        df = spark.range(20_000).select(
            "id", (F.col("id") % 97).alias("k"), F.rpad(F.col("id").cast("string"), 80, "x").alias("spare")
        ).repartition(16)
        order = Window.orderBy("k", "id")
        placed = running_order(df, [F.col("k"), F.col("id")], "id", "position", "total")
        want = df.select("id", F.row_number().over(order), F.sum("id").over(order))
        assert same_rows(placed.select("id", "position", "total").collect(), want.collect())[0]
        lagged = with_previous(df, ["k", "id"], ["id"]).select("id", "prev_id", "spare")
        assert same_rows(lagged.collect(), df.select("id", F.lag("id").over(order), "spare").collect())[0]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_lines_are_spread_over_more_tasks_as_they_grow(spark, monkeypatch):
    # Made-up invoices of ten lines each, far more lines than a task is to hold.
    invoices = [(i, i % 7, dt.datetime(2024, 5, 1), "USA", Decimal(1), dt.datetime(2024, 5, 1)) for i in range(400)]
    lines = [(i, i // 10, i % 10, Decimal(1), 1) for i in range(4000)]
    monkeypatch.setattr(frames, "LINES_PER_TASK", 100)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        store = small_store(spark, invoice=invoices, invoice_line=lines)
        for kept in (frames.lines_in(store, store.invoice), frames.store_lines(store)):
            tasks = kept.groupBy(F.spark_partition_id()).count().collect()
            assert sum(r["count"] for r in tasks) == 4000
            assert max(r["count"] for r in tasks) < 400
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_merged_invoices_are_spread_over_more_tasks_as_they_grow(spark, monkeypatch):
    # Made-up invoices that were each loaded twice.
    days = [dt.datetime(2024, 5, 1), dt.datetime(2024, 5, 2)]
    invoices = [(i, i % 7, days[0], "USA", Decimal(day.day), day) for i in range(2000) for day in days]
    monkeypatch.setattr(frames, "LINES_PER_TASK", 100)
    merged = merge.merge_latest(small_store(spark, invoice=invoices).invoice, len(invoices))
    rows = merged.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(r.invoice_id for r in rows) == list(range(2000)) and {r.total for r in rows} == {Decimal(2)}
    assert max(sum(r.task == task for r in rows) for task in {r.task for r in rows}) < 200
