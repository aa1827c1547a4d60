"""Batch upserts of invoices into a current-state table keyed by invoice_id.

Invoices arrive in daily batches (the calendar day of ``loaded_at``) and are
applied in day order. An incoming row replaces the stored row of its
invoice_id only when its ``loaded_at`` is later, so the table always holds,
per invoice_id, the row with the greatest ``loaded_at``.

The target folder is merge-on-read, so a daily batch costs the size of the
batch, not of the table. A write holds one daily batch or, in a backfill,
consecutive ones (``days_per_write``), which saves thousands of tiny files:

* ``changes/batch=<n>`` holds the n-th write: per day, the newest row of each invoice_id;
* ``base/batch=<n>`` is a compacted copy of the whole table as of write n,
  made every ``compact_every`` writes;
* ``_ledger/batch=<n>`` records each daily batch of write n with its number
  and day. It comes last, so a run that stops anywhere resumes after the last
  recorded batch, and a batch that was applied is never applied twice.

Each of these is written to a new attempt folder (``.../attempt=<t>``, see
:mod:`tuneledger.sources.attempts`) and read as the newest attempt, so a
batch redone after a stop never deletes what an earlier attempt wrote.

A backfill of several writes first copies its rows to the shared work folder,
parted by write, so that it does not read its source again for every write.

Reading the current table takes the newest base plus the changes after it
and keeps, per invoice_id, the row with the greatest ``loaded_at`` -- one
aggregate keyed by invoice_id (``max`` over a struct led by ``loaded_at``),
combined map-side, with no join.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tuneledger.plans import frames
from tuneledger.plans.frames import conform, dealt_by
from tuneledger.session import new_work_dir
from tuneledger.sources.attempts import attempt_path, newest_attempts
from tuneledger.sources.schemas import STORE_TABLES, schema_of

COLUMNS = [f.name for f in schema_of("invoice").fields]

#: Fewer writes than this read their rows from the source, each with a scan of its own, which costs less than a copy.
WRITES_WORTH_A_COPY = 4


@dataclass(frozen=True)
class Applied:
    """The newest write and daily batch (0 when none), the newest ``loaded_at`` in it and the write of the newest base."""

    write: int
    batch: int
    loaded_to: dt.datetime | None
    base: int


def last_applied(spark: SparkSession, target: str) -> Applied:
    """The ledger's newest entry."""
    try:
        ledger = newest_attempts(spark.read.parquet(f"{target}/_ledger"))
    except AnalysisException:
        return Applied(0, 0, None, 0)
    row = ledger.orderBy(F.col("daily_batch").desc()).select("batch", "daily_batch", "loaded_to", "base").first()
    return Applied(*row)


def merge_latest(rows: DataFrame, count: int, *within: str) -> DataFrame:
    """Per invoice_id (and per value of the ``within`` columns), the row with the greatest loaded_at of ``count`` rows."""
    others = [c for c in COLUMNS if c not in ("invoice_id", "loaded_at")]
    # The aggregate sorts the rows of its task, so their number is kept the same however large the table is.
    newest = dealt_by(rows, count, "invoice_id").groupBy(*within, "invoice_id").agg(F.max(F.struct("loaded_at", *others)).alias("_row"))
    return newest.select(*within, *["invoice_id" if c == "invoice_id" else F.col(f"_row.{c}").alias(c) for c in COLUMNS])


def pending_days(invoices: DataFrame) -> list[tuple[dt.date, dt.datetime, int]]:
    """Load days with the newest ``loaded_at`` and the number of rows of each, ascending (one row per calendar day)."""
    days = invoices.groupBy(F.to_date("loaded_at").alias("day")).agg(F.max("loaded_at").alias("loaded_to"), F.count(F.lit(1)).alias("rows"))
    return [(r.day, r.loaded_to, r.rows) for r in days.orderBy("day").collect()]


def _copy_by_write(invoices: DataFrame, writes: list[list[tuple[dt.date, dt.datetime, int]]], first: int, folder: str) -> DataFrame:
    """The rows of all ``writes`` (numbered from ``first``), copied to ``folder`` and parted by a new column ``write``."""
    plan = []
    for write, group in enumerate(writes, first):
        parts = -(-sum(rows for _, _, rows in group) // frames.LINES_PER_TASK)
        plan += [(day, write, parts) for day, _, _ in group]
    spark = invoices.sparkSession
    # One row per calendar day, so this table stays small.
    days = F.broadcast(spark.createDataFrame(plan, "day DATE, write INT, parts INT"))
    planned = invoices.withColumn("day", F.to_date("loaded_at")).join(days, "day")
    # A write goes to one task, or to several if it is large, so it has few files and no task sorts too many rows.
    tasks = sum({write: parts for _, write, parts in plan}.values())
    dealt = planned.repartition(tasks, "write", F.pmod(F.hash("invoice_id"), "parts"))
    dealt.select(*COLUMNS, "write").write.partitionBy("write").parquet(folder)
    return spark.read.parquet(folder)


def _state_rows(spark: SparkSession, target: str, upto: int, base: int) -> DataFrame:
    """Rows of the newest base and of the changes after it, up to write ``upto``.

    The changes are one scan of ``changes/`` pruned to the wanted batch
    partitions (a folder of an unrecorded, interrupted write is never read).
    """
    rows = spark.createDataFrame([], schema_of("invoice"))
    if upto > base:
        changes = spark.read.parquet(f"{target}/changes").filter(F.col("batch").between(base + 1, upto))
        rows = rows.unionByName(conform(newest_attempts(changes), STORE_TABLES["invoice"]))
    if base:
        compacted = spark.read.parquet(f"{target}/base").filter(F.col("batch") == base)
        rows = rows.unionByName(conform(newest_attempts(compacted), STORE_TABLES["invoice"]))
    return rows


def upsert_invoices(
    spark: SparkSession,
    invoices: DataFrame,
    target: str,
    days_per_write: int = 1,
    max_batches: int | None = None,
    compact_every: int = 30,
) -> int:
    """Apply the pending load days of ``invoices`` to ``target`` in day order, one batch a day.

    Returns the number of batches applied by this call. ``max_batches`` stops
    early (the next call resumes after the last applied batch). Every
    ``compact_every`` writes the table is compacted into a new base.
    """
    state = last_applied(spark, target)
    write, batch, base = state.write, state.batch, state.base
    invoices = conform(invoices, STORE_TABLES["invoice"])
    # A later extract may add rows to a day that was applied already, so progress is a time, not a day.
    if state.loaded_to is not None:
        invoices = invoices.filter(F.col("loaded_at") > F.lit(state.loaded_to))
    days = pending_days(invoices)[:max_batches]
    writes = [days[start : start + days_per_write] for start in range(0, len(days), days_per_write)]
    copied = len(writes) >= WRITES_WORTH_A_COPY
    if copied:
        invoices = _copy_by_write(invoices, writes, write + 1, new_work_dir(spark, "invoice_backfill"))
    for group in writes:
        write += 1
        pending = invoices.filter(F.col("write") == write).drop("write") if copied else invoices
        # A range of load times reaches the Parquet scan, which skips files and row groups outside it.
        incoming = pending.filter((F.col("loaded_at") >= F.lit(group[0][0]).cast("timestamp_ntz")) & (F.col("loaded_at") <= F.lit(group[-1][1])))
        count = sum(rows for _, _, rows in group)
        merge_latest(incoming.withColumn("day", F.to_date("loaded_at")), count, "day").write.parquet(attempt_path(f"{target}/changes", write))
        if write - base >= compact_every:
            state_rows = _state_rows(spark, target, write, base)
            merge_latest(state_rows, state_rows.count()).write.parquet(attempt_path(f"{target}/base", write))
            base = write
        applied = [(batch + i, day, loaded_to, base) for i, (day, loaded_to, _) in enumerate(group, 1)]
        entry = spark.createDataFrame(applied, "daily_batch INT, day DATE, loaded_to TIMESTAMP_NTZ, base INT")
        entry.write.parquet(attempt_path(f"{target}/_ledger", write))
        batch += len(group)
    return len(days)


def read_current(spark: SparkSession, target: str) -> DataFrame:
    """The target table as of its newest daily batch."""
    state = last_applied(spark, target)
    rows = _state_rows(spark, target, state.write, state.base)
    return merge_latest(rows, rows.count())
