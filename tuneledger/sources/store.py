"""The store: a lazy bundle of the nine tables every report reads."""

from __future__ import annotations

import os
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tuneledger.sources.schemas import STORE_TABLES, schema_of


def table_path(source: str, table: str) -> str:
    """Location of one table's Parquet data under a source folder."""
    return os.path.join(source, f"{table}.parquet")


def scan_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read every row of a store table under its declared schema.

    The read is lazy; Catalyst prunes columns and pushes filters into the
    Parquet scan for whatever the caller selects.
    """
    return spark.read.schema(schema_of(table)).parquet(table_path(source, table))


@dataclass(frozen=True)
class Store:
    """The store's tables as DataFrames.

    ``lines_clean`` says whether ``invoice_line`` has already had repeated rows
    and re-keyed items removed (a cleaned snapshot), so reports skip that step.
    """

    store_customer: DataFrame
    invoice: DataFrame
    invoice_line: DataFrame
    track: DataFrame
    album: DataFrame
    artist: DataFrame
    genre: DataFrame
    employee: DataFrame
    playlist: DataFrame
    lines_clean: bool = False

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_tables(self, **tables: DataFrame) -> "Store":
        return replace(self, **tables)

    @cached_property
    def line_count(self) -> int:
        """Rows of ``invoice_line`` (for Parquet, Spark reads them from the file footers)."""
        return self.invoice_line.count()

    @property
    def customer(self) -> DataFrame:
        return self.store_customer


def open_store(spark: SparkSession, source: str, lines_clean: bool = False) -> Store:
    """Open the nine tables of a store folder (one Parquet dataset per table)."""
    tables = {name: scan_table(spark, source, name) for name in STORE_TABLES}
    return Store(lines_clean=lines_clean, **tables)
