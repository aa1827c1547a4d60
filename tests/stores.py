"""Small stores built in the tests from literal rows (all made up for the tests)."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tuneledger.sources.schemas import STORE_TABLES, schema_of
from tuneledger.sources.store import Store


def small_store(spark: SparkSession, **rows: list[tuple]) -> Store:
    """A Store whose tables hold the given rows; unnamed tables are empty."""
    tables = {
        name: spark.createDataFrame(rows.get(name, []), schema_of(name)) for name in STORE_TABLES
    }
    return Store(**tables)
