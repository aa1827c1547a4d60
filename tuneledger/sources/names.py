"""One spelling and one id for every country, city and artist of the store.

Extracts spell the same place or artist in several ways, so reports split
them. This job writes conformed copies of the customer, artist and album
tables and a log of every value it changed. The extract itself stays as it is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tuneledger.functions.columns import EDGE_SPACE, fold_name
from tuneledger.plans.frames import conform
from tuneledger.sources.store import Store

CHANGES = "table_name string, row_id bigint, column_name string, old_value string, new_value string"


def _usual_spelling(customers: DataFrame, column: str, *within: str) -> DataFrame:
    """For each folded ``column`` (``<column>_key``) within the given keys, its most frequent trimmed spelling.

    Of equally frequent spellings, that of the lowest customer_id is taken.
    Spellings are counted before they are compared, so a value that most
    customers share costs no more than others.
    """
    keys = [*within, f"{column}_key"]
    spelled = (
        customers.where(F.col(column).isNotNull())
        .groupBy(*keys, F.regexp_replace(column, EDGE_SPACE, "").alias("spelling"))
        .agg(F.count(F.lit(1)).alias("customers"), F.min("customer_id").alias("first"))
    )
    best = F.max(F.struct("customers", (-F.col("first")).alias("first"), "spelling"))
    return spelled.groupBy(*keys).agg(best["spelling"].alias(f"{column}_usual"))


def _same(one: DataFrame, two: DataFrame, *keys: str) -> DataFrame:
    """``one`` with the columns of ``two``, joined on keys of which NULL equals NULL."""
    renamed = two.select(*[F.col(key).alias(f"_{key}") for key in keys], *[c for c in two.columns if c not in keys])
    match = reduce(Column.__and__, [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys])
    return one.join(renamed, match, "left").drop(*[f"_{key}" for key in keys])


def _changes(rows: DataFrame, table: str, ident: str, column: str, old: str, new: str) -> DataFrame:
    """Log entries for the rows whose value changes."""
    changed = rows.where(~F.col(old).eqNullSafe(F.col(new)))
    return changed.select(
        F.lit(table).alias("table_name"),
        F.col(ident).alias("row_id"),
        F.lit(column).alias("column_name"),
        F.col(old).cast("string").alias("old_value"),
        F.col(new).cast("string").alias("new_value"),
    )


def conform_store_names(store: Store, target: str) -> DataFrame:
    """Write conformed ``store_customer``, ``artist`` and ``album`` tables under ``target``, a new folder; return the log.

    Texts match regardless of case, accents and outer white space. Matching
    countries become their most frequent spelling, as do matching cities of
    one country. Of artists with matching names the lowest id stays and the
    albums follow to it. The log has one row per changed value; a removed
    artist is logged by the id that replaces its own. NULL stays NULL, and a
    second run over the written tables changes nothing.
    """
    spark = store.artist.sparkSession
    people = store.store_customer.withColumns({"country_key": fold_name("country"), "city_key": fold_name("city")})
    people = _same(people, _usual_spelling(people, "country"), "country_key")
    people = _same(people, _usual_spelling(people, "city", "country_key"), "country_key", "city_key")
    people.write.parquet(f"{target}/work/customers")
    people = spark.read.parquet(f"{target}/work/customers")

    named = store.artist.withColumn("name_key", fold_name("name"))
    lowest = named.groupBy("name_key").agg(F.min("artist_id").alias("lowest_id"))
    # Artists without a name match nobody.
    artists = named.join(lowest, "name_key", "left").withColumn("kept_id", F.coalesce("lowest_id", "artist_id"))
    artists.write.parquet(f"{target}/work/artists")
    artists = spark.read.parquet(f"{target}/work/artists")
    moved = artists.where("artist_id != kept_id").select("artist_id", "kept_id")
    albums = store.album.join(moved, "artist_id", "left").withColumn("new_artist_id", F.coalesce("kept_id", "artist_id"))

    usual = {name: F.col(f"{name}_usual").alias(name) for name in ("country", "city")}
    people.select(*[usual.get(name, F.col(name)) for name in store.store_customer.columns]).write.parquet(
        f"{target}/store_customer.parquet"
    )
    artists.where("artist_id = kept_id").select(*store.artist.columns).write.parquet(f"{target}/artist.parquet")
    followed = {"artist_id": F.col("new_artist_id").alias("artist_id")}
    albums.select(*[followed.get(name, F.col(name)) for name in store.album.columns]).write.parquet(f"{target}/album.parquet")

    log = [
        _changes(people, "store_customer", "customer_id", "country", "country", "country_usual"),
        _changes(people, "store_customer", "customer_id", "city", "city", "city_usual"),
        _changes(artists, "artist", "artist_id", "artist_id", "artist_id", "kept_id"),
        _changes(albums, "album", "album_id", "artist_id", "artist_id", "new_artist_id"),
    ]
    changes = conform(reduce(DataFrame.unionByName, log), CHANGES)
    changes.write.parquet(f"{target}/name_changes.parquet")
    return spark.read.parquet(f"{target}/name_changes.parquet")
