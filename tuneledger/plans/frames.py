"""Logical-plan building blocks shared by many reports.

The store is a snowflake (customer <- invoice <- invoice_line -> track ->
album -> artist, track -> genre). Reports here follow one shape, chosen so
that it holds when invoice_line is the only table that is really large:

* the market or customer filter is applied to invoices first and reaches the
  lines as a semi-join, so only the wanted lines are shuffled;
* lines are aggregated to track (or invoice) grain before the catalogue
  joins -- Spark does not push aggregates below joins by itself -- so the
  join inputs are as small as the product catalogue, and a hot track is
  pre-combined map-side instead of landing whole in one task;
* no dimension is force-broadcast: Spark broadcasts what its size estimate
  allows and adaptive execution re-plans from measured shuffle sizes,
  splitting skewed join partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tuneledger.functions.columns import line_revenue
from tuneledger.session import ensure_checkpoint_dir
from tuneledger.sources.schemas import flat_schema
from tuneledger.sources.store import Store

LINE_COLUMNS = ["invoice_line_id", "invoice_id", "track_id", "unit_price", "quantity"]

#: Invoice lines that one task sorts, cleans and joins at a time.
LINES_PER_TASK = 250_000


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select and cast the output columns named by a DDL string, in its order."""
    schema = flat_schema(ddl)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def clean_lines(lines: DataFrame) -> DataFrame:
    """Remove re-delivered rows and re-keyed items from invoice lines.

    Identical rows count once; then among lines with the same non-NULL
    invoice_id and non-NULL track_id only the lowest invoice_line_id survives,
    with its own quantity (nothing is merged). Lines with a NULL key all stay.

    Runs as one hash aggregate keyed by (invoice_id, track_id), with the line id
    added to the key for NULL-key lines so that only their identical copies meet.
    It is combined map-side, so a heavily repeated key never gathers in one task,
    and its rows stay partitioned for a join on the same keys.
    """
    keys = ["invoice_id", "track_id"]
    loose = F.col("invoice_id").isNull() | F.col("track_id").isNull()
    others = [c for c in lines.columns if c not in ("invoice_line_id", *keys)]
    return (
        lines.groupBy(*keys, F.when(loose, F.col("invoice_line_id")).alias("_loose"))
        .agg(F.min("invoice_line_id").alias("invoice_line_id"), *[F.min_by(c, "invoice_line_id").alias(c) for c in others])
        .select(*lines.columns)
    )


def dealt_by(df: DataFrame, lines: int, *keys: str) -> DataFrame:
    """``df`` spread by ``keys`` over enough tasks for so many ``lines``.

    The steps after a shuffle hold the rows of their task in memory several
    times over. Their number is kept the same however many lines there are,
    where Spark would go by compressed bytes and a fixed number of partitions.
    Few lines are left to Spark, which spreads them over all cores.
    """
    tasks = -(-lines // LINES_PER_TASK)
    return df.repartition(tasks, *keys) if tasks > df.sparkSession.sparkContext.defaultParallelism else df


def store_lines(store: Store) -> DataFrame:
    """The store's invoice lines, cleaned unless the snapshot already is."""
    if store.lines_clean:
        return store.invoice_line
    return clean_lines(dealt_by(store.invoice_line, store.line_count, "invoice_id"))


def known_invoices(store: Store, country: str | None = None) -> DataFrame:
    """Invoices whose customer exists, optionally only customers of one country.

    The country compares as exact text (case and spaces count).
    """
    customers = store.store_customer.select("customer_id", "country")
    if country is not None:
        customers = customers.filter(F.col("country") == F.lit(country))
    return store.invoice.join(customers.select("customer_id"), "customer_id", "left_semi")


def invoice_customers(store: Store, country: str | None = None) -> DataFrame:
    """(invoice_id, customer_id) of invoices whose customer exists."""
    return known_invoices(store, country).select("invoice_id", "customer_id")


def lines_in(store: Store, invoices: DataFrame) -> DataFrame:
    """Cleaned lines of the given invoices, with line revenue.

    Cleaning groups lines by invoice, so the invoice filter is applied to the
    raw lines first: only the wanted invoices' lines are shuffled and
    aggregated, and the aggregate reuses the join's partitioning by invoice_id.
    """
    # The lines follow the invoices: as many tasks as these are dealt to.
    dealt = dealt_by(invoices.select("invoice_id"), store.line_count, "invoice_id")
    wanted = store.invoice_line.join(dealt, "invoice_id", "left_semi")
    lines = wanted if store.lines_clean else clean_lines(wanted)
    return lines.withColumn("revenue", line_revenue())


def track_sales(lines: DataFrame, *keys: str) -> DataFrame:
    """Lines pre-aggregated to (track_id, *keys): revenue, units and line count."""
    return lines.groupBy("track_id", *keys).agg(
        F.sum("revenue").alias("revenue"),
        F.sum("quantity").alias("units"),
        F.count(F.lit(1)).alias("line_count"),
    )


def with_genre(track_frame: DataFrame, store: Store, keep_name: bool = True) -> DataFrame:
    """Attach the track's genre; tracks and genres that do not exist drop out."""
    tracks = store.track.select("track_id", "genre_id").filter(F.col("genre_id").isNotNull())
    genres = store.genre.select("genre_id", F.col("name").alias("genre_name"))
    if not keep_name:
        genres = genres.select("genre_id")
    return track_frame.join(tracks, "track_id").join(genres, "genre_id")


def with_album(track_frame: DataFrame, store: Store) -> DataFrame:
    """Attach the track's album id and title; missing tracks and albums drop out."""
    tracks = store.track.select("track_id", "album_id").filter(F.col("album_id").isNotNull())
    albums = store.album.select("album_id", "title", "artist_id")
    return track_frame.join(tracks, "track_id").join(albums, "album_id")


def in_order(df: DataFrame, *order: Column | str) -> DataFrame:
    """``df`` sorted, with ``_part`` (its range partition) and ``_local`` (its place there, from 0).

    The rows are written to the checkpoint folder, because callers use them
    twice: were they sorted anew for each use, the partitions' bounds, and
    with them the places, could differ.
    """
    ensure_checkpoint_dir(df.sparkSession)
    placed = df.orderBy(*order).withColumn("_pos", F.monotonically_increasing_id())
    return (
        placed.withColumn("_part", F.shiftright("_pos", 33))
        .withColumn("_local", F.col("_pos").bitwiseAND(F.lit((1 << 33) - 1)))
        .drop("_pos")
        .checkpoint()
    )


def dense_rank_desc(df: DataFrame, value: str, rank: str, *within: str) -> DataFrame:
    """Add ``rank`` = 1 + number of distinct greater ``value`` (within groups).

    With ``within`` keys the rank is a window per group, fine while each group
    holds aggregated rows (genres of a country, say). Without keys the set being
    ranked may grow with the catalogue, so instead of a single-partition window
    the distinct values are range-partitioned and sorted in parallel; each
    value's rank is its position inside its sorted partition plus the number of
    values in the partitions before it (a table with one row per partition).
    """
    if within:
        spec = Window.partitionBy(*within).orderBy(F.col(value).desc())
        return df.withColumn(rank, F.dense_rank().over(spec))
    # The rows are ranked and then joined, so they are written once instead of computed twice.
    ensure_checkpoint_dir(df.sparkSession)
    rows = df.checkpoint()
    return rows.join(_global_dense_rank(rows.select(value), value, rank), value, "left")


def _global_dense_rank(values: DataFrame, value: str, rank: str) -> DataFrame:
    distinct = values.filter(F.col(value).isNotNull()).distinct()
    ordered = in_order(distinct, F.col(value).desc())
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    # One row per sorted partition: bounded by the partition count, not the data.
    ranked = ordered.join(F.broadcast(offsets), "_part")
    return ranked.select(value, (F.col("_offset") + F.col("_local") + 1).cast("int").alias(rank))


def rank_first(df: DataFrame, order: list[Column], name: str, *within: str) -> DataFrame:
    """``row_number`` over ``order`` within groups (or globally): unique positions."""
    spec = (Window.partitionBy(*within) if within else Window).orderBy(*order)
    return df.withColumn(name, F.row_number().over(spec))


def running_order(
    df: DataFrame, order: list[Column], value: str | None, position: str, running: str | None = None
) -> DataFrame:
    """Add the global ``position`` (1..N) under ``order`` and, optionally, the
    running sum of ``value`` up to and including each row.

    The rows are range-partitioned and sorted in parallel (``order`` must be a
    total order, e.g. end with a unique id). Each row's position is its place in
    its sorted partition plus the number of rows in the partitions before it;
    running sums add the partition's own running sum to the sums before it.
    The per-partition table has one row per partition, so broadcasting it is
    bounded by the partition count.
    """
    ordered = in_order(df, *order)
    stats = [F.count(F.lit(1)).alias("_n")]
    if value is not None:
        stats.append(F.sum(value).alias("_s"))
    sizes = ordered.groupBy("_part").agg(*stats)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
        *(
            [F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_s_before")]
            if value is not None
            else []
        ),
    )
    out = ordered.join(F.broadcast(offsets), "_part").withColumn(
        position, F.col("_n_before") + F.col("_local") + 1
    )
    if value is not None and running is not None:
        within = Window.partitionBy("_part").orderBy("_local").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        out = out.withColumn(running, F.col("_s_before") + F.sum(value).over(within))
    return out.drop("_part", "_local", "_n_before", "_s_before")


def with_previous(df: DataFrame, order: list[str], cols: list[str], prefix: str = "prev_") -> DataFrame:
    """Add, for each row, the values of ``cols`` on the row before it in ``order``.

    A ``lag`` over one global order without a single-partition window: the
    rows are range-partitioned and sorted in parallel (``order`` must be a
    total order), each sorted partition takes ``lag`` within itself, and the
    first row of a partition takes the last row of the partition before it,
    from a table with one row per partition. A key holding a large share of
    the rows is spread over many range partitions instead of one task.
    """
    ordered = in_order(df, *order)
    within = Window.partitionBy("_part").orderBy("_local")
    lagged = ordered.select("*", *[F.lag(c).over(within).alias(f"_lag_{c}") for c in cols])
    lasts = ordered.groupBy("_part").agg(F.max_by(F.struct(*cols), "_local").alias("_last"))
    # One row per partition: bounded by the partition count, not the data.
    boundary = lasts.select("_part", F.lag("_last").over(Window.orderBy("_part")).alias("_before"))
    joined = lagged.join(F.broadcast(boundary), "_part")
    first = F.col("_local") == 0
    return joined.select(
        *df.columns,
        *[F.when(first, F.col(f"_before.{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"{prefix}{c}") for c in cols],
    )


def count_before_within(df: DataFrame, keys: list[str], order: str, weight: str, out: str) -> DataFrame:
    """Add ``out`` = sum of ``weight`` over earlier rows (by ``order``) with the same ``keys``.

    Rows are range-partitioned and sorted by (keys, order), so a key holding
    many rows spans several partitions instead of one task. Each partition
    sums its own earlier rows of the key; a key that continues from earlier
    partitions adds their trailing run of that key, taken from a table with
    one row per partition (in key order, an earlier partition ending in the
    key holds it only at its end, and those in between hold nothing else).
    ``order`` must make the order total within a key.
    """
    ordered = in_order(df, *keys, order)
    key = F.struct(*keys)
    earlier = Window.partitionBy("_part", *keys).orderBy("_local").rowsBetween(Window.unboundedPreceding, -1)
    local = ordered.withColumn("_key", key).withColumn(
        "_within", F.coalesce(F.sum(weight).over(earlier), F.lit(0))
    )
    # One row per partition: its first key, its last key and the size of its last key's run.
    edges = local.groupBy("_part").agg(
        F.min_by("_key", "_local").alias("_first"),
        F.max_by(F.struct(F.col("_key").alias("k"), (F.col("_within") + F.col(weight)).alias("n")), "_local").alias(
            "_last"
        ),
    )
    starts = edges.select("_part", "_first")
    ends = edges.select(F.col("_part").alias("_q"), F.col("_last.k").alias("_first"), F.col("_last.n").alias("_n"))
    carry = (
        starts.join(ends, "_first")
        .filter(F.col("_q") < F.col("_part"))
        .groupBy("_part", "_first")
        .agg(F.sum("_n").alias("_carry"))
    )
    joined = local.join(F.broadcast(carry), "_part", "left")
    carried = F.when(F.col("_key") == F.col("_first"), F.col("_carry")).otherwise(F.lit(0))
    return joined.select(*df.columns, (F.col("_within") + F.coalesce(carried, F.lit(0))).alias(out))
