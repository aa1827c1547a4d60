"""Data quality: NULL audits and fills, duplicate audits and deduplication,
referential integrity and header-to-line reconciliation.

Fills are projections for display; they never change what the reports read.
The duplicate audits reproduce the established self-join audit (a line repeated
k times is listed k-1 times) without a self-join: copies are counted per key
and id first, and a window over the distinct ids of one key yields how many
lower rows each id has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tuneledger.functions.columns import fold_name, line_revenue
from tuneledger.operators.catalog import WITH_CLEAN
from tuneledger.plans.frames import clean_lines, conform, count_before_within, store_lines
from tuneledger.sources.schemas import STORE_TABLES, schema_of
from tuneledger.sources.store import Store


def album_null_rows(store: Store) -> DataFrame:
    """Whole album rows in which the id, title, artist id or release year is NULL."""
    cols = ["album_id", "title", "artist_id", "release_year"]
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    return conform(
        store.album.filter(missing),
        "album_id bigint, title string, artist_id bigint, release_year int",
    )


ALBUM_NULL_ROWS_SQL = """
SELECT album_id, title, artist_id, release_year FROM album
WHERE album_id IS NULL OR title IS NULL OR artist_id IS NULL OR release_year IS NULL
"""


def album_fill_year(store: Store) -> DataFrame:
    """album_id and release_year with a missing year shown as 0."""
    out = store.album.select("album_id", F.coalesce("release_year", F.lit(0)).alias("release_year"))
    return conform(out, "album_id bigint, release_year int")


ALBUM_FILL_YEAR_SQL = "SELECT album_id, COALESCE(release_year, 0)::INTEGER AS release_year FROM album"


def customer_fill_contact(store: Store) -> DataFrame:
    """customer_id, company, state and fax with missing values shown as 'N/A'."""
    na = F.lit("N/A")
    out = store.store_customer.select(
        "customer_id",
        F.coalesce("company", na).alias("company"),
        F.coalesce("state", na).alias("state"),
        F.coalesce("fax", na).alias("fax"),
    )
    return conform(out, "customer_id bigint, company string, state string, fax string")


CUSTOMER_FILL_CONTACT_SQL = """
SELECT customer_id, COALESCE(company, 'N/A') AS company, COALESCE(state, 'N/A') AS state,
       COALESCE(fax, 'N/A') AS fax
FROM store_customer
"""


def employee_fill_manager(store: Store) -> DataFrame:
    """employee_id and reports_to with a missing manager shown as 0."""
    out = store.employee.select("employee_id", F.coalesce("reports_to", F.lit(0)).alias("reports_to"))
    return conform(out, "employee_id bigint, reports_to bigint")


EMPLOYEE_FILL_MANAGER_SQL = "SELECT employee_id, COALESCE(reports_to, 0) AS reports_to FROM employee"


def track_fill_composer(store: Store) -> DataFrame:
    """track_id and composer with a missing composer shown as 'N/A'."""
    out = store.track.select("track_id", F.coalesce("composer", F.lit("N/A")).alias("composer"))
    return conform(out, "track_id bigint, composer string")


TRACK_FILL_COMPOSER_SQL = "SELECT track_id, COALESCE(composer, 'N/A') AS composer FROM track"


def repeated_ids(df: DataFrame, keys: list[str], id_col: str) -> DataFrame:
    """Each row's id once per lower-id row with the same non-NULL key.

    Equivalent to the self-join ``a.key = b.key AND a.id > b.id`` returning
    ``a.id``, but work is linear in the rows: copies are counted per (key, id),
    a count of the copies before each id within its key, in one range-partitioned
    (key, id) order so that a key shared by many rows spans many tasks, gives
    the rows below each id, and the id is emitted (copies x rows below) times. Rows
    with a NULL key never pair.
    """
    known = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    copies = df.filter(known).groupBy(*keys, id_col).agg(F.count(F.lit(1)).alias("_copies"))
    counted = count_before_within(copies, keys, id_col, "_copies", "_below")
    repeats = (F.col("_copies") * F.col("_below")).cast("int")
    return counted.filter(F.col("_below") > 0).select(
        F.explode(F.array_repeat(F.col(id_col), repeats)).alias(id_col)
    )


def duplicate_invoice_lines(store: Store) -> DataFrame:
    """Line ids repeating a lower-id line of the same invoice and track, once per lower row."""
    out = repeated_ids(store.invoice_line, ["invoice_id", "track_id"], "invoice_line_id")
    return conform(out, "invoice_line_id bigint")


DUPLICATE_INVOICE_LINES_SQL = """
SELECT a.invoice_line_id FROM invoice_line a JOIN invoice_line b
  ON a.invoice_id = b.invoice_id AND a.track_id = b.track_id AND a.invoice_line_id > b.invoice_line_id
"""


def dedup_invoice_lines(store: Store) -> DataFrame:
    """Invoice lines with re-delivered rows and re-keyed items removed.

    Identical rows count once; per non-NULL (invoice_id, track_id) the lowest
    invoice_line_id stays with its own quantity; NULL-key lines all stay.
    """
    return conform(
        clean_lines(store.invoice_line),
        "invoice_line_id BIGINT, invoice_id BIGINT, track_id BIGINT, unit_price DECIMAL(12,2), quantity INT",
    )


DEDUP_INVOICE_LINES_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM invoice_line)
QUALIFY track_id IS NULL OR invoice_id IS NULL
     OR row_number() OVER (PARTITION BY invoice_id, track_id ORDER BY invoice_line_id) = 1
"""


def duplicate_playlists(store: Store) -> DataFrame:
    """Playlist ids whose exact name repeats a lower-id playlist's, once per lower copy."""
    return conform(repeated_ids(store.playlist, ["name"], "playlist_id"), "playlist_id bigint")


DUPLICATE_PLAYLISTS_SQL = """
SELECT a.playlist_id FROM playlist a JOIN playlist b ON a.name = b.name AND a.playlist_id > b.playlist_id
"""


def keep_lowest(df: DataFrame, key: F.Column, id_col: str) -> DataFrame:
    """Per non-NULL ``key`` keep the row with the lowest ``id_col``; keep every
    NULL-key row. A map-side-combined ``min`` over a struct led by the id."""
    cols = df.columns
    others = [c for c in cols if c != id_col]
    keyed = df.withColumn("_key", key)
    kept = (
        keyed.filter(F.col("_key").isNotNull())
        .groupBy("_key")
        .agg(F.min(F.struct(id_col, *others)).alias("_row"))
        .select(*[F.col(f"_row.{c}").alias(c) for c in cols])
    )
    return kept.unionByName(keyed.filter(F.col("_key").isNull()).select(*cols))


def dedup_playlists(store: Store) -> DataFrame:
    """One playlist per exact name (the lowest id), plus every unnamed playlist."""
    return conform(keep_lowest(store.playlist, F.col("name"), "playlist_id"), "playlist_id bigint, name string")


DEDUP_PLAYLISTS_SQL = """
SELECT playlist_id, name FROM playlist p
WHERE name IS NULL OR playlist_id = (SELECT MIN(playlist_id) FROM playlist q WHERE q.name = p.name)
"""


def dedup_playlists_folded(store: Store) -> DataFrame:
    """One playlist per name compared without case, accents or surrounding spaces.

    The lowest id of each folded name survives with its name as stored.
    """
    out = keep_lowest(store.playlist, fold_name("name"), "playlist_id")
    return conform(out, "playlist_id bigint, name string")


DEDUP_PLAYLISTS_FOLDED_SQL = """
WITH f AS (SELECT playlist_id, name, strip_accents(lower(trim(name))) AS k FROM playlist)
SELECT playlist_id, name FROM f
WHERE name IS NULL OR playlist_id = (SELECT MIN(playlist_id) FROM f g WHERE g.k = f.k)
"""


def null_audit_report(store: Store) -> DataFrame:
    """NULL count and share for every column of every store table.

    One aggregate pass per table counts rows and the NULLs of all its columns;
    the single result row is then turned into one row per column.
    """
    parts = []
    for table in STORE_TABLES:
        df = store.table(table)
        columns = df.columns
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"_n{i}") for i, c in enumerate(columns)],
        )
        cells = F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
                    for i, c in enumerate(columns)
                ]
            )
        ).alias("_cell")
        parts.append(
            counts.select(F.lit(table).alias("table_name"), F.col("_rows").alias("rows"), cells).select(
                "table_name", "_cell.column_name", "rows", "_cell.nulls"
            )
        )
    out = reduce(DataFrame.unionByName, parts).withColumn(
        "null_share", F.when(F.col("rows") > 0, F.col("nulls") / F.col("rows").cast("double"))
    )
    return conform(
        out, "table_name string, column_name string, rows bigint, nulls bigint, null_share double"
    )


NULL_AUDIT_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, COUNT(*)::BIGINT AS rows, "
    f"COUNT(*) FILTER (WHERE {field.name} IS NULL)::BIGINT AS nulls, "
    f"(COUNT(*) FILTER (WHERE {field.name} IS NULL))::DOUBLE / NULLIF(COUNT(*), 0) AS null_share "
    f"FROM {table}"
    for table in STORE_TABLES
    for field in schema_of(table).fields
)

# The store's references: (child table, child column, parent table, parent column).
RELATIONS = [
    ("invoice_line", "invoice_id", "invoice", "invoice_id"),
    ("invoice_line", "track_id", "track", "track_id"),
    ("invoice", "customer_id", "store_customer", "customer_id"),
    ("track", "album_id", "album", "album_id"),
    ("track", "genre_id", "genre", "genre_id"),
    ("album", "artist_id", "artist", "artist_id"),
    ("employee", "reports_to", "employee", "employee_id"),
]


def referential_integrity_report(store: Store) -> DataFrame:
    """Per relation: child rows, NULL references, dangling rows and dangling keys.

    The child's references are first counted per distinct value (combined
    map-side), so the anti-join against the parent keys moves one row per
    referenced value, however often a hot value is used.
    """
    parts = []
    for child, ref, parent, key in RELATIONS:
        refs = store.table(child).groupBy(F.col(ref).alias("_ref")).agg(F.count(F.lit(1)).alias("_n"))
        keys = store.table(parent).select(F.col(key).alias("_ref")).filter(F.col("_ref").isNotNull())
        dangling = refs.filter(F.col("_ref").isNotNull()).join(keys.distinct(), "_ref", "left_anti")
        totals = refs.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("child_rows"),
            F.coalesce(F.sum(F.when(F.col("_ref").isNull(), F.col("_n"))), F.lit(0)).alias("null_refs"),
        )
        lost = dangling.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("dangling"), F.count(F.lit(1)).alias("dangling_keys")
        )
        parts.append(
            totals.withColumn("dangling", lost.select("dangling").scalar())
            .withColumn("dangling_keys", lost.select("dangling_keys").scalar())
            .withColumn("relation", F.lit(f"{child}.{ref}"))
        )
    out = reduce(DataFrame.unionByName, parts)
    return conform(
        out, "relation string, child_rows bigint, null_refs bigint, dangling bigint, dangling_keys bigint"
    )


REFERENTIAL_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}.{ref}' AS relation, COUNT(*)::BIGINT AS child_rows, "
    f"COUNT(*) FILTER (WHERE c.{ref} IS NULL)::BIGINT AS null_refs, "
    f"COUNT(*) FILTER (WHERE c.{ref} IS NOT NULL AND c.{ref} NOT IN (SELECT {key} FROM {parent} "
    f"WHERE {key} IS NOT NULL))::BIGINT AS dangling, "
    f"COUNT(DISTINCT c.{ref}) FILTER (WHERE c.{ref} NOT IN (SELECT {key} FROM {parent} "
    f"WHERE {key} IS NOT NULL))::BIGINT AS dangling_keys FROM {child} c"
    for child, ref, parent, key in RELATIONS
)


def invoice_total_reconciliation(store: Store) -> DataFrame:
    """Invoices whose header total differs from the sum of their cleaned lines.

    Lines are summed per invoice before they meet the headers; an invoice
    without lines has line_total 0.00. Lines naming no invoice are ignored.
    """
    per = store_lines(store).groupBy("invoice_id").agg(
        F.sum(line_revenue()).alias("line_total"), F.count(F.lit(1)).alias("line_count")
    )
    zero = F.lit(0).cast("decimal(22,2)")
    out = (
        store.invoice.select("invoice_id", "customer_id", "total")
        .join(per, "invoice_id", "left")
        .withColumn("line_total", F.coalesce("line_total", zero))
        .withColumn("line_count", F.coalesce("line_count", F.lit(0)))
        .filter(F.col("total") != F.col("line_total"))
        .withColumn("difference", F.col("total") - F.col("line_total"))
    )
    return conform(
        out,
        "invoice_id bigint, customer_id bigint, total decimal(12,2), line_total decimal(22,2), "
        "difference decimal(23,2), line_count bigint",
    )


INVOICE_TOTAL_RECONCILIATION_SQL = WITH_CLEAN + """,
per AS (
  SELECT invoice_id, SUM(unit_price * quantity) AS line_total, COUNT(*) AS line_count
  FROM clean_lines GROUP BY invoice_id
)
SELECT i.invoice_id, i.customer_id, i.total, COALESCE(p.line_total, 0)::DECIMAL(22,2) AS line_total,
       (i.total - COALESCE(p.line_total, 0))::DECIMAL(23,2) AS difference,
       COALESCE(p.line_count, 0)::BIGINT AS line_count
FROM invoice i LEFT JOIN per p ON i.invoice_id = p.invoice_id
WHERE i.total <> COALESCE(p.line_total, 0)
"""
