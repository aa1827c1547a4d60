"""Catalogue reports: best sellers, genre shares and ranks, per market.

Line revenue is ``unit_price x quantity`` of cleaned invoice lines. A market
is the set of customers whose stored country equals the given text exactly.
Every report pre-aggregates lines to track grain before joining the catalogue
(see :mod:`tuneledger.plans.frames`). Each report has its reference SQL beside
it (DuckDB dialect over the raw tables), which the tests compare it with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tuneledger.functions.columns import cents, half_up_div
from tuneledger.plans.frames import (
    conform,
    dense_rank_desc,
    invoice_customers,
    known_invoices,
    lines_in,
    rank_first,
    store_lines,
    track_sales,
    with_album,
    with_genre,
)
from tuneledger.sources.store import Store

# Cleaned invoice lines, as every catalogue report defines them.
CLEAN_LINES_SQL = """
clean_lines AS (
  SELECT * FROM (SELECT DISTINCT * FROM invoice_line)
  QUALIFY track_id IS NULL OR invoice_id IS NULL
       OR row_number() OVER (PARTITION BY invoice_id, track_id ORDER BY invoice_line_id) = 1
)"""

WITH_CLEAN = "WITH" + CLEAN_LINES_SQL


def _genre_totals(store: Store, country: str) -> DataFrame:
    lines = lines_in(store, known_invoices(store, country))
    per_genre = with_genre(track_sales(lines), store)
    return per_genre.groupBy("genre_id", "genre_name").agg(F.sum("revenue").alias("total_sales"))


def top_tracks(store: Store, billing_country: str = "USA", n: int = 10) -> DataFrame:
    """The n tracks with the most units billed to one country.

    A line counts when its invoice is billed to the country (exact text), and
    its invoice, customer, track, album, artist and genre all exist. Ties go
    to the lower track id. Returns track_id, track_name, total_sold,
    genre_name, artist_name, artist_id.
    """
    invoices = known_invoices(store).filter(F.col("billing_country") == F.lit(billing_country))
    sold = track_sales(lines_in(store, invoices))
    tracks = store.track.select("track_id", F.col("name").alias("track_name"), "album_id", "genre_id")
    albums = store.album.select("album_id", "artist_id")
    artists = store.artist.select("artist_id", F.col("name").alias("artist_name"))
    genres = store.genre.select("genre_id", F.col("name").alias("genre_name"))
    ranked = (
        sold.join(tracks, "track_id")
        .join(albums, "album_id")
        .join(artists, "artist_id")
        .join(genres, "genre_id")
        .withColumnRenamed("units", "total_sold")
        .orderBy(F.col("total_sold").desc(), "track_id")
        .limit(n)
    )
    return conform(
        ranked,
        "track_id bigint, track_name string, total_sold bigint, genre_name string, "
        "artist_name string, artist_id bigint",
    )


def genre_sales_share(store: Store, country: str = "USA") -> DataFrame:
    """Line revenue per genre in one market and its share of the market total.

    sales_percentage = 100 x genre revenue / market revenue, rounded half away
    from zero to 2 decimals (NULL when the market total is 0). The market total
    is a window over one row per genre.
    """
    per_genre = _genre_totals(store, country)
    shares = per_genre.withColumn("_market", F.sum("total_sales").over(Window.partitionBy()))
    shares = shares.withColumn(
        "sales_percentage", half_up_div(f"{cents('total_sales')} * 100", cents("_market"), 2)
    )
    return conform(
        shares,
        "genre_id bigint, genre_name string, total_sales decimal(22,2), sales_percentage decimal(10,2)",
    )


GENRE_SALES_SHARE_SQL = WITH_CLEAN + """,
per_genre AS (
  SELECT g.genre_id, g.name AS genre_name, SUM(l.unit_price * l.quantity) AS total_sales
  FROM clean_lines l
  JOIN invoice i ON l.invoice_id = i.invoice_id
  JOIN store_customer c ON i.customer_id = c.customer_id
  JOIN track t ON l.track_id = t.track_id
  JOIN genre g ON t.genre_id = g.genre_id
  WHERE c.country = 'USA'
  GROUP BY g.genre_id, g.name
)
SELECT genre_id, genre_name, total_sales::DECIMAL(22,2) AS total_sales,
       CASE WHEN SUM(total_sales) OVER () = 0 THEN NULL
            ELSE ((CAST(total_sales * 1000000 AS HUGEINT) * 2 + CAST(SUM(total_sales) OVER () * 100 AS HUGEINT))
                  // (2 * CAST(SUM(total_sales) OVER () * 100 AS HUGEINT)) / 100)::DECIMAL(10,2)
       END AS sales_percentage
FROM per_genre
"""


def genre_dense_rank(store: Store, country: str = "USA") -> DataFrame:
    """Genres ranked by market line revenue; ties share a rank, no gaps."""
    ranked = dense_rank_desc(_genre_totals(store, country), "total_sales", "genre_rank")
    return conform(
        ranked, "genre_id bigint, genre_name string, total_sales decimal(22,2), genre_rank int"
    )


GENRE_DENSE_RANK_SQL = WITH_CLEAN + """,
per_genre AS (
  SELECT g.genre_id, g.name AS genre_name, SUM(l.unit_price * l.quantity) AS total_sales
  FROM clean_lines l
  JOIN invoice i ON l.invoice_id = i.invoice_id
  JOIN store_customer c ON i.customer_id = c.customer_id
  JOIN track t ON l.track_id = t.track_id
  JOIN genre g ON t.genre_id = g.genre_id
  WHERE c.country = 'USA'
  GROUP BY g.genre_id, g.name
)
SELECT genre_id, genre_name, total_sales::DECIMAL(22,2) AS total_sales,
       DENSE_RANK() OVER (ORDER BY total_sales DESC)::INTEGER AS genre_rank
FROM per_genre
"""


def genre_rank(store: Store, country: str = "USA") -> DataFrame:
    """Genres ranked by market line revenue; ties share a rank, gaps follow.

    Genre is a fixed, small dimension, so one window over its rows is cheap.
    """
    spec = Window.orderBy(F.col("total_sales").desc())
    ranked = _genre_totals(store, country).withColumn("genre_rank", F.rank().over(spec))
    return conform(
        ranked, "genre_id bigint, genre_name string, total_sales decimal(22,2), genre_rank int"
    )


GENRE_RANK_SQL = GENRE_DENSE_RANK_SQL.replace("DENSE_RANK()", "RANK()")


def artist_dense_rank(store: Store, country: str = "USA") -> DataFrame:
    """Artists ranked densely by market line revenue; genre plays no part.

    Artists that share a name stay separate rows.
    """
    lines = lines_in(store, known_invoices(store, country))
    artists = store.artist.select("artist_id", F.col("name").alias("artist_name"))
    per_artist = (
        with_album(track_sales(lines), store)
        .join(artists, "artist_id")
        .groupBy("artist_id", "artist_name")
        .agg(F.sum("revenue").alias("total_sales"))
    )
    ranked = dense_rank_desc(per_artist, "total_sales", "artist_rank")
    return conform(
        ranked, "artist_id bigint, artist_name string, total_sales decimal(22,2), artist_rank int"
    )


ARTIST_DENSE_RANK_SQL = WITH_CLEAN + """,
per_artist AS (
  SELECT ar.artist_id, ar.name AS artist_name, SUM(l.unit_price * l.quantity) AS total_sales
  FROM clean_lines l
  JOIN invoice i ON l.invoice_id = i.invoice_id
  JOIN store_customer c ON i.customer_id = c.customer_id
  JOIN track t ON l.track_id = t.track_id
  JOIN album al ON t.album_id = al.album_id
  JOIN artist ar ON al.artist_id = ar.artist_id
  WHERE c.country = 'USA'
  GROUP BY ar.artist_id, ar.name
)
SELECT artist_id, artist_name, total_sales::DECIMAL(22,2) AS total_sales,
       DENSE_RANK() OVER (ORDER BY total_sales DESC)::INTEGER AS artist_rank
FROM per_artist
"""


def album_genre_rank(store: Store, country: str = "USA") -> DataFrame:
    """Every (genre, album) pair in one dense ranking by market line revenue.

    An album whose tracks span two genres appears once per genre.
    """
    lines = lines_in(store, known_invoices(store, country))
    tracks = store.track.select("track_id", "album_id", "genre_id").filter(
        F.col("album_id").isNotNull() & F.col("genre_id").isNotNull()
    )
    albums = store.album.select("album_id", "title")
    genres = store.genre.select("genre_id", F.col("name").alias("genre_name"))
    pairs = (
        track_sales(lines)
        .join(tracks, "track_id")
        .join(albums, "album_id")
        .join(genres, "genre_id")
        .groupBy("genre_id", "genre_name", "album_id", "title")
        .agg(F.sum("revenue").alias("total_genre_sales"))
    )
    ranked = dense_rank_desc(pairs, "total_genre_sales", "genre_rank")
    return conform(
        ranked,
        "genre_id bigint, genre_name string, album_id bigint, title string, "
        "total_genre_sales decimal(22,2), genre_rank int",
    )


ALBUM_GENRE_RANK_SQL = WITH_CLEAN + """,
pairs AS (
  SELECT g.genre_id, g.name AS genre_name, al.album_id, al.title,
         SUM(l.unit_price * l.quantity) AS total_genre_sales
  FROM clean_lines l
  JOIN invoice i ON l.invoice_id = i.invoice_id
  JOIN store_customer c ON i.customer_id = c.customer_id
  JOIN track t ON l.track_id = t.track_id
  JOIN album al ON t.album_id = al.album_id
  JOIN genre g ON t.genre_id = g.genre_id
  WHERE c.country = 'USA'
  GROUP BY g.genre_id, g.name, al.album_id, al.title
)
SELECT genre_id, genre_name, album_id, title, total_genre_sales::DECIMAL(22,2) AS total_genre_sales,
       DENSE_RANK() OVER (ORDER BY total_genre_sales DESC)::INTEGER AS genre_rank
FROM pairs
"""


def _lines_with_country(store: Store) -> DataFrame:
    """Cleaned lines of invoices whose customer exists, with the customer's country."""
    invoices = invoice_customers(store).join(
        store.store_customer.select("customer_id", "country"), "customer_id"
    )
    return lines_in(store, invoices).join(invoices.select("invoice_id", "country"), "invoice_id")


def genre_units_abroad(store: Store, home: str = "USA") -> DataFrame:
    """Units per genre and customer country, for every country but the home market.

    Countries compare as exact text, so 'usa' or 'USA ' count as foreign
    countries; a NULL country is left out.
    """
    invoices = invoice_customers(store).join(
        store.store_customer.select("customer_id", "country").filter(
            F.col("country").isNotNull() & (F.col("country") != F.lit(home))
        ),
        "customer_id",
    )
    lines = lines_in(store, invoices).join(invoices.select("invoice_id", "country"), "invoice_id")
    per = (
        with_genre(track_sales(lines, "country"), store)
        .groupBy("genre_id", "genre_name", "country")
        .agg(F.sum("units").alias("quantity_sold"))
    )
    return conform(per, "genre_id bigint, genre_name string, country string, quantity_sold bigint")


GENRE_UNITS_ABROAD_SQL = WITH_CLEAN + """
SELECT g.genre_id, g.name AS genre_name, c.country, SUM(l.quantity)::BIGINT AS quantity_sold
FROM clean_lines l
JOIN invoice i ON l.invoice_id = i.invoice_id
JOIN store_customer c ON i.customer_id = c.customer_id
JOIN track t ON l.track_id = t.track_id
JOIN genre g ON t.genre_id = g.genre_id
WHERE c.country <> 'USA'
GROUP BY g.genre_id, g.name, c.country
"""


def track_popularity(store: Store) -> DataFrame:
    """Line counts per (genre, album title, track name, artist), densely ranked.

    Groups are by names, so equally named tracks of one album merge; the track
    name is not shown, so identical output rows can occur and each counts.
    """
    lines = lines_in(store, known_invoices(store))
    per_track = lines.groupBy("track_id").agg(F.count(F.lit(1)).alias("purchase"))
    tracks = store.track.select("track_id", F.col("name").alias("track_name"), "album_id", "genre_id")
    albums = store.album.select("album_id", F.col("title").alias("album_name"), "artist_id")
    artists = store.artist.select("artist_id", F.col("name").alias("artist_name"))
    genres = store.genre.select("genre_id", F.col("name").alias("genre_name"))
    groups = (
        per_track.join(tracks, "track_id")
        .join(albums, "album_id")
        .join(artists, "artist_id")
        .join(genres, "genre_id")
        .groupBy("genre_name", "album_name", "track_name", "artist_name")
        .agg(F.sum("purchase").alias("purchase"))
    )
    ranked = dense_rank_desc(groups, "purchase", "ranking")
    return conform(
        ranked,
        "genre_name string, album_name string, artist_name string, purchase bigint, ranking int",
    )


def album_promotion_picks(
    store: Store, country: str = "USA", n: int = 3, candidates: DataFrame | None = None
) -> DataFrame:
    """The n albums to promote in a market.

    Albums are ordered by the market revenue of their best-selling genre, then
    by their own market revenue, then by id. Only genres that exist count.
    Every album is a candidate, sold or not; ``candidates`` (a frame with album_id) narrows them, e.g. to one
    label's albums.
    """
    invoices = invoice_customers(store, country)
    sold = track_sales(lines_in(store, invoices)).select("track_id", "revenue")
    tracks = store.track.select("track_id", "album_id", "genre_id")
    sold_tracks = sold.join(tracks, "track_id")
    genre_revenue = (
        sold_tracks.filter(F.col("genre_id").isNotNull())
        .groupBy("genre_id")
        .agg(F.sum("revenue").alias("genre_revenue"))
    )
    album_revenue = (
        sold_tracks.filter(F.col("album_id").isNotNull())
        .groupBy("album_id")
        .agg(F.sum("revenue").alias("album_revenue"))
    )
    album_genres = (
        tracks.filter(F.col("album_id").isNotNull())
        .select("album_id", "genre_id")
        .distinct()
        .join(store.genre.select("genre_id"), "genre_id", "left_semi")
        .join(genre_revenue, "genre_id", "left")
        .withColumn("genre_revenue", F.coalesce("genre_revenue", F.lit(0).cast("decimal(22,2)")))
    )
    best = album_genres.groupBy("album_id").agg(
        F.min(F.struct(-F.col("genre_revenue"), F.col("genre_id"))).alias("_best")
    )
    albums = store.album.select("album_id", "title")
    if candidates is not None:
        albums = albums.join(candidates.select("album_id"), "album_id", "left_semi")
    zero = F.lit(0).cast("decimal(22,2)")
    ranked = (
        albums.join(best, "album_id", "left")
        .join(album_revenue, "album_id", "left")
        .select(
            "album_id",
            "title",
            F.col("_best.genre_id").alias("best_genre_id"),
            F.coalesce(-F.col("_best.col1"), zero).alias("best_genre_revenue"),
            F.coalesce("album_revenue", zero).alias("album_revenue"),
        )
        .orderBy(F.col("best_genre_revenue").desc(), F.col("album_revenue").desc(), "album_id")
        .limit(n)
    )
    picks = rank_first(
        ranked,
        [F.col("best_genre_revenue").desc(), F.col("album_revenue").desc(), F.col("album_id")],
        "pick_rank",
    )
    return conform(
        picks,
        "pick_rank int, album_id bigint, title string, best_genre_id bigint, "
        "best_genre_revenue decimal(22,2), album_revenue decimal(22,2)",
    )


ALBUM_PROMOTION_PICKS_SQL = WITH_CLEAN + """,
market AS (
  SELECT l.track_id, l.unit_price * l.quantity AS revenue
  FROM clean_lines l
  JOIN invoice i ON l.invoice_id = i.invoice_id
  JOIN store_customer c ON i.customer_id = c.customer_id
  JOIN track t ON l.track_id = t.track_id
  WHERE c.country = 'USA'
),
genre_revenue AS (
  SELECT t.genre_id, SUM(m.revenue) AS genre_revenue
  FROM market m JOIN track t ON m.track_id = t.track_id
  WHERE t.genre_id IS NOT NULL GROUP BY t.genre_id
),
album_revenue AS (
  SELECT t.album_id, SUM(m.revenue) AS album_revenue
  FROM market m JOIN track t ON m.track_id = t.track_id
  WHERE t.album_id IS NOT NULL GROUP BY t.album_id
),
album_genres AS (
  SELECT DISTINCT t.album_id, t.genre_id, COALESCE(gr.genre_revenue, 0) AS genre_revenue
  FROM track t LEFT JOIN genre_revenue gr ON t.genre_id = gr.genre_id
  WHERE t.album_id IS NOT NULL AND t.genre_id IN (SELECT genre_id FROM genre)
),
best AS (
  SELECT album_id, genre_id AS best_genre_id, genre_revenue AS best_genre_revenue
  FROM album_genres
  QUALIFY row_number() OVER (PARTITION BY album_id ORDER BY genre_revenue DESC, genre_id) = 1
)
SELECT row_number() OVER (ORDER BY COALESCE(b.best_genre_revenue, 0) DESC,
                                   COALESCE(ar.album_revenue, 0) DESC, a.album_id)::INTEGER AS pick_rank,
       a.album_id, a.title, b.best_genre_id,
       COALESCE(b.best_genre_revenue, 0)::DECIMAL(22,2) AS best_genre_revenue,
       COALESCE(ar.album_revenue, 0)::DECIMAL(22,2) AS album_revenue
FROM album a
LEFT JOIN best b ON a.album_id = b.album_id
LEFT JOIN album_revenue ar ON a.album_id = ar.album_id
ORDER BY pick_rank
LIMIT 3
"""


def top_artists_per_country(store: Store, n: int = 3) -> DataFrame:
    """The n best-selling artists by line revenue in each customer country.

    Countries are stored text, NULL its own group; ties go to the lower artist
    id. Spark limits each group before its shuffle (a window group limit).
    """
    per_track = track_sales(_lines_with_country(store), "country")
    artists = store.artist.select("artist_id", F.col("name").alias("artist_name"))
    per_artist = (
        with_album(per_track, store)
        .join(artists, "artist_id")
        .groupBy("country", "artist_id", "artist_name")
        .agg(F.sum("revenue").alias("total_sales"))
    )
    ranked = rank_first(
        per_artist, [F.col("total_sales").desc(), F.col("artist_id")], "artist_rank", "country"
    ).filter(F.col("artist_rank") <= n)
    return conform(
        ranked,
        "country string, artist_rank int, artist_id bigint, artist_name string, total_sales decimal(22,2)",
    )


TOP_ARTISTS_PER_COUNTRY_SQL = WITH_CLEAN + """,
per_artist AS (
  SELECT c.country, ar.artist_id, ar.name AS artist_name, SUM(l.unit_price * l.quantity) AS total_sales
  FROM clean_lines l
  JOIN invoice i ON l.invoice_id = i.invoice_id
  JOIN store_customer c ON i.customer_id = c.customer_id
  JOIN track t ON l.track_id = t.track_id
  JOIN album al ON t.album_id = al.album_id
  JOIN artist ar ON al.artist_id = ar.artist_id
  GROUP BY c.country, ar.artist_id, ar.name
)
SELECT * FROM (
  SELECT country,
         row_number() OVER (PARTITION BY country ORDER BY total_sales DESC, artist_id)::INTEGER AS artist_rank,
         artist_id, artist_name, total_sales::DECIMAL(22,2) AS total_sales
  FROM per_artist
) WHERE artist_rank <= 3
"""


def genre_share_by_country(store: Store) -> DataFrame:
    """Line revenue, share (percent, double) and dense rank of each genre per country."""
    per_genre = (
        with_genre(track_sales(_lines_with_country(store), "country"), store)
        .groupBy("country", "genre_id", "genre_name")
        .agg(F.sum("revenue").alias("total_sales"))
    )
    country_total = F.sum("total_sales").over(Window.partitionBy("country")).cast("double")
    shares = per_genre.withColumn(
        "sales_share",
        F.when(country_total == 0, None).otherwise(
            F.col("total_sales").cast("double") * 100.0 / country_total
        ),
    )
    ranked = dense_rank_desc(shares, "total_sales", "genre_rank", "country")
    return conform(
        ranked,
        "country string, genre_id bigint, genre_name string, total_sales decimal(22,2), "
        "sales_share double, genre_rank int",
    )


GENRE_SHARE_BY_COUNTRY_SQL = WITH_CLEAN + """,
per_genre AS (
  SELECT c.country, g.genre_id, g.name AS genre_name, SUM(l.unit_price * l.quantity) AS total_sales
  FROM clean_lines l
  JOIN invoice i ON l.invoice_id = i.invoice_id
  JOIN store_customer c ON i.customer_id = c.customer_id
  JOIN track t ON l.track_id = t.track_id
  JOIN genre g ON t.genre_id = g.genre_id
  GROUP BY c.country, g.genre_id, g.name
)
SELECT country, genre_id, genre_name, total_sales::DECIMAL(22,2) AS total_sales,
       CASE WHEN SUM(total_sales) OVER (PARTITION BY country) = 0 THEN NULL
            ELSE total_sales::DOUBLE * 100.0 / (SUM(total_sales) OVER (PARTITION BY country))::DOUBLE
       END AS sales_share,
       DENSE_RANK() OVER (PARTITION BY country ORDER BY total_sales DESC)::INTEGER AS genre_rank
FROM per_genre
"""


def yearly_genre_trend(store: Store) -> DataFrame:
    """Units and line revenue per genre and calendar year, densely ranked per year."""
    invoices = known_invoices(store).select(
        "invoice_id", F.year("invoice_date").alias("year")
    )
    lines = lines_in(store, invoices).join(invoices, "invoice_id")
    per = (
        with_genre(track_sales(lines, "year"), store)
        .groupBy("year", "genre_id", "genre_name")
        .agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    )
    ranked = dense_rank_desc(per, "revenue", "year_rank", "year")
    return conform(
        ranked,
        "year int, genre_id bigint, genre_name string, units bigint, revenue decimal(22,2), year_rank int",
    )


YEARLY_GENRE_TREND_SQL = WITH_CLEAN + """,
per AS (
  SELECT year(i.invoice_date) AS year, g.genre_id, g.name AS genre_name,
         SUM(l.quantity) AS units, SUM(l.unit_price * l.quantity) AS revenue
  FROM clean_lines l
  JOIN invoice i ON l.invoice_id = i.invoice_id
  JOIN store_customer c ON i.customer_id = c.customer_id
  JOIN track t ON l.track_id = t.track_id
  JOIN genre g ON t.genre_id = g.genre_id
  GROUP BY 1, 2, 3
)
SELECT year::INTEGER AS year, genre_id, genre_name, units::BIGINT AS units,
       revenue::DECIMAL(22,2) AS revenue,
       DENSE_RANK() OVER (PARTITION BY year ORDER BY revenue DESC)::INTEGER AS year_rank
FROM per
"""


def genre_market_comparison(store: Store, home: str = "USA") -> DataFrame:
    """Per genre: units, unit share and dense rank at home and abroad.

    Lines of customers with a NULL country are left out; 'home' is the exact
    text ``home``, everything else is abroad. Shares are percentages of the
    side's units (NULL when that side sold nothing); genre is a small, fixed
    dimension, so the side totals and ranks are windows over its rows.
    """
    invoices = invoice_customers(store).join(
        store.store_customer.select(
            "customer_id", (F.col("country") == F.lit(home)).alias("is_home")
        ).filter(F.col("is_home").isNotNull()),
        "customer_id",
    )
    lines = lines_in(store, invoices).join(invoices.select("invoice_id", "is_home"), "invoice_id")
    per = (
        with_genre(track_sales(lines, "is_home"), store)
        .groupBy("genre_id", "genre_name")
        .agg(
            F.sum(F.when(F.col("is_home"), F.col("units")).otherwise(0)).alias("home_units"),
            F.sum(F.when(~F.col("is_home"), F.col("units")).otherwise(0)).alias("abroad_units"),
        )
    )
    every = Window.partitionBy()
    home_total = F.sum("home_units").over(every).cast("double")
    abroad_total = F.sum("abroad_units").over(every).cast("double")
    out = (
        per.withColumn(
            "home_share",
            F.when(home_total == 0, None).otherwise(100.0 * F.col("home_units") / home_total),
        )
        .withColumn(
            "abroad_share",
            F.when(abroad_total == 0, None).otherwise(100.0 * F.col("abroad_units") / abroad_total),
        )
        .withColumn("home_rank", F.dense_rank().over(Window.orderBy(F.col("home_units").desc())))
        .withColumn(
            "abroad_rank", F.dense_rank().over(Window.orderBy(F.col("abroad_units").desc()))
        )
        .withColumn("share_diff", F.col("home_share") - F.col("abroad_share"))
    )
    return conform(
        out,
        "genre_id bigint, genre_name string, home_units bigint, abroad_units bigint, "
        "home_share double, abroad_share double, home_rank int, abroad_rank int, share_diff double",
    )


GENRE_MARKET_COMPARISON_SQL = WITH_CLEAN + """,
per AS (
  SELECT g.genre_id, g.name AS genre_name,
         SUM(CASE WHEN c.country = 'USA' THEN l.quantity ELSE 0 END) AS home_units,
         SUM(CASE WHEN c.country <> 'USA' THEN l.quantity ELSE 0 END) AS abroad_units
  FROM clean_lines l
  JOIN invoice i ON l.invoice_id = i.invoice_id
  JOIN store_customer c ON i.customer_id = c.customer_id
  JOIN track t ON l.track_id = t.track_id
  JOIN genre g ON t.genre_id = g.genre_id
  WHERE c.country IS NOT NULL
  GROUP BY g.genre_id, g.name
)
SELECT genre_id, genre_name, home_units::BIGINT AS home_units, abroad_units::BIGINT AS abroad_units,
       CASE WHEN SUM(home_units) OVER () = 0 THEN NULL
            ELSE 100.0 * home_units::DOUBLE / (SUM(home_units) OVER ())::DOUBLE END AS home_share,
       CASE WHEN SUM(abroad_units) OVER () = 0 THEN NULL
            ELSE 100.0 * abroad_units::DOUBLE / (SUM(abroad_units) OVER ())::DOUBLE END AS abroad_share,
       DENSE_RANK() OVER (ORDER BY home_units DESC)::INTEGER AS home_rank,
       DENSE_RANK() OVER (ORDER BY abroad_units DESC)::INTEGER AS abroad_rank,
       (CASE WHEN SUM(home_units) OVER () = 0 THEN NULL
             ELSE 100.0 * home_units::DOUBLE / (SUM(home_units) OVER ())::DOUBLE END)
     - (CASE WHEN SUM(abroad_units) OVER () = 0 THEN NULL
             ELSE 100.0 * abroad_units::DOUBLE / (SUM(abroad_units) OVER ())::DOUBLE END) AS share_diff
FROM per
"""


def album_sales_summary(store: Store) -> DataFrame:
    """Units, line revenue, buyers, invoices and distinct tracks sold per album."""
    invoices = invoice_customers(store)
    lines = lines_in(store, invoices).join(invoices, "invoice_id")
    tracks = store.track.select("track_id", "album_id").filter(F.col("album_id").isNotNull())
    albums = store.album.select("album_id", "title")
    per = (
        lines.join(tracks, "track_id")
        .join(albums, "album_id")
        .groupBy("album_id", "title")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum("revenue").alias("revenue"),
            F.countDistinct("customer_id").alias("buyers"),
            F.countDistinct("invoice_id").alias("invoices"),
            F.countDistinct("track_id").alias("tracks_sold"),
        )
    )
    return conform(
        per,
        "album_id bigint, title string, units bigint, revenue decimal(22,2), buyers bigint, "
        "invoices bigint, tracks_sold bigint",
    )


ALBUM_SALES_SUMMARY_SQL = WITH_CLEAN + """
SELECT al.album_id, al.title, SUM(l.quantity)::BIGINT AS units,
       SUM(l.unit_price * l.quantity)::DECIMAL(22,2) AS revenue,
       COUNT(DISTINCT i.customer_id)::BIGINT AS buyers,
       COUNT(DISTINCT i.invoice_id)::BIGINT AS invoices,
       COUNT(DISTINCT l.track_id)::BIGINT AS tracks_sold
FROM clean_lines l
JOIN invoice i ON l.invoice_id = i.invoice_id
JOIN store_customer c ON i.customer_id = c.customer_id
JOIN track t ON l.track_id = t.track_id
JOIN album al ON t.album_id = al.album_id
GROUP BY al.album_id, al.title
"""


def unsold_tracks(store: Store) -> DataFrame:
    """Tracks named by no invoice line (a line of quantity 0 still counts as sold).

    The lines' track ids are made distinct map-side before the anti-join, so
    only one row per sold track is shuffled.
    """
    sold = store.invoice_line.select("track_id").filter(F.col("track_id").isNotNull()).distinct()
    unsold = store.track.join(sold, "track_id", "left_anti")
    return conform(unsold, "track_id bigint, name string, album_id bigint, genre_id bigint")


UNSOLD_TRACKS_SQL = """
SELECT track_id, name, album_id, genre_id FROM track t
WHERE NOT EXISTS (SELECT 1 FROM invoice_line l WHERE l.track_id = t.track_id)
"""


def top_tracks_by_country(store: Store, n: int = 10) -> DataFrame:
    """The n best-selling tracks by units for every billing country.

    Lines count when their invoice and track exist and the invoice has a
    billing country (exact text). Ties go to the lower track id.
    """
    invoices = store.invoice.select("invoice_id", "billing_country").filter(
        F.col("billing_country").isNotNull()
    )
    lines = store_lines(store).join(invoices, "invoice_id")
    per = lines.groupBy("billing_country", "track_id").agg(F.sum("quantity").alias("units"))
    tracks = store.track.select("track_id", F.col("name").alias("track_name"))
    # Keep only existing tracks before ranking: a dangling id must not take a place.
    ranked = rank_first(
        per.join(tracks, "track_id"),
        [F.col("units").desc(), F.col("track_id")],
        "track_rank",
        "billing_country",
    ).filter(F.col("track_rank") <= n)
    return conform(
        ranked,
        "billing_country string, track_rank int, track_id bigint, track_name string, units bigint",
    )


TOP_TRACKS_BY_COUNTRY_SQL = WITH_CLEAN + """,
per AS (
  SELECT i.billing_country, t.track_id, t.name AS track_name, SUM(l.quantity) AS units
  FROM clean_lines l
  JOIN invoice i ON l.invoice_id = i.invoice_id
  JOIN track t ON l.track_id = t.track_id
  WHERE i.billing_country IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT * FROM (
  SELECT billing_country,
         row_number() OVER (PARTITION BY billing_country ORDER BY units DESC, track_id)::INTEGER AS track_rank,
         track_id, track_name, units::BIGINT AS units
  FROM per
) WHERE track_rank <= 10
"""
