"""Customer reports: demographics, revenue by place, best customers, habits.

Header revenue is the sum of ``invoice.total``; only invoices whose customer
exists count unless a report says otherwise. Invoices are aggregated to one
row per customer before they meet the customer table, so the join and every
location grouping work on customer-grain rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tuneledger.functions.columns import AsOf, as_of_date, full_name, half_up_mean, month_start
from tuneledger.plans.frames import (
    conform,
    dealt_by,
    invoice_customers,
    known_invoices,
    lines_in,
    rank_first,
    running_order,
    with_previous,
)
from tuneledger.sources.store import Store

from tuneledger.operators.catalog import WITH_CLEAN


def sql_half_up(num: str, den: str, scale: int) -> str:
    """DuckDB text: exact ``num / den`` rounded half away from zero (integral inputs)."""
    n = f"(CAST({num} AS HUGEINT) * {10 ** scale})"
    d = f"CAST({den} AS HUGEINT)"
    return (
        f"(CASE WHEN {d} IS NULL OR {d} = 0 THEN NULL "
        f"WHEN {n} < 0 THEN -((2 * -{n} + {d}) // (2 * {d})) "
        f"ELSE (2 * {n} + {d}) // (2 * {d}) END)::DECIMAL(38,0) / {10 ** scale}"
    )


def sql_cents(expr: str) -> str:
    return f"CAST(({expr}) * 100 AS HUGEINT)"


def sql_buyer_mean(total: str, count: str) -> str:
    """DuckDB text: a buyer's mean total in units of 1e-20, rounded half up (as
    Spark's DECIMAL(38,20) division does)."""
    n = f"(CAST(({total}) * 100 AS HUGEINT) * CAST(1e18 AS HUGEINT))"
    return f"((2 * {n} + ({count})) // (2 * ({count})))"


def buyer_totals(store: Store) -> DataFrame:
    """One row per buyer: invoices, spend, first and last invoice_date.

    Only invoices whose customer exists. Invoices are added up before they meet
    the customers, so a customer who buys all the time costs no more than others.
    """
    return (
        store.invoice.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            F.sum("total").alias("spend"),
            F.min("invoice_date").alias("first_purchase"),
            F.max("invoice_date").alias("last_purchase"),
        )
        .join(store.store_customer.select("customer_id"), "customer_id", "left_semi")
    )


def customers_by_country(store: Store) -> DataFrame:
    """Customer count per stored country text; NULL is one group."""
    out = store.store_customer.groupBy("country").agg(F.count(F.lit(1)).alias("no_of_customers"))
    return conform(out, "country string, no_of_customers bigint")


CUSTOMERS_BY_COUNTRY_SQL = """
SELECT country, COUNT(*)::BIGINT AS no_of_customers FROM store_customer GROUP BY country
"""


def customers_by_state(store: Store) -> DataFrame:
    """Customer count per raw state across countries; NULL states shown as 'others'."""
    out = (
        store.store_customer.groupBy("state")
        .agg(F.count(F.lit(1)).alias("no_of_customers"))
        .withColumn("state", F.coalesce("state", F.lit("others")))
    )
    return conform(out, "state string, no_of_customers bigint")


CUSTOMERS_BY_STATE_SQL = """
SELECT COALESCE(state, 'others') AS state, COUNT(*)::BIGINT AS no_of_customers
FROM store_customer GROUP BY state
"""


def customers_by_city(store: Store) -> DataFrame:
    """Customer count per city name across countries (equal names merge)."""
    out = store.store_customer.groupBy("city").agg(F.count(F.lit(1)).alias("no_of_customers"))
    return conform(out, "city string, no_of_customers bigint")


CUSTOMERS_BY_CITY_SQL = """
SELECT city, COUNT(*)::BIGINT AS no_of_customers FROM store_customer GROUP BY city
"""


def _located_buyers(store: Store) -> DataFrame:
    customers = store.store_customer.select("customer_id", "country", "state", "city")
    return buyer_totals(store).join(customers, "customer_id")


def revenue_by_location(store: Store) -> DataFrame:
    """Header revenue and invoice count per customer (country, state, city).

    Grouped on the stored values; a NULL state is shown as 'N.A.' afterwards.
    """
    out = (
        _located_buyers(store)
        .groupBy("country", "state", "city")
        .agg(F.sum("spend").alias("total_sale"), F.sum("invoices").alias("invoices_no"))
        .withColumn("state", F.coalesce("state", F.lit("N.A.")))
    )
    return conform(
        out, "country string, state string, city string, total_sale decimal(22,2), invoices_no bigint"
    )


REVENUE_BY_LOCATION_SQL = """
SELECT c.country, COALESCE(c.state, 'N.A.') AS state, c.city,
       SUM(i.total)::DECIMAL(22,2) AS total_sale, COUNT(i.invoice_id)::BIGINT AS invoices_no
FROM invoice i JOIN store_customer c ON i.customer_id = c.customer_id
GROUP BY c.country, c.state, c.city
"""


def _named_buyers(store: Store) -> DataFrame:
    customers = store.store_customer.select(
        "customer_id", full_name().alias("customer_name"), "country"
    )
    return buyer_totals(store).join(customers, "customer_id")


def top_customers(store: Store, n: int = 5) -> DataFrame:
    """The n customers with the highest header revenue overall; ties by lower id."""
    out = (
        _named_buyers(store)
        .withColumnRenamed("spend", "total_revenue")
        .orderBy(F.col("total_revenue").desc(), "customer_id")
        .limit(n)
    )
    return conform(
        out, "customer_id bigint, customer_name string, country string, total_revenue decimal(22,2)"
    )


TOP_CUSTOMERS_SQL = """
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.country,
       SUM(i.total)::DECIMAL(22,2) AS total_revenue
FROM store_customer c JOIN invoice i ON c.customer_id = i.customer_id
GROUP BY c.customer_id, c.first_name, c.last_name, c.country
ORDER BY total_revenue DESC, c.customer_id
LIMIT 5
"""


def top_customers_per_country(store: Store, n: int = 5) -> DataFrame:
    """The n customers with the highest header revenue within each country.

    Ranked by revenue, then lower id; the per-country limit runs before the
    shuffle (a window group limit), so only n rows per task and country move.
    """
    ranked = rank_first(
        _named_buyers(store).withColumnRenamed("spend", "total_revenue"),
        [F.col("total_revenue").desc(), F.col("customer_id")],
        "customer_rank",
        "country",
    ).filter(F.col("customer_rank") <= n)
    return conform(
        ranked,
        "country string, customer_rank int, customer_id bigint, customer_name string, "
        "total_revenue decimal(22,2)",
    )


TOP_CUSTOMERS_PER_COUNTRY_SQL = """
SELECT * FROM (
  SELECT c.country,
         row_number() OVER (PARTITION BY c.country ORDER BY SUM(i.total) DESC, c.customer_id)::INTEGER
           AS customer_rank,
         c.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
         SUM(i.total)::DECIMAL(22,2) AS total_revenue
  FROM store_customer c JOIN invoice i ON c.customer_id = i.customer_id
  GROUP BY c.customer_id, c.first_name, c.last_name, c.country
) WHERE customer_rank <= 5
"""


def _buyers_lines(store: Store, invoices: DataFrame) -> DataFrame:
    """Cleaned lines of ``invoices`` with their customer_id, spread by buyer and track.

    Nearly every line is a group of its own there, so grouping needs as many tasks as cleaning.
    """
    lines = lines_in(store, invoices).join(invoices, "invoice_id").select("customer_id", "track_id", "quantity", "revenue")
    return dealt_by(lines, store.line_count, "customer_id", "track_id")


def _customer_track_units(store: Store) -> DataFrame:
    """Units per (customer, existing track) over cleaned lines of existing customers."""
    invoices = invoice_customers(store)
    per = _buyers_lines(store, invoices).groupBy("customer_id", "track_id").agg(F.sum("quantity").alias("units"))
    tracks = store.track.select("track_id", F.col("name").alias("track_name"))
    return per.join(tracks, "track_id")


def customer_track_pick(store: Store) -> DataFrame:
    """Per buyer, units over all their tracks beside the lowest-id track bought.

    The per-customer "top track" of the established report ranks tracks by the
    customer's grand total, which is the same for every track, so any track
    can come first; the lowest track id is the deterministic choice.
    """
    per = _customer_track_units(store).groupBy("customer_id").agg(
        F.min(F.struct("track_id", "track_name")).alias("_first"),
        F.sum("units").alias("total_sold"),
    )
    names = store.store_customer.select("customer_id", full_name().alias("customer_name"))
    out = per.join(names, "customer_id").select(
        "customer_id",
        "customer_name",
        F.col("_first.track_id").alias("track_id"),
        F.col("_first.track_name").alias("name"),
        "total_sold",
        F.lit(1).alias("track_rank"),
    )
    return conform(
        out,
        "customer_id bigint, customer_name string, track_id bigint, name string, "
        "total_sold bigint, track_rank int",
    )


CUSTOMER_TRACK_PICK_SQL = WITH_CLEAN + """,
counted AS (
  SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, t.track_id, t.name, l.quantity
  FROM clean_lines l
  JOIN invoice i ON l.invoice_id = i.invoice_id
  JOIN store_customer c ON i.customer_id = c.customer_id
  JOIN track t ON l.track_id = t.track_id
)
SELECT customer_id, customer_name, MIN(track_id) AS track_id,
       arg_min(name, track_id) AS name, SUM(quantity)::BIGINT AS total_sold, 1 AS track_rank
FROM counted GROUP BY customer_id, customer_name
"""


def purchases_per_year(store: Store) -> DataFrame:
    """Invoices per customer and calendar year; years without invoices are absent."""
    per = (
        known_invoices(store)
        .groupBy("customer_id", F.year("invoice_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("purchase_count"))
    )
    names = store.store_customer.select("customer_id", full_name().alias("customer_name"))
    return conform(
        per.join(names, "customer_id"),
        "customer_id bigint, customer_name string, year int, purchase_count bigint",
    )


PURCHASES_PER_YEAR_SQL = """
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
       year(i.invoice_date)::INTEGER AS year, COUNT(*)::BIGINT AS purchase_count
FROM store_customer c JOIN invoice i ON c.customer_id = i.customer_id
GROUP BY 1, 2, 3
"""


def avg_order_value(store: Store) -> DataFrame:
    """Mean invoice total per buyer, rounded half away from zero to 2 decimals."""
    out = _named_buyers(store).withColumn("avg_order_value", half_up_mean("spend", "invoices"))
    return conform(out, "customer_id bigint, customer_name string, avg_order_value decimal(16,2)")


AVG_ORDER_VALUE_SQL = f"""
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
       ({sql_half_up(sql_cents('SUM(i.total)'), 'COUNT(*) * 100', 2)})::DECIMAL(16,2) AS avg_order_value
FROM store_customer c JOIN invoice i ON c.customer_id = i.customer_id
GROUP BY c.customer_id, c.first_name, c.last_name
"""


def multi_genre_customers(store: Store, min_genres: int = 3) -> DataFrame:
    """Buyers whose cleaned lines cover at least ``min_genres`` distinct genres."""
    invoices = invoice_customers(store)
    tracks = store.track.select("track_id", "genre_id").filter(F.col("genre_id").isNotNull())
    genres = store.genre.select("genre_id")
    per = (
        _buyers_lines(store, invoices)
        .select("customer_id", "track_id")
        .distinct()
        .join(tracks, "track_id")
        .join(genres, "genre_id")
        .groupBy("customer_id")
        .agg(F.countDistinct("genre_id").alias("genre_count"))
        .filter(F.col("genre_count") >= min_genres)
    )
    names = store.store_customer.select("customer_id", full_name().alias("customer_name"))
    return conform(
        per.join(names, "customer_id"), "customer_id bigint, customer_name string, genre_count bigint"
    )


MULTI_GENRE_CUSTOMERS_SQL = WITH_CLEAN + """
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
       COUNT(DISTINCT g.genre_id)::BIGINT AS genre_count
FROM clean_lines l
JOIN invoice i ON l.invoice_id = i.invoice_id
JOIN store_customer c ON i.customer_id = c.customer_id
JOIN track t ON l.track_id = t.track_id
JOIN genre g ON t.genre_id = g.genre_id
GROUP BY c.customer_id, c.first_name, c.last_name
HAVING COUNT(DISTINCT g.genre_id) >= 3
"""


def top_track_per_customer(store: Store) -> DataFrame:
    """Each buyer's most-bought track by units; ties go to the lower track id."""
    best = _customer_track_units(store).groupBy("customer_id").agg(
        F.min(F.struct(-F.col("units"), F.col("track_id"), F.col("track_name"))).alias("_best")
    )
    names = store.store_customer.select("customer_id", full_name().alias("customer_name"))
    out = best.join(names, "customer_id").select(
        "customer_id",
        "customer_name",
        F.col("_best.track_id").alias("track_id"),
        F.col("_best.track_name").alias("track_name"),
        (-F.col("_best.col1")).alias("units"),
    )
    return conform(
        out, "customer_id bigint, customer_name string, track_id bigint, track_name string, units bigint"
    )


TOP_TRACK_PER_CUSTOMER_SQL = WITH_CLEAN + """,
per AS (
  SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, t.track_id,
         t.name AS track_name, SUM(l.quantity) AS units
  FROM clean_lines l
  JOIN invoice i ON l.invoice_id = i.invoice_id
  JOIN store_customer c ON i.customer_id = c.customer_id
  JOIN track t ON l.track_id = t.track_id
  GROUP BY 1, 2, 3, 4
)
SELECT customer_id, customer_name, track_id, track_name, units::BIGINT AS units FROM per
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY units DESC, track_id) = 1
"""


def regional_behaviour(store: Store) -> DataFrame:
    """Per location: buyers, invoices, spend, mean order value, invoices per buyer.

    A location is (country, state with NULL shown as 'N.A', city). The mean
    order value is the unweighted mean of each buyer's own mean invoice total;
    the buyer means are kept at 20 decimals so only the final value is rounded.
    """
    buyers = _located_buyers(store).withColumn(
        "buyer_mean",
        F.col("spend").cast("decimal(38,20)") / F.col("invoices").cast("decimal(20,0)"),
    )
    out = (
        buyers.withColumn("state", F.coalesce("state", F.lit("N.A")))
        .groupBy("country", "state", "city")
        .agg(
            F.count(F.lit(1)).alias("total_customers"),
            F.sum("invoices").alias("total_purchases"),
            F.sum("spend").alias("total_spending"),
            F.avg("buyer_mean").alias("_mean_of_means"),
        )
        .withColumn("avg_order_value", F.round("_mean_of_means", 2))
        .withColumn("avg_purchase_frequency", half_up_mean("total_purchases", "total_customers", money=False))
    )
    return conform(
        out,
        "country string, state string, city string, total_customers bigint, total_purchases bigint, "
        "total_spending decimal(22,2), avg_order_value decimal(16,2), avg_purchase_frequency decimal(16,2)",
    )


REGIONAL_BEHAVIOUR_SQL = f"""
WITH per AS (
  SELECT customer_id, COUNT(*) AS n, SUM(total) AS spend,
         {sql_buyer_mean('SUM(total)', 'COUNT(*)')} AS buyer_mean
  FROM invoice GROUP BY customer_id
)
SELECT c.country, COALESCE(c.state, 'N.A') AS state, c.city,
       COUNT(*)::BIGINT AS total_customers, SUM(p.n)::BIGINT AS total_purchases,
       SUM(p.spend)::DECIMAL(22,2) AS total_spending,
       ({sql_half_up('SUM(p.buyer_mean)', 'COUNT(*) * CAST(1e20 AS HUGEINT)', 2)})::DECIMAL(16,2)
         AS avg_order_value,
       ({sql_half_up('SUM(p.n)', 'COUNT(*)', 2)})::DECIMAL(16,2) AS avg_purchase_frequency
FROM store_customer c JOIN per p ON c.customer_id = p.customer_id
GROUP BY c.country, COALESCE(c.state, 'N.A'), c.city
"""


def country_spend_profile(store: Store) -> DataFrame:
    """Per country, over customers with at least one cleaned line: buyers, mean
    spend over all their invoices, and mean units bought, both to 2 decimals."""
    invoices = invoice_customers(store)
    units = (
        lines_in(store, invoices)
        .groupBy("invoice_id")
        .agg(F.sum("quantity").alias("units"))
        .join(invoices, "invoice_id")
        .groupBy("customer_id")
        .agg(F.sum("units").alias("tracks"))
    )
    buyers = _located_buyers(store).join(units, "customer_id")
    out = (
        buyers.groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("number_of_customers"),
            F.sum("spend").alias("_spend"),
            F.sum("tracks").alias("_tracks"),
        )
        .withColumn("average_amount_spent_per_customer", half_up_mean("_spend", "number_of_customers"))
        .withColumn(
            "average_tracks_purchased_per_customer",
            half_up_mean("_tracks", "number_of_customers", money=False),
        )
    )
    return conform(
        out,
        "country string, number_of_customers bigint, average_amount_spent_per_customer decimal(16,2), "
        "average_tracks_purchased_per_customer decimal(16,2)",
    )


COUNTRY_SPEND_PROFILE_SQL = WITH_CLEAN + f""",
tracks AS (
  SELECT i.customer_id, SUM(l.quantity) AS tracks
  FROM clean_lines l JOIN invoice i ON l.invoice_id = i.invoice_id
  GROUP BY i.customer_id
),
spent AS (SELECT customer_id, SUM(total) AS spent FROM invoice GROUP BY customer_id)
SELECT c.country, COUNT(*)::BIGINT AS number_of_customers,
       ({sql_half_up(sql_cents('SUM(s.spent)'), 'COUNT(*) * 100', 2)})::DECIMAL(16,2)
         AS average_amount_spent_per_customer,
       ({sql_half_up('SUM(t.tracks)', 'COUNT(*)', 2)})::DECIMAL(16,2) AS average_tracks_purchased_per_customer
FROM store_customer c JOIN tracks t ON c.customer_id = t.customer_id
JOIN spent s ON c.customer_id = s.customer_id
GROUP BY c.country
"""


def revenue_location_rollup(store: Store) -> DataFrame:
    """Header revenue and invoices per city, with state, country and overall subtotals.

    ``level`` ('city', 'state', 'country', 'all') tells a subtotal from a
    stored NULL state or city.
    """
    gid = F.grouping_id("country", "state", "city")
    out = (
        _located_buyers(store)
        .rollup("country", "state", "city")
        .agg(F.sum("spend").alias("total_sale"), F.sum("invoices").alias("invoices_no"), gid.alias("_g"))
        .withColumn(
            "level",
            F.when(F.col("_g") == 0, "city")
            .when(F.col("_g") == 1, "state")
            .when(F.col("_g") == 3, "country")
            .otherwise("all"),
        )
    )
    return conform(
        out,
        "level string, country string, state string, city string, total_sale decimal(22,2), invoices_no bigint",
    )


REVENUE_LOCATION_ROLLUP_SQL = """
SELECT CASE GROUPING(c.country, c.state, c.city) WHEN 0 THEN 'city' WHEN 1 THEN 'state'
            WHEN 3 THEN 'country' ELSE 'all' END AS level,
       c.country, c.state, c.city, SUM(i.total)::DECIMAL(22,2) AS total_sale,
       COUNT(*)::BIGINT AS invoices_no
FROM invoice i JOIN store_customer c ON i.customer_id = c.customer_id
GROUP BY ROLLUP (c.country, c.state, c.city)
"""


def _customer_genre_revenue(store: Store, genre_must_exist: bool) -> DataFrame:
    """Line spend and units per (customer, known genre) over counted cleaned lines."""
    invoices = invoice_customers(store)
    per_track = _buyers_lines(store, invoices).groupBy("customer_id", "track_id").agg(
        F.sum("revenue").alias("spend"), F.sum("quantity").alias("units")
    )
    tracks = store.track.select("track_id", "genre_id").filter(F.col("genre_id").isNotNull())
    joined = per_track.join(tracks, "track_id")
    if genre_must_exist:
        joined = joined.join(store.genre.select("genre_id"), "genre_id")
    return joined.groupBy("customer_id", "genre_id").agg(
        F.sum("spend").alias("spend"), F.sum("units").alias("units")
    )


def customer_genre_profile(store: Store) -> DataFrame:
    """Each buyer's line spend per genre, its share of their spend and their favourite.

    The favourite is the genre with the highest spend (ties: lower id). Windows
    run per customer over at most one row per genre.
    """
    per = _customer_genre_revenue(store, genre_must_exist=True)
    by_customer = Window.partitionBy("customer_id")
    customer_total = F.sum("spend").over(by_customer)
    out = per.withColumn(
        "spend_share",
        F.when(customer_total == 0, None).otherwise(
            F.col("spend").cast("double") / customer_total.cast("double")
        ),
    ).withColumn(
        "is_favourite",
        F.row_number().over(by_customer.orderBy(F.col("spend").desc(), "genre_id")) == 1,
    )
    return conform(
        out,
        "customer_id bigint, genre_id bigint, spend decimal(22,2), units bigint, "
        "spend_share double, is_favourite boolean",
    )


CUSTOMER_GENRE_PROFILE_SQL = WITH_CLEAN + """,
per AS (
  SELECT c.customer_id, g.genre_id, SUM(l.unit_price * l.quantity) AS spend, SUM(l.quantity) AS units
  FROM clean_lines l
  JOIN invoice i ON l.invoice_id = i.invoice_id
  JOIN store_customer c ON i.customer_id = c.customer_id
  JOIN track t ON l.track_id = t.track_id
  JOIN genre g ON t.genre_id = g.genre_id
  GROUP BY 1, 2
)
SELECT customer_id, genre_id, spend::DECIMAL(22,2) AS spend, units::BIGINT AS units,
       CASE WHEN SUM(spend) OVER (PARTITION BY customer_id) = 0 THEN NULL
            ELSE spend::DOUBLE / (SUM(spend) OVER (PARTITION BY customer_id))::DOUBLE END AS spend_share,
       row_number() OVER (PARTITION BY customer_id ORDER BY spend DESC, genre_id) = 1 AS is_favourite
FROM per
"""


def customer_360(store: Store, as_of: AsOf = None) -> DataFrame:
    """One profile row per customer: purchases, spend, units, genre breadth,
    favourite genre (by line revenue; ties lower id) and days since last purchase.

    ``as_of`` is the report date (today when None). Counted lines are cleaned
    lines whose track exists; a genre is known when the track names one.
    """
    invoices = store.invoice.select("invoice_id", "customer_id")
    tracks = store.track.select("track_id", "genre_id")
    per_track = (
        _buyers_lines(store, invoices)
        .groupBy("customer_id", "track_id")
        .agg(F.sum("revenue").alias("spend"), F.sum("quantity").alias("units"))
        .join(tracks, "track_id")
    )
    per_genre = (
        per_track.filter(F.col("genre_id").isNotNull())
        .groupBy("customer_id", "genre_id")
        .agg(F.sum("spend").alias("spend"))
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("genres"),
            F.min(F.struct(-F.col("spend"), F.col("genre_id"))).alias("_fav"),
        )
    )
    units = per_track.groupBy("customer_id").agg(F.sum("units").alias("units"))
    totals = store.invoice.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("total").alias("spend"),
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
    )
    out = (
        store.store_customer.select("customer_id", "country")
        .join(totals, "customer_id", "left")
        .join(units, "customer_id", "left")
        .join(per_genre, "customer_id", "left")
        .select(
            "customer_id",
            "country",
            F.coalesce("invoices", F.lit(0)).alias("invoices"),
            "spend",
            "first_purchase",
            "last_purchase",
            F.coalesce("units", F.lit(0)).alias("units"),
            F.coalesce("genres", F.lit(0)).alias("genres"),
            F.col("_fav.genre_id").alias("favourite_genre_id"),
            F.datediff(as_of_date(as_of), F.to_date("last_purchase")).alias("days_since_last"),
        )
    )
    return conform(
        out,
        "customer_id bigint, country string, invoices bigint, spend decimal(22,2), "
        "first_purchase timestamp_ntz, last_purchase timestamp_ntz, units bigint, genres bigint, "
        "favourite_genre_id bigint, days_since_last int",
    )


# The report date of the scheduled jobs: the day after the newest invoice.
AS_OF_SQL = "(SELECT CAST(MAX(invoice_date) AS DATE) + 1 FROM invoice)"

CUSTOMER_360_SQL = WITH_CLEAN + f""",
lt AS (
  SELECT i.customer_id, t.track_id, t.genre_id, l.quantity, l.unit_price * l.quantity AS revenue
  FROM clean_lines l JOIN invoice i ON l.invoice_id = i.invoice_id
  JOIN track t ON l.track_id = t.track_id
),
units AS (SELECT customer_id, SUM(quantity) AS units FROM lt GROUP BY customer_id),
cg AS (
  SELECT customer_id, genre_id, SUM(revenue) AS spend FROM lt
  WHERE genre_id IS NOT NULL GROUP BY 1, 2
),
fav AS (
  SELECT customer_id, COUNT(*) AS genres, arg_min(genre_id, (-spend, genre_id)) AS favourite_genre_id
  FROM cg GROUP BY customer_id
),
tot AS (
  SELECT customer_id, COUNT(*) AS invoices, SUM(total) AS spend,
         MIN(invoice_date) AS first_purchase, MAX(invoice_date) AS last_purchase
  FROM invoice GROUP BY customer_id
)
SELECT c.customer_id, c.country, COALESCE(tot.invoices, 0)::BIGINT AS invoices,
       tot.spend::DECIMAL(22,2) AS spend, tot.first_purchase, tot.last_purchase,
       COALESCE(units.units, 0)::BIGINT AS units, COALESCE(fav.genres, 0)::BIGINT AS genres,
       fav.favourite_genre_id,
       ({AS_OF_SQL} - CAST(tot.last_purchase AS DATE))::INTEGER AS days_since_last
FROM store_customer c
LEFT JOIN tot ON c.customer_id = tot.customer_id
LEFT JOIN units ON c.customer_id = units.customer_id
LEFT JOIN fav ON c.customer_id = fav.customer_id
"""


def repeat_purchase_rate(store: Store) -> DataFrame:
    """Per customer country: buyers, buyers with two or more invoices, and the percentage."""
    out = (
        _located_buyers(store)
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            F.count(F.when(F.col("invoices") >= 2, 1)).alias("repeat_buyers"),
        )
        .withColumn("repeat_rate", 100.0 * F.col("repeat_buyers") / F.col("buyers").cast("double"))
    )
    return conform(out, "country string, buyers bigint, repeat_buyers bigint, repeat_rate double")


REPEAT_PURCHASE_RATE_SQL = """
WITH per AS (SELECT customer_id, COUNT(*) AS n FROM invoice GROUP BY customer_id)
SELECT c.country, COUNT(*)::BIGINT AS buyers, COUNT(*) FILTER (WHERE n >= 2)::BIGINT AS repeat_buyers,
       100.0 * (COUNT(*) FILTER (WHERE n >= 2))::DOUBLE / COUNT(*)::DOUBLE AS repeat_rate
FROM store_customer c JOIN per ON c.customer_id = per.customer_id
GROUP BY c.country
"""


def purchase_gap_stats(store: Store) -> DataFrame:
    """Per repeat buyer: gaps, mean and longest gap in days, and the latest gap.

    Invoices are ordered by invoice_date, then invoice_id; a gap is the number
    of calendar days between consecutive invoices' dates. The mean needs no
    ordering -- the gaps add up to last date minus first date. The longest
    and latest gaps need each invoice's predecessor, taken in one global
    (customer, date, id) order that is range-partitioned, so a buyer with a
    huge history is spread over many tasks rather than sorted in one.
    """
    invoices = known_invoices(store).select(
        "customer_id", "invoice_id", F.to_date("invoice_date").alias("day"), "invoice_date"
    )
    paired = with_previous(invoices, ["customer_id", "invoice_date", "invoice_id"], ["customer_id", "day"])
    gaps = paired.withColumn(
        "gap",
        F.when(F.col("prev_customer_id") == F.col("customer_id"), F.datediff("day", "prev_day")),
    )
    out = (
        gaps.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min("day").alias("_first"),
            F.max("day").alias("_last"),
            F.max("gap").alias("max_gap_days"),
            F.max_by("gap", F.struct("invoice_date", "invoice_id")).alias("last_gap_days"),
        )
        .filter(F.col("_n") >= 2)
        .withColumn("gaps", F.col("_n") - 1)
        .withColumn(
            "mean_gap_days", F.datediff("_last", "_first").cast("double") / F.col("gaps").cast("double")
        )
    )
    return conform(
        out,
        "customer_id bigint, gaps bigint, mean_gap_days double, max_gap_days int, last_gap_days int",
    )


PURCHASE_GAP_STATS_SQL = """
WITH seq AS (
  SELECT i.customer_id, CAST(i.invoice_date AS DATE) AS day,
         CAST(i.invoice_date AS DATE) - LAG(CAST(i.invoice_date AS DATE))
           OVER (PARTITION BY i.customer_id ORDER BY i.invoice_date, i.invoice_id) AS gap,
         row_number() OVER (PARTITION BY i.customer_id ORDER BY i.invoice_date, i.invoice_id) AS rn
  FROM invoice i JOIN store_customer c ON i.customer_id = c.customer_id
)
SELECT customer_id, (COUNT(*) - 1)::BIGINT AS gaps, AVG(gap)::DOUBLE AS mean_gap_days,
       MAX(gap)::INTEGER AS max_gap_days, arg_max(gap, rn)::INTEGER AS last_gap_days
FROM seq GROUP BY customer_id HAVING COUNT(*) >= 2
"""


def _buyer_months(store: Store) -> DataFrame:
    """(customer, month) with invoices and revenue, plus the buyer's first month."""
    months = (
        known_invoices(store)
        .groupBy("customer_id", month_start("invoice_date").alias("month"))
        .agg(F.sum("total").alias("revenue"))
    )
    first = months.groupBy("customer_id").agg(F.min("month").alias("first_month"))
    return months.join(first, "customer_id")


def new_vs_returning_monthly(store: Store) -> DataFrame:
    """Per calendar month: buyers and revenue from first-time and returning customers."""
    zero = F.lit(0).cast("decimal(22,2)")
    is_new = F.col("month") == F.col("first_month")
    out = (
        _buyer_months(store)
        .groupBy("month")
        .agg(
            F.count(F.when(is_new, 1)).alias("new_customers"),
            F.count(F.when(~is_new, 1)).alias("returning_customers"),
            F.coalesce(F.sum(F.when(is_new, F.col("revenue"))), zero).alias("new_revenue"),
            F.coalesce(F.sum(F.when(~is_new, F.col("revenue"))), zero).alias("returning_revenue"),
        )
    )
    return conform(
        out,
        "month date, new_customers bigint, returning_customers bigint, new_revenue decimal(22,2), "
        "returning_revenue decimal(22,2)",
    )


NEW_VS_RETURNING_MONTHLY_SQL = """
WITH inv AS (
  SELECT i.customer_id, date_trunc('month', i.invoice_date)::DATE AS month, i.total
  FROM invoice i JOIN store_customer c ON i.customer_id = c.customer_id
),
first AS (SELECT customer_id, MIN(month) AS first_month FROM inv GROUP BY customer_id)
SELECT month,
       COUNT(DISTINCT CASE WHEN month = first_month THEN inv.customer_id END)::BIGINT AS new_customers,
       COUNT(DISTINCT CASE WHEN month > first_month THEN inv.customer_id END)::BIGINT AS returning_customers,
       COALESCE(SUM(CASE WHEN month = first_month THEN total END), 0)::DECIMAL(22,2) AS new_revenue,
       COALESCE(SUM(CASE WHEN month > first_month THEN total END), 0)::DECIMAL(22,2) AS returning_revenue
FROM inv JOIN first USING (customer_id)
GROUP BY month
"""


def cohort_retention(store: Store) -> DataFrame:
    """Share of each first-purchase month's buyers active in each later month."""
    months = _buyer_months(store).withColumn(
        "month_offset", F.months_between("month", "first_month").cast("int")
    )
    sizes = months.filter(F.col("month_offset") == 0).groupBy("first_month").agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    active = months.groupBy("first_month", "month_offset").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    out = (
        active.join(sizes, "first_month")
        .withColumnRenamed("first_month", "cohort_month")
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size").cast("double"))
    )
    return conform(
        out,
        "cohort_month date, month_offset int, cohort_size bigint, active_customers bigint, retention double",
    )


COHORT_RETENTION_SQL = """
WITH inv AS (
  SELECT DISTINCT i.customer_id, date_trunc('month', i.invoice_date)::DATE AS month
  FROM invoice i JOIN store_customer c ON i.customer_id = c.customer_id
),
first AS (SELECT customer_id, MIN(month) AS cohort_month FROM inv GROUP BY customer_id),
size AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM first GROUP BY cohort_month)
SELECT f.cohort_month,
       ((year(inv.month) - year(f.cohort_month)) * 12 + month(inv.month) - month(f.cohort_month))::INTEGER
         AS month_offset,
       s.cohort_size::BIGINT AS cohort_size, COUNT(*)::BIGINT AS active_customers,
       COUNT(*)::DOUBLE / s.cohort_size::DOUBLE AS retention
FROM inv JOIN first f USING (customer_id) JOIN size s ON f.cohort_month = s.cohort_month
GROUP BY f.cohort_month, inv.month, s.cohort_size
"""


def monthly_revenue_by_country(store: Store) -> DataFrame:
    """Header revenue and invoices per billing country and month, with the change
    from the previous calendar month (NULL when that month had no invoices)."""
    per = store.invoice.groupBy("billing_country", month_start("invoice_date").alias("month")).agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("total").alias("revenue")
    )
    order = Window.partitionBy("billing_country").orderBy("month")
    prev_month = F.lag("month").over(order)
    prev_revenue = F.lag("revenue").over(order)
    out = per.withColumn(
        "revenue_change",
        F.when(prev_month == F.add_months("month", -1), F.col("revenue") - prev_revenue),
    )
    return conform(
        out,
        "billing_country string, month date, invoices bigint, revenue decimal(22,2), "
        "revenue_change decimal(23,2)",
    )


MONTHLY_REVENUE_BY_COUNTRY_SQL = """
WITH per AS (
  SELECT billing_country, date_trunc('month', invoice_date)::DATE AS month,
         COUNT(*) AS invoices, SUM(total) AS revenue
  FROM invoice GROUP BY 1, 2
)
SELECT a.billing_country, a.month, a.invoices::BIGINT AS invoices, a.revenue::DECIMAL(22,2) AS revenue,
       (a.revenue - b.revenue)::DECIMAL(23,2) AS revenue_change
FROM per a LEFT JOIN per b
  ON a.billing_country IS NOT DISTINCT FROM b.billing_country
 AND b.month = (a.month - INTERVAL 1 MONTH)::DATE
"""


def revenue_pareto_customers(store: Store, share: float = 0.8) -> DataFrame:
    """The smallest set of top buyers that together bring ``share`` of header revenue.

    Buyers are ordered by revenue, then id; the running share comes from a
    parallel range sort with per-partition offsets, not a single-task window.
    Empty when total revenue is not positive.
    """
    buyers = buyer_totals(store).select("customer_id", F.col("spend").alias("revenue"))
    ranked = running_order(
        buyers, [F.col("revenue").desc(), F.col("customer_id")], "revenue", "position", "_running"
    )
    total = buyers.select(F.sum("revenue")).scalar()
    ranked = ranked.withColumn(
        "cumulative_share", F.col("_running").cast("double") / total.cast("double")
    ).filter(total > 0)
    last = ranked.filter(F.col("cumulative_share") >= share).select(F.min("position")).scalar()
    out = ranked.filter(F.col("position") <= last)
    return conform(
        out, "position bigint, customer_id bigint, revenue decimal(22,2), cumulative_share double"
    )


REVENUE_PARETO_CUSTOMERS_SQL = """
WITH per AS (
  SELECT i.customer_id, SUM(i.total) AS revenue
  FROM invoice i JOIN store_customer c ON i.customer_id = c.customer_id GROUP BY 1
),
ranked AS (
  SELECT row_number() OVER (ORDER BY revenue DESC, customer_id) AS position, customer_id, revenue,
         (SUM(revenue) OVER (ORDER BY revenue DESC, customer_id ROWS UNBOUNDED PRECEDING))::DOUBLE
           / (SUM(revenue) OVER ())::DOUBLE AS cumulative_share,
         SUM(revenue) OVER () AS total
  FROM per
)
SELECT position::BIGINT AS position, customer_id, revenue::DECIMAL(22,2) AS revenue, cumulative_share
FROM ranked
WHERE total > 0 AND position <= (SELECT MIN(position) FROM ranked WHERE cumulative_share >= 0.8)
"""
