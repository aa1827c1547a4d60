"""Scheduled jobs: each report bound to a store folder, ``job(spark, source)``.

``source`` is a folder holding one Parquet dataset per store table. Reports
keep their documented default parameters (market 'USA', top 5 or 10, ...).
Reports that look back from a report date use the close of the extract --
the day after its newest invoice -- so a rerun on the same extract gives the
same answer; call the operator with ``as_of`` for another date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneledger.functions.columns import extract_close
from tuneledger.operators import (
    baskets,
    campaigns,
    catalog,
    customers,
    hierarchy,
    lifecycle,
    models,
    quality,
    recommend,
    revenue,
    similarity,
    sketches,
)
from tuneledger.plans import mart, merge, report_run
from tuneledger.session import new_work_dir
from tuneledger.sources import names, snapshot
from tuneledger.sources.store import Store, open_store, scan_table
from tuneledger.streaming import invoices as streams, lapses


def _store(spark: SparkSession, source: str) -> Store:
    return open_store(spark, source)


def _close(store: Store):
    return extract_close(store.invoice)


# Catalogue


def top_tracks(spark: SparkSession, source: str) -> DataFrame:
    return catalog.top_tracks(_store(spark, source))


def genre_sales_share(spark: SparkSession, source: str) -> DataFrame:
    return catalog.genre_sales_share(_store(spark, source))


def genre_dense_rank(spark: SparkSession, source: str) -> DataFrame:
    return catalog.genre_dense_rank(_store(spark, source))


def genre_rank(spark: SparkSession, source: str) -> DataFrame:
    return catalog.genre_rank(_store(spark, source))


def artist_dense_rank(spark: SparkSession, source: str) -> DataFrame:
    return catalog.artist_dense_rank(_store(spark, source))


def album_genre_rank(spark: SparkSession, source: str) -> DataFrame:
    return catalog.album_genre_rank(_store(spark, source))


def genre_units_abroad(spark: SparkSession, source: str) -> DataFrame:
    return catalog.genre_units_abroad(_store(spark, source))


def track_popularity(spark: SparkSession, source: str) -> DataFrame:
    return catalog.track_popularity(_store(spark, source))


def album_promotion_picks(spark: SparkSession, source: str) -> DataFrame:
    return catalog.album_promotion_picks(_store(spark, source))


def top_artists_per_country(spark: SparkSession, source: str) -> DataFrame:
    return catalog.top_artists_per_country(_store(spark, source))


def genre_share_by_country(spark: SparkSession, source: str) -> DataFrame:
    return catalog.genre_share_by_country(_store(spark, source))


def yearly_genre_trend(spark: SparkSession, source: str) -> DataFrame:
    return catalog.yearly_genre_trend(_store(spark, source))


def genre_market_comparison(spark: SparkSession, source: str) -> DataFrame:
    return catalog.genre_market_comparison(_store(spark, source))


def album_sales_summary(spark: SparkSession, source: str) -> DataFrame:
    return catalog.album_sales_summary(_store(spark, source))


def unsold_tracks(spark: SparkSession, source: str) -> DataFrame:
    return catalog.unsold_tracks(_store(spark, source))


def top_tracks_by_country(spark: SparkSession, source: str) -> DataFrame:
    return catalog.top_tracks_by_country(_store(spark, source))


# Customers


def customers_by_country(spark: SparkSession, source: str) -> DataFrame:
    return customers.customers_by_country(_store(spark, source))


def customers_by_state(spark: SparkSession, source: str) -> DataFrame:
    return customers.customers_by_state(_store(spark, source))


def customers_by_city(spark: SparkSession, source: str) -> DataFrame:
    return customers.customers_by_city(_store(spark, source))


def revenue_by_location(spark: SparkSession, source: str) -> DataFrame:
    return customers.revenue_by_location(_store(spark, source))


def top_customers(spark: SparkSession, source: str) -> DataFrame:
    return customers.top_customers(_store(spark, source))


def top_customers_per_country(spark: SparkSession, source: str) -> DataFrame:
    return customers.top_customers_per_country(_store(spark, source))


def customer_track_pick(spark: SparkSession, source: str) -> DataFrame:
    return customers.customer_track_pick(_store(spark, source))


def purchases_per_year(spark: SparkSession, source: str) -> DataFrame:
    return customers.purchases_per_year(_store(spark, source))


def avg_order_value(spark: SparkSession, source: str) -> DataFrame:
    return customers.avg_order_value(_store(spark, source))


def multi_genre_customers(spark: SparkSession, source: str) -> DataFrame:
    return customers.multi_genre_customers(_store(spark, source))


def top_track_per_customer(spark: SparkSession, source: str) -> DataFrame:
    return customers.top_track_per_customer(_store(spark, source))


def regional_behaviour(spark: SparkSession, source: str) -> DataFrame:
    return customers.regional_behaviour(_store(spark, source))


def country_spend_profile(spark: SparkSession, source: str) -> DataFrame:
    return customers.country_spend_profile(_store(spark, source))


def revenue_location_rollup(spark: SparkSession, source: str) -> DataFrame:
    return customers.revenue_location_rollup(_store(spark, source))


def customer_360(spark: SparkSession, source: str) -> DataFrame:
    store = _store(spark, source)
    return customers.customer_360(store, as_of=_close(store))


def customer_genre_profile(spark: SparkSession, source: str) -> DataFrame:
    return customers.customer_genre_profile(_store(spark, source))


def repeat_purchase_rate(spark: SparkSession, source: str) -> DataFrame:
    return customers.repeat_purchase_rate(_store(spark, source))


def purchase_gap_stats(spark: SparkSession, source: str) -> DataFrame:
    return customers.purchase_gap_stats(_store(spark, source))


def new_vs_returning_monthly(spark: SparkSession, source: str) -> DataFrame:
    return customers.new_vs_returning_monthly(_store(spark, source))


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    return customers.cohort_retention(_store(spark, source))


def monthly_revenue_by_country(spark: SparkSession, source: str) -> DataFrame:
    return customers.monthly_revenue_by_country(_store(spark, source))


def revenue_pareto_customers(spark: SparkSession, source: str) -> DataFrame:
    return customers.revenue_pareto_customers(_store(spark, source))


# Lifecycle


def churn_rate(spark: SparkSession, source: str) -> DataFrame:
    return lifecycle.churn_rate(_store(spark, source))


def inactive_customers(spark: SparkSession, source: str) -> DataFrame:
    return lifecycle.inactive_customers(_store(spark, source))


def tenure_behaviour(spark: SparkSession, source: str) -> DataFrame:
    return lifecycle.tenure_behaviour(_store(spark, source))


def regional_churn_counts(spark: SparkSession, source: str) -> DataFrame:
    store = _store(spark, source)
    return lifecycle.regional_churn_counts(store, as_of=_close(store))


def risk_profile(spark: SparkSession, source: str) -> DataFrame:
    store = _store(spark, source)
    return lifecycle.risk_profile(store, as_of=_close(store))


def customer_lifetime_value(spark: SparkSession, source: str) -> DataFrame:
    store = _store(spark, source)
    return lifecycle.customer_lifetime_value(store, as_of=_close(store))


def lifetime_value_by_segment(spark: SparkSession, source: str) -> DataFrame:
    store = _store(spark, source)
    return lifecycle.lifetime_value_by_segment(store, as_of=_close(store))


def tenure_segment_comparison(spark: SparkSession, source: str) -> DataFrame:
    return lifecycle.tenure_segment_comparison(_store(spark, source))


def regional_churn_rate(spark: SparkSession, source: str) -> DataFrame:
    store = _store(spark, source)
    return lifecycle.regional_churn_rate(store, as_of=_close(store))


def customer_rfm_scores(spark: SparkSession, source: str) -> DataFrame:
    store = _store(spark, source)
    return lifecycle.customer_rfm_scores(store, as_of=_close(store))


# Campaigns and revenue over time


def win_back_offers(spark: SparkSession, source: str) -> DataFrame:
    store = _store(spark, source)
    return campaigns.win_back_offers(store, as_of=_close(store))


def churn_factors(spark: SparkSession, source: str) -> DataFrame:
    store = _store(spark, source)
    return campaigns.churn_factors(store, as_of=_close(store))


def time_to_churn(spark: SparkSession, source: str) -> DataFrame:
    store = _store(spark, source)
    return campaigns.time_to_churn(store, as_of=_close(store))


def campaign_test_groups(spark: SparkSession, source: str) -> DataFrame:
    store = _store(spark, source)
    return campaigns.campaign_test_groups(store, as_of=_close(store))


def genre_discovery_paths(spark: SparkSession, source: str) -> DataFrame:
    return campaigns.genre_discovery_paths(_store(spark, source))


def late_revenue_restatement(spark: SparkSession, source: str) -> DataFrame:
    return revenue.late_revenue_restatement(_store(spark, source))


def composer_revenue(spark: SparkSession, source: str) -> DataFrame:
    return revenue.composer_revenue(_store(spark, source))


def yearly_revenue_bridge(spark: SparkSession, source: str) -> DataFrame:
    return revenue.yearly_revenue_bridge(_store(spark, source))


def revenue_forecast(spark: SparkSession, source: str) -> DataFrame:
    """The last three months of the extract, forecast from what came before them."""
    store = _store(spark, source)
    result = revenue.revenue_forecast(store, as_of=F.add_months(F.trunc(_close(store), "month"), -3))
    work = new_work_dir(spark, "revenue_forecast")
    result.model.write.parquet(f"{work}/model")
    result.quality.write.parquet(f"{work}/quality")
    return result.months


def similar_tracks_blocked(spark: SparkSession, source: str) -> DataFrame:
    return similarity.similar_tracks_blocked(_store(spark, source))


# Data quality


def album_null_rows(spark: SparkSession, source: str) -> DataFrame:
    return quality.album_null_rows(_store(spark, source))


def album_fill_year(spark: SparkSession, source: str) -> DataFrame:
    return quality.album_fill_year(_store(spark, source))


def customer_fill_contact(spark: SparkSession, source: str) -> DataFrame:
    return quality.customer_fill_contact(_store(spark, source))


def employee_fill_manager(spark: SparkSession, source: str) -> DataFrame:
    return quality.employee_fill_manager(_store(spark, source))


def track_fill_composer(spark: SparkSession, source: str) -> DataFrame:
    return quality.track_fill_composer(_store(spark, source))


def duplicate_invoice_lines(spark: SparkSession, source: str) -> DataFrame:
    return quality.duplicate_invoice_lines(_store(spark, source))


def dedup_invoice_lines(spark: SparkSession, source: str) -> DataFrame:
    return quality.dedup_invoice_lines(_store(spark, source))


def duplicate_playlists(spark: SparkSession, source: str) -> DataFrame:
    return quality.duplicate_playlists(_store(spark, source))


def dedup_playlists(spark: SparkSession, source: str) -> DataFrame:
    return quality.dedup_playlists(_store(spark, source))


def dedup_playlists_folded(spark: SparkSession, source: str) -> DataFrame:
    return quality.dedup_playlists_folded(_store(spark, source))


def null_audit_report(spark: SparkSession, source: str) -> DataFrame:
    return quality.null_audit_report(_store(spark, source))


def referential_integrity_report(spark: SparkSession, source: str) -> DataFrame:
    return quality.referential_integrity_report(_store(spark, source))


def invoice_total_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    return quality.invoice_total_reconciliation(_store(spark, source))


# Baskets, sketches and hierarchy


def purchase_affinity(spark: SparkSession, source: str) -> DataFrame:
    return baskets.purchase_affinity(_store(spark, source))


def genre_affinity_by_country(spark: SparkSession, source: str) -> DataFrame:
    return baskets.genre_affinity_by_country(_store(spark, source))


def frequent_genre_sets(spark: SparkSession, source: str) -> DataFrame:
    return baskets.frequent_genre_sets(_store(spark, source))


def genre_association_rules(spark: SparkSession, source: str) -> DataFrame:
    return baskets.genre_association_rules(_store(spark, source))


def approx_top_tracks(spark: SparkSession, source: str) -> DataFrame:
    return sketches.approx_top_tracks(_store(spark, source))


def approx_distinct_buyers_per_genre(spark: SparkSession, source: str) -> DataFrame:
    return sketches.approx_distinct_buyers_per_genre(_store(spark, source))


def approx_order_value_quantiles(spark: SparkSession, source: str) -> DataFrame:
    return sketches.approx_order_value_quantiles(_store(spark, source))


def employee_reporting_chain(spark: SparkSession, source: str) -> DataFrame:
    return hierarchy.employee_reporting_chain(_store(spark, source))


# Snapshots and the end-to-end run. Each call writes under a new folder of
# the session's shared work area (spark.checkpoint.dir).


def load_store_snapshot(spark: SparkSession, source: str) -> DataFrame:
    return snapshot.load_store_snapshot(spark, source, new_work_dir(spark, "snapshot"))


def delete_by_keys(spark: SparkSession, source: str) -> DataFrame:
    """Invoice lines without the ids the duplicate audit lists, as a rewritten table."""
    store = _store(spark, source)
    keys = quality.duplicate_invoice_lines(store)
    return snapshot.delete_by_keys(store.invoice_line, keys, "invoice_line_id", new_work_dir(spark, "delete_by_keys"))


def add_column(spark: SparkSession, source: str) -> DataFrame:
    """Albums with a new, empty release-year column."""
    return snapshot.add_column(_store(spark, source).album, "Releaseyear")


def clean_store_snapshot(spark: SparkSession, source: str) -> DataFrame:
    loaded = new_work_dir(spark, "snapshot")
    snapshot.load_store_snapshot(spark, source, loaded)
    return snapshot.clean_store_snapshot(spark, loaded, new_work_dir(spark, "cleaned"))


def conform_store_names(spark: SparkSession, source: str) -> DataFrame:
    return names.conform_store_names(_store(spark, source), new_work_dir(spark, "conform_store_names"))


def sales_mart_build(spark: SparkSession, source: str) -> DataFrame:
    target = new_work_dir(spark, "sales_mart")
    mart.build_sales_mart(_store(spark, source), target)
    return mart.read_sales_mart(spark, target)


def store_report_run(spark: SparkSession, source: str) -> DataFrame:
    return report_run.store_report_run(spark, source, new_work_dir(spark, "store_report_run"))


# Incremental loads. Streams read the table's Parquet files, one or a folder of
# them, as a file stream; each call keeps its checkpoint and tables in a new folder.


def _landing(source: str, table: str) -> str:
    """Where a stream finds the table's files.

    A stream takes a plain path for a folder only; a pattern also matches a table that is a single file.
    """
    return f"{source}/{table}.parque[t]"


def invoice_upsert_merge(spark: SparkSession, source: str) -> DataFrame:
    target = new_work_dir(spark, "invoice_upsert")
    # The whole extract is a backfill: daily batches, written about a month at a time, so that a stop loses a month at most.
    merge.upsert_invoices(spark, scan_table(spark, source, "invoice"), target, days_per_write=31)
    return merge.read_current(spark, target)


def invoice_stream_ingest(spark: SparkSession, source: str) -> DataFrame:
    work = new_work_dir(spark, "invoice_stream_ingest")
    streams.ingest_invoices(
        spark, _landing(source, "invoice"), f"{work}/main", f"{work}/quarantine", f"{work}/checkpoint", pattern="*"
    )
    return streams.read_ingested(spark, f"{work}/main")


def stream_daily_country_revenue(spark: SparkSession, source: str) -> DataFrame:
    work = new_work_dir(spark, "stream_daily_country_revenue")
    streams.daily_country_revenue(
        spark, _landing(source, "invoice"), f"{work}/daily", f"{work}/late", f"{work}/checkpoint", pattern="*"
    )
    return streams.read_daily_revenue(spark, f"{work}/daily")


def stream_customer_last_purchase(spark: SparkSession, source: str) -> DataFrame:
    work = new_work_dir(spark, "stream_customer_last_purchase")
    streams.customer_last_purchase(spark, _landing(source, "invoice"), f"{work}/customers", f"{work}/checkpoint", pattern="*")
    return streams.read_customer_last_purchase(spark, f"{work}/customers")


def stream_invoice_line_dedup(spark: SparkSession, source: str) -> DataFrame:
    work = new_work_dir(spark, "stream_invoice_line_dedup")
    streams.dedup_invoice_lines_stream(
        spark, _landing(source, "invoice_line"), f"{work}/lines", f"{work}/checkpoint", pattern="*"
    )
    return streams.read_stream_output(spark, f"{work}/lines", "invoice_line")


def stream_lapse_alerts(spark: SparkSession, source: str) -> DataFrame:
    work = new_work_dir(spark, "stream_lapse_alerts")
    lapses.lapse_alerts(spark, _landing(source, "invoice"), f"{work}/alerts", f"{work}/checkpoint", pattern="*")
    return lapses.read_lapse_alerts(spark, f"{work}/alerts")


# Models. Each run writes its centres or fitted model and held-out quality
# under a new folder of the work area; the report date is the extract close.


def customer_kmeans_segments(spark: SparkSession, source: str) -> DataFrame:
    store = _store(spark, source)
    segments = models.customer_kmeans_segments(store, as_of=_close(store))
    work = new_work_dir(spark, "customer_kmeans_segments")
    segments.centres.write.parquet(f"{work}/centres")
    return segments.members


def _save_prediction(spark: SparkSession, name: str, prediction: models.Prediction) -> DataFrame:
    work = new_work_dir(spark, name)
    prediction.model.write().save(f"{work}/model")
    prediction.quality.write.parquet(f"{work}/quality")
    return prediction.scored


def churn_prediction(spark: SparkSession, source: str) -> DataFrame:
    store = _store(spark, source)
    return _save_prediction(spark, "churn_prediction", models.churn_prediction(store, as_of=_close(store)))


def clv_prediction(spark: SparkSession, source: str) -> DataFrame:
    store = _store(spark, source)
    return _save_prediction(spark, "clv_prediction", models.clv_prediction(store, as_of=_close(store)))


def track_recommendations(spark: SparkSession, source: str) -> DataFrame:
    result = recommend.track_recommendations(_store(spark, source))
    work = new_work_dir(spark, "track_recommendations")
    result.model.write.parquet(f"{work}/model")
    result.quality.write.parquet(f"{work}/quality")
    return result.ranked
