"""The end-to-end run: snapshot, clean, then every report written as a table.

``store_report_run(spark, source, out)`` is the single entry point a
scheduler calls. It loads ``source`` into ``out/snapshot``, writes the cleaned
lines and playlists to ``out/cleaned`` and writes each report to
``out/reports/<name>``. Reports read the written tables, never the raw
extract, so each one starts from files rather than from the lineage of the
load; an executor lost mid-run costs only the tasks of the report running.
Data-quality audits read the raw snapshot (they look for the very rows that
cleaning removes); everything else reads the cleaned store.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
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
from tuneledger.session import ensure_checkpoint_dir
from tuneledger.sources.snapshot import clean_store_snapshot, load_store_snapshot, open_cleaned_store, open_snapshot
from tuneledger.sources.store import Store

Report = Callable[[Store], DataFrame]

#: Reports written at a time: most are chains of short Spark jobs, which leave cores idle when run one by one.
AT_ONCE = 6


def _dated(report) -> Report:
    """A report that looks back from the close of the extract (day after its newest invoice)."""
    return lambda store: report(store, as_of=extract_close(store.invoice))


# Reports over the cleaned store, with their default parameters.
CLEAN_REPORTS: dict[str, Report] = {
    "top_tracks": catalog.top_tracks,
    "genre_sales_share": catalog.genre_sales_share,
    "genre_dense_rank": catalog.genre_dense_rank,
    "genre_rank": catalog.genre_rank,
    "artist_dense_rank": catalog.artist_dense_rank,
    "album_genre_rank": catalog.album_genre_rank,
    "genre_units_abroad": catalog.genre_units_abroad,
    "track_popularity": catalog.track_popularity,
    "album_promotion_picks": catalog.album_promotion_picks,
    "top_artists_per_country": catalog.top_artists_per_country,
    "genre_share_by_country": catalog.genre_share_by_country,
    "yearly_genre_trend": catalog.yearly_genre_trend,
    "genre_market_comparison": catalog.genre_market_comparison,
    "album_sales_summary": catalog.album_sales_summary,
    "unsold_tracks": catalog.unsold_tracks,
    "top_tracks_by_country": catalog.top_tracks_by_country,
    "customers_by_country": customers.customers_by_country,
    "customers_by_state": customers.customers_by_state,
    "customers_by_city": customers.customers_by_city,
    "revenue_by_location": customers.revenue_by_location,
    "top_customers": customers.top_customers,
    "top_customers_per_country": customers.top_customers_per_country,
    "customer_track_pick": customers.customer_track_pick,
    "purchases_per_year": customers.purchases_per_year,
    "avg_order_value": customers.avg_order_value,
    "multi_genre_customers": customers.multi_genre_customers,
    "top_track_per_customer": customers.top_track_per_customer,
    "regional_behaviour": customers.regional_behaviour,
    "country_spend_profile": customers.country_spend_profile,
    "revenue_location_rollup": customers.revenue_location_rollup,
    "customer_360": _dated(customers.customer_360),
    "customer_genre_profile": customers.customer_genre_profile,
    "repeat_purchase_rate": customers.repeat_purchase_rate,
    "purchase_gap_stats": customers.purchase_gap_stats,
    "new_vs_returning_monthly": customers.new_vs_returning_monthly,
    "cohort_retention": customers.cohort_retention,
    "monthly_revenue_by_country": customers.monthly_revenue_by_country,
    "revenue_pareto_customers": customers.revenue_pareto_customers,
    "churn_rate": lifecycle.churn_rate,
    "inactive_customers": lifecycle.inactive_customers,
    "tenure_behaviour": lifecycle.tenure_behaviour,
    "regional_churn_counts": _dated(lifecycle.regional_churn_counts),
    "risk_profile": _dated(lifecycle.risk_profile),
    "customer_lifetime_value": _dated(lifecycle.customer_lifetime_value),
    "lifetime_value_by_segment": _dated(lifecycle.lifetime_value_by_segment),
    "tenure_segment_comparison": lifecycle.tenure_segment_comparison,
    "regional_churn_rate": _dated(lifecycle.regional_churn_rate),
    "customer_rfm_scores": _dated(lifecycle.customer_rfm_scores),
    "purchase_affinity": baskets.purchase_affinity,
    "genre_affinity_by_country": baskets.genre_affinity_by_country,
    "frequent_genre_sets": baskets.frequent_genre_sets,
    "genre_association_rules": baskets.genre_association_rules,
    "approx_distinct_buyers_per_genre": sketches.approx_distinct_buyers_per_genre,
    "approx_order_value_quantiles": sketches.approx_order_value_quantiles,
    "employee_reporting_chain": hierarchy.employee_reporting_chain,
    "album_fill_year": quality.album_fill_year,
    "customer_fill_contact": quality.customer_fill_contact,
    "employee_fill_manager": quality.employee_fill_manager,
    "track_fill_composer": quality.track_fill_composer,
    "dedup_playlists_folded": quality.dedup_playlists_folded,
    "invoice_total_reconciliation": quality.invoice_total_reconciliation,
    "late_revenue_restatement": revenue.late_revenue_restatement,
    "composer_revenue": revenue.composer_revenue,
    "yearly_revenue_bridge": revenue.yearly_revenue_bridge,
    "win_back_offers": _dated(campaigns.win_back_offers),
    "churn_factors": _dated(campaigns.churn_factors),
    "time_to_churn": _dated(campaigns.time_to_churn),
    "campaign_test_groups": _dated(campaigns.campaign_test_groups),
}

# Models and similarities worked out on the cleaned store, each with the table of its results.
MODEL_REPORTS: dict[str, Report] = {
    "customer_kmeans_segments": lambda store: _dated(models.customer_kmeans_segments)(store).members,
    "churn_prediction": lambda store: _dated(models.churn_prediction)(store).scored,
    "clv_prediction": lambda store: _dated(models.clv_prediction)(store).scored,
    "track_recommendations": lambda store: recommend.track_recommendations(store).ranked,
    "similar_tracks_blocked": similarity.similar_tracks_blocked,
    "genre_discovery_paths": campaigns.genre_discovery_paths,
}

# Audits of the raw snapshot.
RAW_REPORTS: dict[str, Report] = {
    "album_null_rows": quality.album_null_rows,
    "duplicate_invoice_lines": quality.duplicate_invoice_lines,
    "duplicate_playlists": quality.duplicate_playlists,
    "null_audit_report": quality.null_audit_report,
    "referential_integrity_report": quality.referential_integrity_report,
    "approx_top_tracks": sketches.approx_top_tracks,
}


def store_report_run(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Load, clean and report on one extract; ``out`` must be a new folder.

    Returns one row per report: report, input ('raw' or 'cleaned'), rows
    and path, counted from the written tables.
    """
    snapshot, cleaned, reports = f"{out}/snapshot", f"{out}/cleaned", f"{out}/reports"
    load_store_snapshot(spark, source, snapshot)
    clean_store_snapshot(spark, snapshot, cleaned)
    stores = {"raw": open_snapshot(spark, snapshot), "cleaned": open_cleaned_store(spark, snapshot, cleaned)}
    plan = [(name, "raw", report) for name, report in RAW_REPORTS.items()]
    plan += [(name, "cleaned", report) for name, report in (CLEAN_REPORTS | MODEL_REPORTS).items()]

    def write(name: str, kind: str, report: Report) -> None:
        report(stores[kind]).write.mode("errorifexists").parquet(f"{reports}/{name}")

    ensure_checkpoint_dir(spark)
    with ThreadPoolExecutor(AT_ONCE) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(write), *entry) for entry in plan]
        try:
            for one in started:
                one.result()
        except BaseException:
            pool.shutdown(cancel_futures=True)
            raise

    summary = [
        spark.read.parquet(f"{reports}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"),
            F.lit(kind).alias("input"),
            "rows",
            F.lit(f"{reports}/{name}").alias("path"),
        )
        for name, kind, _ in plan
    ]
    return reduce(DataFrame.unionByName, summary)
