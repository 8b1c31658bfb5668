"""Registry of the jobs exposed by the CLI. Each takes a SparkSession and a data directory."""

from hailstone.ingest import (
    archive,
    bucketed,
    corrections,
    distance_repair,
    enrich,
    fact,
    history,
    partitioned,
    trip_files,
    weather_cleaning,
    weather_compaction,
    weather_legacy,
    weather_responses,
)
from hailstone.learning import (
    anomalies,
    destinations,
    duration,
    forecast,
    lapse,
    segments,
    tariffs,
    tips,
)
from hailstone.marts import catalog, publish
from hailstone.plans import daily, models, warehouse
from hailstone.quality import (
    audit,
    constraints,
    feeds,
    payload_drift,
    profile,
    reconcile,
    validation,
    volumes,
)
from hailstone.reports import (
    customers,
    demand,
    estimates,
    fleet,
    network,
    pooling,
    rain_effects,
    revenue,
    routes,
    weather_demand,
    weather_feed,
    weather_sources,
)
from hailstone.streaming import billing, hourly, trips, weather_figures, weather_ingest

JOBS_BY_AREA = {
    "Chain and models": (
        daily.daily_run,
        models.models_build,
        models.models_test,
        catalog.marts_publish_catalog,
        warehouse.warehouse_marts_build,
        publish.trip_weather_join,
        publish.trip_metrics,
        publish.trip_summary_per_hour,
        publish.high_value_customers,
    ),
    "Loading trips": (
        trip_files.trip_files_land,
        enrich.trip_enrich_batch,
        fact.fact_trips_load,
        fact.fact_trips_to_database,
        corrections.fact_trips_upsert,
        warehouse.warehouse_fact_sync,
        corrections.daily_totals_restate,
        history.trip_version_history,
        archive.archive_trips_assign_ids,
        archive.trip_sources_union,
        distance_repair.trip_distance_repair,
        bucketed.trips_bucket_by_id,
        partitioned.trips_partition_by_date,
    ),
    "Loading weather": (
        weather_responses.weather_land_ndjson,
        weather_responses.weather_response_quarantine,
        weather_legacy.weather_legacy_import,
        weather_compaction.weather_files_compact,
        weather_cleaning.weather_history_clean,
    ),
    "Streams": (
        weather_ingest.weather_stream_ingest,
        weather_ingest.weather_stream_to_database,
        weather_figures.stream_weather_observations,
        weather_figures.stream_weather_sliding_stats,
        trips.stream_fact_trips,
        trips.stream_corrections_apply,
        hourly.stream_zone_hourly_demand,
        hourly.stream_hourly_summary_refresh,
        billing.stream_trip_billing_match,
        billing.stream_customer_milestones,
    ),
    "Data quality": (
        constraints.unique_key_violations,
        constraints.not_null_violations,
        constraints.accepted_value_violations,
        constraints.reference_violations,
        validation.trip_validation,
        profile.trip_column_profile,
        profile.trip_file_drift,
        reconcile.customer_spend_reconcile,
        reconcile.stray_bill_matches,
        reconcile.trip_reversal_matches,
        audit.trip_correction_audit,
        payload_drift.weather_payload_drift,
        volumes.feed_volume_alerts,
        feeds.trip_arrival_lag,
        feeds.weather_fetch_health,
        feeds.weather_files_resent,
    ),
    "Weather and demand": (
        weather_feed.weather_feed_gaps,
        weather_feed.hourly_weather_series,
        weather_sources.weather_feeds_merge,
        weather_demand.trips_with_latest_weather,
        weather_demand.hourly_demand_by_weather,
        weather_demand.zone_rain_uplift,
        rain_effects.rain_trip_effects,
        weather_demand.rain_spells_with_trips,
        weather_demand.weather_demand_correlation,
        weather_demand.daylight_trip_split,
    ),
    "Zones, routes and revenue": (
        revenue.revenue_rollup,
        revenue.daily_revenue_bridge,
        revenue.tips_by_payment_and_distance,
        demand.zone_weekday_hour_demand,
        demand.top_zones_per_hour,
        demand.zone_demand_trend,
        demand.zone_net_flow,
        fleet.peak_concurrent_trips,
        routes.route_travel_times,
        routes.route_fare_outliers,
        pooling.route_pooling_potential,
        network.zone_flow_rank,
        network.zone_fastest_paths,
        network.zone_communities,
    ),
    "Customers": (
        customers.high_value_customer_profiles,
        customers.customer_value_scores,
        customers.customer_cohort_retention,
        customers.customer_journeys,
        customers.customer_overlapping_rides,
        customers.linked_customer_accounts,
    ),
    "Estimates": (
        estimates.trip_metrics_approx,
        estimates.zone_distinct_customers_approx,
        estimates.trip_duration_quantiles_approx,
        estimates.frequent_routes_approx,
    ),
    "Learned models": (
        duration.trip_duration_model,
        tariffs.fare_tariff_fit,
        tips.generous_tip_classifier,
        forecast.zone_demand_forecast,
        forecast.zone_demand_backtest,
        segments.customer_segments,
        lapse.customer_lapse_model,
        destinations.customer_destination_suggestions,
        anomalies.trip_anomaly_scores,
    ),
}

JOBS = {job.__name__: job for area_jobs in JOBS_BY_AREA.values() for job in area_jobs}
