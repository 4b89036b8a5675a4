"""Registry of all queries by name, used by the command-line interface."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from casecurve.jobs import (
    corrections,
    ingest,
    load,
    name_repair,
    nightly,
    publish,
    refresh,
    upkeep,
)
from casecurve.models import death_lag, forecast, growth, reproduction, shapes, waves
from casecurve.plans import (
    allocation,
    counts,
    curves,
    feed_checks,
    geography,
    metrics,
    name_checks,
    population,
    rankings,
    rollups,
    runs,
    statements,
)
from casecurve.streaming import rates, sums, versions

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    query.__name__: query
    for query in (
        publish.metro_metrics_publish,
        publish.county_metrics_publish,
        publish.area_metrics_publish,
        refresh.metrics_incremental_refresh,
        refresh.metrics_month_backfill,
        load.catalog_reports_load,
        load.report_validation,
        load.label_rollup,
        load.area_report_extract,
        ingest.report_files_ingest,
        ingest.metrics_with_deliveries,
        ingest.delivery_quality,
        corrections.latest_report_versions,
        corrections.report_revisions_merge,
        corrections.revision_impact,
        corrections.corrected_county_metrics,
        nightly.delivered_reports_publish,
        upkeep.report_store_compaction,
        upkeep.published_table_retention,
        name_repair.report_name_repair,
        statements.sql_area_counts,
        allocation.unassigned_case_allocation,
        population.metro_population,
        population.area_population,
        population.name_contains_total,
        counts.county_daily_counts,
        counts.daily_counts_preview,
        counts.county_slices_union,
        metrics.regional_metrics,
        metrics.series_metrics_long,
        metrics.world_province_changes,
        rollups.state_daily_metrics,
        rollups.area_combined_rates,
        rollups.geography_rollup,
        rollups.weekly_incidence,
        rollups.approx_rate_quantiles,
        curves.calendar_moving_average,
        curves.gap_filled_series,
        curves.outbreak_aligned_curves,
        curves.lagged_fatality_ratio,
        curves.monotone_repair,
        curves.site_completed_totals,
        rankings.latest_county_snapshot,
        rankings.daily_top_counties,
        rankings.county_peaks,
        rankings.high_incidence_episodes,
        geography.neighbor_rates,
        geography.county_merge_resolution,
        geography.merged_county_rates,
        geography.hotspot_clusters,
        geography.spread_distance,
        name_checks.census_audit,
        name_checks.area_rule_audit,
        name_checks.state_census_coverage,
        name_checks.unmatched_counties,
        name_checks.county_name_suggestions,
        feed_checks.reporting_gaps,
        feed_checks.stale_count_streaks,
        feed_checks.backlog_spikes,
        feed_checks.reporting_delays,
        feed_checks.counts_as_of,
        feed_checks.approx_reporting_coverage,
        runs.latest_published_run,
        growth.county_growth_fit,
        reproduction.reproduction_number,
        death_lag.death_lag_fit,
        forecast.weekly_case_forecast,
        shapes.curve_shape_clusters,
        waves.wave_segmentation,
        sums.stream_daily_counts,
        sums.stream_arrival_windows,
        rates.stream_county_metrics,
        rates.stream_threshold_alerts,
        versions.stream_report_dedup,
        versions.stream_current_revisions,
    )
}
