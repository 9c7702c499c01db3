"""Compare every job that can be expressed in SQL with its reference query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from citydesk.plans import catalog, custom, nightly
from citydesk.plans import sql as nightly_sql
from citydesk.plans.charts import trends
from citydesk.plans.charts import reports as chart_reports
from citydesk.plans.charts import sql as charts_sql
from citydesk.plans.housing import county, metro, national, releases
from citydesk.plans.housing import sql as housing_sql
from citydesk.plans.ingest import drift, listings, loads, pages
from citydesk.plans.ingest import sql as ingest_sql
from citydesk.plans.maps import checked, dated, points, tooltips
from citydesk.plans.maps import reports as map_reports
from citydesk.plans.maps import sql as maps_sql
from citydesk.plans.quality import profiles, vocabulary
from citydesk.plans.quality import sql as quality_sql
from citydesk.plans.records import (
    addresses,
    backlog,
    businesses,
    exports,
    permits,
    resolution,
    selections,
    summaries,
)
from citydesk.plans.records import sql as records_sql
from citydesk.plans.spatial import neighbours, overviews
from citydesk.plans.spatial import sql as spatial_sql
from citydesk.streaming import counts, housing, housing_charts, incidents, statuses
from citydesk.streaming import sql as streaming_sql
from tests.support import assert_same_table, query

STATEMENTS = {
    nightly.nightly_refresh: nightly_sql.NIGHTLY_SUMMARY,
    catalog.publish_product_catalog: nightly_sql.PRODUCT_CATALOG,
    custom.publish_custom_products: nightly_sql.CUSTOM_POINTS_AND_CELLS,
    trends.service_request_trend: charts_sql.SERVICE_REQUEST_TREND,
    trends.incident_trend: charts_sql.INCIDENT_TREND,
    trends.permit_trend: charts_sql.PERMIT_TREND,
    trends.business_trend: charts_sql.BUSINESS_TREND,
    points.service_request_points: maps_sql.SERVICE_REQUEST_POINTS,
    points.incident_points: maps_sql.INCIDENT_POINTS,
    points.permit_points: maps_sql.PERMIT_POINTS,
    points.business_points: maps_sql.BUSINESS_POINTS,
    metro.metro_metric_series: housing_sql.METRO_METRIC_SERIES,
    metro.metro_metric_matrix: housing_sql.METRO_METRIC_MATRIX,
    county.county_comparison: housing_sql.COUNTY_COMPARISON,
    county.county_chart_matrices: housing_sql.COUNTY_CHART_MATRICES,
    chart_reports.series_recency_slots: charts_sql.SERIES_RECENCY_SLOTS,
    chart_reports.neighborhood_year_matrix: charts_sql.NEIGHBORHOOD_YEAR_MATRIX,
    chart_reports.topic_year_over_year: charts_sql.TOPIC_YEAR_OVER_YEAR,
    chart_reports.daily_volume_alerts: charts_sql.DAILY_VOLUME_ALERTS,
    chart_reports.late_arrival_restatements: charts_sql.LATE_ARRIVAL_RESTATEMENTS,
    chart_reports.midnight_cutoff_audit: charts_sql.MIDNIGHT_CUTOFF_AUDIT,
    points.publish_product_bundles: maps_sql.PUBLISHED_BUNDLES,
    checked.publish_checked_maps: maps_sql.MAP_DECISIONS,
    dated.store_events_by_date: maps_sql.EVENTS_BY_MONTH,
    dated.publish_maps_by_date: maps_sql.LATEST_POINTS,
    tooltips.all_product_tooltips: maps_sql.POINT_TOOLTIPS,
    points.clock_window_points: maps_sql.CLOCK_WINDOW_POINTS,
    tooltips.business_tooltips: maps_sql.BUSINESS_TOOLTIPS,
    map_reports.map_captions: maps_sql.MAP_CAPTIONS,
    map_reports.topic_coverage: maps_sql.TOPIC_COVERAGE,
    map_reports.anchor_windows: maps_sql.ANCHOR_WINDOWS,
    map_reports.daily_map_backfill: maps_sql.DAILY_MAP_BACKFILL,
    map_reports.check_volume_freshness: maps_sql.VOLUME_AND_FRESHNESS,
    county.county_label_lookup: housing_sql.COUNTY_LABEL_LOOKUP,
    national.all_metro_rolling_series: housing_sql.ALL_METRO_ROLLING_SERIES,
    national.all_metro_year_matrix: housing_sql.ALL_METRO_YEAR_MATRIX,
    national.panel_month_gaps: housing_sql.PANEL_MONTH_GAPS,
    national.metro_seasonal_polish: housing_sql.METRO_SEASONAL_POLISH,
    national.county_price_ranks: housing_sql.COUNTY_PRICE_RANKS,
    releases.archive_raw_snapshots: housing_sql.ARCHIVED_SNAPSHOTS,
    releases.housing_release_revisions: housing_sql.HOUSING_RELEASE_REVISIONS,
    pages.land_request_pages: ingest_sql.LANDED_REQUESTS,
    pages.land_permit_responses: ingest_sql.LANDED_PERMITS,
    drift.portal_schema_drift: ingest_sql.RECORD_FIELDS,
    pages.pull_completeness: ingest_sql.PULL_COMPLETENESS,
    pages.fill_absent_columns: ingest_sql.FILLED_REQUESTS,
    listings.check_required_columns: ingest_sql.LISTING_FILE_VALIDATION,
    listings.scan_listing_csv: ingest_sql.LISTING_ROWS,
    pages.requests_from_complete_pulls: ingest_sql.REQUESTS_FROM_COMPLETE_PULLS,
    listings.consolidate_listing_files: ingest_sql.CONSOLIDATED_LISTINGS,
    loads.upsert_request_versions: ingest_sql.CURRENT_REQUEST_VERSIONS,
    loads.incremental_monthly_counts: ingest_sql.DISTINCT_MONTHLY_COUNTS,
    profiles.profile_nulls: quality_sql.MISSING_VALUES,
    profiles.count_duplicate_rows: quality_sql.DUPLICATE_ROWS,
    profiles.check_unique_cells: quality_sql.DUPLICATE_PANEL_KEYS,
    profiles.coordinate_quarantine: quality_sql.UNMAPPABLE_RECORDS,
    vocabulary.category_vocabulary: quality_sql.CATEGORY_VOCABULARY,
    vocabulary.topic_rule_audit: quality_sql.RULE_MATCHES,
    vocabulary.city_spelling_audit: quality_sql.CITY_SPELLING_AUDIT,
    exports.tag_topics: records_sql.TOPIC_TAGS,
    selections.export_topic_closures: records_sql.GRAFFITI_CLOSURES,
    exports.civic_events_union: records_sql.CIVIC_EVENTS,
    exports.dedupe_first_by_key: records_sql.FIRST_PERMIT_RECORDS,
    exports.newest_first_pages: records_sql.NEWEST_FIRST_PAGES,
    exports.request_display_fields: records_sql.REQUEST_DISPLAY_FIELDS,
    exports.permit_display_fields: records_sql.PERMIT_DISPLAY_FIELDS,
    summaries.count_breakdowns: records_sql.COUNT_BREAKDOWNS,
    summaries.clock_window_counts: records_sql.CLOCK_WINDOW_COUNTS,
    summaries.category_month_summary: records_sql.CATEGORY_MONTH_SUMMARY,
    summaries.incident_case_counts: records_sql.INCIDENT_CASE_COUNTS,
    summaries.neighborhood_monthly_profile: records_sql.NEIGHBORHOOD_MONTHLY_PROFILE,
    permits.daily_permit_costs: records_sql.DAILY_PERMIT_COSTS,
    permits.permit_completion_times: records_sql.PERMIT_COMPLETION_TIMES,
    businesses.business_activity_by_month: records_sql.BUSINESS_ACTIVITY_BY_MONTH,
    businesses.business_relocation_flows: records_sql.BUSINESS_RELOCATION_FLOWS,
    addresses.top_addresses_by_topic: records_sql.TOP_ADDRESSES_BY_TOPIC,
    addresses.repeat_request_episodes: records_sql.REPEAT_REQUEST_EPISODES,
    backlog.open_request_backlog: records_sql.OPEN_REQUEST_BACKLOG,
    resolution.request_resolution_times: records_sql.REQUEST_RESOLUTION_TIMES,
    resolution.request_closure_curves: records_sql.REQUEST_CLOSURE_CURVES,
    resolution.closure_log_audit: records_sql.CLOSURE_VERDICTS,
    neighbours.requests_near_incidents: spatial_sql.REQUESTS_NEAR_INCIDENTS,
    neighbours.duplicate_report_clusters: spatial_sql.DUPLICATE_REPORT_CLUSTERS,
    overviews.marker_cluster_cells: spatial_sql.MARKER_CLUSTER_CELLS,
    overviews.hotspot_regions: spatial_sql.HOTSPOT_REGIONS,
    counts.stream_monthly_counts: streaming_sql.MONTHLY_COUNTS,
    counts.stream_rolling_day_counts: streaming_sql.ROLLING_DAY_COUNTS,
    incidents.stream_recent_points: streaming_sql.RECENT_POINTS,
    incidents.stream_dedupe_incidents: streaming_sql.LANDED_INCIDENTS,
    statuses.stream_status_changes: streaming_sql.STATUS_CHANGES,
    housing.housing_refresh_on_change: streaming_sql.CHECK_DECISIONS,
    housing_charts.housing_feed_to_charts: streaming_sql.HOUSING_CHART_CELLS,
}

# These jobs fail on empty housing input; the housing and nightly tests cover that case.
JOBS_REQUIRING_HOUSING = {
    nightly.nightly_refresh,
    *(job for pair in nightly.HOUSING_JOBS for job in pair),
}

CASES = [
    pytest.param(job, tables, id=f"{tables.removesuffix('_dir')}-{job.__name__}")
    for tables in ("sample_dir", "odd_dir", "empty_dir")
    for job in STATEMENTS
    if tables != "empty_dir" or job not in JOBS_REQUIRING_HOUSING
]


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future per selected case. Small jobs mostly wait, so they run concurrently."""

    def run_job(job, input_dir):
        return job(spark, input_dir).toArrow()

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    # The first foreachBatch starts PySpark's callback server, which is not thread-safe.
    spark.readStream.format("rate").load().writeStream.foreachBatch(print)
    pool = ThreadPoolExecutor(6)
    yield {
        (job, tables): pool.submit(run_job, job, request.getfixturevalue(tables))
        for job, tables in ((case["job"], case["tables"]) for case in selected)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("job", "tables"), CASES)
def test_job_matches_reference_sql(results, request, job, tables):
    expected = query(STATEMENTS[job], request.getfixturevalue(tables))
    assert expected.num_rows > 0 or tables == "empty_dir"
    assert_same_table(results[job, tables].result(), expected)
