"""Compare each query expressible in SQL with its DuckDB reference, on generated and edge-case tables."""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from rooftally.analytics import duckdb_sql as analytics_sql
from rooftally.analytics import queries as analytics
from rooftally.audit import duckdb_sql as audit_sql
from rooftally.audit import queries as audit
from rooftally.etl import duckdb_sql as etl_sql
from rooftally.etl import queries as etl
from rooftally.quality import duckdb_sql as quality_sql
from rooftally.quality import queries as quality
from rooftally.warehouse import duckdb_sql as warehouse_sql
from rooftally.warehouse import queries as warehouse
from tests.comparison import assert_matches_sql

EXPECTED_SQL = {
    etl.extract_spain: etl_sql.SPANISH_LISTINGS,
    etl.extract_uk: etl_sql.BRITISH_LISTINGS,
    etl.extract_netherlands: etl_sql.DUTCH_LISTINGS,
    etl.price_index_ingest: etl_sql.PROCESSED_PRICE_INDEX,
    etl.union_sources: etl_sql.COMBINED_LISTINGS,
    etl.classify_property_type: etl_sql.PROPERTY_TYPE_TEXTS,
    etl.coerce_raw_types: etl_sql.TYPED_SPANISH_VALUES,
    etl.parse_amounts: etl_sql.DUTCH_AMOUNTS,
    etl.normalize_text: etl_sql.NORMALIZED_TEXT,
    etl.dedup_exact: etl_sql.DISTINCT_LISTINGS,
    etl.dedup_keep_first: etl_sql.DEDUPLICATED_LISTINGS,
    etl.impute_median: etl_sql.MEDIAN_IMPUTED,
    etl.validate_listings: etl_sql.VALIDATION_RESULTS,
    etl.luxury_segment: etl_sql.LUXURY_LABELS,
    etl.pseudonymize_ids: etl_sql.PSEUDONYMS,
    etl.trim_upper_quantiles: etl_sql.TRIMMED_LISTINGS,
    etl.clean_listings: etl_sql.CLEAN_LISTINGS,
    etl.clean_step_audit: etl_sql.CLEANING_ROW_COUNTS,
    etl.listing_price_history: etl_sql.PRICE_PERIODS,
    etl.etl_end_to_end: etl_sql.LOADED_FACTS,
    warehouse.dim_places_build: warehouse_sql.PLACE_DIMENSIONS,
    warehouse.dim_time_build: warehouse_sql.TIME_DIMENSION,
    warehouse.star_schema_build: warehouse_sql.STAR_SCHEMA_FACTS,
    warehouse.star_denormalize: warehouse_sql.WIDE_VIEW,
    warehouse.table_preview: warehouse_sql.FACTS_PREVIEW,
    warehouse.table_row_counts: warehouse_sql.ROW_COUNTS,
    warehouse.constraint_check: warehouse_sql.CONSTRAINT_VIOLATIONS,
    warehouse.warehouse_load: warehouse_sql.LOADED_ROW_COUNTS,
    warehouse.dim_city_upsert: warehouse_sql.UPSERTED_CITIES,
    warehouse.warehouse_append_batch: warehouse_sql.APPENDED_FACTS,
    warehouse.warehouse_resegment: warehouse_sql.RELABELLED_FACTS,
    warehouse.sql_explorer: warehouse_sql.SOURCE_YEARS,
    warehouse.sql_country_segment: warehouse_sql.SEGMENT_PRICES,
    warehouse.sql_city_summary: warehouse_sql.CITY_SUMMARY,
    analytics.luxury_by_country: analytics_sql.LUXURY_BY_COUNTRY,
    analytics.top_cities_min_support: analytics_sql.TOP_CITIES_MIN_SUPPORT,
    analytics.luxury_by_type: analytics_sql.LUXURY_BY_TYPE,
    analytics.yearly_price_by_country: analytics_sql.YEARLY_PRICES,
    analytics.segment_comparison: analytics_sql.SEGMENT_COMPARISON,
    analytics.rollup_country_segment: analytics_sql.SEGMENT_ROLLUP,
    analytics.cube_country_type_segment: analytics_sql.TYPE_CUBE,
    analytics.olap_report_job: analytics_sql.OLAP_WORKBOOK,
    analytics.facet_values: analytics_sql.FACET_VALUES,
    analytics.kpi_filtered: analytics_sql.DASHBOARD_KPIS,
    analytics.trim_after_filter: analytics_sql.SCATTER_POINTS,
    analytics.dashboard_refresh: analytics_sql.DASHBOARD_BARS,
    analytics.filtered_export: analytics_sql.EXPORTED_SELECTION,
    analytics.city_dashboard_refresh: analytics_sql.CITY_DASHBOARD_BARS,
    analytics.city_dashboard_points: analytics_sql.CITY_SCATTER_POINTS,
    analytics.kpi_overall: analytics_sql.CITY_DASHBOARD_KPIS,
    analytics.avg_price_by_city: analytics_sql.CITY_PRICES,
    analytics.top_neighborhoods: analytics_sql.TOP_NEIGHBORHOODS,
    analytics.type_counts_share: analytics_sql.TYPE_SHARES,
    analytics.exploration_report_job: analytics_sql.MARKET_BREAKDOWN,
    analytics.box_unit_price_by_city: analytics_sql.CITY_UNIT_PRICE_BOX_STATS,
    analytics.pairwise_distribution: analytics_sql.PAIR_PLOT,
    analytics.figure_tables_job: analytics_sql.FIGURE_BARS,
    analytics.avg_price_by_country: analytics_sql.TRIMMED_COUNTRY_PRICES,
    analytics.top_cities: analytics_sql.TRIMMED_TOP_CITIES,
    analytics.top_property_types: analytics_sql.TRIMMED_TOP_TYPES,
    analytics.segment_counts: analytics_sql.SEGMENT_COUNTS,
    analytics.price_histogram: analytics_sql.PRICE_HISTOGRAM,
    analytics.box_unit_price_by_segment: analytics_sql.SEGMENT_UNIT_PRICE_BOX_STATS,
    analytics.box_price_by_bedrooms: analytics_sql.BEDROOM_PRICE_BOX_STATS,
    analytics.correlation_matrix: analytics_sql.CORRELATIONS,
    analytics.daily_listing_counts: analytics_sql.DAILY_COUNTS,
    analytics.city_luxury_position: analytics_sql.CITY_LUXURY_RANKING,
    analytics.city_luxury_growth: analytics_sql.CITY_LUXURY_GROWTH,
    analytics.index_adjusted_prices: analytics_sql.INDEX_ADJUSTED_PRICES,
    quality.profile_duplicates: quality_sql.DUPLICATE_COUNTS,
    quality.profile_describe: quality_sql.NUMERIC_SUMMARIES,
    quality.value_counts: quality_sql.VALUE_COUNTS,
    quality.iqr_outliers: quality_sql.OUTLIER_FENCES,
    quality.null_mask: quality_sql.NULL_MASK,
    quality.histogram_auto_bins: quality_sql.AUTOMATIC_HISTOGRAMS,
    quality.profile_report_job: quality_sql.COLUMN_PROFILE,
    quality.quality_report: quality_sql.QUALITY_REPORT,
    quality.batch_report_job: quality_sql.BATCH_METRICS,
    audit.audit_log_report: audit_sql.AUDIT_STEPS,
    audit.audit_funnel: audit_sql.PHASE_FUNNEL,
    audit.audit_run_summary: audit_sql.RUN_SUMMARIES,
}

# These queries register tables or views under fixed names, so they cannot run concurrently in one session.
CATALOG_QUERIES = [
    etl.etl_end_to_end,
    warehouse.warehouse_load,
    warehouse.sql_explorer,
    warehouse.sql_country_segment,
    warehouse.sql_city_summary,
]

SIZE_CHECKED_QUERIES = [
    etl.union_sources,
    etl.luxury_segment,
    warehouse.dim_places_build,
    warehouse.dim_city_upsert,
    warehouse.star_denormalize,
    analytics.facet_values,
    analytics.box_unit_price_by_city,
    analytics.city_luxury_position,
    analytics.index_adjusted_prices,
    quality.value_counts,
]

QUERIES_WITH_STATISTICS = [
    etl.clean_step_audit,
    warehouse.star_schema_build,
    warehouse.constraint_check,
    warehouse.warehouse_resegment,
    analytics.olap_report_job,
    analytics.kpi_filtered,
    analytics.figure_tables_job,
    analytics.correlation_matrix,
    quality.profile_report_job,
]


def _name(query) -> str:
    return query.__name__


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, awkward_dir, empty_dir):
    """Return completed comparison futures by selected query. Small queries are latency-bound, so run concurrently."""
    catalog_lock = threading.Lock()

    def compare(query, input_dir):
        with catalog_lock if query in CATALOG_QUERIES else nullcontext():
            assert_matches_sql(query(spark, input_dir), EXPECTED_SQL[query], input_dir)

    def get_input_dirs(query):
        return [
            data_dir,
            awkward_dir,
            *([empty_dir] if query in QUERIES_WITH_STATISTICS else []),
        ]

    selected = [
        item.callspec.params["query"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            query: [pool.submit(compare, query, path) for path in get_input_dirs(query)]
            for query in selected
        }


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=_name)
def test_matches_sql_on_generated_edge_case_and_empty_tables(comparisons, query):
    for future in comparisons[query]:
        future.result()


@pytest.mark.parametrize("query", SIZE_CHECKED_QUERIES, ids=_name)
def test_matches_sql_when_size_thresholds_are_exceeded(
    spark, awkward_dir, nothing_is_small, query
):
    assert_matches_sql(query(spark, awkward_dir), EXPECTED_SQL[query], awkward_dir)
