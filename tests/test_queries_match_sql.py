"""Each job over the stored tables equals the SQL statement of its result, run in DuckDB."""

import os

import duckdb
import pytest

from etlcraft.plans import indicators, metrics, places, reviews, sales
from etlcraft.testing import differences, duckdb_views
from tests.conftest import TABLES

CASES = [
    (places.places_clean, places.PLACES_CLEAN_SQL),
    (places.places_current, places.PLACES_CURRENT_SQL),
    (places.place_rating_history, places.PLACE_RATING_HISTORY_SQL),
    (places.places_ranking, places.PLACES_RANKING_SQL),
    (places.places_ranking_preview, places.PLACES_RANKING_PREVIEW_SQL),
    (places.category_ranking_filtered, places.CATEGORY_RANKING_FILTERED_SQL),
    (places.category_rating_summary_job, places.CATEGORY_RATING_SUMMARY_SQL),
    (places.daily_rating_spread_job, places.DAILY_RATING_SPREAD_SQL),
    (places.rating_coverage_by_date_job, places.RATING_COVERAGE_BY_DATE_SQL),
    (sales.stg_orders, sales.STG_ORDERS_SQL),
    (sales.dim_customers, sales.DIM_CUSTOMERS_SQL),
    (sales.fact_sales, sales.FACT_SALES_SQL),
    (sales.sales_data_tests, sales.SALES_DATA_TESTS_SQL),
    (sales.orders_without_product_job, sales.ORDERS_WITHOUT_PRODUCT_SQL),
    (sales.customers_without_orders_job, sales.CUSTOMERS_WITHOUT_ORDERS_SQL),
    (sales.sales_by_city_month_job, sales.SALES_BY_CITY_MONTH_SQL),
    (sales.product_sales_summary_job, sales.PRODUCT_SALES_SUMMARY_SQL),
    (sales.top_customers_by_revenue_job, sales.TOP_CUSTOMERS_BY_REVENUE_SQL),
    (sales.duplicate_customer_keys_job, sales.DUPLICATE_CUSTOMER_KEYS_SQL),
    (sales.orphan_sales_customers_job, sales.ORPHAN_SALES_CUSTOMERS_SQL),
    (sales.nonpositive_sales_rows_job, sales.NONPOSITIVE_SALES_ROWS_SQL),
    (sales.incomplete_sales_rows_job, sales.INCOMPLETE_SALES_ROWS_SQL),
    (sales.customer_retention_job, sales.CUSTOMER_RETENTION_SQL),
    (sales.sales_facts_publish, sales.SALES_FACTS_PUBLISH_SQL),
    (places.place_records_quarantine, places.PLACE_RECORDS_QUARANTINE_SQL),
    (indicators.panel_unmatched_keys, indicators.PANEL_UNMATCHED_KEYS_SQL),
    (indicators.hdi_clean, indicators.HDI_CLEAN_SQL),
    (indicators.hdi_clean_interpolated, indicators.HDI_CLEAN_INTERPOLATED_SQL),
    (indicators.wdi_clean, indicators.WDI_CLEAN_SQL),
    (indicators.wdi_clean_interpolated, indicators.WDI_CLEAN_INTERPOLATED_SQL),
    (indicators.indicators_curated, indicators.INDICATORS_CURATED_SQL),
    (indicators.indicators_curated_interpolated, indicators.INDICATORS_CURATED_INTERPOLATED_SQL),
    (indicators.panel_key_uniqueness, indicators.PANEL_KEY_UNIQUENESS_SQL),
    (indicators.area_code_spellings_job, indicators.AREA_CODE_SPELLINGS_SQL),
    (indicators.wdi_indicator_inventory_job, indicators.WDI_INDICATOR_INVENTORY_SQL),
    (indicators.panel_key_profile_job, indicators.PANEL_KEY_PROFILE_SQL),
    (indicators.hdi_null_profile, indicators.HDI_NULL_PROFILE_SQL),
    (indicators.wdi_null_profile, indicators.WDI_NULL_PROFILE_SQL),
    (indicators.indicators_row_reconciliation, indicators.INDICATORS_ROW_RECONCILIATION_SQL),
    (indicators.hdi_level_counts, indicators.HDI_LEVEL_COUNTS_SQL),
    (indicators.hdi_level_counts_by_year, indicators.HDI_LEVEL_COUNTS_BY_YEAR_SQL),
    (indicators.report_trend, indicators.REPORT_TREND_SQL),
    (indicators.report_correlation, indicators.REPORT_CORRELATION_SQL),
    (indicators.report_correlation_by_year, indicators.REPORT_CORRELATION_BY_YEAR_SQL),
    (indicators.report_detail, indicators.REPORT_DETAIL_SQL),
    (indicators.indicator_formula_features, indicators.INDICATOR_FORMULA_FEATURES_SQL),
    (indicators.wdi_request_plan, indicators.WDI_REQUEST_PLAN_SQL),
    (indicators.indicators_ingest_wdi, indicators.INDICATORS_INGEST_WDI_SQL),
    (indicators.cleaned_panel_csv_roundtrip, indicators.CLEANED_PANEL_CSV_ROUNDTRIP_SQL),
    (indicators.indicators_refresh, indicators.INDICATORS_REFRESH_SQL),
    (metrics.daily_metrics, metrics.DAILY_METRICS_SQL),
    (metrics.daily_metrics_backfill, metrics.DAILY_METRICS_BACKFILL_SQL),
    (metrics.latest_daily_metrics, metrics.LATEST_DAILY_METRICS_SQL),
    (metrics.metric_for_date, metrics.METRIC_FOR_DATE_SQL),
    (metrics.metric_table_checks, metrics.METRIC_TABLE_CHECKS_SQL),
    (reviews.arrival_file_paths_job, reviews.ARRIVAL_FILE_PATHS_SQL),
    (reviews.pending_raw_files_job, reviews.PENDING_RAW_FILES_SQL),
    (reviews.review_star_distribution_job, reviews.REVIEW_STAR_DISTRIBUTION_SQL),
    (reviews.reviews_per_file_job, reviews.REVIEWS_PER_FILE_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_reference_sql(spark, tables, duck, job, sql):
    assert differences(job(spark, tables), duck.sql(sql).fetchall()) == []


@pytest.fixture(scope="module")
def odd_tables(data_dir):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no table copy with nulls and repeated keys next to the scale folders")
    return folder


@pytest.fixture(scope="module")
def odd_duck(odd_tables):
    con = duckdb.connect()
    duckdb_views(con, odd_tables, TABLES)
    return con


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_reference_sql_on_odd_rows(spark, odd_tables, odd_duck, job, sql):
    assert differences(job(spark, odd_tables), odd_duck.sql(sql).fetchall()) == []
