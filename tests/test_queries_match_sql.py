"""Check that every query with a SQL equivalent matches DuckDB on the sample and edge-case datasets."""

import pytest

from tests.support import assert_same_rows, run_sql
from tillhouse.queries import (
    forecasts,
    forecasts_sql,
    jobs,
    jobs_sql,
    modelling,
    modelling_sql,
    promotions,
    promotions_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
    submissions,
    submissions_sql,
)

SQL_BY_QUERY = {
    jobs.build_star_schema: jobs_sql.STAR_SCHEMA_OBJECTS,
    jobs.daily_series_from_marts: jobs_sql.CHAIN_SERIES,
    jobs.publish_reporting_views: jobs_sql.PUBLISHED_ROW_COUNTS,
    jobs.full_refresh: jobs_sql.REFRESHED_ROW_COUNTS,
    jobs.refresh_restart: jobs_sql.PUBLISHED_DAILY_TOTALS,
    modelling.stg_sales: modelling_sql.STAGED_SALES,
    modelling.dim_store: modelling_sql.STORE_DIMENSION,
    modelling.dim_date: modelling_sql.DATE_DIMENSION,
    modelling.fct_sales: modelling_sql.SALES_FACT,
    modelling.facts_with_dimensions: modelling_sql.WIDE_FACTS,
    modelling.quality_report: modelling_sql.QUALITY_REPORT,
    modelling.check_not_null: modelling_sql.NULL_CELLS,
    modelling.check_unique: modelling_sql.DUPLICATE_STORE_DAYS,
    modelling.check_accepted_values: modelling_sql.INVALID_VALUES,
    modelling.check_relationships: modelling_sql.ORPHAN_FACTS,
    modelling.quarantine_bad_facts: modelling_sql.FACTS_WITH_QUALITY_STATUS,
    modelling.missing_day_gaps: modelling_sql.MISSING_DAY_GAPS,
    modelling.merge_feed_into_facts: modelling_sql.MERGED_FACTS,
    modelling.incremental_daily_sales: modelling_sql.UPDATED_DAILY_SALES,
    reports.daily_sales: reports_sql.DAILY_SALES,
    reports.store_summary: reports_sql.STORE_SUMMARY,
    reports.headline_kpis: reports_sql.HEADLINE_KPIS,
    reports.monthly_sales: reports_sql.MONTHLY_SALES,
    reports.recent_days: reports_sql.RECENT_DAYS,
    reports.top_stores: reports_sql.TOP_STORES,
    reports.dataset_profile: reports_sql.DATASET_PROFILE,
    reports.segment_monthly_sales: reports_sql.SEGMENT_MONTHLY_SALES,
    reports.sales_by_competition: reports_sql.SALES_BY_COMPETITION,
    forecasts.backtest_seasonal_naive: forecasts_sql.SEASONAL_NAIVE_BACKTEST,
    forecasts.recursive_weekday_forecast: forecasts_sql.RECURSIVE_WEEKDAY_FORECAST,
    submissions.forecast_mae: submissions_sql.FORECAST_MAE,
    submissions.compare_models: submissions_sql.MODEL_COMPARISON,
    submissions.best_model_gate: submissions_sql.BEST_MODEL_GATE,
    submissions.model_leaderboard: submissions_sql.MODEL_LEADERBOARD,
    submissions.residual_band: submissions_sql.BACKTEST_INTERVALS,
    submissions.forecast_table: submissions_sql.FORECAST_TABLE,
    submissions.forecast_slices: submissions_sql.FORECAST_SLICES,
    submissions.bottom_up_forecast: submissions_sql.BOTTOM_UP_FORECAST,
    promotions.promo_panel: promotions_sql.PROMO_PANEL,
    promotions.cohort_means: promotions_sql.COHORT_MEANS,
    promotions.monthly_effect_size: promotions_sql.MONTHLY_EFFECT_SIZE,
    streams.stream_feed_ingest: streams_sql.DISTINCT_MESSAGES,
    streams.stream_upsert_facts: streams_sql.LATEST_SALES_RECORDS,
    streams.stream_quality_monitor: streams_sql.HOURLY_ERROR_COUNTS,
    streams.stream_forecast_error: streams_sql.DAILY_FORECAST_ERRORS,
    streams.stream_daily_sales: streams_sql.DAILY_TOTALS,
    streams.stream_store_summary: reports_sql.STORE_SUMMARY,
    streams.stream_promo_ttest: streams_sql.PROMO_TESTS_BY_TYPE,
    streams.stream_next_day_features: streams_sql.NEXT_DAY_FEATURES,
}


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(query(spark, data_dir), run_sql(SQL_BY_QUERY[query], data_dir))
