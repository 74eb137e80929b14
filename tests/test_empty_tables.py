"""Test that queries on empty source tables return empty or all-null results without raising."""

import pytest

from tests.support import collect_sorted_rows
from tillhouse.queries import forecasts, jobs, promotions, reports, streams


def each(*queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


def test_dashboard_extracts_return_only_promo_effect_row(spark, empty_dir):
    assert collect_sorted_rows(jobs.dashboard_extracts(spark, empty_dir)) == [
        ("promo_effect", 1, None, None)
    ]


@each(
    forecasts.backtest_gbm,
    forecasts.backtest_sarima,
    forecasts.sarima_coefficients,
    forecasts.sarima_order_search,
    forecasts.forecast_future,
    forecasts.chain_model_metrics,
    forecasts.chain_forecast_charts,
    forecasts.gbm_target_comparison,
    forecasts.pooled_gbm_holdout,
    forecasts.planned_promo_scenarios,
    forecasts.gbm_feature_importance,
    jobs.chain_forecast_job,
    jobs.store_forecast_job,
    promotions.store_welch_ttest,
    promotions.store_promo_lift,
    promotions.segment_promo_effect,
    promotions.multiplicative_promo_lift,
    reports.approx_sales_quantiles,
    reports.approx_trading_stores,
    streams.stream_sarima_update,
)
def test_query_returns_no_rows(spark, empty_dir, query):
    assert collect_sorted_rows(query(spark, empty_dir)) == []


@each(
    jobs.promo_effect_job,
    promotions.chain_welch_ttest,
    promotions.chain_promo_lift,
    promotions.store_date_effects_lift,
    promotions.clustered_lift_interval,
    promotions.bootstrap_uplift_interval,
)
def test_query_returns_one_row_with_zero_counts_and_null_statistics(
    spark, empty_dir, query
):
    (row,) = query(spark, empty_dir).collect()
    assert row.asDict() == {
        name: 0 if name.startswith("n_") else None for name in row.asDict()
    }
