"""Test that the Java UDFs match NumPy tree predictions without using Python workers. All data is synthetic."""

from datetime import date, timedelta

import numpy as np
import pytest

from tests.support import assert_same_rows, get_physical_plan
from tillhouse.models import java_functions
from tillhouse.models.boosting import BoostingSettings
from tillhouse.operators import forecasting
from tillhouse.queries import forecasts
from tillhouse.sources.sizing import setting
from tillhouse.sources.tables import create_local_dataframe

SETTINGS = [
    BoostingSettings(),
    BoostingSettings(
        trees=30,
        depth=5,
        learning_rate=0.3,
        subsample=0.5,
        seed=7,
        bins=300,
        log_target=False,
    ),
    BoostingSettings(trees=10, depth=1, subsample=1, bins=2),
]


def create_varied_stores_df(spark):
    """Create five sales series: long with Sunday closures, constant, with refunds, decreasing, and minimum length."""
    rng = np.random.default_rng(0)
    sales = [
        rng.integers(3000, 9000, 500) * (np.arange(500) % 7 < 6),
        np.full(140, 50),
        rng.integers(-200, 900, 156),
        10**12 - np.arange(200) ** 4,
        rng.integers(0, 9, 113),
    ]
    rows = [
        (
            key,
            date(2024, 1, 1) + timedelta(day),
            int(amount),
            float(day // 5 % 2),
            int(amount != 0),
        )
        for key, store_sales in enumerate(sales)
        for day, amount in enumerate(store_sales)
    ]
    return create_local_dataframe(
        spark,
        rows,
        "key int, date date, sales long, promo_rate double, open_stores long",
    )


def assert_java_matches_numpy(spark, predict):
    java_df = predict()
    with setting(spark, java_functions.JAVA_TREES_CONF, "false"):
        numpy_df = predict()
    assert "EvalPython" in get_physical_plan(
        numpy_df
    ) and "EvalPython" not in get_physical_plan(java_df)
    assert_same_rows(java_df, numpy_df)


@pytest.mark.parametrize("settings", SETTINGS)
@pytest.mark.parametrize(
    "operator", [forecasting.backtest_gbm, forecasting.forecast_gbm]
)
def test_java_predictions_match_numpy(spark, operator, settings):
    assert_java_matches_numpy(
        spark,
        lambda: operator(create_varied_stores_df(spark), ["key"], settings=settings),
    )


def test_java_matches_numpy_with_missing_features_nulls_and_partial_last_fold(spark):
    series_df = create_varied_stores_df(spark).selectExpr(
        "key", "date", "sales", "if(day(date) > 3, promo_rate, NULL) promo_rate"
    )
    assert_java_matches_numpy(
        spark,
        lambda: forecasting.backtest_gbm(
            series_df, ["key"], 20, 9, BoostingSettings(trees=40)
        ),
    )


def test_univariate_series_is_fitted_once_in_jvm(spark, clean_dir):
    plan = get_physical_plan(forecasts.univariate_series_backtest(spark, clean_dir))
    assert "EvalPython" not in plan and plan.count(java_functions.BACKTEST) == 1


def test_falls_back_to_numpy_without_java_compiler(spark, tmp_path, monkeypatch):
    def run_backtest():
        return forecasting.backtest_gbm(
            create_varied_stores_df(spark), ["key"], settings=BoostingSettings(trees=5)
        )

    expected_df = run_backtest()
    original_compile = java_functions._compile
    monkeypatch.setattr(
        java_functions,
        "_compile",
        lambda _, class_path: original_compile(str(tmp_path), class_path),
    )
    monkeypatch.setattr(type(spark.catalog), "functionExists", lambda *_: False)
    fallback_df = run_backtest()
    assert "EvalPython" in get_physical_plan(
        fallback_df
    ) and "EvalPython" not in get_physical_plan(expected_df)
    assert_same_rows(fallback_df, expected_df)
