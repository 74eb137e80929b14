"""Test demand models for holdout accuracy, data leakage, and agreement with reference implementations."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, when

from tests.made_up import date_at_offset
from tests.support import assert_same_rows, collect_sorted_rows, run_sql
from tillhouse.models.boosting import BoostingSettings, fit_prefixes
from tillhouse.operators import features, forecasting, scoring
from tillhouse.operators.features import MODEL_INPUTS
from tillhouse.queries import forecasts, inputs, jobs, streams
from tillhouse.queries.inputs import STORE_KEYS
from tillhouse.queries.streams_sql import LATEST_SALES_RECORDS

parametrize_datasets = pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
parametrize_models = pytest.mark.parametrize(
    "backtest", [forecasting.backtest_gbm, forecasting.backtest_sarima]
)


def collect_long_series(spark, data_dir) -> dict:
    """Return date-indexed sales for each store with more than 112 dates."""
    sales_pdf = (
        inputs.read_store_sales(spark, data_dir)
        .toPandas()
        .set_index("date")
        .sort_index()
    )
    return {
        store: store_pdf.sales
        for store, store_pdf in sales_pdf.groupby("store_id")
        if len(store_pdf) > 112
    }


def reference_sarima_forecasts(y, theta, seasonal_theta):
    """Return one-step forecasts for positions 8 to len(y) and the sum of squared errors. Coefficients may be arrays."""
    errors, predicted = [0.0 * theta] * 8, []
    for t in range(8, len(y) + 1):
        ma_term = (
            theta * errors[t - 1]
            + seasonal_theta * errors[t - 7]
            + theta * seasonal_theta * errors[t - 8]
        )
        predicted.append(y[t - 1] + y[t - 7] - y[t - 8] + ma_term)
        errors += [y[t] - predicted[-1]] if t < len(y) else []
    return predicted, sum(error**2 for error in errors)


def create_series_df(spark, sales_by_key: dict):
    rows = [
        (key, date_at_offset(i), amount, 0.0, 1)
        for key, sales in sales_by_key.items()
        for i, amount in enumerate(sales)
    ]
    return spark.createDataFrame(
        rows, "key string, date date, sales long, promo_rate double, open_stores long"
    )


def mae(df, column="predicted") -> float:
    return df.agg(avg(F.abs(col("actual") - col(column)))).first()[0]


@pytest.mark.parametrize(
    "query, fold_size, limit",
    [(forecasts.backtest_gbm, 7, 1), (forecasts.backtest_sarima, 14, 1.1)],
)
def test_backtests_cover_84_days_and_are_competitive_with_seasonal_naive(
    spark, sample_dir, query, fold_size, limit
):
    series = collect_long_series(spark, sample_dir)
    result = collect_sorted_rows(query(spark, sample_dir))
    assert [row[:4] for row in result] == [
        (store, date, step // fold_size, amount)
        for store, y in series.items()
        for step, (date, amount) in enumerate(y[-84:].items())
    ]
    baseline_mae = np.mean([y.diff(7).abs()[-84:] for y in series.values()])
    assert (
        np.mean([abs(actual - predicted) for *_, actual, predicted in result])
        < limit * baseline_mae
    )


@parametrize_models
def test_no_leakage_from_same_day_sales_future_sales_or_other_stores(
    spark, awkward_dir, backtest
):
    series_df = inputs.read_store_series(spark, awkward_dir)
    cutoff = date_at_offset(330)
    perturbed_sales = when(col("date") >= cutoff, 5 * col("sales") + 9).otherwise(
        col("sales")
    )
    perturbed_df = series_df.where("store_id < 3").withColumn("sales", perturbed_sales)
    expected_df, result_df = (
        backtest(df, STORE_KEYS).drop("actual")
        for df in (series_df, perturbed_df.repartition(3))
    )
    assert np.isfinite(expected_df.toPandas().predicted).all()
    is_unaffected = (col("date") <= cutoff) & (col("store_id") < 3)
    assert_same_rows(result_df.where(is_unaffected), expected_df.where(is_unaffected))


@parametrize_models
def test_backtest_handles_constant_series_null_keys_short_series_and_partial_last_fold(
    spark, backtest
):
    series_df = create_series_df(
        spark, {None: [40] * 39, "zero": [0] * 50, "short": [5] * 38}
    )
    result_df = backtest(series_df, ["key"], test_size=10, refit_every=4).withColumn(
        "predicted", F.round("predicted", 6)
    )
    folds = [0] * 4 + [1] * 4 + [2] * 2
    assert collect_sorted_rows(result_df, "key", "fold", "predicted") == [
        (k, f, y) for k, y in ((None, 40), ("zero", 0)) for f in folds
    ]


@parametrize_datasets
def test_sarima_coefficients_reach_grid_search_minimum(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    series = collect_long_series(spark, data_dir)
    fits = forecasts.sarima_coefficients(spark, data_dir).collect()
    assert {fit.store_id: fit.n_days for fit in fits} == {
        store: len(y) for store, y in series.items()
    }
    grid = np.meshgrid(*[np.linspace(-0.99, 0.99, 67)] * 2)
    for fit in fits:
        y = series[fit.store_id].to_numpy(float)
        predicted, sse = reference_sarima_forecasts(y, fit.theta, fit.seasonal_theta)
        assert max(abs(fit.theta), abs(fit.seasonal_theta)) <= 0.99
        assert (fit.sse, fit.next_prediction) == pytest.approx(
            (sse, predicted[-1]), rel=1e-9, abs=1e-6
        )
        assert fit.sse_at_zero == pytest.approx(reference_sarima_forecasts(y, 0, 0)[1])
        assert fit.sse <= 1.001 * reference_sarima_forecasts(y, *grid)[1].min()


def test_order_search_selects_order_with_lowest_backtest_mae(spark, sample_dir):
    series_df = inputs.read_store_sales(spark, sample_dir)
    mae_by_order = {}
    for model in forecasting.SARIMA_CANDIDATES:
        backtest_df = forecasting.backtest_sarima(series_df, STORE_KEYS, model=model)
        mae_by_order[str(model)] = dict(
            backtest_df.groupBy("store_id")
            .agg(expr("avg(abs(actual - predicted))"))
            .collect()
        )
    result = forecasts.sarima_order_search(spark, sample_dir).collect()
    assert len({row.best_order for row in result}) > 1
    for row in result:
        store_maes = {
            order: by_store[row.store_id] for order, by_store in mae_by_order.items()
        }
        assert [row.best_mae, store_maes[row.best_order]] == pytest.approx(
            [min(store_maes.values())] * 2
        )
        assert row.default_mae == pytest.approx(store_maes["(0,1,1)(0,1,1,7)"])


@parametrize_datasets
def test_streaming_sarima_forecasts_match_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result_pdf = (
        streams.stream_sarima_update(spark, data_dir).toPandas().sort_values("date")
    )
    feed_pdf = (
        run_sql(LATEST_SALES_RECORDS, data_dir).to_pandas().sort_values("sale_date")
    )
    n_checked = 0
    for store, y in collect_long_series(spark, data_dir).items():
        new_sales_pdf = feed_pdf[
            (feed_pdf.store_key == store) & (feed_pdf.sale_date > y.index[-1])
        ]
        store_pdf = result_pdf[result_pdf.store_id == store]
        assert list(zip(store_pdf.date, store_pdf.actual)) == list(
            zip(new_sales_pdf.sale_date, new_sales_pdf.sales)
        )
        for coefficients in set(zip(store_pdf.theta, store_pdf.seasonal_theta)):
            predicted, _ = reference_sarima_forecasts(
                [*y, *new_sales_pdf.sales], *coefficients
            )
            np.testing.assert_allclose(
                store_pdf.predicted,
                predicted[-len(new_sales_pdf) - 1 : -1],
                rtol=1e-9,
                atol=1e-6,
            )
        n_checked += len(store_pdf)
    assert n_checked == len(result_pdf) > 0


def test_future_forecast_is_plausible_and_has_prediction_intervals(spark, sample_dir):
    series = collect_long_series(spark, sample_dir)
    result_pdf = forecasts.forecast_future(spark, sample_dir).toPandas()
    assert len(result_pdf) == 42 * len(series)
    assert result_pdf.yhat.mean() == pytest.approx(
        np.mean([y[-84:] for y in series.values()]), rel=0.4
    )
    for row in result_pdf.itertuples():
        y = series[row.store_id]
        sigma = y.diff(7)[-84:].std(ddof=0)
        assert row.date == y.index[-1] + timedelta(row.step) and row.yhat >= 0
        expected = (sigma, max(row.yhat - 1.96 * sigma, 0), row.yhat + 1.96 * sigma)
        assert (row.resid_std, row.yhat_lower, row.yhat_upper) == pytest.approx(
            expected
        )


def test_future_forecast_feeds_predictions_into_rolling_means(spark):
    sales = [round(500 + 300 * np.sin(i / 5)) + 40 * (i % 7) for i in range(150)]
    series_df = create_series_df(spark, {"only": sales}).drop("key")
    settings = BoostingSettings(trees=60)
    train_pdf = features.build_training_features(series_df, []).toPandas()
    x = train_pdf[list(MODEL_INPUTS)].to_numpy(float)
    y = train_pdf.sales.to_numpy(float)
    (model,) = fit_prefixes(x, y, [len(y)], settings)
    for covariates in (
        features.build_future_covariates(series_df, [], 12).orderBy("step").collect()
    ):
        feature_values = covariates.asDict() | {
            "roll_mean_7": sum(sales[-7:]) / 7,
            "roll_mean_28": sum(sales[-28:]) / 28,
        }
        sales.extend(
            model.predict(np.array([[feature_values[name] for name in MODEL_INPUTS]]))
        )
    result = collect_sorted_rows(
        forecasting.forecast_gbm(series_df, [], 12, settings), "step", "predicted"
    )
    assert [predicted for _, predicted in result] == pytest.approx(sales[150:])


def test_chain_job_publishes_best_backtest_model(spark, sample_dir):
    metrics = {
        row.model: row
        for row in forecasts.chain_model_metrics(spark, sample_dir).collect()
    }
    baseline = metrics["seasonal_naive"]
    assert (baseline.n_days, baseline.improvement_pct, baseline.beats_baseline) == (
        84,
        0,
        False,
    )
    assert (
        metrics["gbm"].beats_baseline and metrics["sarima"].mae <= 1.25 * baseline.mae
    )
    best = min(metrics.values(), key=lambda row: row.position)

    forecast_pdf = (
        jobs.chain_forecast_job(spark, sample_dir)
        .toPandas()
        .sort_values("forecast_date")
    )
    backtest_pdf = forecast_pdf[:84]
    future_pdf = forecast_pdf[84:]
    assert (
        list(forecast_pdf.is_future) == [False] * 84 + [True] * 42
        and future_pdf.actual_sales.isna().all()
    )
    assert set(zip(forecast_pdf.segment, forecast_pdf.model)) == {("total", best.model)}
    residuals = backtest_pdf.actual_sales - backtest_pdf.predicted_sales
    assert residuals.abs().mean() == pytest.approx(best.mae)
    np.testing.assert_allclose(
        forecast_pdf.yhat_upper - forecast_pdf.predicted_sales,
        1.96 * residuals.std(ddof=0),
    )
    assert future_pdf.predicted_sales.mean() == pytest.approx(
        backtest_pdf.actual_sales.mean(), rel=0.5
    )


def test_chart_lines_show_actuals_baseline_and_forecast(spark, clean_dir):
    points_pdf = (
        forecasts.chain_forecast_charts(spark, clean_dir).toPandas().sort_values("date")
    )
    lines = dict(list(points_pdf.groupby("line")))
    sales = [
        total
        for _, total in collect_sorted_rows(
            inputs.read_staged_sales(spark, clean_dir).groupBy("sale_date").sum("sales")
        )
    ]
    assert points_pdf.groupby("chart").size().to_dict() == {
        "backtest": 3 * 84,
        "future": 120 + 42,
    }
    assert list(lines["actual"].sales) == sales[-84:]
    assert list(lines["seasonal_naive"].sales) == sales[-91:-7]
    assert list(lines["history"].sales) == sales[-120:]
    assert list(lines["forecast"].date) == [
        date_at_offset(len(sales) + step) for step in range(42)
    ]
    assert list(points_pdf.dropna().index) == list(lines["forecast"].index)


@pytest.mark.parametrize("tables, pass_rate", [("sample_dir", 0.7), ("awkward_dir", 0)])
def test_store_job_applies_quality_gate_per_store(spark, request, tables, pass_rate):
    data_dir = request.getfixturevalue(tables)
    summary_df = jobs.store_forecast_job(spark, data_dir)
    assert collect_sorted_rows(summary_df, "store_id", "n_days") == collect_sorted_rows(
        inputs.read_store_sales(spark, data_dir).groupBy("store_id").count()
    )
    stores = summary_df.collect()
    assert np.mean([row.passed for row in stores if row.n_days > 112]) >= pass_rate
    for row in stores:
        if row.n_days <= 112:
            assert row[2:] == (None, None, None, None, None, 0)
        else:
            best_mae, best_model = min((row.gbm_mae, "gbm"), (row.sarima_mae, "sarima"))
            assert (row.best_model, row.passed) == (
                best_model,
                best_mae < row.baseline_mae,
            )
            assert row.published_rows == 126 * row.passed


def test_plain_and_log_targets_are_scored_on_the_same_holdout(spark, larger_dir):
    result_pdf = forecasts.gbm_target_comparison(spark, larger_dir).toPandas()
    log_pdf, plain_pdf = (
        result_pdf[result_pdf.target == target] for target in ("log", "plain")
    )
    assert log_pdf.store_type.isna().sum() == 1 and not log_pdf.n_negative.any()
    assert sorted(zip(log_pdf.n_train, log_pdf.baseline_mae)) == sorted(
        zip(plain_pdf.n_train, plain_pdf.baseline_mae)
    )
    assert plain_pdf.mae.sum() < plain_pdf.baseline_mae.sum()


def test_evaluates_forecast_against_actuals_by_week(spark):
    horizon_df = spark.range(1, 10).selectExpr(
        "1 k", "int(id) step", "date_from_unix_date(9 + id) date"
    )
    forecast_df = horizon_df.selectExpr(
        "*", "10d yhat", "8d yhat_lower", "12d yhat_upper"
    )
    actuals_df = horizon_df.where("step IN (1, 2, 8)").selectExpr(
        "k", "date", "11 + step actual"
    )
    history_df = spark.range(10).selectExpr(
        "1 k", "date_from_unix_date(id) date", "id sales"
    )
    metrics_df = scoring.evaluate_forecast_by_week(
        forecast_df, actuals_df, history_df, ["k"]
    )
    assert collect_sorted_rows(metrics_df) == [
        (1, 1, 2, 25, 20, 2.5, 9, 1),
        (1, 2, 1, 19, 10, 9, 16, 0),
    ]
