"""Test that batched model fits match individual fits and avoid unnecessary work. All data is synthetic."""

import gc

import numpy as np
import pytest

from tests.support import get_physical_plan, collect_sorted_rows
from tillhouse.models import boosting
from tillhouse.models.boosting import BoostingSettings
from tillhouse.operators import scoring


def make_varied_series(n_features):
    """Generate series with varying lengths, prefix counts and feature cardinalities."""
    rng = np.random.default_rng(0)
    specs = [
        (200, 1000, [150, 170, 190]),
        (40, 3, [1, 33]),
        (90, 1, [90]),
        (260, 50, [260]),
    ]
    return [
        (
            rng.integers(0, cardinality, (n, n_features)) * 1.0,
            rng.uniform(-9, 900, n),
            sizes,
        )
        for n, cardinality, sizes in specs
    ]


@pytest.mark.parametrize("bins", [32, None])
@pytest.mark.parametrize("width", [1, 7, 9])
def test_batched_fits_match_individual_fits(width, bins):
    series = make_varied_series(width)
    settings = BoostingSettings(trees=20, bins=bins)
    for (x, y, sizes), fits in zip(
        series, boosting.fit_prefixes_batched(series, settings), strict=True
    ):
        for batched_fit, individual_fit in zip(
            fits, boosting.fit_prefixes(x, y, sizes, settings), strict=True
        ):
            np.testing.assert_array_equal(
                batched_fit.predict(x), individual_fit.predict(x)
            )


@pytest.mark.parametrize("log_target", [True, False])
def test_rowwise_predictor_uses_matching_model_for_each_row(log_target):
    models = [
        fits[-1]
        for fits in boosting.fit_prefixes_batched(
            make_varied_series(3), BoostingSettings(trees=20, log_target=log_target)
        )
    ]
    x = np.random.default_rng(1).uniform(0, 60, (len(models), 3))
    expected = [model.predict(row[None])[0] for model, row in zip(models, x)]
    np.testing.assert_array_equal(boosting.make_rowwise_predictor(models)(x), expected)


def test_weekly_evaluation_shuffles_only_last_week_of_history(spark):
    history_df = spark.range(0, 100, 1, 4).selectExpr(
        "id DIV 100 key", "date_from_unix_date(id) date", "id sales"
    )
    horizon_df = spark.range(1, 9).selectExpr(
        "id DIV 100 key", "int(id) step", "date_from_unix_date(99 + id) date"
    )
    forecast_df = horizon_df.selectExpr(
        "*", "100d yhat", "90d yhat_lower", "110d yhat_upper"
    )
    metrics_df = scoring.evaluate_forecast_by_week(
        forecast_df,
        horizon_df.selectExpr("key", "date", "100 actual"),
        history_df,
        ["key"],
    )
    assert "row_number(), 7, Partial" in get_physical_plan(metrics_df)
    assert collect_sorted_rows(metrics_df, "week", "baseline_mae") == [
        (1, 4.0),
        (2, 7.0),
    ]
