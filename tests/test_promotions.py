"""Compare the promotion statistics with dense, single-node reference implementations of the same models."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor

from tests.made_up import date_at_offset
from tests.support import assert_same_rows
from tillhouse.functions.student_t import critical_value, tail_probability
from tillhouse.operators import cohorts, iterative_lift, lift
from tillhouse.queries import inputs, jobs, promotions

parametrize_datasets = pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])


def create_panel_df(spark, rows):
    """Create a panel DataFrame from synthetic (store, day offset, sales, promo) rows."""
    dated_rows = [
        (
            store,
            date_at_offset(offset),
            date_at_offset(offset).isoweekday(),
            sales,
            promo,
        )
        for store, offset, sales, promo in rows
    ]
    return spark.createDataFrame(
        dated_rows,
        "store_key long, sale_date date, day_of_week int, sales long, promo int",
    )


def assert_close(row, expected: dict):
    for name, value in expected.items():
        assert row[name] == (
            None if value is None else pytest.approx(value, rel=1e-6, abs=1e-9)
        ), (name, row)


def partial_out(panel: pd.DataFrame, *effects: str):
    """Regress promo and sales on one-hot encoded fixed effects and return the residuals and the design matrix rank."""
    dummies = np.hstack(
        [pd.get_dummies(panel[name]).to_numpy(float) for name in effects]
    )
    targets = panel[["promo", "sales"]].to_numpy(float)
    solution, _, rank, _ = np.linalg.lstsq(dummies, targets, rcond=1e-10)
    return *(targets - dummies @ solution).T, rank


def dense_lift(panel: pd.DataFrame) -> dict:
    x, y, rank = partial_out(panel, "store_key", "day_of_week")
    dof = np.array([len(panel) - rank - 1.0])
    if x @ x < 1e-9 or dof <= 0:
        return dict.fromkeys(
            ["coef", "ci95_low", "ci95_high", "pvalue", "r_squared"]
        ) | {"n_obs": len(panel)}
    coef = x @ y / (x @ x)
    ssr = ((y - coef * x) ** 2).sum()
    sst = panel.sales.var(ddof=0) * len(panel)
    std_error = math.sqrt(ssr / dof[0] / (x @ x))
    margin_of_error = critical_value(dof, 0.05)[0] * std_error
    return {
        "coef": coef,
        "ci95_low": coef - margin_of_error,
        "ci95_high": coef + margin_of_error,
        "pvalue": (
            tail_probability(np.array([coef / std_error]), dof)[0]
            if std_error > 1e-9
            else None
        ),
        "r_squared": 1 - ssr / sst if sst else None,
        "n_obs": len(panel),
    }


def dense_welch(panel: pd.DataFrame) -> dict:
    a, b = (panel.sales[panel.promo == promo].astype(float) for promo in (1, 0))
    summary = {
        "n_promo": len(a),
        "n_nonpromo": len(b),
        "mean_diff": a.mean() - b.mean() if len(a) and len(b) else None,
    }
    if min(len(a), len(b)) < 2 or a.var() == b.var() == 0:
        return summary | dict.fromkeys(["tstat", "dof", "pvalue", "cohens_d"])
    diff_variance = a.sem() ** 2 + b.sem() ** 2
    pooled_std = pd.concat([a - a.mean(), b - b.mean()]).std(ddof=2)
    return summary | {
        "tstat": summary["mean_diff"] / math.sqrt(diff_variance),
        "dof": diff_variance**2
        / (a.sem() ** 4 / (len(a) - 1) + b.sem() ** 4 / (len(b) - 1)),
        "cohens_d": summary["mean_diff"] / pooled_std,
    }


@parametrize_datasets
def test_chain_lift_matches_dummy_regression(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    panel = inputs.read_panel(spark, data_dir).toPandas()
    expected = dense_lift(panel)
    welch = dense_welch(panel)
    expected["pct_lift"] = expected["coef"] / panel.sales[panel.promo == 0].mean()
    assert_close(
        promotions.chain_promo_lift(spark, data_dir).first(),
        expected | {"cohens_d": welch["cohens_d"]},
    )
    assert_close(promotions.chain_welch_ttest(spark, data_dir).first(), welch)
    expected_job_output = expected | {
        "welch_t": welch["tstat"],
        "cohens_d": welch["cohens_d"],
    }
    assert_close(jobs.promo_effect_job(spark, data_dir).first(), expected_job_output)


@parametrize_datasets
def test_per_store_lift_and_ttest_match_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    panels_by_store = dict(
        list(inputs.read_panel(spark, data_dir).toPandas().groupby("store_key"))
    )
    for query, reference_fn in (
        (promotions.store_promo_lift, dense_lift),
        (promotions.store_welch_ttest, dense_welch),
    ):
        results = {row.store_id: row for row in query(spark, data_dir).collect()}
        assert results.keys() == panels_by_store.keys()
        for store, panel in panels_by_store.items():
            assert_close(results[store], reference_fn(panel))


@parametrize_datasets
def test_per_segment_effect_matches_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    panel = inputs.read_panel(
        spark, data_dir, "store_type", "assortment_name"
    ).toPandas()
    results = promotions.segment_promo_effect(spark, data_dir).collect()
    assert sum(row.n_obs for row in results) == len(panel)
    for row in results:
        segment = panel[
            panel.store_type.isin([row.store_type])
            & (panel.assortment_name == row.assortment_name)
        ]
        assert_close(
            row, dense_lift(segment) | {"welch_t": dense_welch(segment)["tstat"]}
        )


def test_small_and_degenerate_random_panels_match_dummy_regression(spark):
    rng = random.Random(7)
    rows = []
    for trial in range(600):
        n_stores = rng.randint(1, 4)
        n_weekdays = rng.randint(1, 7)
        sales_range = rng.choice([1, 3, 5000])
        for _ in range(rng.randint(1, 16)):
            promo = rng.choice([0, 1] * 5 + [9])
            rows.append(
                (
                    10 * trial + rng.randrange(n_stores),
                    rng.randrange(n_weekdays),
                    7 + rng.randrange(sales_range),
                    promo,
                )
            )
    panel = create_panel_df(spark, rows).withColumn(
        "trial", floor(col("store_key") / 10)
    )
    results = {row.trial: row for row in lift.promo_effect(panel, ["trial"]).collect()}
    for trial, trial_panel in panel.toPandas().groupby("trial"):
        assert_close(
            results[trial],
            dense_lift(trial_panel) | {"welch_t": dense_welch(trial_panel)["tstat"]},
        )


@parametrize_datasets
def test_clustered_standard_error_matches_formula(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    panel = inputs.read_panel(spark, data_dir).toPandas()
    x, y, _ = partial_out(panel, "store_key", "day_of_week")
    coef = x @ y / (x @ x)
    scores = pd.Series(x * (y - coef * x)).groupby(panel.store_key).sum()
    std_error = math.sqrt((scores**2).sum() * len(scores) / (len(scores) - 1)) / (x @ x)
    ci95_high = (
        coef + std_error * critical_value(np.array([len(scores) - 1.0]), 0.05)[0]
    )
    expected = {
        "coef": coef,
        "std_error": std_error,
        "ci95_high": ci95_high,
        "n_stores": len(scores),
        "n_obs": len(panel),
    }
    assert_close(promotions.clustered_lift_interval(spark, data_dir).first(), expected)


@parametrize_datasets
def test_date_effects_match_dummy_regression(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    panel = inputs.read_panel(spark, data_dir).toPandas()
    x, y, _ = partial_out(panel, "store_key", "sale_date")
    coef = x @ y / (x @ x)
    r_squared = 1 - np.var(y - coef * x) / panel.sales.var(ddof=0)
    expected = {
        "coef": coef,
        "r_squared": r_squared,
        "n_obs": len(panel),
        "n_dates": panel.sale_date.nunique(),
    }
    assert_close(promotions.store_date_effects_lift(spark, data_dir).first(), expected)


def test_date_effects_converge_with_minimal_store_overlap(spark):
    rng = random.Random(1)
    store_days = [
        (store, store * 2 + step + 40 * (store > 5))
        for store in range(10)
        for step in range(4)
    ]
    panel = create_panel_df(
        spark,
        [
            (store, offset, rng.randrange(900), rng.randrange(2))
            for store, offset in store_days
        ],
    )
    x, y, _ = partial_out(panel.toPandas(), "store_key", "sale_date")
    assert iterative_lift.store_date_effects_lift(panel).first().coef == pytest.approx(
        x @ y / (x @ x), rel=1e-9
    )


@parametrize_datasets
def test_multiplicative_factors_reproduce_marginal_totals(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    factors = promotions.multiplicative_promo_lift(spark, data_dir).toPandas()
    panel = (
        inputs.read_panel(spark, data_dir)
        .where("sales > 0 AND promo IN (0, 1)")
        .toPandas()
        .merge(factors)
    )
    panel["fitted"] = panel.weekday_factor * panel.promo_factor**panel.promo
    by_store = panel.groupby("store_key")
    panel["fitted"] *= by_store.sales.transform("sum") / by_store.fitted.transform(
        "sum"
    )
    assert factors.weekday_factor.mean() == pytest.approx(1)
    assert factors.n_obs.sum() == len(panel)
    for group_col in ("day_of_week", "promo"):
        np.testing.assert_allclose(
            panel.groupby(group_col).fitted.sum(),
            panel.groupby(group_col).sales.sum(),
            rtol=1e-8,
        )


def test_welch_ttest_matches_known_values(spark):
    rows = [(1, 0, sales, 1 - sales % 2) for sales in range(1, 9)]
    expected = {
        "tstat": math.sqrt(0.3),
        "dof": 6.0,
        "pvalue": 0.603645,
        "cohens_d": math.sqrt(0.15),
    }
    assert_close(cohorts.welch_ttest(create_panel_df(spark, rows)).first(), expected)


def test_fixed_effects_recover_true_lift_under_confounding(spark):
    rng = random.Random(2)
    rows = []
    for store in range(12):
        for offset in range(140):
            promo = int(offset % 7 < 5 and rng.random() < 0.2 + store / 20)
            baseline_sales = 3000 + 200 * store - 900 * (offset % 7 > 4)
            rows.append(
                (
                    store,
                    offset,
                    round(rng.gauss(baseline_sales, 150)) + 500 * promo,
                    promo,
                )
            )
    effect = lift.promo_effect(create_panel_df(spark, rows)).first()
    assert effect.ci95_low < 500 < effect.ci95_high < effect.welch_mean_diff
    assert effect.coef == pytest.approx(500, rel=0.05)
    assert effect.welch_p < 0.05


def test_large_constant_offset_preserves_precision(spark, sample_dir):
    panel = inputs.read_panel(spark, sample_dir)
    columns = ["coef", "ci95_low", "r_squared", "welch_t", "cohens_d"]
    shifted = lift.promo_effect(
        panel.withColumn("sales", col("sales") + 10**10)
    ).first()
    assert_close(shifted, lift.promo_effect(panel).select(*columns).first().asDict())


@pytest.mark.parametrize(
    "rule", [lambda store, offset: store % 2, lambda store, offset: int(offset % 7 < 2)]
)
def test_lift_is_null_when_promo_is_collinear_with_fixed_effects(spark, rule):
    store_days = [(store, offset) for store in range(4) for offset in range(20 + store)]
    panel = create_panel_df(
        spark,
        [
            (*store_day, 100 + sum(store_day) ** 2, rule(*store_day))
            for store_day in store_days
        ],
    )
    assert lift.fixed_effects_lift(panel).select(
        "coef", "r_squared", "pvalue"
    ).first() == (None, None, None)
    assert lift.clustered_lift(panel).first() == (
        None,
        None,
        None,
        None,
        4,
        len(store_days),
    )
    assert iterative_lift.store_date_effects_lift(panel).first() == (
        None,
        None,
        len(store_days),
        4,
        23,
    )
    assert set(
        iterative_lift.multiplicative_lift(panel).drop("day_of_week", "n_obs").collect()
    ) == {(None, None)}


def test_statistics_are_null_for_constant_cohorts_and_perfect_fits(spark):
    panel = create_panel_df(
        spark,
        [
            (1 + offset % 3, offset, 333 + 7 * (offset % 2), offset % 2)
            for offset in range(99)
        ],
    )
    effect = lift.promo_effect(panel.repartition(7)).first()
    assert_close(
        effect,
        {
            "coef": 7,
            "ci95_low": 7,
            "r_squared": 1,
            "pvalue": None,
            "welch_t": None,
            "cohens_d": None,
        },
    )


def test_bootstrap_matches_reference_and_is_independent_of_partitioning(
    spark, larger_dir
):
    panel = inputs.read_panel(spark, larger_dir)
    sum_exprs = [
        F.sum(expr(f"if(promo = {promo}, {amount}, 0)"))
        for promo in (1, 0)
        for amount in ("sales", 1)
    ]
    store_totals = np.array(
        panel.groupBy("store_key").agg(*sum_exprs).collect(), dtype=float
    )[:, 1:]
    totals = (
        np.random.default_rng(0).multinomial(
            len(store_totals), [1 / len(store_totals)] * len(store_totals), 50_000
        )
        @ store_totals
    )
    uplifts = totals[:, 0] / totals[:, 1] / (totals[:, 2] / totals[:, 3]) - 1

    result = promotions.bootstrap_uplift_interval(spark, larger_dir)
    actual = result.first()
    assert actual.n_stores == len(store_totals)
    assert actual.std_error == pytest.approx(uplifts.std(), rel=0.15)
    assert 0.01 < np.mean(uplifts < actual.ci95_low) < 0.05
    assert 0.95 < np.mean(uplifts < actual.ci95_high) < 0.99
    assert_same_rows(cohorts.bootstrap_uplift(panel.repartition(5)), result)
