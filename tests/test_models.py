"""Test the NumPy models against naive reference implementations on synthetic series."""

import numpy as np
import pytest
from tillhouse.models.boosting import BoostingSettings, fit_prefixes


def fit_reference_tree(x, residuals, mask, depth):
    """Return the fitted values of a greedy least-squares tree for rows selected by ``mask``, and 0 elsewhere."""
    splits = [
        mask & (column <= threshold)
        for column in x.T
        for threshold in np.unique(column[mask])[:-1]
    ]
    if depth == 0 or not splits:
        return mask * residuals[mask].mean()
    left = min(
        splits,
        key=lambda split: sum(
            residuals[child].var() * child.sum() for child in (split, mask & ~split)
        ),
    )
    return fit_reference_tree(x, residuals, left, depth - 1) + fit_reference_tree(
        x, residuals, mask & ~left, depth - 1
    )


def simulate_arma(ar_poly, ma_poly, n, seed):
    """Simulate the ARMA process ``ar_poly(B) y = ma_poly(B) e``, given the lag polynomial coefficients."""
    noise = np.convolve(np.random.default_rng(seed).normal(0, 50, n), ma_poly)[:n]
    y = np.zeros(n)
    for t in range(len(ar_poly), n):
        y[t] = noise[t] - np.dot(ar_poly[1:], y[t - 1 :: -1][: len(ar_poly) - 1])
    return y


def weekly_lag_polynomial(coefficient):
    return [1, 0, 0, 0, 0, 0, 0, coefficient]


@pytest.mark.parametrize("values, bins", [(9, 32), (9, None), (10**6, None)])
def test_boosting_matches_exhaustive_greedy_trees(values, bins):
    rng = np.random.default_rng(0)
    x = rng.integers(0, values, (300, 4)) * (9 / values)
    y = x[:, 0] * x[:, 1] + 5 * np.sin(x[:, 2]) + rng.normal(size=300)
    expected = np.full(300, y.mean())
    for _ in range(15):
        expected += 0.3 * fit_reference_tree(x, y - expected, np.ones(300, bool), 3)
    settings = BoostingSettings(
        trees=15, learning_rate=0.3, subsample=1.0, bins=bins, log_target=False
    )
    np.testing.assert_allclose(
        fit_prefixes(x, y, [300], settings)[0].predict(x), expected, atol=1e-3
    )


def test_binned_splits_predict_nearly_as_well_as_exact_splits():
    rng = np.random.default_rng(2)
    x = rng.uniform(0, 9, (2000, 4))
    y = 50 + x[:, 0] * x[:, 1] + 5 * np.sin(x[:, 2]) + rng.normal(size=2000)
    binned, exact = (
        fit_prefixes(x, y, [800], BoostingSettings(bins=bins))[0].predict(x[800:])
        for bins in (32, None)
    )
    assert np.abs(binned - y[800:]).mean() < 1.1 * np.abs(exact - y[800:]).mean()


def test_exact_fit_ignores_rows_after_training_prefix():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(200, 3))
    y = rng.uniform(0, 900, 200)
    settings = BoostingSettings(trees=20, bins=None)
    batched_fit, individual_fit = (
        fit_prefixes(x, y, sizes, settings)[0] for sizes in ([120, 160, 200], [120])
    )
    np.testing.assert_array_equal(batched_fit.predict(x), individual_fit.predict(x))


@pytest.mark.parametrize("sizes", [[150, 170, 190], [1, 8, 15]])
def test_boosted_fit_ignores_rows_after_training_prefix(sizes):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(200, 3))
    y = rng.uniform(0, 900, 200)
    batched_fits = fit_prefixes(x, y, sizes, BoostingSettings(trees=40))
    for n_prefixes in (1, 2):
        prefix_fit = fit_prefixes(x, y, sizes[:n_prefixes], BoostingSettings(trees=40))[
            -1
        ]
        np.testing.assert_array_equal(
            prefix_fit.predict(x), batched_fits[n_prefixes - 1].predict(x)
        )


def test_log_target_clips_negative_sales_to_zero():
    x = np.arange(30.0)[:, None]
    (model,) = fit_prefixes(x, -x[:, 0], [30], BoostingSettings(trees=5))
    assert not model.predict(x).any()
