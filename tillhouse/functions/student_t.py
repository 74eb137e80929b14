"""Student's t-distribution functions, intended for the single result row of each hypothesis test."""

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

SMALLEST_PVALUE = 1e-300

# Double-exponential quadrature (Takahasi and Mori 1974) for the integral of exp(-v) * f(v) over v > 0.
_GRID = np.arange(-4.5, 4.0, 1 / 16)
_NODES = np.exp(_GRID - np.exp(-_GRID))
_WEIGHTS = np.exp(-_NODES) * _NODES * (1 + np.exp(-_GRID))


def tail_probability(t: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Return P(|T| > |t|). Supports fractional and very large degrees of freedom.

    With ``u = dof/2 * log(1 + t**2/dof)`` the density is proportional to
    ``exp(-u) / sqrt(1 - exp(-2u/dof))``. The tail probability is a ratio of two integrals of this
    expression, so no gamma function is needed.
    """
    half_dof = dof[:, None] / 2
    lower_bound = half_dof * np.log1p(t * t / dof)[:, None]

    def integrate_tail(u):
        return (
            np.exp(-u) * _WEIGHTS / np.sqrt(-np.expm1(-(u + _NODES) / half_dof))
        ).sum(axis=1)

    return integrate_tail(lower_bound) / integrate_tail(0.0)


def critical_value(dof: np.ndarray, alpha: float) -> np.ndarray:
    """Find the two-sided critical value for ``alpha`` by bisection on log(t), once per distinct ``dof``."""
    unique_dof, inverse_indices = np.unique(dof, return_inverse=True)
    log_t = np.zeros(len(unique_dof))
    for step in 8 * 0.5 ** np.arange(48):
        log_t += step * np.sign(tail_probability(np.exp(log_t), unique_dof) - alpha)
    return np.exp(log_t)[inverse_indices]


def two_sided_pvalue(t: Column | str, dof: Column | str) -> Column:
    """Return the two-sided p-value, or null if either argument is null. Values below ``SMALLEST_PVALUE`` become 0."""

    @pandas_udf("double")
    def t_tail(t: pd.Series, dof: pd.Series) -> pd.Series:
        pvalues = tail_probability(t.to_numpy(float), dof.to_numpy(float))
        return pd.Series(np.where(pvalues < SMALLEST_PVALUE, 0.0, pvalues))

    return t_tail(t, dof)


def critical_value_95(dof: Column | str) -> Column:
    """Return the critical t-value for a two-sided 95% confidence interval."""

    @pandas_udf("double")
    def t_quantile(dof: pd.Series) -> pd.Series:
        return pd.Series(critical_value(dof.to_numpy(float), 0.05))

    return t_quantile(dof)
