"""OLS regression of ``sales`` on ``promo`` with store and weekday fixed effects.

A dummy column per store would not scale. By the Frisch-Waugh-Lovell theorem it is enough to demean
every variable within its store, sum the demeaned cross-products across stores, and partial out the
seven weekday effects from those sums. The result is exact on unbalanced panels, and the panel
is scanned once.

``keys`` may name attributes of a store dimension passed as ``stores``. It is inner-joined to the
per-store aggregates, so stores missing from the dimension are dropped.
"""

from collections.abc import Iterable, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    lit,
    pandas_udf,
    sqrt,
    try_divide,
    when,
    zip_with,
)

from tillhouse.functions.dates import WEEKDAYS
from tillhouse.functions.moments import mean, merge_moments
from tillhouse.functions.numeric import weighted_comoment
from tillhouse.functions.student_t import critical_value_95, two_sided_pvalue
from tillhouse.operators.cohorts import (
    cohort_moments,
    cohort_statistics,
    aggregate_promo_cells,
    store_grain_keys,
)
from tillhouse.operators.joins import repartition_with_salt
from tillhouse.sources.folders import materialize

# Variation below these fractions of the within-store variation is treated as rounding error.
COLLINEARITY_TOLERANCE = 1e-10
PERFECT_FIT_TOLERANCE = 1e-13

_WEEKDAY_INDICES = range(len(WEEKDAYS))


def fixed_effects_lift(
    panel: DataFrame, keys: Sequence[str] = (), stores: DataFrame | None = None
) -> DataFrame:
    """Estimate the promo coefficient per key, with classical standard errors, a 95% CI and full-model R-squared.

    The estimates are null if promo is collinear with the fixed effects or no degrees of freedom remain.
    ``pct_lift`` is the coefficient as a fraction of mean non-promo sales, and ``cohens_d`` is unadjusted.
    """
    estimate_cols = (
        "coef",
        "std_error",
        "tstat",
        "pvalue",
        "ci95_low",
        "ci95_high",
        "r_squared",
    )
    effect_size = cohort_statistics()["cohens_d"].alias("cohens_d")
    return _compute_estimates(panel, keys, stores).select(
        *keys, "n_obs", *estimate_cols, "baseline_mean", "pct_lift", effect_size
    )


def promo_effect(
    panel: DataFrame, keys: Sequence[str] = (), stores: DataFrame | None = None
) -> DataFrame:
    """Build the published summary per key: regression lift, effect size, and Welch's t-test as a cross-check."""
    cohort_stats = cohort_statistics()
    return _compute_estimates(panel, keys, stores).select(
        *keys,
        "coef",
        "ci95_low",
        "ci95_high",
        "pct_lift",
        cohort_stats["cohens_d"].alias("cohens_d"),
        "pvalue",
        "baseline_mean",
        "r_squared",
        "n_obs",
        cohort_stats["tstat"].alias("welch_t"),
        two_sided_pvalue(cohort_stats["tstat"], cohort_stats["dof"]).alias("welch_p"),
        cohort_stats["mean_diff"].alias("welch_mean_diff"),
        cohort_stats["mean_promo"].alias("mean_promo"),
        cohort_stats["mean_nonpromo"].alias("mean_nonpromo"),
    )


def clustered_lift(panel: DataFrame) -> DataFrame:
    """Estimate the chain-wide coefficient with standard errors clustered by store (Liang and Zeger 1986).

    The estimates are null with fewer than two stores. A store's score is linear in its own
    cross-products, so the panel is not scanned again.
    """
    store_products = materialize(_compute_store_cross_products(panel, ()))
    fit = _partial_out_weekday_effects(_sum_cross_products(store_products, ())).first()
    coef = fit.coef if fit.n_stores > 1 else None

    score = (
        lit(None).cast("double")
        if coef is None
        else _store_score(coef, fit.weekday.promo, fit.weekday.sales)
    )
    correction = try_divide(count("*"), count("*") - 1)
    estimates = store_products.agg(
        lit(coef).cast("double").alias("coef"),
        try_divide(
            sqrt(F.sum(score**2) * correction), lit(fit.promo_left).cast("double")
        ).alias("std_error"),
        count("*").alias("n_stores"),
        lit(fit.overall.n).cast("long").alias("n_obs"),
    )
    dof = when(col("n_stores") > 1, col("n_stores") - 1.0)
    return estimates.withColumns(_confidence_interval(dof)).select(
        "coef", "std_error", "ci95_low", "ci95_high", "n_stores", "n_obs"
    )


def _store_score(
    coef: float, promo_effects: Sequence[float], sales_effects: Sequence[float]
) -> Column:
    """Compute a store's cluster score from its cross-products.

    This expands the sum of (promo - its weekday effect) * (sales - coef * promo - its weekday effect).
    """
    promo_fe = np.array(promo_effects)
    error_fe = np.array(sales_effects) - coef * promo_fe
    return (
        col("promo_sales")
        - coef * col("promo_squares")
        - _dot_product("sales_by_day", promo_fe)
        + _dot_product("promo_by_day", coef * promo_fe - error_fe)
        + _dot_product("n_by_day", promo_fe * error_fe)
        - _dot_product("n_by_day", promo_fe)
        * _dot_product("n_by_day", error_fe)
        / col("overall.n")
    )


def _compute_estimates(
    panel: DataFrame, keys: Sequence[str], stores: DataFrame | None
) -> DataFrame:
    store_products = _compute_store_cross_products(panel, keys)
    if stores is not None:
        store_products = store_products.join(stores, "store_key")
    fits = _partial_out_weekday_effects(_sum_cross_products(store_products, keys))
    dof = col("overall.n") - col("n_stores") - col("weekday.rank") - 1.0
    fits = fits.withColumns(
        {"dof": when(dof > 0, dof), "coef": when(dof > 0, col("coef"))}
    )

    raw_rss = col("sales_left") - col("coef") ** 2 * col("promo_left")
    rss = when(raw_rss <= PERFECT_FIT_TOLERANCE * col("sales_squares"), 0.0).otherwise(
        raw_rss
    )
    fits = fits.withColumns(
        {
            "n_obs": col("overall.n"),
            "std_error": sqrt(try_divide(rss, col("dof") * col("promo_left"))),
            "r_squared": 1 - try_divide(rss, col("overall.squares")),
            "baseline_mean": mean(col("of_nonpromo")),
        }
    )
    tstat = try_divide("coef", "std_error")
    return fits.withColumns(
        {
            "tstat": tstat,
            "pvalue": two_sided_pvalue(tstat, "dof"),
            "pct_lift": try_divide("coef", "baseline_mean"),
            **_confidence_interval(col("dof")),
        }
    )


def _confidence_interval(dof: Column) -> dict[str, Column]:
    margin_of_error = critical_value_95(dof) * col("std_error")
    return {
        "ci95_low": col("coef") - margin_of_error,
        "ci95_high": col("coef") + margin_of_error,
    }


def _compute_store_cross_products(panel: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the store-demeaned cross-products of promo, sales and the weekday dummies per key and store.

    When a large chain is read by date, each task sees only a few days per store, so its partial aggregates would
    be larger than its input. The rows are therefore repartitioned by store before aggregation.
    """
    group_keys = store_grain_keys(panel, keys)
    repartitioned = repartition_with_salt(
        panel.select(*dict.fromkeys([*group_keys, "day_of_week", "promo", "sales"])),
        ["store_key"],
    )
    cells = aggregate_promo_cells(
        repartitioned.dropna(subset=["store_key", "day_of_week"]),
        [*group_keys, "_salt", "day_of_week"],
    )
    n = col("moments.n")
    promo = col("promo").cast("double")

    def build_day_sum_sql(expr: str, day: int) -> str:
        return f"sum(if(day_of_week = {day}, {expr}, 0))"

    def sum_demeaned_by_day(expr: str) -> Column:
        store_mean = f"(sum({expr}) / sum(moments.n))"
        return _to_double_array(
            f"{build_day_sum_sql(expr, day)} - {build_day_sum_sql('moments.n', day)} * {store_mean}"
            for day in WEEKDAYS
        )

    return cells.groupBy(*group_keys).agg(
        _to_double_array(build_day_sum_sql("moments.n", day) for day in WEEKDAYS).alias(
            "n_by_day"
        ),
        sum_demeaned_by_day("double(promo) * moments.n").alias("promo_by_day"),
        sum_demeaned_by_day("double(moments.total)").alias("sales_by_day"),
        weighted_comoment(n, promo, promo).alias("promo_squares"),
        weighted_comoment(n, promo, mean(col("moments"))).alias("promo_sales"),
        merge_moments(col("moments")).alias("overall"),
        *cohort_moments(),
    )


def _sum_cross_products(stores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the store cross-products per key. ``links`` holds each weekday pair's within-store co-occurrence weight."""
    links = _to_double_array(
        f"sum(n_by_day[{i}] * n_by_day[{j}] / overall.n)"
        for i, j in combinations(_WEEKDAY_INDICES, 2)
    )
    return stores.groupBy(*keys).agg(
        count("*").alias("n_stores"),
        links.alias("links"),
        *[
            _to_double_array(f"sum({name}[{i}])" for i in _WEEKDAY_INDICES).alias(name)
            for name in ("promo_by_day", "sales_by_day")
        ],
        *[F.sum(name).alias(name) for name in ("promo_squares", "promo_sales")],
        F.sum("overall.squares").alias("sales_squares"),
        *[
            merge_moments(col(name)).alias(name)
            for name in ("overall", "of_promo", "of_nonpromo")
        ],
    )


def _partial_out_weekday_effects(cross_products: DataFrame) -> DataFrame:
    """Add the ``weekday`` effects, the residual sums of squares of promo and sales, and ``coef``."""
    fit_udf = pandas_udf(
        _fit_weekday_effects, "rank int, promo array<double>, sales array<double>"
    )
    fitted = cross_products.withColumn(
        "weekday", fit_udf("links", "promo_by_day", "sales_by_day")
    )
    promo_rss = col("promo_squares") - _dot_product(
        "promo_by_day", col("weekday.promo")
    )
    residual_cross_product = col("promo_sales") - _dot_product(
        "promo_by_day", col("weekday.sales")
    )
    return fitted.withColumns(
        {
            "promo_left": promo_rss,
            "sales_left": col("sales_squares")
            - _dot_product("sales_by_day", col("weekday.sales")),
            "coef": when(
                promo_rss > COLLINEARITY_TOLERANCE * col("promo_squares"),
                try_divide(residual_cross_product, promo_rss),
            ),
        }
    )


def _fit_weekday_effects(
    links: pd.Series, promo: pd.Series, sales: pd.Series
) -> pd.DataFrame:
    """Solve each key's 7x7 normal equations, whose matrix is the graph Laplacian with ``links`` as edge weights."""
    adjacency = np.zeros((len(links), len(_WEEKDAY_INDICES), len(_WEEKDAY_INDICES)))
    adjacency[(slice(None), *np.triu_indices(len(_WEEKDAY_INDICES), 1))] = np.stack(
        links
    )
    adjacency = adjacency + adjacency.transpose(0, 2, 1)
    degree = adjacency.sum(axis=2, keepdims=True)
    # Scaling to a unit diagonal keeps a weekday with few observations from being treated as missing.
    scale = np.where(degree > 0, degree, np.inf) ** -0.5
    eigenvalues, eigenvectors = np.linalg.eigh(
        scale
        * (degree * np.eye(len(_WEEKDAY_INDICES)) - adjacency)
        * scale.transpose(0, 2, 1)
    )
    identified = eigenvalues > 1e-12
    projected_rhs = eigenvectors.transpose(0, 2, 1) @ (
        scale * np.stack([np.stack(promo), np.stack(sales)], axis=2)
    )
    effects = scale * (
        eigenvectors
        @ (projected_rhs / np.where(identified, eigenvalues, np.inf)[..., None])
    )
    return pd.DataFrame(
        {
            "rank": identified.sum(axis=1),
            "promo": effects[..., 0].tolist(),
            "sales": effects[..., 1].tolist(),
        }
    )


def _to_double_array(exprs: Iterable[str]) -> Column:
    """Build an array of doubles from SQL expressions, replacing nulls (such as a sum over no rows) with 0."""
    return F.expr(
        f"array({', '.join(f'coalesce(double({expr}), 0)' for expr in exprs)})"
    )


def _dot_product(array_col: str, weights: Column | np.ndarray) -> Column:
    products = zip_with(array_col, lit(weights), lambda value, weight: value * weight)
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)
