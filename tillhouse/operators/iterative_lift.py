"""Promotion lift models with no closed-form solution: date fixed effects and multiplicative factors.

Both profile out the store effects and materialize one summary row per store in the shared folder. Each
iteration is one pass over those rows and returns a vector sized by the number of dates or weekdays.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    inline,
    posexplode,
    struct,
    unix_date,
)

from tillhouse.functions.dates import WEEKDAYS
from tillhouse.functions.moments import mean, merge_moments
from tillhouse.functions.numeric import weighted_comoment
from tillhouse.operators.cohorts import aggregate_promo_cells
from tillhouse.operators.lift import COLLINEARITY_TOLERANCE
from tillhouse.sources.folders import materialize
from tillhouse.sources.sizing import setting
from tillhouse.sources.tables import create_local_dataframe

_CONVERGENCE_TOLERANCE = 1e-16
_NEWTON_STEPS = 100
# A row may hold a store's full history, so Spark's default 10,000-row Arrow batch would hold millions of days.
_STORES_PER_BATCH = 256


def store_date_effects_lift(panel: DataFrame) -> DataFrame:
    """Regress sales on promo with store and date fixed effects, using iterative least squares.

    The date effects of the store-demeaned variables are solved by conjugate gradients (Hestenes and
    Stiefel 1952). The coefficient and R-squared are null if promo is collinear with the fixed effects.
    """
    n = col("moments.n")
    promo = col("promo").cast("double")
    store_stats = (
        aggregate_promo_cells(panel, ["store_key"])
        .groupBy("store_key")
        .agg(
            merge_moments(col("moments")).alias("overall"),
            weighted_comoment(n, promo, promo).alias("promo_squares"),
            weighted_comoment(n, promo, mean(col("moments"))).alias("promo_sales"),
        )
    )
    cross_products = array(
        *[
            F.sum(name)
            for name in (
                "promo_squares",
                "promo_sales",
                "promo_sales",
                "overall.squares",
            )
        ]
    )
    n_stores, overall, within_products = store_stats.agg(
        count("*"), merge_moments(col("overall")), cross_products
    ).first()
    store_days = materialize(_aggregate_store_days(panel))
    date_totals = (
        store_days.select("mean_promo", "mean_sales", inline("days"))
        .groupBy("day")
        .agg(
            F.sum("n"),
            expr("sum(promo - n * mean_promo)"),
            expr("sum(sales - n * mean_sales)"),
        )
        .collect()
    )

    coef = r_squared = None
    if date_totals and within_products[0] > 0:
        within_products = np.reshape(within_products, (2, 2))
        residual_products = within_products - _compute_date_effect_cross_products(
            store_days,
            np.array(sorted(date_totals), dtype=float),
            within_products.diagonal(),
        )
        if residual_products[0, 0] > COLLINEARITY_TOLERANCE * within_products[0, 0]:
            coef = float(residual_products[0, 1] / residual_products[0, 0])
            rss = max(
                float(residual_products[1, 1] - coef * residual_products[0, 1]), 0.0
            )
            r_squared = 1 - rss / overall.squares if overall.squares else None
    schema = (
        "coef double, r_squared double, n_obs bigint, n_stores bigint, n_dates bigint"
    )
    return create_local_dataframe(
        panel.sparkSession,
        [(coef, r_squared, overall.n, n_stores, len(date_totals))],
        schema,
    )


def _aggregate_store_days(panel: DataFrame) -> DataFrame:
    """Return one row per store, with its means and an array of daily row counts and sums."""
    value_cols = ["promo", "sales"]
    return (
        panel.dropna(subset=value_cols)
        .groupBy("store_key", unix_date("sale_date").alias("day"))
        .agg(count("*").alias("n"), *[F.sum(name).alias(name) for name in value_cols])
        .groupBy("store_key")
        .agg(
            collect_list(struct("day", "n", *value_cols)).alias("days"),
            *[(F.sum(name) / F.sum("n")).alias(f"mean_{name}") for name in value_cols],
        )
    )


def _compute_date_effect_cross_products(
    store_days: DataFrame, date_totals: np.ndarray, within_ss: np.ndarray
) -> np.ndarray:
    """Return the 2x2 cross-products of promo and sales explained by the date effects.

    Each row of ``date_totals`` is (day, row count, demeaned promo sum, demeaned sales sum).
    """
    days = date_totals[:, 0]
    row_counts = date_totals[:, 1:2]
    rhs = date_totals[:, 2:]
    store_day_counts = store_days.select("days.day", "days.n")

    def apply_normal_matrix(effects: np.ndarray) -> np.ndarray:
        def compute_store_projection(batch: pa.RecordBatch) -> np.ndarray:
            store_idx = batch["day"].value_parent_indices().to_numpy()
            day_idx = np.searchsorted(days, batch["day"].flatten().to_numpy())
            n = batch["n"].flatten().to_numpy()
            store_means = [
                np.bincount(store_idx, n * column[day_idx]) / np.bincount(store_idx, n)
                for column in effects.T
            ]
            return np.stack(
                [
                    np.bincount(day_idx, n * column[store_idx], len(days))
                    for column in store_means
                ],
                axis=1,
            )

        return row_counts * effects - _sum_over_batches(
            store_day_counts, compute_store_projection
        ).reshape(effects.shape)

    effects, residual = np.zeros_like(rhs), rhs.copy()
    direction = residual / row_counts
    norm_sq = (residual * direction).sum(axis=0)
    for _ in range(10 * len(days)):
        unconverged = (norm_sq > _CONVERGENCE_TOLERANCE * within_ss) & (within_ss > 0)
        if not unconverged.any():
            # This form is second order in the remaining solver error.
            return rhs.T @ effects + effects.T @ residual
        matvec = apply_normal_matrix(direction)
        step_size = np.divide(
            norm_sq,
            (direction * matvec).sum(axis=0),
            out=np.zeros(2),
            where=unconverged,
        )
        effects, residual = (
            effects + step_size * direction,
            residual - step_size * matvec,
        )
        prev_norm_sq = norm_sq
        norm_sq = (residual**2 / row_counts).sum(axis=0)
        direction = (
            residual / row_counts
            + np.divide(norm_sq, prev_norm_sq, out=np.zeros(2), where=unconverged)
            * direction
        )
    raise ArithmeticError("The date effects did not converge")


def multiplicative_lift(panel: DataFrame) -> DataFrame:
    """Estimate weekday factors (normalised to mean 1) and one promotion factor, controlling for store size.

    The fit matches fitted to actual totals for every store, weekday and promo value, which is Poisson
    pseudo-maximum likelihood (Santos Silva and Tenreyro 2006). Only rows with positive sales and a
    promo of 0 or 1 are used. All factors are null if the model is not identified.
    """
    cells = [(day, promo) for day in WEEKDAYS for promo in (0, 1)]

    def build_cell_sums_sql(column: str) -> str:
        conditions = [
            f"day_of_week = {day} AND promo = {promo}" for day, promo in cells
        ]
        return ", ".join(
            f"sum(if({condition}, double({column}), 0))" for condition in conditions
        )

    valid_rows = panel.filter((col("sales") > 0) & col("promo").isin(0, 1))
    store_cells = materialize(
        valid_rows.groupBy("store_key", "day_of_week", "promo")
        .agg(count("*").alias("n"), F.sum("sales").alias("sales"))
        .groupBy("store_key")
        .agg(
            expr(
                f"array({build_cell_sums_sql('n')}, {build_cell_sums_sql('sales')})"
            ).alias("cells")
        )
        .select("cells")
    )
    totals = _sum_arrays(store_cells).reshape(2, -1)
    n_obs = {
        day: int(n)
        for day, n in zip(WEEKDAYS, totals[0].reshape(-1, 2).sum(axis=1))
        if n
    }

    # The first observed weekday is the reference level, and the last parameter is the promotion effect.
    design = np.array(
        [[day == level for level in list(n_obs)[1:]] + [promo] for day, promo in cells],
        dtype=float,
    )
    log_factors = _fit_log_factors(store_cells, design, totals[1]) if n_obs else None
    if log_factors is None:
        factors = [(None, None)] * len(n_obs)
    else:
        weekday_factors = np.exp(np.r_[0.0, log_factors[:-1]])
        factors = [
            (float(factor), float(np.exp(log_factors[-1])))
            for factor in weekday_factors / weekday_factors.mean()
        ]
    schema = "day_of_week int, n_obs bigint, weekday_factor double, promo_factor double"
    return create_local_dataframe(
        panel.sparkSession,
        [
            (*day_count, *day_factors)
            for day_count, day_factors in zip(n_obs.items(), factors)
        ],
        schema,
    )


def _fit_log_factors(
    stores: DataFrame, design: np.ndarray, cell_sales: np.ndarray
) -> np.ndarray | None:
    """Fit the log factors by Newton's method on the profile likelihood. Return None if it has no unique maximum."""

    def evaluate_likelihood(
        log_factors: np.ndarray,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        def compute_batch_terms(batch: pa.RecordBatch) -> np.ndarray:
            n, sales = (
                batch["cells"]
                .flatten()
                .to_numpy()
                .reshape(len(batch), 2, -1)
                .transpose(1, 0, 2)
            )
            weights = n * np.exp(design @ log_factors)
            store_sales = sales.sum(axis=1)
            shares = weights / weights.sum(axis=1, keepdims=True)
            centred = design - (shares @ design)[:, None]
            neg_hessian = np.einsum(
                "sc,sci,scj->ij",
                store_sales[:, None] * shares,
                centred,
                centred,
                optimize=True,
            )
            log_likelihood = (
                sales @ design @ log_factors - store_sales * np.log(weights.sum(axis=1))
            ).sum()
            return np.r_[
                log_likelihood,
                np.einsum("sc,sci->i", sales, centred),
                neg_hessian.ravel(),
            ]

        sums = _sum_over_batches(stores, compute_batch_terms)
        return (
            sums[0],
            sums[1 : len(log_factors) + 1],
            sums[len(log_factors) + 1 :].reshape(len(log_factors), -1),
        )

    log_factors = np.zeros(design.shape[1])
    log_likelihood, gradient, neg_hessian = evaluate_likelihood(log_factors)
    scale = np.sqrt(cell_sales @ design)
    if (
        not scale.all()
        or np.linalg.eigvalsh(neg_hessian / np.outer(scale, scale))[0] <= 1e-13
    ):
        return None
    step = np.linalg.solve(neg_hessian, gradient)
    for _ in range(_NEWTON_STEPS):
        if np.abs(step).max() < 1e-6:
            return log_factors + step
        step /= max(1.0, np.abs(step).max() / 2)
        trial_log_likelihood, gradient, neg_hessian = evaluate_likelihood(
            log_factors + step
        )
        if trial_log_likelihood >= log_likelihood - 1e-13 * abs(log_likelihood):
            log_factors, log_likelihood, step = (
                log_factors + step,
                trial_log_likelihood,
                np.linalg.solve(neg_hessian, gradient),
            )
        else:
            step /= 2
    raise ArithmeticError("The weekday and promotion factors did not converge")


def _sum_over_batches(
    df: DataFrame, batch_func: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Apply ``batch_func`` to each Arrow batch on the executors and sum its flattened, fixed-size results."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sums = (batch_func(batch).ravel() for batch in batches)
        if (first := next(partial_sums, None)) is not None:
            yield pa.record_batch({"values": [sum(partial_sums, first)]})

    with setting(
        df.sparkSession,
        "spark.sql.execution.arrow.maxRecordsPerBatch",
        _STORES_PER_BATCH,
    ):
        return _sum_arrays(df.mapInArrow(sum_partition, "values array<double>"))


def _sum_arrays(df: DataFrame) -> np.ndarray:
    """Return the element-wise sum of the arrays in a single-column DataFrame."""
    sums = df.select(posexplode(df.columns[0])).groupBy("pos").sum("col").collect()
    return np.array([total for _, total in sorted(sums)], dtype=float)
