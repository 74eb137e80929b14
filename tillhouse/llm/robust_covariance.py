"""Minimum covariance determinant (MCD) estimation for many groups at once, using only DataFrame operations.

The estimate is the mean and covariance of the fixed-size subset of a group's points with the smallest covariance
determinant. It is approximated by concentration steps (Rousseeuw and Van Driessen 1999): select the points nearest to
the current estimate, then refit. The identity matrix is added to every covariance, as in the regularised estimator of
Boudt et al. (2020), so features should be scaled such that a difference of 1 is negligible.
"""

import math
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log1p,
    percentile_approx,
    struct,
)

from tillhouse.operators.joins import join_lookup
from tillhouse.sources.folders import materialize

_BINS_PER_LOG_UNIT = 64
_REWEIGHTED_SHARE = 0.975
_CONVERGENCE_TOLERANCE = 0.02


def fit_mcd(
    points: DataFrame,
    dimensions: int,
    support_fraction: float = 0.75,
    max_steps: int = 10,
) -> DataFrame:
    """Fit ``mean`` and ``precision`` (the row-major inverse covariance) to the vectors in ``x`` for each ``cohort``.

    Concentration steps are initialised from both the classical estimate and the coordinate-wise median, and use all
    points. They stop when no log-determinant decreases by more than 0.02. The model with the smaller determinant is
    then refitted on all of its inliers.
    """
    moments = _moment_aggregates(dimensions)
    distance = squared_distance(dimensions)
    identity = lit(
        [float(i == j) for i in range(dimensions) for j in range(dimensions)]
    )
    median = array(*(percentile_approx(col("x")[i], 0.5) for i in range(dimensions)))
    full_fit = _estimate_parameters(
        points.groupBy("cohort").agg(*moments.values(), median.alias("median")),
        dimensions,
        1.0,
    )
    initial_models = array(
        struct(lit("classical").alias("start"), "mean", "precision"),
        struct(
            lit("median").alias("start"),
            col("median").alias("mean"),
            identity.alias("precision"),
        ),
    )
    models = materialize(
        full_fit.select(
            "cohort", inline(initial_models), lit(math.inf).alias("log_det")
        )
    )
    for _ in range(max_steps):
        scored = _join_models(points, models).withColumn("distance", distance)
        models = materialize(
            _estimate_parameters(
                _aggregate_nearest_points(scored, moments, support_fraction),
                dimensions,
                support_fraction,
            )
        )
        if models.filter(
            col("previous") - col("log_det") > _CONVERGENCE_TOLERANCE
        ).isEmpty():
            break

    best_models = models.groupBy("cohort").agg(
        F.min(struct("log_det", "start", "mean", "precision")).alias("model")
    )
    inliers = join_lookup(points, best_models.select("cohort", "model.*"), ["cohort"])
    inliers = inliers.filter(
        distance <= chi_square_quantile(_REWEIGHTED_SHARE, dimensions)
    )
    refitted = _estimate_parameters(
        inliers.groupBy("cohort").agg(*moments.values()), dimensions, _REWEIGHTED_SHARE
    )
    return materialize(refitted.select("cohort", "mean", "precision"))


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``x`` given ``mean`` and ``precision``."""
    terms = (
        f"{1 + (i != j)} * precision[{i * dimensions + j}] * (x[{i}] - mean[{i}]) * (x[{j}] - mean[{j}])"
        for i, j in combinations_with_replacement(range(dimensions), 2)
    )
    return expr(" + ".join(terms))


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the power series of the incomplete gamma function."""
    shape, x = dof / 2, value / 2
    terms = range(int(value) + 100)
    return sum(
        math.exp((shape + k) * math.log(x) - x - math.lgamma(shape + k + 1))
        for k in terms
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _moment_aggregates(dimensions: int) -> dict[str, Column]:
    terms = {"n": "1d"} | {f"s{i}": f"x[{i}]" for i in range(dimensions)}
    terms |= {
        f"s{i}_{j}": f"x[{i}] * x[{j}]"
        for i, j in combinations_with_replacement(range(dimensions), 2)
    }
    return {name: expr(f"sum({term}) AS {name}") for name, term in terms.items()}


def _join_models(points: DataFrame, models: DataFrame) -> DataFrame:
    """Join each point to its cohort's current models, producing one row per initialisation."""
    model = struct("start", "mean", "precision", col("log_det").alias("previous"))
    cohort_models = models.groupBy("cohort").agg(collect_list(model).alias("models"))
    return join_lookup(points, cohort_models, ["cohort"]).select(
        "cohort", "x", inline("models")
    )


def _aggregate_nearest_points(
    scored: DataFrame, moments: dict[str, Column], support_fraction: float
) -> DataFrame:
    """Compute the moments of each model's nearest ``support_fraction`` of points in one pass, without sorting a cohort.

    Points are aggregated into a few hundred narrow distance bins. The bin that contains the cutoff gets a fractional
    weight.
    """
    model_keys = ["cohort", "start", "previous"]
    distance_bin = floor(log1p("distance") * _BINS_PER_LOG_UNIT).alias("ring")
    preceding_count = F.sum("n").over(
        Window.partitionBy(*model_keys).orderBy("ring")
    ) - col("n")
    target_count = F.sum("n").over(Window.partitionBy(*model_keys)) * support_fraction
    weight = greatest(
        least((target_count - preceding_count) / col("n"), lit(1.0)), lit(0.0)
    )
    bins = (
        scored.groupBy(*model_keys, distance_bin)
        .agg(*moments.values())
        .withColumn("weight", weight)
    )
    return bins.groupBy(*model_keys).agg(
        *(expr(f"sum({name} * weight) AS {name}") for name in moments)
    )


def _estimate_parameters(sums: DataFrame, d: int, fraction: float) -> DataFrame:
    """Replace moments with ``mean``, ``precision`` and ``log_det``, corrected for trimming to the inner ``fraction``."""
    consistency_factor = (
        fraction / chi_square_cdf(chi_square_quantile(fraction, d), d + 2)
        if fraction < 1
        else 1.0
    )
    covariance = ", ".join(
        f"{consistency_factor}d * (s{min(i, j)}_{max(i, j)} / n - s{i} * s{j} / n / n) + {int(i == j)}"
        for i in range(d)
        for j in range(d)
    )
    # In-place Gauss-Jordan inversion. The determinant of a positive definite matrix is the product of its pivots.
    pivot = f"s.m[k * {d + 1}]"
    row = f"s.m[k * {d} + i % {d}]"
    column = f"s.m[i - i % {d} + k]"
    inverse = f"""aggregate(
        sequence(0, {d - 1}),
        named_struct('m', array({covariance}), 'log_det', 0d),
        (s, k) -> named_struct(
            'm', transform(s.m, (v, i) -> CASE
                WHEN i = k * {d + 1} THEN 1 / v
                WHEN i DIV {d} = k THEN v / {pivot}
                WHEN i % {d} = k THEN -v / {pivot}
                ELSE v - {row} * {column} / {pivot} END),
            'log_det', s.log_det + ln({pivot})))"""
    mean = array(*(col(f"s{i}") / col("n") for i in range(d)))
    return (
        sums.withColumns({"mean": mean, "inverse": expr(inverse)})
        .withColumns({"precision": col("inverse.m"), "log_det": col("inverse.log_det")})
        .drop("inverse", *_moment_aggregates(d))
    )
