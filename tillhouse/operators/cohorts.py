"""Compare promo and non-promo open days: means, effect size, Welch's t-test and a bootstrap confidence interval.

A panel has the outcome column ``sales`` and the treatment column ``promo``. The two cohorts are the rows
with promo 1 and promo 0; other values belong to neither. Undefined statistics are null.

``keys`` may include attributes of a store dimension passed as ``stores``. The dimension is inner-joined
after pre-aggregating by store, so stores missing from it are dropped.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    percentile,
    sequence,
    shiftrightunsigned,
    sqrt,
    stddev_samp,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.functions.dates import iso_weekday
from tillhouse.functions.moments import mean, moments, merge_moments
from tillhouse.functions.student_t import two_sided_pvalue
from tillhouse.operators.partitioning import repartition_for_parallelism

COHORTS = {"promo": 1, "nonpromo": 0}
# CDF of the Poisson(1) distribution, truncated where a 32-bit uniform draw can no longer distinguish it from 1.
_POISSON_CDF = tuple(accumulate(math.exp(-1) / math.factorial(k) for k in range(12)))


def build_promo_panel(facts: DataFrame) -> DataFrame:
    """Select open store-days. The weekday (Monday = 1) is derived from the date, as the source value is unreliable."""
    weekday = iso_weekday("sale_date").alias("day_of_week")
    return facts.filter(col("open_flag") == 1).select(
        "store_key", "sale_date", weekday, "sales", "promo"
    )


def aggregate_promo_cells(panel: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate sales ``moments`` by key and promo value, dropping rows with missing sales or promo."""
    return (
        panel.dropna(subset=["sales", "promo"])
        .groupBy(*keys, "promo")
        .agg(moments("sales").alias("moments"))
    )


def cohort_moments() -> list[Column]:
    """Return aggregate expressions that merge promo cells into the ``of_promo`` and ``of_nonpromo`` moments."""
    return [
        merge_moments(when(col("promo") == value, col("moments"))).alias(f"of_{name}")
        for name, value in COHORTS.items()
    ]


def cohort_statistics() -> dict[str, Column]:
    """Return expressions for sizes, means, Welch's t, its degrees of freedom and Cohen's d from the cohort moments."""
    treated = col("of_promo")
    control = col("of_nonpromo")
    mean_diff = mean(treated) - mean(control)
    sum_squares = treated["squares"] + control["squares"]
    is_testable = (treated["n"] > 1) & (control["n"] > 1) & (sum_squares > 0)
    treated_se_sq, control_se_sq = (
        try_divide(cohort["squares"], cohort["n"] * (cohort["n"] - 1.0))
        for cohort in (treated, control)
    )
    var_share = try_divide(treated_se_sq, treated_se_sq + control_se_sq)
    inverse_dof = try_divide(var_share**2, treated["n"] - 1) + try_divide(
        (1 - var_share) ** 2, control["n"] - 1
    )
    pooled_variance = try_divide(sum_squares, treated["n"] + control["n"] - 2)
    return {
        "n_promo": treated["n"],
        "n_nonpromo": control["n"],
        "mean_promo": mean(treated),
        "mean_nonpromo": mean(control),
        "mean_diff": mean_diff,
        "tstat": when(
            is_testable, try_divide(mean_diff, sqrt(treated_se_sq + control_se_sq))
        ),
        "dof": when(is_testable, try_divide(lit(1.0), inverse_dof)),
        "cohens_d": when(is_testable, try_divide(mean_diff, sqrt(pooled_variance))),
    }


def compare_cells(cells: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute cohort statistics per key from promo cells at the same or a finer grain."""
    statistics = [expr.alias(name) for name, expr in cohort_statistics().items()]
    return cells.groupBy(*keys).agg(*cohort_moments()).select(*keys, *statistics)


def _compare_cohorts(
    panel: DataFrame, keys: Sequence[str], stores: DataFrame | None
) -> DataFrame:
    if stores is None:
        return compare_cells(aggregate_promo_cells(panel, keys), keys)
    return compare_cells(
        aggregate_promo_cells(panel, store_grain_keys(panel, keys)).join(
            stores, "store_key"
        ),
        keys,
    )


def store_grain_keys(panel: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return ``store_key`` and any ``keys`` that are columns of the panel."""
    return [name for name in panel.columns if name in (*keys, "store_key")]


def cohens_d(
    panel: DataFrame, keys: Sequence[str] = (), stores: DataFrame | None = None
) -> DataFrame:
    """Compute Cohen's d per key: the difference in cohort means divided by the pooled sample standard deviation."""
    return _compare_cohorts(panel, keys, stores).select(
        *keys, "n_promo", "n_nonpromo", "cohens_d"
    )


def welch_ttest(
    panel: DataFrame, keys: Sequence[str] = (), stores: DataFrame | None = None
) -> DataFrame:
    """Run Welch's two-sided t-test for a difference in cohort means per key."""
    stats = _compare_cohorts(panel, keys, stores)
    return stats.select(
        *stats.drop("cohens_d").columns,
        two_sided_pvalue("tstat", "dof").alias("pvalue"),
        "cohens_d",
    )


def unpivot_cohort_means(stats: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Unpivot the cohort means of each test or effect row into a 'promo' and a 'non-promo' row."""
    mean_cols = [
        col("mean_promo").alias("promo"),
        col("mean_nonpromo").alias("non-promo"),
    ]
    return stats.unpivot(list(keys), mean_cols, "cohort", "avg_sales")


def bootstrap_uplift(
    panel: DataFrame, resamples: int = 1000, seed: int = 0
) -> DataFrame:
    """Estimate uplift (the ratio of cohort means minus 1) with a 95% confidence interval from resampling stores.

    Uses the Poisson bootstrap (Hanley and MacGibbon 2006). Each store's weight is derived from a hash of its
    key, so executors need no coordination and results are reproducible. Resample 0 is the original panel.
    """
    sums = {
        f"{measure}_{name}": F.sum(when(col("promo") == value, expr))
        for name, value in COHORTS.items()
        for measure, expr in (("n", lit(1)), ("sales", col("sales")))
    }
    store_totals = panel.groupBy("store_key").agg(
        *[total.alias(name) for name, total in sums.items()]
    )

    is_original = col("resample") == 0
    uniform = (
        shiftrightunsigned(xxhash64("store_key", "resample", lit(seed)), 32) / 2.0**32
    )
    weight = when(is_original, 1).otherwise(
        sum((uniform >= cdf_value).cast("int") for cdf_value in _POISSON_CDF)
    )
    resample_totals = (
        repartition_for_parallelism(store_totals, ["store_key"])
        .withColumn("resample", explode(sequence(lit(0), lit(resamples))))
        .withColumn("draws", weight)
        .groupBy("resample")
        .agg(
            count("*").alias("n_stores"),
            *[F.sum(col("draws") * col(name)).alias(name) for name in sums],
        )
    )

    uplift = (
        try_divide(
            try_divide("sales_promo", "n_promo"),
            try_divide("sales_nonpromo", "n_nonpromo"),
        )
        - 1
    )
    point_estimate = F.max(when(is_original, uplift))
    resampled_uplift = when(~is_original, uplift)
    uncertainty = {
        "std_error": stddev_samp(resampled_uplift),
        "ci95_low": percentile(resampled_uplift, 0.025),
        "ci95_high": percentile(resampled_uplift, 0.975),
    }
    return resample_totals.agg(
        point_estimate.alias("uplift"),
        coalesce(F.max("n_stores"), lit(0)).alias("n_stores"),
        *[
            when(point_estimate.isNotNull(), expr).alias(name)
            for name, expr in uncertainty.items()
        ],
    )
