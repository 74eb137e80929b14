"""Numerically stable expressions that preserve ties and exact zeros regardless of partitioning."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, regr_sxy, rint, try_divide, var_pop, when


def is_finite(value: Column | str) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def floor_at_zero(value: Column) -> Column:
    """Clip negative values to zero. Unlike ``greatest``, this preserves nulls."""
    return when(value < 0, 0.0).otherwise(value)


def stable_sum(value: Column) -> Column:
    """Sum integer and fractional parts separately, so that equal groups tie regardless of row order."""
    integer_part = rint(value)
    return F.sum(integer_part) + F.sum(value - integer_part)


def has_multiple_values(value: Column | str) -> Column:
    """Return whether a group contains more than one distinct value."""
    return F.max(value) > F.min(value)


def sum_squared_deviations(value: Column | str) -> Column:
    """Return a group's sum of squared deviations from the mean.

    Merging partial variances introduces floating-point error, so a constant group is set to exactly 0.
    """
    return when(has_multiple_values(value), var_pop(value) * count(value)).otherwise(
        0.0
    )


def weighted_comoment(weight: Column, x: Column, y: Column) -> Column:
    """Return a group's sum of ``weight * (x - mean x) * (y - mean y)``, using weighted means.

    Uses Spark's centred co-moments, because raw sums of products suffer catastrophic cancellation when a mean
    is much larger than the standard deviation. Returns exactly 0 if ``x`` or ``y`` is constant.
    """
    mean_x = try_divide(F.sum(weight * x), F.sum(weight))
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        regr_sxy(weight * x, y) - mean_x * regr_sxy(weight, y),
    ).otherwise(0.0)
