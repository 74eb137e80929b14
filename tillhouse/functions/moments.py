"""Mergeable moments: a struct of count (``n``), sum (``total``) and sum of squared deviations (``squares``)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, struct, try_divide

from tillhouse.functions.numeric import sum_squared_deviations, weighted_comoment


def moments(value: Column | str) -> Column:
    """Aggregate a group's values into a moments struct."""
    return struct(
        count(value).alias("n"),
        F.sum(value).alias("total"),
        sum_squared_deviations(value).alias("squares"),
    )


def merge_moments(partials: Column) -> Column:
    """Aggregate partial moments into a single moments struct, ignoring nulls."""
    between_group_ss = weighted_comoment(partials["n"], mean(partials), mean(partials))
    return struct(
        coalesce(F.sum(partials["n"]), lit(0)).alias("n"),
        F.sum(partials["total"]).alias("total"),
        (F.sum(partials["squares"]) + between_group_ss).alias("squares"),
    )


def mean(stats: Column) -> Column:
    """Return the mean from a moments struct, or null for an empty group."""
    return try_divide(stats["total"].cast("double"), stats["n"])
