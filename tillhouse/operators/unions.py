"""Helpers for unioning multiple DataFrames."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def labelled_union(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, prepending a ``label_column`` with the name of each row's source."""
    return union_all(
        *[df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()]
    )
