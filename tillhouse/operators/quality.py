"""Data quality checks: queries that list violations, and declarative rules aggregated into one report."""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    grouping,
    inline,
    lead,
    lit,
    struct,
    when,
)

from tillhouse.operators.joins import join_lookup, mark_possible_matches
from tillhouse.operators.partitioning import get_num_shuffle_partitions
from tillhouse.sources.folders import materialize
from tillhouse.sources.sizing import setting

FLAG_VALUES = (0, 1)
_KEYS_PER_PARTITION = 500_000


def find_null_cells(
    df: DataFrame, id_cols: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per null cell in ``columns`` (all by default), with its ``column_name`` and ``id_cols``."""
    null_conditions = {name: col(name).isNull() for name in columns or df.columns}
    null_col_names = explode(
        array(*[when(is_null, name) for name, is_null in null_conditions.items()])
    ).alias("column_name")
    return (
        df.filter(reduce(or_, null_conditions.values()))
        .select(null_col_names, *id_cols)
        .dropna(subset="column_name")
    )


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the non-null keys that occur more than once, with their ``n_rows``."""
    counts = (
        df.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .agg(count("*").alias("n_rows"))
    )
    return counts.filter(col("n_rows") > 1)


def count_duplicate_key_versions(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the result of ``find_duplicate_keys`` plus ``n_versions``, the number of distinct rows per key."""
    versions = (
        df.dropna(subset=list(key_cols))
        .groupBy(*df.columns)
        .agg(count("*").alias("copies"))
    )
    counts = versions.groupBy(*key_cols).agg(
        F.sum("copies").alias("n_rows"), count("*").alias("n_versions")
    )
    return counts.filter(col("n_rows") > 1)


def find_invalid_values(
    df: DataFrame, allowed_values: Mapping[str, Sequence]
) -> DataFrame:
    """Return each value not allowed for its column, as a string, with its ``n_rows``. Nulls always pass."""
    invalid_conditions = {
        name: ~col(name).isin(list(values)) for name, values in allowed_values.items()
    }
    cells = [
        struct(
            lit(name).alias("column_name"),
            when(is_invalid, col(name).cast("string")).alias("bad_value"),
        )
        for name, is_invalid in invalid_conditions.items()
    ]
    violations = (
        df.filter(reduce(or_, invalid_conditions.values()))
        .select(inline(array(*cells)))
        .dropna()
    )
    return violations.groupBy("column_name", "bad_value").agg(
        count("*").alias("n_rows")
    )


def find_orphan_keys(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return the distinct non-null ``foreign_key`` values that have no matching ``parent_key`` in ``parent``."""
    return (
        child.select(foreign_key)
        .dropna()
        .distinct()
        .join(
            parent.select(col(parent_key).alias(foreign_key)), foreign_key, "left_anti"
        )
    )


def find_orphan_rows(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return the child rows whose key is reported by ``find_orphan_keys``.

    If the orphan keys are few enough to broadcast, full rows are never shuffled, regardless of the parent's size.
    """
    return join_lookup(
        child,
        materialize(find_orphan_keys(child, foreign_key, parent, parent_key)),
        [foreign_key],
        "left_semi",
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null and distinct counts for each column in a single scan."""
    profiles = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            (count("*") - count(name)).alias("n_null"),
            count_distinct(name).alias("n_distinct"),
        )
        for name in df.columns
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def has_invalid_flag() -> Column:
    """Return a condition that is true when ``open_flag`` or ``promo`` has a value other than 0 or 1."""
    return ~col("open_flag").isin(*FLAG_VALUES) | ~col("promo").isin(*FLAG_VALUES)


def add_quality_status(facts: DataFrame, stores: DataFrame) -> DataFrame:
    """Add the first ``status`` that applies: 'unknown_store', 'bad_flag', 'repeated_key' or 'clean'.

    Bloom filters select the facts that may have an unknown store or a duplicate key. Only those candidates
    are joined to the offending keys, so the remaining rows are never sorted.
    """
    spark = facts.sparkSession
    grain = ["store_key", "sale_date"]
    unknown_stores = materialize(
        find_orphan_keys(facts, "store_key", stores, "store_key").withColumn(
            "unknown", lit(True)
        )
    )
    n_partitions = max(
        get_num_shuffle_partitions(spark), facts.count() // _KEYS_PER_PARTITION
    )
    with setting(
        spark, "spark.sql.adaptive.coalescePartitions.initialPartitionNum", n_partitions
    ):
        duplicate_keys = materialize(find_duplicate_keys(facts, grain))
    status = (
        when(col("unknown"), "unknown_store")
        .when(has_invalid_flag(), "bad_flag")
        .when(col("n_rows").isNotNull(), "repeated_key")
        .otherwise("clean")
    )
    flagged = mark_possible_matches(
        facts, unknown_stores, ["store_key"], "_maybe_unknown"
    )
    flagged = mark_possible_matches(flagged, duplicate_keys, grain, "_maybe_repeated")
    is_candidate = col("_maybe_unknown") | col("_maybe_repeated")
    candidates, non_candidates = (
        flagged.filter(condition).select(*facts.columns)
        for condition in (is_candidate, ~is_candidate)
    )
    joined = join_lookup(
        join_lookup(candidates, unknown_stores, ["store_key"], "left"),
        duplicate_keys,
        grain,
        "left",
    )
    combined = joined.unionByName(non_candidates, allowMissingColumns=True)
    return combined.select(*facts.columns, status.alias("status"))


def find_date_gaps(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each range of missing dates between consecutive observations in a series."""
    next_date = lead("date").over(Window.partitionBy(*keys).orderBy("date"))
    return series.select(
        *keys,
        date_add("date", 1).alias("gap_start"),
        date_sub(next_date, 1).alias("gap_end"),
        (datediff(next_date, "date") - 1).alias("n_days"),
    ).filter(col("n_days") > 0)


@dataclass(frozen=True)
class Rule(ABC):
    """A declarative check on one column, evaluated on value counts: one row per value, with its ``n_rows``."""

    table: str
    column: str
    check_name: ClassVar[str]

    def prepare(
        self, value_counts: DataFrame, tables: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Add any columns that ``failures`` needs to the value counts."""
        return value_counts

    @abstractmethod
    def failures(self, in_grouping_set: Column) -> Column:
        """Return an aggregate expression that counts violations.

        ``in_grouping_set`` marks the rows in this column's grouping set. The column is null in all other rows.
        """


def _count_rows_where(condition: Column) -> Column:
    return coalesce(F.sum(when(condition, col("n_rows"))), lit(0))


@dataclass(frozen=True)
class NotNull(Rule):
    """Counts the rows where the column is null."""

    check_name = "not_null"

    def failures(self, in_grouping_set: Column) -> Column:
        return _count_rows_where(in_grouping_set & col(self.column).isNull())


@dataclass(frozen=True)
class Unique(Rule):
    """Counts the values that occur more than once."""

    check_name = "unique"

    def failures(self, in_grouping_set: Column) -> Column:
        return count_if(col(self.column).isNotNull() & (col("n_rows") > 1))


@dataclass(frozen=True)
class AcceptedValues(Rule):
    """Counts the distinct values that are not in the accepted list."""

    values: tuple
    check_name = "accepted_values"

    def failures(self, in_grouping_set: Column) -> Column:
        return count_if(~col(self.column).isin(*self.values))


@dataclass(frozen=True)
class Relationship(Rule):
    """Counts the rows whose foreign key is missing from ``field`` of the ``parent`` table."""

    parent: str
    field: str
    check_name = "relationships"

    @property
    def _match(self) -> str:
        return f"{self.column}_in_{self.parent}_{self.field}"

    def prepare(
        self, value_counts: DataFrame, tables: Mapping[str, DataFrame]
    ) -> DataFrame:
        parent_keys = (
            tables[self.parent].select(col(self.field).alias(self._match)).distinct()
        )
        return value_counts.join(
            parent_keys, col(self.column) == col(self._match), "left"
        )

    def failures(self, in_grouping_set: Column) -> Column:
        return _count_rows_where(
            col(self.column).isNotNull() & col(self._match).isNull()
        )


def build_quality_report(
    tables: Mapping[str, DataFrame], rules: Sequence[Rule]
) -> DataFrame:
    """Return one row per rule with its ``failures`` count and ``passed`` flag. Nulls fail only ``NotNull``.

    A table's rules share one scan that computes value counts for all their columns, so foreign keys
    are joined to their parents once per distinct value. Only columns with a ``Unique`` rule are scanned
    separately, since their cardinality is as high as the row count.
    """
    rules_by_scan = defaultdict(list)
    for rule in rules:
        rules_by_scan[
            rule.table,
            rule.column if Unique(rule.table, rule.column) in rules else None,
        ].append(rule)
    results = [
        _evaluate_table_rules(tables, table_name, scan_rules)
        for (table_name, _), scan_rules in rules_by_scan.items()
    ]
    return reduce(DataFrame.unionByName, results).withColumn(
        "passed", col("failures") == 0
    )


def _evaluate_table_rules(
    tables: Mapping[str, DataFrame], table_name: str, rules: Sequence[Rule]
) -> DataFrame:
    columns = list(dict.fromkeys(rule.column for rule in rules))
    value_check_cols = {rule.column for rule in rules if not isinstance(rule, NotNull)}
    select_exprs = [
        (
            name
            if name in value_check_cols
            else when(col(name).isNotNull(), True).alias(name)
        )
        for name in columns
    ]
    counted_column = coalesce(
        *[when(grouping(name) == 0, name) for name in columns]
    ).alias("counted_column")
    grouped = (
        tables[table_name]
        .select(*select_exprs)
        .groupingSets([[name] for name in columns], *columns)
    )
    value_counts = grouped.agg(counted_column, count("*").alias("n_rows"))
    for rule in rules:
        value_counts = rule.prepare(value_counts, tables)
    results = [
        struct(
            lit(rule.column).alias("column_name"),
            lit(rule.check_name).alias("check_name"),
            rule.failures(col("counted_column") == rule.column).alias("failures"),
        )
        for rule in rules
    ]
    return value_counts.agg(array(*results).alias("results")).select(
        lit(table_name).alias("table_name"), inline("results")
    )
