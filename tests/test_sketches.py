"""Check that the approximate reports match the exact results within their stated error bounds."""

import numpy as np
import pytest

from tests.support import collect_sorted_rows, run_sql
from tillhouse.operators.reports import (
    trading_store_sketches,
    estimate_trading_store_counts,
)
from tillhouse.queries import inputs, reports

parametrize_datasets = pytest.mark.parametrize("tables", ["larger_dir", "awkward_dir"])


@parametrize_datasets
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    panel = (
        inputs.read_panel(spark, data_dir, "store_type")
        .where("promo IN (0, 1)")
        .toPandas()
    )
    groups = reports.approx_sales_quantiles(spark, data_dir).collect()
    assert sum(group.n_obs for group in groups) == len(panel)
    for group in groups:
        sales = np.sort(
            panel.sales[
                panel.store_type.isin([group.store_type]) & (panel.promo == group.promo)
            ]
        )
        for quantile, value in zip((0.05, 0.5, 0.95, 0.99), group[3:]):
            ranks = np.flatnonzero(sales == value) + 1
            assert np.abs(ranks - quantile * len(sales)).min() <= 0.001 * len(sales) + 1


@parametrize_datasets
def test_trading_store_estimates_are_close_to_exact_distinct_counts(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    sql = """
        SELECT grain, date_trunc(grain, sale_date)::DATE, count(*), count(DISTINCT store_id)
        FROM (SELECT *, unnest(['day', 'month', 'year']) AS grain FROM store_days WHERE open_flag = 1)
        GROUP BY 1, 2 ORDER BY 1, 2
    """
    expected = [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]
    actual = collect_sorted_rows(reports.approx_trading_stores(spark, data_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=0.05, abs=2
    )


def test_high_cardinality_estimate_is_independent_of_duplicates_and_partitioning(spark):
    facts = spark.range(60_000).selectExpr(
        "id AS store_key", "DATE '2024-01-01' AS sale_date", "1 AS open_flag"
    )
    variants = [facts.coalesce(1), facts.union(facts), facts.repartition(64)]
    estimates = {
        row[3]
        for df in variants
        for row in collect_sorted_rows(
            estimate_trading_store_counts(trading_store_sketches(df))
        )
    }
    assert list(estimates) == [pytest.approx(60_000, rel=0.05)]
