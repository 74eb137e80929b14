"""Check that the per-store forecast job keeps long histories out of row-based checkpoints. All data is synthetic."""

from tests.support import get_physical_plan, collect_sorted_rows
from tillhouse.plans import forecast


def test_checkpoints_exclude_sales_history_and_boosted_trees_udf(
    spark, warehouse, monkeypatch
):
    series = spark.range(0, 250, 1, 1).selectExpr(
        "id DIV 150 key", "date_from_unix_date(id) date", "100 + id sales"
    )
    checkpointed_dfs = []
    original_checkpoint = type(series).checkpoint
    monkeypatch.setattr(
        type(series),
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    summary = forecast.forecast_by_key(warehouse, series, "key")
    assert collect_sorted_rows(
        summary, "key", "n_days", "baseline_mae", "published_rows"
    ) == [(0, 150, 7.0, 126), (1, 100, None, 0)]
    assert not any(
        "sales" in df.columns or "boosted_trees(" in get_physical_plan(df)
        for df in checkpointed_dfs
    )
