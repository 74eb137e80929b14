"""Streaming reports over raw sales rows. Late-arriving rows are always included.

They reuse the batch reports' aggregations. The state is a few sums per date, store or store type,
and partial aggregation prevents a high-volume store from overloading a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.functions.moments import merge_moments
from tillhouse.operators import cohorts, reports
from tillhouse.operators.star import stage_sales
from tillhouse.sources.folders import materialize
from tillhouse.sources.stored import ParquetTable
from tillhouse.sources.versions import VersionedTable
from tillhouse.streaming.runner import StreamJob

_PROMO_TESTS_SCHEMA = "store_type string, n_promo bigint, n_nonpromo bigint, mean_diff double, tstat double, cohens_d double"


def maintain_daily_sales(stream: DataFrame, folder: str) -> StreamJob:
    """Maintain the daily sales report. It has only one row per date, so each batch overwrites it in full."""
    totals_df = reports.daily_totals(stage_sales(stream))
    report_table = ParquetTable(
        stream.sparkSession, f"{folder}/daily_sales", totals_df.schema
    )
    return StreamJob(
        totals_df,
        lambda batch_df, _: report_table.replace(batch_df),
        report_table,
        folder,
        "complete",
    )


def maintain_store_summary(
    stream: DataFrame, folder: str, stores: DataFrame
) -> StreamJob:
    """Maintain the store summary report. Each batch upserts only the stores that changed."""
    totals_df = reports.store_totals(stage_sales(stream))
    schema = reports.add_store_attributes(totals_df, stores).schema
    report_table = VersionedTable(
        stream.sparkSession, f"{folder}/store_summary", schema, "store_key"
    )

    def update_summary(batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits aggregation state only if the whole batch is consumed, so materialize it even if already stored.
        report_table.update(
            batch_id,
            materialize(batch_df),
            lambda _, updates_df: reports.add_store_attributes(updates_df, stores),
        )

    return StreamJob(totals_df, update_summary, report_table, folder, "update")


def maintain_promo_ttest(
    stream: DataFrame, folder: str, stores: DataFrame
) -> StreamJob:
    """Maintain Welch's t-test per store type, using running moments per store type and promo value."""
    panel_df = cohorts.build_promo_panel(stage_sales(stream))
    store_types_df = stores.select("store_key", "store_type")

    def pool_moments(cells_df: DataFrame) -> DataFrame:
        return cells_df.groupBy("store_type", "promo").agg(
            merge_moments(col("moments")).alias("moments")
        )

    def aggregate_by_store_type(df: DataFrame) -> DataFrame:
        """Compute moments per store type and promo value, pre-aggregating by store to avoid join skew."""
        return pool_moments(
            cohorts.aggregate_promo_cells(df, ["store_key"]).join(
                store_types_df, "store_key"
            )
        )

    moments_table = VersionedTable(
        stream.sparkSession,
        f"{folder}/moments",
        aggregate_by_store_type(panel_df).schema,
        "store_type",
    )
    results_table = ParquetTable(
        stream.sparkSession, f"{folder}/promo_tests", _PROMO_TESTS_SCHEMA
    )

    def update_ttests(batch_df: DataFrame, batch_id: int) -> None:
        moments_table.update(
            batch_id,
            aggregate_by_store_type(batch_df),
            lambda existing_df, updates_df: pool_moments(
                existing_df.unionByName(updates_df)
            ),
        )
        results_table.replace(
            cohorts.compare_cells(moments_table.read(), ["store_type"])
        )

    return StreamJob(panel_df, update_ttests, results_table, folder)
