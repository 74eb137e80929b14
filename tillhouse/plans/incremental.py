"""Incremental updates from the sales feed, rewriting only the affected partitions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc, year

from tillhouse.operators import feed, quality, reports, star
from tillhouse.sources.folders import stored_meanwhile
from tillhouse.sources.stored import PartitionedTable
from tillhouse.sources.tables import SALES_SCHEMA
from tillhouse.sources.warehouse import Warehouse

_FACT_SCHEMA = """
    store_key bigint, sale_date date, sales bigint, customers int, open_flag int, promo int,
    state_holiday string, school_holiday int, feed_id bigint, received_at timestamp
"""
_REPORT_SCHEMA = """
    date_day date, total_sales bigint, total_customers bigint, open_stores bigint,
    previous_sales bigint, refreshed boolean
"""


class FactTable(PartitionedTable):
    """Sales facts partitioned by month, with lineage columns identifying each row's feed message."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, _FACT_SCHEMA, trunc("sale_date", "month"))

    def load_snapshot(self, staged_sales: DataFrame) -> None:
        """Overwrite the table with a full snapshot."""
        self.replace(feed.with_null_feed_columns(staged_sales))

    def apply_feed(self, messages: DataFrame) -> None:
        """Upsert staged feed messages by store and date. The operation is idempotent."""
        self.merge(messages, feed.apply_messages)


class DailyReport(PartitionedTable):
    """Chain-wide daily totals partitioned by year, with the original snapshot's sales in ``previous_sales``.

    Merged facts are persisted for every date the feed has updated, so that incremental updates are cumulative.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, _REPORT_SCHEMA, year("date_day"))
        self._facts = FactTable(spark, f"{folder}/facts")

    def load_snapshot(self, staged_sales: DataFrame) -> None:
        """Rebuild the report from a full snapshot and clear the merged facts."""
        totals = reports.daily_totals(staged_sales)
        self._facts.load_snapshot(staged_sales.limit(0))
        self.replace(
            totals.withColumns(
                {"previous_sales": col("total_sales"), "refreshed": lit(False)}
            )
        )

    def apply_feed(self, staged_sales: DataFrame, messages: DataFrame) -> None:
        """Recompute totals for the dates in ``messages``. A date is read from the snapshot only on its first update."""
        affected_dates = _collect_distinct_dates(messages)
        is_affected = col("sale_date").isin(affected_dates)

        def merge_facts(existing: DataFrame, updates: DataFrame) -> DataFrame:
            snapshot_rows = staged_sales.filter(
                col("sale_date").isin(
                    affected_dates
                    - _collect_distinct_dates(existing.filter(is_affected))
                )
            )
            return feed.apply_messages(
                existing.unionByName(
                    feed.with_null_feed_columns(snapshot_rows).select(*existing.columns)
                ),
                updates,
            )

        affected_months = self._facts.merge(messages, merge_facts)
        self.merge(
            reports.daily_totals(
                self._facts.read_partitions(affected_months).filter(is_affected)
            ),
            _upsert_daily_totals,
        )


def load_clean_facts(
    warehouse: Warehouse, sales: DataFrame, stores: DataFrame, messages: DataFrame
) -> None:
    """Merge the feed into the snapshot and load the raw layer. Invalid facts go to the ``quarantine`` mart."""
    merged = feed.apply_messages(
        feed.with_null_feed_columns(star.stage_sales(sales)), feed.stage_feed(messages)
    )
    with stored_meanwhile(merged) as facts:
        with stored_meanwhile(
            quality.add_quality_status(facts, star.stage_stores(stores))
        ) as with_status:
            clean_facts = with_status.filter(
                col("status") == "clean"
            ).withColumnRenamed("store_key", "store_id")
            warehouse.marts.replace_table(
                "quarantine", with_status.filter(col("status") != "clean")
            )
            warehouse.raw.refresh_table("sales", clean_facts.to(SALES_SCHEMA))
    warehouse.raw.refresh_table("store", stores)


def _collect_distinct_dates(df: DataFrame) -> set[date]:
    return {row.sale_date for row in df.select("sale_date").distinct().collect()}


def _upsert_daily_totals(report: DataFrame, totals: DataFrame) -> DataFrame:
    updates = totals.join(
        report.select("date_day", "previous_sales"), "date_day", "left"
    )
    unchanged = report.join(totals, "date_day", "left_anti")
    return unchanged.unionByName(
        updates.withColumn("refreshed", lit(True)).select(*report.columns)
    )
