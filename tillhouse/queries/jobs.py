"""Queries that run each warehouse job in an isolated scratch warehouse and report on its persisted output."""

from contextlib import suppress
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from tillhouse.operators.star import sales_fact
from tillhouse.operators.unions import labelled_union
from tillhouse.plans import (
    experiment,
    forecast,
    incremental,
    ingest,
    modelling,
    publishing,
)
from tillhouse.plans.refresh import Refresh, TaskFailed
from tillhouse.queries import inputs
from tillhouse.sources.stored import read_ordered
from tillhouse.sources.tables import read_table, create_local_dataframe
from tillhouse.sources.warehouse import Warehouse

_FORECAST_SCHEMA = """
    forecast_date date, segment string, model string, actual_sales bigint, predicted_sales double,
    yhat_lower double, yhat_upper double, is_future boolean
"""


def _build_modelled_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    ingest.register_raw_sources(warehouse, data_dir)
    modelling.build_star(warehouse)
    return warehouse


def _build_refreshed_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    Refresh(
        warehouse, partial(ingest.parquet_sources, spark, data_dir), enforce_gates=False
    ).run()
    return warehouse


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging views and star schema, and return row count, distinct key count and total sales per object."""
    warehouse = _build_modelled_warehouse(spark, data_dir)

    def summarize_object(name: str, layer_name: str, *key_columns: str) -> DataFrame:
        layer = getattr(warehouse, layer_name)
        df = layer.read(name)
        return df.agg(
            lit(layer_name).alias("layer"),
            lit(layer.kind(name)).alias("kind"),
            count("*").alias("n_rows"),
            count_distinct(*key_columns).alias("n_keys"),
            (F.sum("sales") if "sales" in df.columns else lit(None).cast("long")).alias(
                "total_sales"
            ),
        )

    object_specs = {
        "stg_sales": ("staging", "store_key", "sale_date"),
        "stg_store": ("staging", "store_key"),
        "dim_store": ("marts", "store_key"),
        "dim_date": ("marts", "date_key"),
        "fct_sales": ("marts", "sales_key"),
    }
    return labelled_union(
        "object_name",
        {name: summarize_object(name, *spec) for name, spec in object_specs.items()},
    )


def daily_series_from_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily series that the chain forecast job reads from the persisted star schema."""
    return forecast.series_from_marts(_build_modelled_warehouse(spark, data_dir).marts)


def chain_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the chain backtest and 42-day forecast with intervals. Return no rows if no model beats the baseline."""
    warehouse = _build_modelled_warehouse(spark, data_dir)
    gate_passed = forecast.forecast_chain(warehouse)
    return (
        warehouse.marts.read("forecast")
        if gate_passed
        else create_local_dataframe(spark, [], _FORECAST_SCHEMA)
    )


def store_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest, select a model, apply the quality gate and publish a forecast per store, and return the outcomes."""
    return forecast.forecast_by_key(
        Warehouse.scratch(spark), inputs.read_store_series(spark, data_dir), "store_id"
    )


def promo_effect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the chain-wide promotion lift with its confidence interval, effect size and Welch t-test cross-check."""
    warehouse = Warehouse.scratch(spark)
    warehouse.marts.replace_table(
        "fct_sales", sales_fact(inputs.read_staged_sales(spark, data_dir))
    )
    return experiment.estimate_promo_lift(warehouse)


def publish_reporting_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reporting views over a fresh star schema, and return each mart's availability and row count."""
    return publishing.publish(_build_modelled_warehouse(spark, data_dir))


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all seven tasks without enforcing quality gates, and return the row counts of the published marts."""
    return (
        _build_refreshed_warehouse(spark, data_dir)
        .marts.read("row_counts")
        .select("object_name", "n_rows")
    )


def feed_to_marts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed, quarantine invalid facts, refresh with both gates enforced, and return totals per mart."""
    warehouse = Warehouse.scratch(spark)
    open_sources = partial(ingest.parquet_sources, spark, data_dir)
    incremental.load_clean_facts(
        warehouse, *open_sources().values(), read_table(spark, data_dir, "sales_feed")
    )
    Refresh(warehouse, open_sources).run(
        "model", "test", "forecast", "experiment", "publish"
    )

    def summarize_mart(name: str, sales_column: str | None) -> DataFrame:
        if not warehouse.marts.has(name):
            return create_local_dataframe(
                spark,
                [(None, None, None)],
                "n_rows bigint, total_sales bigint, coef double",
            )
        return warehouse.marts.read(name).agg(
            count("*").alias("n_rows"),
            (
                coalesce(F.sum(sales_column), lit(0))
                if sales_column
                else lit(None).cast("long")
            ).alias("total_sales"),
            (
                F.max("coef") if name == "promo_effect" else lit(None).cast("double")
            ).alias("coef"),
        )

    sales_columns = dict.fromkeys(
        ("dim_store", "dim_date", "forecast_metrics", "promo_effect")
    )
    sales_columns |= {
        "quarantine": "sales",
        "fct_sales": "sales",
        "forecast": "actual_sales",
    }
    sales_columns |= {"daily_sales": "total_sales", "store_summary": "total_sales"}
    return labelled_union(
        "object_name",
        {name: summarize_mart(name, column) for name, column in sales_columns.items()},
    )


def gated_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the refresh with the data quality and forecast gates enforced, and return each task's outcome."""
    pipeline = Refresh(
        Warehouse.scratch(spark), partial(ingest.parquet_sources, spark, data_dir)
    )
    return pipeline.run().drop("gate_passed")


def dashboard_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the marts, write the five sorted dashboard extracts, and return their rows with sort positions."""
    warehouse = _build_refreshed_warehouse(spark, data_dir)
    publishing.write_dashboard_extracts(warehouse)
    display_columns = {
        "daily_sales": ("date_day", "total_sales"),
        "store_summary": ("store_key", "total_sales"),
        "forecast": ("forecast_date", "actual_sales"),
    }

    def build_detail_columns(label_column: str, amount_column: str) -> list[Column]:
        return [
            col(label_column).cast("string").alias("row_label"),
            col(amount_column).alias("amount"),
        ]

    def read_extract(name: str) -> DataFrame:
        detail_columns = (
            build_detail_columns(*display_columns[name])
            if name in display_columns
            else []
        )
        return read_ordered(spark, warehouse.dashboard, name).select(
            "position", *detail_columns
        )

    return labelled_union(
        "extract_name",
        {name: read_extract(name) for name in publishing.DASHBOARD_EXTRACTS},
    )


class _InterruptedRefresh(Refresh):
    """A refresh pipeline whose model task always fails after building the dimensions and before the fact table."""

    def model(self) -> None:
        modelling.build_star(self.warehouse, ["dim_store", "dim_date"])
        raise InterruptedError("stopped on purpose for the restart drill")


def refresh_restart(
    spark: SparkSession, data_dir: str, retry_delay: float = 0.0
) -> DataFrame:
    """Simulate a failure in the model task, resume the refresh, and return the published daily totals."""
    warehouse = Warehouse.scratch(spark)
    open_sources = partial(ingest.parquet_sources, spark, data_dir)
    tasks = ("extract", "load", "model", "publish")
    with suppress(TaskFailed):
        _InterruptedRefresh(warehouse, open_sources, retry_delay=retry_delay).run(
            *tasks
        )
    Refresh(warehouse, open_sources, retry_delay=retry_delay).run(*tasks, resume=True)
    return warehouse.marts.read("daily_sales").select(
        "date_day", "total_sales", "total_customers", "open_stores"
    )
