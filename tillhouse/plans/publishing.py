"""Publish the warehouse's reporting views, row-count audit and dashboard extracts."""

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc, lit

from tillhouse.operators.reports import DAILY_ATTRIBUTES, DAILY_MEASURES, STORE_MEASURES
from tillhouse.operators.scoring import select_forecast_slice
from tillhouse.operators.star import STORE_ATTRIBUTES
from tillhouse.operators.unions import labelled_union
from tillhouse.plans.concurrency import run_concurrently
from tillhouse.sources.database import Database
from tillhouse.sources.folders import materialize
from tillhouse.sources.stored import write_ordered
from tillhouse.sources.tables import create_local_dataframe
from tillhouse.sources.warehouse import Layer, Warehouse

AUDITED_OBJECTS = (
    "fct_sales",
    "dim_store",
    "dim_date",
    "daily_sales",
    "store_summary",
    "forecast",
    "promo_effect",
)
DASHBOARD_EXTRACTS = (
    "daily_sales",
    "store_summary",
    "forecast",
    "forecast_metrics",
    "promo_effect",
)
FORECAST_SLICES = ("backtest", "future")


def publish_views(marts: Layer) -> None:
    """Create or replace the ``daily_sales`` and ``store_summary`` views over the star schema."""

    def build_view_sql(
        dimension: str,
        join_key: str,
        attributes: Sequence[str],
        measures: Mapping[str, str],
    ) -> str:
        aggregates = ", ".join(f"{sql} AS {name}" for name, sql in measures.items())
        return f"""
            SELECT {", ".join([*attributes, *measures])}
            FROM (SELECT {join_key}, {aggregates} FROM {marts.qualified("fct_sales")} GROUP BY {join_key})
            JOIN {marts.qualified(dimension)} USING ({join_key})
        """

    views = {
        "daily_sales": build_view_sql(
            "dim_date", "date_key", ["date_day", *DAILY_ATTRIBUTES], DAILY_MEASURES
        ),
        "store_summary": build_view_sql(
            "dim_store", "store_key", ["store_key", *STORE_ATTRIBUTES], STORE_MEASURES
        ),
    }
    for name, sql in views.items():
        marts.define_view(name, sql)


def audit_row_counts(layer: Layer, names: Sequence[str] = AUDITED_OBJECTS) -> DataFrame:
    """Return ``available`` and ``n_rows`` per object. Missing or broken objects are reported without raising."""

    def count_rows(name: str) -> DataFrame:
        try:
            return layer.read(name).agg(
                lit(True).alias("available"), count("*").alias("n_rows")
            )
        except AnalysisException:
            return create_local_dataframe(
                layer.spark, [(False, None)], "available boolean, n_rows bigint"
            )

    return labelled_union("object_name", {name: count_rows(name) for name in names})


def publish(warehouse: Warehouse) -> DataFrame:
    """Publish the reporting views, then write and return the ``row_counts`` audit table for the marts."""
    publish_views(warehouse.marts)
    warehouse.marts.replace_table("row_counts", audit_row_counts(warehouse.marts))
    return warehouse.marts.read("row_counts")


def write_dashboard_extracts(warehouse: Warehouse) -> None:
    """Write the five reporting marts to the dashboard directory, each sorted in display order."""
    if missing := [
        name for name in DASHBOARD_EXTRACTS if not warehouse.marts.has(name)
    ]:
        raise FileNotFoundError(
            f"The marts {', '.join(missing)} are missing; run the refresh first"
        )
    sort_keys = {
        "daily_sales": ["date_day"],
        "store_summary": [desc("total_sales"), "store_key"],
        "forecast": ["forecast_date", "segment"],
        "forecast_metrics": ["mae", "model"],
        "promo_effect": ["coef"],
    }

    def write_extract(name: str) -> None:
        write_ordered(
            warehouse.marts.read(name), sort_keys[name], warehouse.dashboard, name
        )

    run_concurrently(warehouse.spark, write_extract, DASHBOARD_EXTRACTS)


def export_marts(marts: Layer, database: Database, schema: str = "marts") -> None:
    """Export the five reporting marts to a database ``schema`` for dashboards, replacing existing tables."""
    for name in DASHBOARD_EXTRACTS:
        database.replace_table(f"{schema}.{name}", materialize(marts.read(name)))


def write_forecast_slices(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Write the forecast table's backtest and future slices for the dashboard charts, and read them back."""

    def write_slice(name: str) -> DataFrame:
        slice_df = select_forecast_slice(
            warehouse.marts.read("forecast"), future=name == "future"
        )
        write_ordered(
            slice_df,
            ["segment", "forecast_date"],
            warehouse.dashboard,
            f"forecast_{name}",
        )
        return warehouse.spark.read.schema(slice_df.schema).parquet(
            f"{warehouse.dashboard}/forecast_{name}"
        )

    return run_concurrently(warehouse.spark, write_slice, FORECAST_SLICES)
