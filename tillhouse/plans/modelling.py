"""Jobs that build and validate the staging views and the star schema."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.functions.dates import WEEKDAYS
from tillhouse.operators import quality, star
from tillhouse.operators.quality import (
    FLAG_VALUES,
    AcceptedValues,
    NotNull,
    Relationship,
    Unique,
)
from tillhouse.plans.concurrency import run_concurrently
from tillhouse.sources.folders import materialize
from tillhouse.sources.warehouse import Layer, Warehouse

log = logging.getLogger(__name__)

STAR_TABLES = ("dim_store", "dim_date", "fct_sales")
_ASSORTMENT_NAMES = ("basic", "extra", "extended", "unknown")

STAR_RULES = (
    NotNull("stg_sales", "store_key"),
    NotNull("stg_sales", "sale_date"),
    NotNull("stg_store", "store_key"),
    Unique("stg_store", "store_key"),
    AcceptedValues("stg_store", "assortment_name", _ASSORTMENT_NAMES),
    NotNull("dim_store", "store_key"),
    Unique("dim_store", "store_key"),
    AcceptedValues("dim_store", "assortment_name", _ASSORTMENT_NAMES),
    NotNull("dim_date", "date_key"),
    Unique("dim_date", "date_key"),
    AcceptedValues("dim_date", "day_of_week", tuple(WEEKDAYS)),
    NotNull("fct_sales", "sales_key"),
    Unique("fct_sales", "sales_key"),
    NotNull("fct_sales", "store_key"),
    Relationship("fct_sales", "store_key", "dim_store", "store_key"),
    NotNull("fct_sales", "date_key"),
    Relationship("fct_sales", "date_key", "dim_date", "date_key"),
    NotNull("fct_sales", "sales"),
    AcceptedValues("fct_sales", "open_flag", FLAG_VALUES),
    AcceptedValues("fct_sales", "promo", FLAG_VALUES),
)


def create_staging_views(warehouse: Warehouse) -> None:
    """Define ``stg_sales`` and ``stg_store`` as views over the raw layer."""
    for name, columns in (
        ("sales", star.STAGED_SALES_COLUMNS),
        ("store", star.STAGED_STORE_COLUMNS),
    ):
        sql = f"SELECT {', '.join(columns)} FROM {warehouse.raw.qualified(name)}"
        warehouse.staging.define_view(f"stg_{name}", sql)


def build_star(warehouse: Warehouse, table_names: Sequence[str] = STAR_TABLES) -> None:
    """Create the staging views and write the given star schema tables, overwriting any previous build.

    The fact table needs no shuffle, so its files preserve the source's clustering by date.
    """
    create_staging_views(warehouse)
    sales = warehouse.staging.read("stg_sales")
    stores = warehouse.staging.read("stg_store")
    tables = {
        "dim_store": star.build_store_dimension(stores),
        "dim_date": star.build_date_dimension(sales),
        "fct_sales": star.sales_fact(sales),
    }
    run_concurrently(
        warehouse.spark,
        lambda name: warehouse.marts.replace_table(name, tables[name]),
        table_names,
    )


def validate_star_schema(warehouse: Warehouse) -> DataFrame:
    """Run ``STAR_RULES`` on the staging views and star schema, then write and return the ``quality_report`` table."""
    tables = {name: warehouse.staging.read(name) for name in ("stg_sales", "stg_store")}
    tables |= {name: warehouse.marts.read(name) for name in STAR_TABLES}
    warehouse.marts.replace_table(
        "quality_report", quality.build_quality_report(tables, STAR_RULES)
    )
    return warehouse.marts.read("quality_report")


def count_failed_checks(report: DataFrame) -> int:
    """Log the failed checks in a quality report and return their count. Zero means the data is safe to use."""
    failed_checks = report.filter(~col("passed")).collect()
    for row in failed_checks:
        log.warning(
            "Check %s on %s.%s has %d failures",
            row.check_name,
            row.table_name,
            row.column_name,
            row.failures,
        )
    return len(failed_checks)


def quarantine_facts(target: Layer, facts: DataFrame, stores: DataFrame) -> None:
    """Overwrite ``fct_sales_clean`` with the facts that pass all checks, and ``fct_sales_quarantine`` with the rest."""
    with_status = materialize(quality.add_quality_status(facts, stores))
    is_clean = col("status") == "clean"
    tables = {
        "fct_sales_clean": with_status.filter(is_clean).drop("status"),
        "fct_sales_quarantine": with_status.filter(~is_clean),
    }
    run_concurrently(
        target.spark, lambda name: target.replace_table(name, tables[name]), tables
    )
