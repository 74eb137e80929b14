"""Warehouse job for the promotion experiment."""

from pyspark.sql import DataFrame

from tillhouse.operators.cohorts import build_promo_panel
from tillhouse.operators.lift import promo_effect
from tillhouse.sources.warehouse import Warehouse


def estimate_promo_lift(warehouse: Warehouse) -> DataFrame:
    """Estimate the chain-wide lift from ``fct_sales``, then overwrite and return the ``promo_effect`` table."""
    marts = warehouse.marts
    marts.replace_table(
        "promo_effect", promo_effect(build_promo_panel(marts.read("fct_sales")))
    )
    return marts.read("promo_effect")
