"""Star schema models, data quality checks, and incremental updates from the sales feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.functions.dates import WEEKDAYS
from tillhouse.operators import feed, quality, star
from tillhouse.operators.calendars import HOLIDAY_CODES, NO_HOLIDAY
from tillhouse.operators.unions import labelled_union
from tillhouse.plans import ingest, modelling
from tillhouse.plans.incremental import DailyReport, FactTable
from tillhouse.queries import inputs
from tillhouse.sources.folders import materialize, new_temp_path
from tillhouse.sources.tables import read_table
from tillhouse.sources.warehouse import Warehouse

# Allowed values for the code and flag columns of each source table.
ALLOWED_VALUES = {
    "store_days": {
        "day_of_week": tuple(WEEKDAYS),
        "open_flag": quality.FLAG_VALUES,
        "promo": quality.FLAG_VALUES,
        "state_holiday": (NO_HOLIDAY, *HOLIDAY_CODES),
        "school_holiday": quality.FLAG_VALUES,
    },
    "stores": {"store_type": ("a", "b", "c", "d"), "assortment": ("a", "b", "c")},
}


def stg_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales rows with types cast and null measures and flags filled."""
    return inputs.read_staged_sales(spark, data_dir)


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store dimension with a readable assortment name."""
    return inputs.stores(spark, data_dir)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the distinct sale dates."""
    return star.build_date_dimension(stg_sales(spark, data_dir))


def fct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table with a date key and a deterministic surrogate key."""
    return star.sales_fact(stg_sales(spark, data_dir))


def facts_with_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the facts with store and date attributes, excluding stores missing from the store dimension."""
    return star.denormalize_facts(
        fct_sales(spark, data_dir), dim_store(spark, data_dir)
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the 20 data quality checks on the staging and star schema tables."""
    tables = {
        "stg_sales": stg_sales(spark, data_dir),
        "stg_store": star.stage_stores(read_table(spark, data_dir, "stores")),
        "dim_store": dim_store(spark, data_dir),
        "dim_date": materialize(dim_date(spark, data_dir)),
        "fct_sales": fct_sales(spark, data_dir),
    }
    return quality.build_quality_report(tables, modelling.STAR_RULES)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all null values in the source tables, before staging masks them."""
    key_columns = {"store_days": ["store_id", "sale_date"], "stores": ["store_id"]}
    nulls = {
        name: quality.find_null_cells(read_table(spark, data_dir, name), ids)
        for name, ids in key_columns.items()
    }
    return labelled_union("table_name", nulls)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (store, date) keys and count the distinct row versions for each."""
    return quality.count_duplicate_key_versions(
        read_table(spark, data_dir, "store_days"), ["store_id", "sale_date"]
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes and flags in the source tables that are not in ``ALLOWED_VALUES``."""
    sources = ingest.parquet_sources(spark, data_dir)
    violations = {
        name: quality.find_invalid_values(sources[name], allowed)
        for name, allowed in ALLOWED_VALUES.items()
    }
    return labelled_union("table_name", violations)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan fact rows whose store key is missing from the store dimension."""
    orphans = quality.find_orphan_rows(
        stg_sales(spark, data_dir), "store_key", dim_store(spark, data_dir), "store_key"
    )
    return star.sales_fact(orphans).select(
        "store_key", "date_key", "sale_date", "sales", "customers"
    )


def quarantine_bad_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the facts into clean and quarantine tables, and return all rows with their status."""
    marts = Warehouse.scratch(spark).marts
    modelling.quarantine_facts(
        marts, fct_sales(spark, data_dir), dim_store(spark, data_dir)
    )
    clean_facts = marts.read("fct_sales_clean").withColumn("status", lit("clean"))
    all_facts = clean_facts.unionByName(marts.read("fct_sales_quarantine"))
    return all_facts.select(
        "store_key", "sale_date", "sales", "open_flag", "promo", "status"
    )


def missing_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps in each store's history, which misalign its lag features."""
    return quality.find_date_gaps(
        inputs.read_store_series(spark, data_dir), inputs.STORE_KEYS
    )


def merge_feed_into_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshot into a fact table, then upsert the feed's new, late-arriving and corrected records."""
    facts = FactTable(spark, new_temp_path(spark, "facts"))
    facts.load_snapshot(stg_sales(spark, data_dir))
    facts.apply_feed(feed.stage_feed(read_table(spark, data_dir, "sales_feed")))
    return facts.read().drop("received_at")


def incremental_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily report from the snapshot, then refresh only the dates affected by the feed."""
    report = DailyReport(spark, new_temp_path(spark, "daily-report"))
    snapshot = stg_sales(spark, data_dir)
    report.load_snapshot(snapshot)
    report.apply_feed(
        snapshot, feed.stage_feed(read_table(spark, data_dir, "sales_feed"))
    )
    return report.read()
