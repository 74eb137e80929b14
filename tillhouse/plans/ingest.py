"""Ingestion of delivered CSV files into the source tables, and of source tables into the warehouse's raw layer."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from tillhouse.operators.joins import join_lookup
from tillhouse.operators.quality import find_duplicate_keys
from tillhouse.operators.unions import labelled_union
from tillhouse.plans.concurrency import run_concurrently
from tillhouse.sources import handover, tables
from tillhouse.sources.csv_extracts import read_csv, write_csv
from tillhouse.sources.database import Database
from tillhouse.sources.folders import StoragePath, materialize, new_temp_path
from tillhouse.sources.warehouse import Layer, Warehouse

log = logging.getLogger(__name__)

# Maps each source table to its name in a database and in the raw layer.
RAW_TABLE_NAMES = {"store_days": "sales", "stores": "store"}
LAYOUTS = {"sales": handover.SALES_LAYOUT, "store": handover.STORE_LAYOUT}
REJECTED_LINES = "rejected_lines"
REFUSED_FILES = "refused_files"

Files = str | handover.RestoredFiles


def seed(
    target: Layer, sales_files: Files, store_files: Files, line_sep: str | None = None
) -> DataFrame:
    """Overwrite the ``sales`` and ``store`` tables with the valid rows of CSV files, and return load counts.

    Invalid lines go to the ``rejected_lines`` table. So do all store lines with a duplicate id, since
    there is no way to tell which is correct. If either kind of file is missing, or a file's header lacks
    the expected columns, no table is modified.
    """
    input_files = {"sales": sales_files, "store": store_files}
    parsed_by_source = run_concurrently(
        target.spark,
        lambda name: _parse(target.spark, input_files[name], name, line_sep),
        input_files,
    )

    def load_files(name: str) -> DataFrame:
        parsed = parsed_by_source[name]
        if name == "store":
            parsed = _reject_duplicate_stores(parsed)
        target.refresh_table(name, handover.get_valid_rows(parsed, LAYOUTS[name]))
        return parsed

    rejected = quarantine_lines(
        target, run_concurrently(target.spark, load_files, parsed_by_source)
    )

    def get_load_counts(name: str) -> DataFrame:
        table = target.read(name)
        loaded_counts = table.agg(
            count("*").alias("rows_loaded"),
            count_distinct("store_id").alias("n_stores"),
        )
        rejected_count = rejected.filter(col("source") == name).agg(count("*")).scalar()
        return loaded_counts.select(
            "rows_loaded", rejected_count.alias("rows_rejected"), "n_stores"
        )

    return labelled_union(
        "table_name", {name: get_load_counts(name) for name in parsed_by_source}
    )


def _parse(
    spark: SparkSession, files: Files, source: str, line_sep: str | None
) -> DataFrame:
    lines = handover.read_lines(
        spark, files if isinstance(files, str) else files.folder, line_sep
    )
    parsed = handover.add_line_numbers(handover.parse_by_header(lines, LAYOUTS[source]))
    return parsed if isinstance(files, str) else files.trace(parsed)


def load_by_header(target: Layer, archives: Mapping[str, DataFrame]) -> DataFrame:
    """Return the valid rows of archived 'sales' and 'store' files, each with its source, file and line number.

    A file whose header lacks the expected columns is skipped and recorded in the ``refused_files`` table.
    """
    spark, rejected_files = target.spark, {}

    def load_source(source: str) -> DataFrame:
        layout = LAYOUTS[source]
        files = handover.RestoredFiles(
            archives[source], new_temp_path(spark, source)
        ).write()
        lines = handover.read_lines(spark, files.folder, "\n")
        header_mismatches = handover.find_header_mismatches(lines, layout)
        rejected_files[source] = files.trace(
            handover.refused_files(header_mismatches).withColumn("line_no", lit(1))
        ).drop("line_no")
        parsed = handover.add_line_numbers(
            handover.parse_by_header(lines, layout, header_mismatches)
        )
        valid_rows = parsed.filter(col("reason").isNull()).select(
            "file_name", "line_no", *[f.column for f in layout]
        )
        return files.trace(valid_rows)

    loaded = run_concurrently(spark, load_source, archives)
    target.replace_table(
        REFUSED_FILES, labelled_union("source", rejected_files).distinct()
    )
    return labelled_union("source", loaded)


def quarantine_lines(
    target: Layer, parsed_by_source: Mapping[str, DataFrame]
) -> DataFrame:
    """Write the rejected lines of each source to the ``rejected_lines`` table, and return it."""
    rejected = {
        source: handover.rejected_lines(lines)
        for source, lines in parsed_by_source.items()
    }
    target.refresh_table(REJECTED_LINES, labelled_union("source", rejected))
    return target.read(REJECTED_LINES)


def _reject_duplicate_stores(parsed: DataFrame) -> DataFrame:
    duplicate_keys = materialize(
        find_duplicate_keys(parsed.filter(col("reason").isNull()), ["store_id"])
    )
    reason = coalesce("reason", when(col("n_rows").isNotNull(), "repeated_key"))
    return (
        join_lookup(parsed, duplicate_keys, ["store_id"], "left")
        .withColumn("reason", reason)
        .drop("n_rows")
    )


def parquet_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read both source tables from a Parquet directory."""
    return {name: tables.read_table(spark, data_dir, name) for name in RAW_TABLE_NAMES}


def read_seeded_sources(layer: Layer) -> dict[str, DataFrame]:
    """Read both source tables populated by ``seed``."""
    return {name: layer.read(table) for name, table in RAW_TABLE_NAMES.items()}


def overwrite_database_sources(
    database: Database, sources: Mapping[str, DataFrame]
) -> None:
    """Overwrite the rows of both source tables in a database."""
    for name, table in RAW_TABLE_NAMES.items():
        database.refresh_table(table, sources[name])


def read_database_sources(database: Database) -> dict[str, DataFrame]:
    """Read both source tables from a database. The sales read is partitioned by date, since store ids may be skewed."""
    partition_columns = {"store_days": "sale_date", "stores": "store_id"}
    return {
        name: database.read_table(RAW_TABLE_NAMES[name], column).select(
            *[
                col(field.name).cast(field.dataType).alias(field.name)
                for field in tables.SCHEMAS[name]
            ]
        )
        for name, column in partition_columns.items()
    }


def extract(warehouse: Warehouse, sources: Mapping[str, DataFrame]) -> None:
    """Export a full snapshot of each source table as CSV, replacing the previous one."""
    snapshots = {
        name: sources[name].select(*tables.SCHEMAS[name].names)
        for name in RAW_TABLE_NAMES
    }
    run_concurrently(
        warehouse.spark,
        lambda name: write_csv(snapshots[name], warehouse.extracts, name),
        snapshots,
    )


def read_extracts(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the latest snapshot of both source tables. Raises an error if either is missing."""
    return {
        name: read_csv(warehouse.spark, warehouse.extracts, name, tables.SCHEMAS[name])
        for name in RAW_TABLE_NAMES
    }


def load(warehouse: Warehouse) -> dict[str, int]:
    """Overwrite the raw tables with the extracts, preserving dependent views, and return the row count per table."""
    extracts = {
        RAW_TABLE_NAMES[name]: df for name, df in read_extracts(warehouse).items()
    }

    def load_table(name: str) -> int:
        warehouse.raw.refresh_table(name, extracts[name])
        return warehouse.raw.read(name).count()

    row_counts = run_concurrently(warehouse.spark, load_table, extracts)
    log.info("Rows loaded: %s", row_counts)
    return row_counts


def register_raw_sources(warehouse: Warehouse, data_dir: str) -> None:
    """Register Parquet source tables as raw-layer views, a zero-copy alternative to ``extract`` and ``load``."""
    for name, raw_name in RAW_TABLE_NAMES.items():
        path = str(
            StoragePath(warehouse.spark, tables.table_path(data_dir, name))
        ).replace("`", "``")
        warehouse.raw.define_view(raw_name, f"SELECT * FROM parquet.`{path}`")
