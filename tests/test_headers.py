"""Test header-based column mapping for source CSV files. All files and their errors are synthetic."""

import pytest

from tests.made_up import SALES_HEADER, STORE_HEADER
from tests.support import collect_sorted_rows
from tillhouse.plans import ingest
from tillhouse.sources.handover import RestoredFiles
from tillhouse.sources.tables import FILE_LINES_SCHEMA, create_local_dataframe


def archive(spark, files):
    rows = [
        (file_name, line_no, line)
        for file_name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
        if line
    ]
    return create_local_dataframe(spark, rows, FILE_LINES_SCHEMA)


def test_reordered_columns_load_and_invalid_header_leaves_tables_unchanged(
    warehouse, tmp_path
):
    (sales_dir := tmp_path / "sales").mkdir()
    swapped_header = SALES_HEADER.replace("Sales,Customers", '"Customers",Sales')
    (sales_dir / "usual.csv").write_text(
        f"﻿{SALES_HEADER}\r\n1,1,2024-01-01,6000,40,1,0,0,0\r\n", encoding="utf-8"
    )
    (sales_dir / "swapped.csv").write_text(
        f"{swapped_header}\n2,1,2024-01-01,50,7000,1,0,0,0\nbroken\n"
    )
    (stores_path := tmp_path / "stores.csv").write_text(
        'CompetitionDistance,Assortment,StoreType,Store\n,",",a,7\n'
    )
    ingest.seed(warehouse.source, str(sales_dir), str(stores_path))

    (sales_dir / "later.csv").write_text(
        f"{SALES_HEADER}\n3,1,2024-01-01,1,1,1,0,0,0\n"
    )
    stores_path.write_text("Store,Kind,Assortment,CompetitionDistance\n8,a,a,1\n")
    with pytest.raises(ValueError, match="stores.csv"):
        ingest.seed(warehouse.source, str(sales_dir), str(stores_path))
    assert collect_sorted_rows(
        warehouse.source.read("sales"), "store_id", "sales", "customers"
    ) == [(1, 6000, 40), (2, 7000, 50)]
    assert collect_sorted_rows(warehouse.source.read("store")) == [(7, "a", ",", None)]
    assert collect_sorted_rows(
        warehouse.source.read("rejected_lines"), "line_no", "line_text"
    ) == [(3, "broken")]


def test_rejected_line_in_later_chunk_keeps_file_name_and_line_number(
    spark, warehouse, tmp_path
):
    file_name = "district/" * 40 + "big ü.csv"
    valid_line = "1,1,2024-01-01,5,1,1,0,0,0"
    sales_df = archive(
        spark, {file_name: [SALES_HEADER, *[valid_line] * 8, "broken", valid_line]}
    )
    (stores_path := tmp_path / "stores.csv").write_text(f"{STORE_HEADER}\n")
    ingest.seed(
        warehouse.source,
        RestoredFiles(sales_df, str(tmp_path / "sales"), lines_per_piece=3).write(),
        str(stores_path),
    )
    assert collect_sorted_rows(
        warehouse.source.read("rejected_lines"), "file_name", "line_no"
    ) == [(file_name, 10)]
    assert warehouse.source.read("sales").count() == 9


def test_records_rejected_files_and_loads_valid_files(spark, warehouse):
    files = {
        "turned": ["StoreType,Assortment,CompetitionDistance,Store", "a,b,5,1"],
        "lower": [STORE_HEADER.lower(), "2,a,b,5"],
        "twice": ["Store,Store,Assortment,CompetitionDistance", "3,3,b,5"],
        "headless": [None, "4,a,b,5"],
    }
    loaded_df = ingest.load_by_header(
        warehouse.source, {"store": archive(spark, files)}
    )
    assert collect_sorted_rows(loaded_df) == [("store", "turned", 2, 1, "a", "b", 5)]
    assert collect_sorted_rows(warehouse.source.read("refused_files"), "file_name") == [
        ("headless",),
        ("lower",),
        ("twice",),
    ]
