"""Synthetic source tables for tests, including deliberately invalid values and malformed lines."""

import random
from datetime import UTC, date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.sources.tables import SCHEMAS, table_path

MONDAY = date(2024, 1, 1)
INT_MAX = 2**31 - 1
SALES_HEADER = (
    "Store,DayOfWeek,Date,Sales,Customers,Open,Promo,StateHoliday,SchoolHoliday"
)
STORE_HEADER = "Store,StoreType,Assortment,CompetitionDistance"

# Synthetic CSV lines mapped to their expected rejection reason, or None if valid.
SALES_LINES = {
    "1,1,2024-01-01,10,2,1,0,0,0": None,
    '"2","1","2024-02-29","5120.0","-3",1.0,0,"a",""': None,
    "-0007,,2024-01-01,,,,,,": None,
    '9223372036854775807,1,0001-01-01,2147483647,-2147483648,1,0,",""",0': None,
    "3,1,2024-01-01,1,1,1,0, ä,0": None,
    "3,1,2024-01-01,1,1,1,0,  ,0": None,
    "3,1,2024-01-01,1,1,1,0,\\,0": None,
    "3,1,2024-01-01,1,1,1,0,😀😀,0": None,
    "1,1,2024-01-01,10,2,1,0,0": "shape",
    "1,1,2024-01-01,10,2,1,0,0,0,": "shape",
    "1;1;2024-01-01;10;2;1;0;0;0": "shape",
    '1,1,2024-01-01,10,2,1,0,"a,0': "shape",
    '1,1,2024-01-01,10,2,1,0,a",0': "shape",
    '1,1,2024-01-01,10,2,1,0,"a"b,0': "shape",
    "   ": "shape",
    '"' + 'junk "" ' * 5000: "shape",
    ",1,2024-01-01,word,2,1,0,0,0": "missing_key",
    '1,1,"",10,2,1,0,0,0': "missing_key",
    ",,,,,,,,": "missing_key",
    SALES_HEADER: "bad_value",
    "#1,1,2024-01-01,10,2,1,0,0,0": "bad_value",
    "\0,1,2024-01-01,10,2,1,0,0,0": "bad_value",
    " ,1,2024-01-01,10,2,1,0,0,0": "bad_value",
    "9223372036854775808,1,2024-01-01,10,2,1,0,0,0": "bad_value",
    "1,1,2023-02-29,10,2,1,0,0,0": "bad_value",
    "1,1,0000-01-01,10,2,1,0,0,0": "bad_value",
    "1,1,2024-1-1,10,2,1,0,0,0": "bad_value",
    "1,1,01.01.2024,10,2,1,0,0,0": "bad_value",
    "1,1,2024-01-01,2147483648,2,1,0,0,0": "bad_value",
    "1,1,2024-01-01,10.00,2,1,0,0,0": "bad_value",
    "1,1,2024-01-01,+10,2,1,0,0,0": "bad_value",
    "1,1,2024-01-01, 10,2,1,0,0,0": "bad_value",
    "1,1,2024-01-01,١٢,2,1,0,0,0": "bad_value",
    '1,1,2024-01-01,"1,234",2,1,0,0,0': "bad_value",
    "1,1,2024-01-01,10,2,1,0,none,0": "bad_value",
    "1,1,2024-01-01,10,2,1,0,0,0\r": "bad_value",
}
STORE_LINES = {
    "1,a,b,120.5": None,
    '2.0,"B","",-3': None,
    "2,c,c,": None,
    '3,"""",ä,0': None,
    "4,a,b": "shape",
    ",a,b,1": "missing_key",
    "1,aa,b,1": "bad_value",
    "5,a,b,1e3": "bad_value",
    "5,a,b,.5": "bad_value",
    "5,a,b,NaN": "bad_value",
}


def date_at_offset(offset: int) -> date:
    return MONDAY + timedelta(offset)


def make_sales_row(
    store,
    offset,
    sales,
    open_flag=1,
    promo=0,
    customers=1,
    holiday="0",
    school_holiday=0,
) -> tuple:
    """Build a ``store_days`` row dated ``offset`` days after ``MONDAY``."""
    return (
        store,
        date_at_offset(offset).isoweekday(),
        date_at_offset(offset),
        sales,
        customers,
        open_flag,
        promo,
        holiday,
        school_holiday,
    )


def make_feed_row(feed_id, minute_offset, *args, **kwargs) -> tuple:
    """Build a ``sales_feed`` row received ``minute_offset`` minutes after 00:00 UTC on ``MONDAY``."""
    return (
        feed_id,
        datetime(2024, 1, 1, tzinfo=UTC) + timedelta(minutes=minute_offset),
        *make_sales_row(*args, **kwargs),
    )


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all source tables as Parquet and return the folder path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            table_path(str(folder), name),
        )
    return str(folder)


def make_clean_tables(n_stores: int = 6, n_days: int = 330) -> dict[str, list[tuple]]:
    """Generate valid tables with weekly seasonality, a daily shock shared by all stores, and a 20% promotion lift."""
    rng = random.Random(3)
    shocks = [rng.gauss(1, 0.04) for _ in range(n_days)]
    sales = []
    for store in range(1, n_stores + 1):
        for offset, shock in enumerate(shocks):
            promo = int((offset // 10 + store % 2) % 3 == 0)
            baseline = 900 * (store + 2) * (1.3, 1.0, 0.9, 1.0, 1.2, 1.4, 0)[offset % 7]
            amount = round(baseline * (1 + promo / 5) * shock * rng.gauss(1, 0.03))
            sales.append(
                make_sales_row(store, offset, amount, int(baseline > 0), promo)
            )
    stores = [
        (store, "abcd"[store % 4], "abc"[store % 3], 250.0 * store)
        for store in range(1, n_stores + 1)
    ]
    return {"store_days": sales, "stores": stores}


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate tables with extreme IDs and amounts, nulls, duplicates, ties, gaps, key skew, and CSV edge cases."""
    rng = random.Random(5)
    holiday_codes = ["0"] * 20 + [
        "a",
        "b",
        "c",
        None,
        "",
        " a",
        "A",
        "ä",
        '"',
        ",",
        "a\nb",
        "\r",
        "a\r\nb",
        "\\",
        "null",
    ]

    def make_dirty_args(store: int, offset: int) -> tuple:
        amount = rng.choice([rng.randrange(2000, 9000)] * 12 + [None, 0, -40])
        flags = rng.choice([1] * 12 + [0, 0, None, 2, -1]), rng.choice(
            [0, 1] * 8 + [None, 2, -1]
        )
        other_fields = (
            rng.choice([None, 5, 80]),
            rng.choice(holiday_codes),
            rng.choice([0, 1, None, 9]),
        )
        return store, offset, amount, *flags, *other_fields

    extreme_ids = [92233720368, 92233720369, -92233720369, 2**63 - 1, -(2**63)]
    series_lengths = {
        2: 113,
        3: 112,
        4: 85,
        5: 84,
        6: 28,
        7: 27,
        -3: 8,
        8: 7,
        9: 1,
        **dict.fromkeys(extreme_ids, 3),
    }
    sales = [
        make_sales_row(*make_dirty_args(store, 370 - lag))
        for store, length in series_lengths.items()
        for lag in range(length)
    ]
    sales += [
        make_sales_row(*make_dirty_args(1, rng.randrange(55, 370))) for _ in range(500)
    ]
    sales += [make_sales_row(1, 300, 77)] * 300
    sales += [
        make_sales_row(*make_dirty_args(2**40, offset)) for offset in range(-3, 340, 2)
    ]
    sales += [
        make_sales_row(10, offset, 333, promo=offset % 2) for offset in range(240, 371)
    ]
    sales += [
        make_sales_row(11, offset, None, None, None, None, None, None)
        for offset in range(250, 371)
    ]
    sales += [
        make_sales_row(
            12, 360 + i % 5, INT_MAX - i * 10**6, promo=i % 2, customers=INT_MAX
        )
        for i in range(12)
    ]
    sales += [
        (13, weekday, date_at_offset(100), 5, 1, 1, 1, "0", 0)
        for weekday in (0, 8, None)
    ]
    rng.shuffle(sales)

    stores = [
        (1, "a", "a", 100.0),
        (2, "a", "b", 0.1),
        (3, None, "c", 0.1),
        (4, None, None, 0.1),
        (5, "B", "", nan),
        (6, "", "A", inf),
        (-3, "a", " a", -5.0),
        (9, "d", "x", None),
        (10, "c", "c", 1e-7),
        (11, "c", "a", 7.0),
        (12, "b", "b", 1e21),
        (2**40, "a", "a", 0.0),
        (2**63 - 1, "ä", "\n", 3.0),
        (99, "d", "a", 12.0),
    ]

    feed = [
        make_feed_row(
            1000 - i,
            530_000 + 45 * rng.randrange(300),
            *make_dirty_args(rng.choice([1, 1, 2, 10, 77, 2**40]), offset),
        )
        for i, offset in enumerate(
            [rng.randrange(362, 385) for _ in range(200)] + [300] * 12
        )
    ]
    feed += rng.sample(feed, 40) + [feed[0]] * 100

    forecasts = []
    for store in (1, 2, 4, 8, 9, 10, 11, 77, 99, 2**40):
        for offset in range(330, 385):
            prediction = rng.choice(
                [rng.uniform(-50, 9000)] * 20 + [None, nan, inf, -inf]
            )
            forecasts += [
                (store, model, date_at_offset(offset), prediction)
                for model in ("planner", "Planner")
            ]
            forecasts += [
                (store, "seasonal_naive", date_at_offset(offset), rng.uniform(0, 9000))
            ] * (offset % 3 == 0)
    forecasts += [
        (10, "é", date_at_offset(offset), 333.0) for offset in (369, 370, 371)
    ]

    closures = [
        (
            rng.choice([1, 2, 9, 11, 99]),
            date_at_offset(rng.randrange(290, 400)),
            "refit",
            None,
        )
        for _ in range(80)
    ]
    closures += [(1, date_at_offset(300), None, 'a "note",\nover two lines')] * 3 + [
        (2, None, "", None),
        (9, date_at_offset(370), "ü", None),
    ]

    def make_archive_rows(file_name: str, lines: list[str]) -> list[tuple]:
        return [(file_name, line_no, line) for line_no, line in enumerate(lines, 1)]

    valid_line = next(iter(SALES_LINES))
    return {
        "store_days": sales,
        "stores": stores,
        "sales_feed": feed,
        "plan_forecasts": forecasts,
        "store_closures": closures,
        "sales_export": make_archive_rows(
            "a.csv", [SALES_HEADER, *SALES_LINES, "", valid_line]
        )
        + make_archive_rows("_odd name/ü=1.csv", [valid_line, valid_line])
        + make_archive_rows("only_a_header.csv", [SALES_HEADER]),
        "store_export": make_archive_rows(
            "stores.csv", [STORE_HEADER, "", *STORE_LINES]
        ),
    }
