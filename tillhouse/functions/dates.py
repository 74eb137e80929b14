"""Date and time expressions that are independent of the session time zone and locale."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cos,
    date_from_unix_date,
    dayofmonth,
    dayofyear,
    element_at,
    floor,
    lit,
    month,
    monthname,
    quarter,
    sin,
    timestamp_seconds,
    unix_seconds,
    weekofyear,
    year,
)

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
WEEKDAYS = range(1, 8)
SATURDAY, SUNDAY = 6, 7
DAYS_PER_YEAR = 365.25


def iso_weekday(date_col: Column | str) -> Column:
    """Return the ISO day of the week (Monday = 1, Sunday = 7)."""
    return F.weekday(date_col) + 1


def date_key(date_col: Column | str) -> Column:
    """Return the date as an integer key in yyyymmdd format."""
    return year(date_col) * 10000 + month(date_col) * 100 + dayofmonth(date_col)


def date_attributes(date_col: Column | str) -> dict[str, Column]:
    """Return the date dimension attributes, using ISO weeks and calendar years."""
    weekday = iso_weekday(date_col)
    return {
        "day_of_week": weekday,
        "day_name": element_at(lit(list(DAY_NAMES)), weekday),
        "month": month(date_col),
        "month_name": monthname(date_col),
        "year": year(date_col),
        "quarter": quarter(date_col),
        "week_of_year": weekofyear(date_col),
        "is_weekend": weekday >= SATURDAY,
    }


def seasonal_inputs(date_col: Column | str) -> dict[str, Column]:
    """Return seasonal features: weekday (Monday = 0), month, and day of year with its cyclical encoding."""
    angle = 2 * math.pi * dayofyear(date_col) / DAYS_PER_YEAR
    return {
        "dow": F.weekday(date_col),
        "month": month(date_col),
        "doy": dayofyear(date_col),
        "doy_sin": sin(angle),
        "doy_cos": cos(angle),
    }


def utc_hour(timestamp_col: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(floor(unix_seconds(timestamp_col) / 3600) * 3600)


def utc_date(timestamp_col: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp_col) / 86400).cast("int"))
