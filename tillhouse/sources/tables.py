"""The source tables and their declared schemas."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.sources.sizing import configure_partition_sizes


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SALES_SCHEMA = _build_schema(
    store_id=LongType(),
    day_of_week=IntegerType(),
    sale_date=DateType(),
    sales=IntegerType(),
    customers=IntegerType(),
    open_flag=IntegerType(),
    promo=IntegerType(),
    state_holiday=StringType(),
    school_holiday=IntegerType(),
)
STORE_SCHEMA = _build_schema(
    store_id=LongType(),
    store_type=StringType(),
    assortment=StringType(),
    competition_distance=DoubleType(),
)
FEED_SCHEMA = StructType(
    [*_build_schema(feed_id=LongType(), received_at=TimestampType()), *SALES_SCHEMA]
)
FILE_LINES_SCHEMA = _build_schema(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)
CLOSURES_SCHEMA = _build_schema(
    store_id=LongType(), closed_on=DateType(), reason=StringType(), note=StringType()
)
PLAN_FORECASTS_SCHEMA = _build_schema(
    store_id=LongType(),
    model=StringType(),
    forecast_date=DateType(),
    predicted_sales=DoubleType(),
)

SCHEMAS = {
    "store_days": SALES_SCHEMA,
    "stores": STORE_SCHEMA,
    "sales_feed": FEED_SCHEMA,
    "sales_export": FILE_LINES_SCHEMA,
    "store_export": FILE_LINES_SCHEMA,
    "store_closures": CLOSURES_SCHEMA,
    "plan_forecasts": PLAN_FORECASTS_SCHEMA,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a source table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a source table with its declared schema and a bounded partition size."""
    configure_partition_sizes(spark, table_path(data_dir, table_name))
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which yields a local relation that needs no Python workers."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema)
