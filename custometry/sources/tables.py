"""Declared schemas and readers for the input tables.

Tables are read with an explicit schema, never inferred, so a drifting export
fails loudly instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INVOICE_LINES = "invoice_lines"
CUSTOMER_PROFILES = "customer_profiles"
STORE_WORKBOOKS = "store_workbooks"

INVOICE_LINES_SCHEMA = T.StructType([
    T.StructField("sheet", T.StringType()),
    T.StructField("invoice", T.StringType()),
    T.StructField("stockcode", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("invoicedate", T.TimestampNTZType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
])

# Invoice-line columns without the source sheet.
LINE_COLUMNS = [f.name for f in INVOICE_LINES_SCHEMA.fields if f.name != "sheet"]

CUSTOMER_PROFILES_SCHEMA = T.StructType([
    T.StructField("master_id", T.StringType()),
    T.StructField("order_channel", T.StringType()),
    T.StructField("last_order_channel", T.StringType()),
    T.StructField("first_order_date", T.StringType()),
    T.StructField("last_order_date", T.StringType()),
    T.StructField("last_order_date_online", T.StringType()),
    T.StructField("last_order_date_offline", T.StringType()),
    T.StructField("order_num_total_ever_online", T.DoubleType()),
    T.StructField("order_num_total_ever_offline", T.DoubleType()),
    T.StructField("customer_value_total_ever_offline", T.DoubleType()),
    T.StructField("customer_value_total_ever_online", T.DoubleType()),
    T.StructField("interested_in_categories_12", T.StringType()),
])

# The four lifetime order and spend columns of a profile ("ever" columns).
EVER_COLUMNS = [
    "order_num_total_ever_online",
    "order_num_total_ever_offline",
    "customer_value_total_ever_offline",
    "customer_value_total_ever_online",
]

PROFILE_DATE_COLUMNS = [
    "first_order_date",
    "last_order_date",
    "last_order_date_online",
    "last_order_date_offline",
]

# The layout Spark's binaryFile source produces.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampNTZType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

# Numbered records of a profile export, every value still as text.
PROFILE_EXPORTS = "profile_exports"
PROFILE_EXPORTS_SCHEMA = T.StructType(
    [T.StructField("export_row", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in CUSTOMER_PROFILES_SCHEMA.names])

_SCHEMAS = {
    PROFILE_EXPORTS: PROFILE_EXPORTS_SCHEMA,
    INVOICE_LINES: INVOICE_LINES_SCHEMA,
    CUSTOMER_PROFILES: CUSTOMER_PROFILES_SCHEMA,
    STORE_WORKBOOKS: BINARY_FILE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, INVOICE_LINES)


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CUSTOMER_PROFILES)


def store_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STORE_WORKBOOKS)


def read_profiles_csv(spark: SparkSession, path: str, schema: T.StructType = CUSTOMER_PROFILES_SCHEMA) -> DataFrame:
    """A headed CSV export of customer profiles, read with the declared schema.

    Quoted texts may hold line breaks, so each file is read by one task; large
    exports should come in several files.
    """
    return (spark.read.schema(schema)
            .option("header", True).option("escape", '"').option("mode", "PERMISSIVE").option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))
