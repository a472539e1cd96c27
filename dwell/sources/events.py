"""Event sources: the typed event tables and delimited event files.

The event model is five positional fields (category, product, userId,
eventTime, eventType). Landed tables add ``ingestTime``, the arrival time of
the row. Every reader binds by position or by name to a fixed schema and never
infers one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

EVENT_COLUMNS = ["category", "product", "userId", "eventTime", "eventType"]
LANDED_COLUMNS = EVENT_COLUMNS + ["ingestTime"]

EVENT_SCHEMA = T.StructType([
    T.StructField("category", T.StringType(), True),
    T.StructField("product", T.StringType(), True),
    T.StructField("userId", T.StringType(), True),
    T.StructField("eventTime", T.TimestampType(), True),
    T.StructField("eventType", T.StringType(), True),
])

LANDED_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [
    T.StructField("ingestTime", T.TimestampType(), True),
])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<name>.parquet`` under ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_shop_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed event table, six columns in their fixed order."""
    return read_table(spark, tables_dir, "shop_events").select(*LANDED_COLUMNS)


def read_app_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events of the shop's app, with the tracker's own event, session and device ids."""
    return read_table(spark, tables_dir, "app_events")


def read_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product catalog: one row per (product, category), a few thousand rows."""
    return read_table(spark, tables_dir, "product_catalog")


def read_event_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw landed lines: (path, lineNo, line), one row per physical line."""
    return read_table(spark, tables_dir, "event_lines").select("path", "lineNo", "line")
