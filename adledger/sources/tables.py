"""Batch readers for the stored tables.

Each table is a Parquet dataset named ``<name>.parquet`` under a folder the
caller passes in.  Readers only declare the scan; Catalyst prunes columns and
pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

AD_MESSAGES = "ad_messages"
EVENT_HISTORY = "event_history"
TIMELINE_SNAPSHOT = "timeline_snapshot"
LOOKUP_REQUESTS = "lookup_requests"
SHARED_EVENTS = "events"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw queue deliveries: message_id, publish_time, payload."""
    return read_table(spark, tables_dir, AD_MESSAGES).select("message_id", "publish_time", "payload")


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history table: user_id, event_type, product_id, event_timestamp, revenue."""
    return read_table(spark, tables_dir, EVENT_HISTORY)


def timeline_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported timeline cell versions: row_key, family, qualifier, value, cell_ts."""
    return read_table(spark, tables_dir, TIMELINE_SNAPSHOT)


def lookup_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received lookups: request_id, received_at, user_id."""
    return read_table(spark, tables_dir, LOOKUP_REQUESTS)


def shared_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The generic event table (event_id, ts, user_id, event_type, value, props)."""
    return read_table(spark, tables_dir, SHARED_EVENTS)
