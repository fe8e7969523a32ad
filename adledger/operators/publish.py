"""Serialise events into JSON queue messages the ingest can read back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_messages(history: DataFrame) -> DataFrame:
    """One JSON object per row with keys user_id, event_type, product_id,
    event_timestamp (epoch seconds, exact to the microsecond) and revenue;
    nulls are written as JSON null, not omitted."""
    seconds = (F.unix_micros("event_timestamp").cast("decimal(38,0)") / F.lit(1000000)).cast("decimal(38,6)")
    body = F.struct(
        F.col("user_id"),
        F.col("event_type"),
        F.col("product_id"),
        seconds.alias("event_timestamp"),
        F.col("revenue"),
    )
    return history.select(F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def write_messages(messages: DataFrame, out_dir: str, max_records_per_file: int = 1_000_000) -> None:
    """Write messages as newline-delimited text files, which a stream source can tail."""
    messages.write.option("maxRecordsPerFile", max_records_per_file).mode("errorifexists").text(out_dir)
