"""A distributed, seeded generator of ad events, for load and scale tests.

Every column is a pure function of (seed, id), so the output does not depend
on partitioning and any slice of ids can be regenerated independently.  The
draws follow the producer's rules: users user_100..user_999 uniform,
products PROD-A..PROD-E uniform, types 80 % impression / 15 % click / 5 %
conversion, revenue only on clicks, events 0.05 s apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# 2026-01-01T00:00:00Z, the default first event time.
DEFAULT_START = 1767225600.0
# Seconds between consecutive events (the producer's pacing).
STEP_SECONDS = 0.05


def _uniform(seed: int, tag: str) -> Column:
    """A uniform in [0, 1): the first 8 hex digits of md5('<seed>:<tag>:<id>') / 2^32."""
    digest = F.md5(F.concat(F.lit(f"{seed}:{tag}:"), F.col("id").cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def generate_ad_events(
    spark: SparkSession, n: int, seed: int = 42, start: float = DEFAULT_START, partitions: int | None = None
) -> DataFrame:
    """``n`` events with ids 0..n-1: event_id, user_id, event_type, product_id, event_timestamp, revenue."""
    ids = spark.range(0, n, 1, partitions) if partitions else spark.range(0, n)
    h = F.md5(F.concat(F.lit(f"{seed}:id:"), F.col("id").cast("string")))
    event_id = F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12)
    )
    u_type = _uniform(seed, "type")
    event_type = (
        F.when(u_type < 0.8, F.lit("impression")).when(u_type < 0.95, F.lit("click")).otherwise(F.lit("conversion"))
    )
    product = F.concat(
        F.lit("PROD-"), F.expr("char(65 + CAST(floor(u_product * 5) AS INT))")
    )
    # Revenue in integer ten-thousandths, so the 4-decimal value is exact.
    ticks = F.lit(100) + F.floor(_uniform(seed, "revenue") * 14901)
    return (
        ids.select(
            "id",
            event_id.alias("event_id"),
            F.concat(F.lit("user_"), (F.lit(100) + F.floor(_uniform(seed, "user") * 900)).cast("string")).alias("user_id"),
            event_type.alias("event_type"),
            _uniform(seed, "product").alias("u_product"),
            (F.lit(start) + F.col("id") * F.lit(STEP_SECONDS)).alias("event_timestamp"),
            F.when(event_type == "click", ticks / F.lit(10000.0)).otherwise(F.lit(0.0)).alias("revenue"),
        )
        .withColumn("product_id", product)
        .select("event_id", "user_id", "event_type", "product_id", "event_timestamp", "revenue")
    )


def as_messages(events: DataFrame, message_offset: int = 0) -> DataFrame:
    """Events as queue deliveries: decimal message ids, publish time = event time, JSON payloads."""
    payload = F.to_json(
        F.struct("event_id", "user_id", "event_type", "product_id", "event_timestamp", "revenue"),
        {"ignoreNullFields": "false"},
    )
    return events.select(
        (F.lit(message_offset) + F.monotonically_increasing_id()).cast("string").alias("message_id"),
        F.timestamp_micros(F.round(F.col("event_timestamp") * 1e6).cast("bigint")).alias("publish_time"),
        F.encode(payload, "UTF-8").alias("payload"),
    )
