"""Bill each paid click once, however often its message arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.functions import time

LEAST_PRICE, HIGHEST_PRICE = 0.01, 1.50


def clicks_once(parsed: DataFrame) -> DataFrame:
    """One row per click: day, message_id, event_id, user_id, product_id, revenue, repeats, billed.

    Deliveries that share an event id are one event; without an id, those of one
    message are.  The first delivery decides on everything, and its day is the
    day of billing, so an event that is published again later never changes a
    closed day.  A click is billed if it has a product and a price in the range.
    """
    kind = F.when(F.col("event_id").isNull(), "message").otherwise("event")
    first = F.struct("publish_time", "message_id", "event_id", "user_id", "event_type", "product_id", "revenue")
    events = parsed.groupBy(kind.alias("kind"), F.coalesce("event_id", "message_id").alias("id")).agg(
        F.min_by(first, F.struct("publish_time", "message_id")).alias("first"), (F.count(F.lit(1)) - 1).alias("repeats")
    )
    clicks = events.select("first.*", "repeats").where("event_type = 'click'")
    billed = F.col("product_id").isNotNull() & F.coalesce(F.col("revenue").between(LEAST_PRICE, HIGHEST_PRICE), F.lit(False))
    return clicks.select(
        time.utc_date("publish_time").alias("day"), "message_id", "event_id", "user_id", "product_id", "revenue", "repeats", billed.alias("billed")
    )


def bill(clicks: DataFrame) -> DataFrame:
    """Billed and disputed clicks and the amount due per day and product."""
    return clicks.groupBy("day", "product_id").agg(
        F.count(F.when(F.col("billed"), 1)).alias("clicks"),
        F.sum(F.when(F.col("billed"), F.col("revenue")).otherwise(0.0)).alias("amount"),
        F.count(F.when(~F.col("billed"), 1)).alias("disputed"),
        F.sum("repeats").alias("repeats"),
    )
