"""Map the generic event table onto ad events.

view -> impression, purchase -> conversion, other types unchanged; the
product is PROD-A..PROD-E picked by the integer ``k`` of the JSON props;
revenue is the value on clicks only; the wall-clock ``ts`` is read as UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.functions import keys


def as_ad_events(events: DataFrame) -> DataFrame:
    k = F.get_json_object("props", "$.k").try_cast("bigint")
    letter = F.expr("char(65 + CAST(pmod(try_cast(get_json_object(props, '$.k') AS BIGINT), 5) AS INT))")
    # The session time zone is UTC (see adledger.session), so the cast reads
    # the wall-clock time as UTC.
    ts_micros = F.unix_micros(F.col("ts").cast("timestamp"))
    return events.where(F.col("ts").isNotNull()).select(
        F.col("event_id").cast("string").alias("event_id"),
        F.concat(F.lit("user_"), F.col("user_id").cast("string")).alias("user_id"),
        F.when(F.col("event_type") == "view", F.lit("impression"))
        .when(F.col("event_type") == "purchase", F.lit("conversion"))
        .otherwise(F.col("event_type"))
        .alias("event_type"),
        F.when(k.isNotNull(), F.concat(F.lit("PROD-"), letter)).alias("product_id"),
        (ts_micros / F.lit(1e6)).alias("event_timestamp"),
        F.when(F.col("event_type") == "click", F.col("value"))
        .otherwise(F.lit(0.0))
        .alias("revenue"),
        F.sort_array(
            F.array(*[F.lit(c) for c in ("event_id", "event_timestamp", "event_type", "product_id", "revenue", "user_id")])
        ).alias("present_keys"),
    )


def as_decoded(events: DataFrame) -> DataFrame:
    """The mapped events in the shape of decoded deliveries (one per event).

    Lets the timeline operators run on the shared table: message_id is the
    event id, there is no publish time, and ``keyable`` marks computable keys.
    """
    ad = as_ad_events(events)
    return ad.select(
        F.col("event_id").alias("message_id"),
        F.lit(None).cast("timestamp").alias("publish_time"),
        "*",
        keys.inverted_ms("event_timestamp").isNotNull().alias("keyable"),
    )
