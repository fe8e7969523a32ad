"""Audits of the raw deliveries: duplicates, collisions, lateness, drift, rejects.

Every audit starts from the single decode of ``adledger.operators.ingest``.
Distinct counts are written as two aggregation levels (per key and message,
then per key), which both reduce before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger import schemas as S
from adledger.functions import keys, time
from adledger.operators.ingest import WINNER_ORDER, keyable_events, parse_events, with_cells


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Message ids delivered more than once, with their publish time and count."""
    return (
        messages.groupBy("message_id")
        .agg(F.min("publish_time").alias("publish_time"), F.count(F.lit(1)).alias("deliveries"))
        .where(F.col("deliveries") > 1)
    )


def dedup_events_by_id(decoded: DataFrame) -> DataFrame:
    """One record per event id from its first delivery (publish_time, then message_id)."""
    parsed = parse_events(decoded).where(F.col("event_id").isNotNull())
    first_order = F.struct(F.col("publish_time"), F.col("message_id"))
    payload_cols = ["message_id", "publish_time", "user_id", "event_type", "product_id", "event_timestamp", "revenue"]
    per_message = parsed.groupBy("event_id", "message_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by(F.struct(*payload_cols), first_order).alias("first"),
        F.min(first_order).alias("order"),
    )
    per_event = per_message.groupBy("event_id").agg(
        F.sum("n").alias("deliveries"),
        F.count(F.lit(1)).alias("messages"),
        F.min_by("first", "order").alias("f"),
    )
    return per_event.select(
        "event_id",
        F.col("f.message_id").alias("first_message_id"),
        F.col("f.publish_time").alias("first_publish_time"),
        "deliveries",
        "messages",
        "f.user_id",
        "f.event_type",
        "f.product_id",
        "f.event_timestamp",
        "f.revenue",
    )


def republished_events(decoded: DataFrame) -> DataFrame:
    """Event ids carried by more than one message id, and whether the payloads agree."""
    parsed = decoded.where(
        (F.col("stage").isNull() | (F.col("stage") == S.STAGE_KEY)) & F.col("event_id").isNotNull()
    )
    per_message = parsed.groupBy("event_id", "message_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("publish_time").alias("first"),
        F.max("publish_time").alias("last"),
        F.min("payload").alias("pmin"),
        F.max("payload").alias("pmax"),
    )
    per_event = per_message.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("n").alias("deliveries"),
        F.min("first").alias("first_publish_time"),
        F.max("last").alias("last_publish_time"),
        (F.min("pmin") == F.max("pmax")).alias("same_payload"),
    )
    return per_event.where(F.col("messages") > 1)


def collision_report(decoded: DataFrame) -> DataFrame:
    """Keys where distinct events of one user in one millisecond collapsed, and the winner.

    Two aggregation levels: per (key, event_id, event_timestamp) and per key,
    so the distinct count needs no row expansion.
    """
    wide = with_cells(keyable_events(decoded))
    per_event = wide.groupBy("row_key", "event_id", "event_timestamp").agg(
        F.first("key_user").alias("key_user"),
        F.count(F.lit(1)).alias("n"),
        F.expr(f"max({WINNER_ORDER})").alias("order"),
    )
    per_key = per_event.groupBy("row_key").agg(
        F.first("key_user").alias("user_id"),
        F.count(F.lit(1)).alias("events"),
        F.sum("n").alias("deliveries"),
        F.max("order").alias("winner"),
    )
    return per_key.where(F.col("events") > 1).select(
        "row_key",
        "user_id",
        "events",
        "deliveries",
        F.col("winner.event_id").alias("winner_event_id"),
        (F.col("events") - 1).alias("lost_events"),
    )


def sink_reconciliation(decoded: DataFrame) -> DataFrame:
    """Per user text, what history and timeline receive, and why they differ."""
    parsed = decoded.where(F.col("stage").isNull() | (F.col("stage") == S.STAGE_KEY))
    per_key = parsed.groupBy(keys.user_text("user_id").alias("user_id"), "row_key").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_user = per_key.groupBy("user_id").agg(
        F.sum("n").alias("history_rows"),
        F.coalesce(F.sum(F.when(F.col("row_key").isNotNull(), F.col("n"))), F.lit(0)).alias("timeline_versions"),
        F.count("row_key").alias("timeline_rows"),
    )
    return per_user.select(
        "user_id",
        "history_rows",
        "timeline_versions",
        "timeline_rows",
        (F.col("history_rows") - F.col("timeline_versions")).alias("unkeyable"),
        (F.col("timeline_versions") - F.col("timeline_rows")).alias("collapsed"),
    )


def publish_lags(decoded: DataFrame) -> DataFrame:
    """Keyable deliveries with a valid history timestamp, and their publish lag in seconds."""
    k = keyable_events(decoded)
    rows = k.select(
        "publish_time",
        time.seconds_to_timestamp("event_timestamp").alias("hts"),
    ).where(F.col("hts").isNotNull())
    return rows.select(
        "publish_time",
        ((F.unix_micros("publish_time") - F.unix_micros("hts")) / F.lit(1e6)).alias("lag"),
    )


def late_event_report(decoded: DataFrame) -> DataFrame:
    """Per publish day: deliveries, counts late by more than 1 min / 1 h / 1 day, ahead, max lag."""
    lags = publish_lags(decoded)
    return lags.groupBy(time.utc_date("publish_time").alias("day")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count(F.when(F.col("lag") > 60, 1)).alias("late_1m"),
        F.count(F.when(F.col("lag") > 3600, 1)).alias("late_1h"),
        F.count(F.when(F.col("lag") > 86400, 1)).alias("late_1d"),
        F.count(F.when(F.col("lag") < 0, 1)).alias("ahead"),
        F.max("lag").alias("max_lag"),
    )


def reject_summary(decoded: DataFrame) -> DataFrame:
    """Dropped deliveries per publish day, stage and reason."""
    rejects = decoded.where(F.col("stage").isNotNull())
    per_message = rejects.groupBy(
        time.utc_date("publish_time").alias("day"), "stage", "reason", "message_id"
    ).agg(F.count(F.lit(1)).alias("n"))
    return per_message.groupBy("day", "stage", "reason").agg(
        F.sum("n").alias("deliveries"), F.count(F.lit(1)).alias("messages")
    )


def payload_key_profile(decoded: DataFrame) -> DataFrame:
    """Distinct top-level key sets of accepted payloads, with counts and first/last seen."""
    standard = F.array(*[F.lit(k) for k in S.STANDARD_PAYLOAD_KEYS])
    return (
        parse_events(decoded)
        .groupBy("present_keys")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("publish_time").alias("first_seen"),
            F.max("publish_time").alias("last_seen"),
        )
        .withColumn("standard", F.col("present_keys") == standard)
    )
