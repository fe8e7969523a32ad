"""Approximate reports: bounded-memory sketches that merge across tasks.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) at 1 % relative
standard error, quantiles use the mergeable quantile summary of
``percentile_approx``, heavy hitters use the frequent-items sketch of
``approx_top_k``.  Each reduces a group to a fixed-size state before the
shuffle, so neither group size nor key skew matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.functions import time

# Relative standard error of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 10000


def approx_daily_active_users(history: DataFrame) -> DataFrame:
    """Estimated distinct user ids per UTC day."""
    return (
        history.where(F.col("event_timestamp").isNotNull())
        .groupBy(time.utc_date("event_timestamp").alias("day"))
        .agg(F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("active_users_est"))
    )


def approx_product_reach(history: DataFrame) -> DataFrame:
    """Estimated distinct users per UTC day and product."""
    return (
        history.where(F.col("event_timestamp").isNotNull() & F.col("user_id").isNotNull())
        .groupBy(time.utc_date("event_timestamp").alias("day"), "product_id")
        .agg(F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("users_est"))
    )


def approx_revenue_quantiles(history: DataFrame) -> DataFrame:
    """Exact click counts and approximate p50/p90/p99 of click revenue per product."""
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        history.where((F.col("event_type") == "click") & F.col("revenue").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("clicks"), q.alias("q"))
        .select(
            "product_id",
            "clicks",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def approx_ingest_lag_quantiles(lags: DataFrame) -> DataFrame:
    """Exact deliveries and approximate p50/p99/p99.9 of publish lag per UTC day.

    ``lags`` has publish_time and lag (seconds).
    """
    q = F.percentile_approx("lag", [0.5, 0.99, 0.999], QUANTILE_ACCURACY)
    return (
        lags.groupBy(time.utc_date("publish_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("deliveries"), q.alias("q"))
        .select(
            "day",
            "deliveries",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p99"),
            F.col("q")[2].alias("p999"),
        )
    )


def approx_heavy_hitter_users(history: DataFrame, share: float = 0.01, max_tracked: int = 10000) -> DataFrame:
    """Users producing at least about ``share`` of all rows with a user id.

    One pass: the row count and a frequent-items sketch tracking up to
    ``max_tracked`` ids, whose count error is a small fraction of the total,
    well under 10 % of a 1 % share.  At most 1/share users can pass, so the
    sketch is asked for that many plus a margin.
    """
    k = int(1.0 / (share * 0.9)) + 1
    summary = history.where(F.col("user_id").isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(user_id, {k}, {max_tracked})").alias("top"),
    )
    items = summary.select("n", F.explode("top").alias("t")).select(
        F.col("t.item").alias("user_id"),
        F.col("t.count").cast("double").alias("rows_est"),
        (F.col("t.count") / F.col("n")).alias("share_est"),
    )
    return items.where(F.col("share_est") >= F.lit(share))
