"""The seeded generator: fixed counts for seed 42, independence from partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from adledger.operators import ingest
from adledger.sources.generator import as_messages, generate_ad_events


def test_seed_42_mix_and_revenue(spark):
    events = generate_ad_events(spark, 100_000, seed=42)
    mix = {r.event_type: r.n for r in events.groupBy("event_type").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert mix == {"impression": 79_807, "click": 15_283, "conversion": 4_910}
    total = events.agg(F.sum(F.col("revenue") * 10000).cast("bigint")).first()[0]
    assert total == 115_158_579
    bounds = events.agg(F.min("user_id"), F.max("user_id"), F.countDistinct("product_id")).first()
    assert tuple(bounds) == ("user_100", "user_999", 5)
    paid = events.where(F.col("event_type") == "click").agg(F.min("revenue"), F.max("revenue")).first()
    assert 0.01 <= paid[0] and paid[1] <= 1.50
    assert events.where((F.col("event_type") != "click") & (F.col("revenue") != 0.0)).count() == 0


def test_same_rows_for_any_partitioning(spark):
    a = generate_ad_events(spark, 5_000, seed=7, partitions=1).collect()
    b = generate_ad_events(spark, 5_000, seed=7, partitions=13).collect()
    assert sorted(a) == sorted(b)


def test_generated_messages_all_decode(spark):
    events = generate_ad_events(spark, 2_000, seed=3)
    decoded = ingest.decode(as_messages(events))
    assert decoded.where(F.col("stage").isNotNull()).count() == 0
    parsed = ingest.parse_events(decoded).select("event_id", "user_id", "event_type", "product_id", "event_timestamp", "revenue")
    assert sorted(parsed.collect()) == sorted(events.collect())
