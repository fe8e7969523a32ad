"""Approximate reports within their error bounds; sessions against a plain-Python split."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F
from adledger.operators import sketches
from adledger.sources import tables


def test_heavy_hitters_cover_the_bot(spark, sf_dir):
    hist = tables.history(spark, sf_dir).where(F.col("user_id").isNotNull())
    n = hist.count()
    counts = {r.user_id: r.c for r in hist.groupBy("user_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.user_id: r for r in sketches.approx_heavy_hitter_users(hist).collect()}
    for user, c in counts.items():
        if c >= 0.011 * n:
            assert user in got
        if c < 0.009 * n:
            assert user not in got
    for user, r in got.items():
        assert abs(r.rows_est - counts[user]) <= 0.1 * counts[user]


def test_revenue_quantile_ranks(spark, sf_dir):
    hist = tables.history(spark, sf_dir)
    clicks = hist.where((F.col("event_type") == "click") & F.col("revenue").isNotNull())
    values = {}
    for r in clicks.select("product_id", "revenue").collect():
        values.setdefault(r.product_id, []).append(r.revenue)
    for r in sketches.approx_revenue_quantiles(hist).collect():
        vs = sorted(values[r.product_id])
        assert r.clicks == len(vs)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(vs))
            ranks = [i + 1 for i, v in enumerate(vs) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(vs) + 1


def brute_sessions(rows, gap):
    out = {}
    by_user = {}
    for u, ts in rows:
        by_user.setdefault(u, []).append(ts)
    for u, tss in by_user.items():
        tss.sort()
        session, prev = 0, None
        for ts in tss:
            if prev is None or ts - prev > gap:
                session += 1
            out[(u, session)] = out.get((u, session), 0) + 1
            prev = ts
    return out
