"""Round trips and bounds for queries without reference SQL."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from adledger import schemas as S
from adledger.operators import audits, ingest, profiles, propensity, sketches, timeline
from adledger.plans import writes
from adledger.sources import tables


# Characters with the Unicode White_Space property.
WHITE_SPACE = "".join(
    map(chr, [9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)


def bag(df, cols=None):
    return Counter(tuple(r) for r in df.select(*(cols or df.columns)).collect())


def test_published_messages_decode_back_to_history(spark, sf_dir):
    published = writes.publish_events(spark, sf_dir)
    hist = tables.history(spark, sf_dir)
    assert published.count() == hist.count()
    msgs = published.select(
        F.monotonically_increasing_id().cast("string").alias("message_id"),
        F.lit(None).cast("timestamp").alias("publish_time"),
        F.encode("value", "UTF-8").alias("payload"),
    )
    decoded = ingest.decode(msgs)
    assert decoded.where(F.col("stage") == S.STAGE_PARSE).count() == 0
    keys = decoded.select(F.col("present_keys")).distinct().collect()
    assert [list(r.present_keys) for r in keys] == [sorted(S.HISTORY_COLUMNS)]
    back = ingest.history_rows(ingest.parse_events(decoded))
    assert bag(back) == bag(hist.select(*S.HISTORY_COLUMNS))


def test_rendered_profiles_parse_to_profiles(spark, sf_dir):
    rows = timeline.flatten_cells(tables.timeline_snapshot(spark, sf_dir))
    prof = profiles.user_profiles(rows)
    want = {
        r.user_id: (r.event_count, [tuple(e) for e in r.recent_events]) for r in prof.collect()
    }
    got = {}
    for r in profiles.render_profiles_json(prof).collect():
        doc = json.loads(r.profile_json)
        assert doc["user_id"] == r.user_id
        events = [(e["row_key"], e["event_type"], e["product_id"], e["revenue"]) for e in doc["recent_events"]]
        got[r.user_id] = (doc["event_count"], events)
    assert got == want


def test_lag_quantile_ranks(spark, sf_dir):
    decoded = ingest.decode(tables.messages(spark, sf_dir))
    lags = audits.publish_lags(decoded)
    values = {}
    for r in lags.select(F.expr("date_from_unix_date(CAST(floor(unix_micros(publish_time) / 86400000000D) AS INT))").alias("d"), "lag").collect():
        values.setdefault(r.d, []).append(r.lag)
    for r in sketches.approx_ingest_lag_quantiles(lags).collect():
        vs = sorted(values[r.day])
        assert r.deliveries == len(vs)
        for q, est in ((0.5, r.p50), (0.99, r.p99), (0.999, r.p999)):
            target = math.ceil(q * len(vs))
            ranks = [i + 1 for i, v in enumerate(vs) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.005 * len(vs) + 1


def test_history_by_day_partitions(spark, sf_dir):
    out = writes.history_by_day_write(spark, sf_dir)
    hist = tables.history(spark, sf_dir)
    assert bag(out, S.HISTORY_COLUMNS) == bag(hist, S.HISTORY_COLUMNS)
    day = dt.date(2026, 2, 10)
    one = out.where(F.col("event_date") == F.lit(day))
    want = hist.where(F.expr("date_from_unix_date(CAST(floor(unix_micros(event_timestamp) / 86400000000D) AS INT))") == F.lit(day))
    assert bag(one, S.HISTORY_COLUMNS) == bag(want, S.HISTORY_COLUMNS)
    assert out.where(F.col("event_date").isNull()).count() == hist.where(F.col("event_timestamp").isNull()).count()


def test_click_model_beats_base_rate_on_held_out_rows(spark, sf_dir):
    hist = tables.history(spark, sf_dir)
    rows = propensity.training_rows(hist)
    train, test = rows.randomSplit([0.8, 0.2], seed=11)
    # Train only on the training split's rows (activity from the whole history is a user feature).
    activity = propensity.user_activity(hist)
    fitted = propensity.pipeline().fit(propensity._with_activity(train, activity).fillna({"product_id": "None"}))
    scored = fitted.transform(propensity._with_activity(test, activity).fillna({"product_id": "None"}))
    scored = scored.withColumn("p", vector_to_array("probability")[1])
    base = train.agg(F.avg("label")).first()[0]
    ll_model = scored.agg(F.avg(-(F.col("label") * F.log("p") + (1 - F.col("label")) * F.log(1 - F.col("p"))))).first()[0]
    ll_base = scored.agg(
        F.avg(-(F.col("label") * math.log(base) + (1 - F.col("label")) * math.log(1 - base)))
    ).first()[0]
    assert ll_model <= ll_base * 1.001
