"""Message audits against plain-Python computations over the decoded deliveries."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from adledger import schemas as S
from adledger.operators import audits, ingest
from adledger.sources import tables

UTC = dt.timezone.utc


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def decoded(request, spark, data_root):
    d = ingest.decode(tables.messages(spark, f"{data_root}/{request.param}"))
    cols = ["message_id", "publish_time", "payload", "stage", "reason", "keyable", "row_key", *S.PARSED_COLUMNS[2:]]
    rows = [r.asDict() for r in d.select(*cols).collect()]
    return d, rows


def _cell_text(r, field):
    if field not in r["present_keys"]:
        return ""
    return "None" if r[field] is None else r[field]


def _rev_text(r, spark_text):
    if "revenue" not in r["present_keys"]:
        return "0.0"
    return "None" if r["revenue"] is None else spark_text


def _winner_key(r, rev):
    # Greatest (event_timestamp, event_id, cells), nulls lowest.
    def k(v):
        return (0, "") if v is None else (1, v)

    return (k(r["event_timestamp"]), k(r["event_id"]), _cell_text(r, "event_type"), _cell_text(r, "product_id"), rev)


def test_timeline_and_collisions(spark, decoded):
    d, rows = decoded
    rev_text = {
        r.message_id: r.t
        for r in d.where(F.col("keyable")).select("message_id", F.col("revenue").cast("string").alias("t")).collect()
    }
    by_key = defaultdict(list)
    for r in rows:
        if r["keyable"]:
            by_key[r["row_key"]].append(r)
    want_rows = {}
    want_coll = {}
    for key, rs in by_key.items():
        scored = [(_winner_key(r, _rev_text(r, rev_text.get(r["message_id"]))), r) for r in rs]
        best_key, best = max(scored, key=lambda x: x[0])
        want_rows[key] = (best_key[2], best_key[3], best_key[4], len(rs))
        events = {(r["event_id"], r["event_timestamp"]) for r in rs}
        if len(events) > 1:
            want_coll[key] = (len(events), len(rs), best["event_id"], len(events) - 1)
    got_rows = {
        r.row_key: (r.event_type, r.product_id, r.revenue, r.versions) for r in ingest.timeline_from_messages(d).collect()
    }
    assert got_rows == want_rows
    got_coll = {
        r.row_key: (r.events, r.deliveries, r.winner_event_id, r.lost_events) for r in audits.collision_report(d).collect()
    }
    assert got_coll == want_coll


def test_first_deliveries_and_republished(decoded):
    d, rows = decoded
    parsed = [r for r in rows if r["stage"] in (None, S.STAGE_KEY) and r["event_id"] is not None]
    groups = defaultdict(list)
    for r in parsed:
        groups[r["event_id"]].append(r)
    want = {}
    want_rep = {}
    for eid, rs in groups.items():
        first = min(rs, key=lambda r: (r["publish_time"], r["message_id"].encode()))
        msgs = {r["message_id"] for r in rs}
        want[eid] = (first["message_id"], len(rs), len(msgs), first["user_id"], first["event_timestamp"])
        if len(msgs) > 1:
            want_rep[eid] = (len(msgs), len(rs), len({bytes(r["payload"]) for r in rs}) == 1)
    got = {
        r.event_id: (r.first_message_id, r.deliveries, r.messages, r.user_id, r.event_timestamp)
        for r in audits.dedup_events_by_id(d).collect()
    }
    assert got == want
    # Payloads of accepted rows are read from the raw table for the same-payload test.
    raw = d.select("message_id", "payload", "event_id", "stage").where(
        (F.col("stage").isNull() | (F.col("stage") == S.STAGE_KEY)) & F.col("event_id").isNotNull()
    )
    payloads = defaultdict(set)
    for r in raw.collect():
        payloads[r.event_id].add(bytes(r.payload))
    want_rep = {k: (v[0], v[1], len(payloads[k]) == 1) for k, v in want_rep.items()}
    got_rep = {r.event_id: (r.messages, r.deliveries, r.same_payload) for r in audits.republished_events(d).collect()}
    assert got_rep == want_rep


def test_reconciliation_lateness_rejects_and_drift(decoded):
    d, rows = decoded
    parsed = [r for r in rows if r["stage"] in (None, S.STAGE_KEY)]
    per_user = defaultdict(lambda: [0, 0, set()])
    for r in parsed:
        u = "None" if r["user_id"] is None else r["user_id"]
        per_user[u][0] += 1
        if r["keyable"]:
            per_user[u][1] += 1
            per_user[u][2].add(r["row_key"])
    want = {u: (h, v, len(k), h - v, v - len(k)) for u, (h, v, k) in per_user.items()}
    got = {
        r.user_id: (r.history_rows, r.timeline_versions, r.timeline_rows, r.unkeyable, r.collapsed)
        for r in audits.sink_reconciliation(d).collect()
    }
    assert got == want

    def day(t):
        return t.astimezone(UTC).date()

    lags = defaultdict(list)
    for r in rows:
        if r["keyable"] and -62135596800 <= r["event_timestamp"] < 253402300800:
            micros = round(r["event_timestamp"] * 1e6)
            pub = r["publish_time"].astimezone(UTC)
            pub_us = (pub - dt.datetime(1970, 1, 1, tzinfo=UTC)) // dt.timedelta(microseconds=1)
            lags[day(r["publish_time"])].append((pub_us - micros) / 1e6)
    got_late = {r.day: r for r in audits.late_event_report(d).collect()}
    assert set(got_late) == set(lags)
    for k, ls in lags.items():
        g = got_late[k]
        assert (g.deliveries, g.late_1m, g.late_1h, g.late_1d, g.ahead) == (
            len(ls),
            sum(x > 60 for x in ls),
            sum(x > 3600 for x in ls),
            sum(x > 86400 for x in ls),
            sum(x < 0 for x in ls),
        )
        assert abs(g.max_lag - max(ls)) < 1e-6

    rej = Counter((day(r["publish_time"]), r["stage"], r["reason"]) for r in rows if r["stage"] is not None)
    got_rej = {(r.day, r.stage, r.reason): r.deliveries for r in audits.reject_summary(d).collect()}
    assert got_rej == dict(rej)

    drift = Counter(tuple(r["present_keys"]) for r in parsed)
    got_drift = {tuple(r.present_keys): r.deliveries for r in audits.payload_key_profile(d).collect()}
    assert got_drift == dict(drift)
