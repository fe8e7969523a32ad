"""Replayed lookups against a direct reading of all cell versions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from adledger import schemas as S
from adledger.operators import ingest, replay
from adledger.operators.profiles import lookup_profiles, user_profiles
from adledger.operators.timeline import flatten_cells
from adledger.sources import tables

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
CELLS = "row_key string, family string, qualifier string, value string, cell_ts timestamp"


def lowest_null(v):
    if isinstance(v, tuple):
        return (1, tuple(map(lowest_null, v)))
    return (0,) if v is None else (1, v)


def plain_answers(requests, cells, n=5):
    """Every request's status and events, from all versions of its user written by then."""
    of_user = defaultdict(list)
    for c in cells:
        if c.cell_ts is not None:
            of_user[c.row_key.rpartition("#")[0]].append(c)
    out = []
    for r in requests:
        rows = defaultdict(dict)
        for c in of_user[r.user_id] if r.user_id and r.received_at else ():
            if c.cell_ts <= r.received_at:
                best = rows[c.row_key].get(c.qualifier)
                if best is None or lowest_null(best.version) < lowest_null(c.version):
                    rows[c.row_key][c.qualifier] = c
        events = [(k, *(getattr(rows[k].get(q), "value", None) for q in S.CELL_QUALIFIERS)) for k in sorted(rows)[:n]]
        status = 400 if not r.user_id else 200 if events else 404
        out.append((r.request_id, r.received_at, r.user_id, status, len(events), events))
    return sorted(out, key=str)


def answers(df):
    return sorted(((*r[:5], [tuple(e) for e in r.recent_events]) for r in df.collect()), key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_requests_see_only_what_was_written_by_then(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    cells = replay.written_cells(tables.timeline_snapshot(spark, tables_dir), ingest.decode(tables.messages(spark, tables_dir)))
    requests = tables.lookup_requests(spark, tables_dir)
    assert answers(replay.replay_lookups(requests, cells)) == plain_answers(requests.collect(), cells.collect())


def test_late_requests_get_the_current_profiles(spark, sf_dir):
    snapshot = tables.timeline_snapshot(spark, sf_dir)
    late = tables.lookup_requests(spark, sf_dir).withColumn("received_at", F.lit(T0 + dt.timedelta(days=3650)))
    cells = replay.written_cells(snapshot, ingest.decode(tables.messages(spark, sf_dir).limit(0)))
    assert answers(replay.replay_lookups(late, cells)) == answers(lookup_profiles(late, user_profiles(flatten_cells(snapshot))))


def test_keys_of_many_hours_written_in_any_order(spark):
    # Made-up rows: keys arrive out of order, over many hours, some at the very moment of a request.
    minutes = [(i * 7919) % 3000 for i in range(400)]
    rows = [(f"u{i % 2}#{30731000000000 + (i * 104729) % 5000}", S.EVENT_FAMILY, "event_type", f"v{i}", T0 + dt.timedelta(minutes=m)) for i, m in enumerate(minutes)]
    snapshot = spark.createDataFrame(rows, CELLS)
    cells = snapshot.withColumn("version", F.struct("cell_ts", F.lit(None).cast("string").alias("event"), "family"))
    asked = [(f"r{i}", T0 + dt.timedelta(minutes=i * 37), f"u{i % 3}") for i in range(90)] + [("r0", T0, "u0"), ("r0", T0, "u0"), ("x", None, "u0")]
    requests = spark.createDataFrame(asked, S.REQUEST_SCHEMA)
    for n in (1, 3, 5):
        assert answers(replay.replay_lookups(requests, cells, n)) == plain_answers(requests.collect(), cells.collect(), n)
    assert replay.replay_lookups(requests.limit(0), cells).count() == 0
