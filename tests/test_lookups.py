"""Timeline reads and lookups on a small hand-made timeline with edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from adledger import schemas as S
from adledger.operators import profiles, timeline

T0 = 1700000000
MAX = S.MAX_TIMESTAMP_MS


def key(user: str, seconds: float) -> str:
    return f"{user}#{MAX - int(seconds * 1000)}"


def _cells(rows):
    """rows: (row_key, qualifier, value, cell_ts seconds, family)."""
    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    return [
        (k, fam, q, v, base + dt.timedelta(seconds=ts)) for (k, q, v, ts, fam) in rows
    ]


@pytest.fixture(scope="module")
def cells(spark):
    rows = []
    for i in range(7):
        for q, v in (("event_type", "impression"), ("product_id", "PROD-A"), ("revenue", "0.0")):
            rows.append((key("user_100", T0 + i), q, v, i, "event_data"))
    for i in (10, 11):
        for q, v in (("event_type", "click"), ("product_id", "PROD-B"), ("revenue", "0.5")):
            rows.append((key("user_101", T0 + i), q, v, i, "event_data"))
    # Two versions of one user_103 key: the newer write wins.
    k103 = key("user_103", T0 + 20.0001)
    rows += [(k103, "event_type", "impression", 1, "event_data"), (k103, "event_type", "click", 2, "event_data")]
    rows += [(k103, "product_id", "PROD-C", 1, "event_data"), (k103, "revenue", "0.9", 2, "event_data")]
    # Made-up odd user texts: padded and upper-case ids are other users.
    rows += [(key(" user_100", T0), "event_type", "click", 1, "event_data")]
    rows += [(key("USER_100", T0), "event_type", "click", 1, "event_data")]
    return spark.createDataFrame(_cells(rows), S.CELL_SCHEMA)


def test_recent_events_exact_user(cells):
    got = timeline.recent_events(cells, "user_100", 5).collect()
    assert [r.pos for r in got] == [1, 2, 3, 4, 5]
    assert [r.row_key for r in got] == [key("user_100", T0 + i) for i in (6, 5, 4, 3, 2)]


def test_newest_version_wins(cells):
    rows = {r.row_key: r for r in timeline.flatten_cells(cells).collect()}
    r = rows[key("user_103", T0 + 20.0001)]
    assert (r.user_id, r.event_type, r.product_id, r.revenue) == ("user_103", "click", "PROD-C", "0.9")
    assert rows[key(" user_100", T0)].user_id == " user_100"


def test_every_user_at_most_five(cells):
    got = timeline.recent_events_per_user(timeline.flatten_cells(cells), 5).collect()
    per_user = {}
    for r in got:
        per_user.setdefault(r.user_id, []).append(r.pos)
    assert {u: sorted(p) for u, p in per_user.items()} == {
        "user_100": [1, 2, 3, 4, 5],
        "user_101": [1, 2],
        "user_103": [1],
        " user_100": [1],
        "USER_100": [1],
    }


def test_lookup_statuses(spark, cells):
    requests = spark.createDataFrame(
        [(str(i), None, u) for i, u in enumerate(["user_100", "user_101", "user_102", "user_10", "", None, "User_100 "])],
        S.REQUEST_SCHEMA,
    )
    prof = profiles.user_profiles(timeline.flatten_cells(cells))
    got = {r.request_id: r for r in profiles.lookup_profiles(requests, prof).collect()}
    assert [got[str(i)].status for i in range(7)] == [200, 200, 404, 404, 400, 400, 404]
    assert got["0"].event_count == 5 and got["1"].event_count == 2
    assert [e.row_key for e in got["1"].recent_events] == [key("user_101", T0 + 11), key("user_101", T0 + 10)]
    assert got["2"].event_count == 0 and got["2"].recent_events == []


def brute_force_scan(rows, start, limit):
    return [r for r in sorted(rows, key=lambda r: r.row_key.encode()) if r.row_key.encode() >= start.encode()][:limit]


def test_literal_scan_matches_brute_force(spark, cells):
    rows = timeline.flatten_cells(cells)
    local = rows.collect()
    users = ["user_100", "user_101", "user_102", "user_10", "user_999", "USER_100", " user_100", "", None]
    requests = spark.createDataFrame([(str(i), None, u) for i, u in enumerate(users)], S.REQUEST_SCHEMA)
    got = profiles.literal_profile_scan(requests, rows, 5).collect()
    by_request = {}
    for r in got:
        by_request.setdefault(r.request_id, []).append((r.pos, r.row_key, r.own))
    for i, u in enumerate(users):
        want = [] if not u else [
            (p + 1, r.row_key, r.row_key.startswith(u + "#")) for p, r in enumerate(brute_force_scan(local, u + "#", 5))
        ]
        assert sorted(by_request.get(str(i), [])) == want, u
    # An unknown prefix of a real id gets another user's rows.
    assert by_request[str(3)][0][2] is False


def test_scan_from_key_has_no_upper_bound(cells):
    got = timeline.scan_from_key(timeline.flatten_cells(cells), "user_102#", 5).collect()
    assert [r.row_key for r in got] == [key("user_103", T0 + 20.0001)]


def test_literal_scan_across_small_batches(spark, cells):
    # Two rows per Arrow batch and five uncoalesced partitions: start keys
    # must carry over batch and partition boundaries.
    old_batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        test_literal_scan_matches_brute_force(spark, cells)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old_batch)
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_requested_cell_pruning_changes_no_answer(spark, cells):
    requests = spark.createDataFrame(
        [(str(i), None, u) for i, u in enumerate(["user_100", "user_103", "user_10", "", None, "USER_100"])],
        S.REQUEST_SCHEMA,
    )

    def answers(some_cells):
        rows = timeline.flatten_cells(some_cells)
        out = profiles.lookup_profiles(requests, profiles.user_profiles(rows))
        return sorted((r.request_id, r.status, r.event_count, tuple(map(tuple, r.recent_events))) for r in out.collect())

    pruned = profiles.requested_cells(requests, cells)
    assert 0 < pruned.count() < cells.count()
    assert answers(pruned) == answers(cells)
