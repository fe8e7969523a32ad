"""Billing, and jobs that correct what the stores hold, on small tables made up for these tests."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter, defaultdict

import pytest

from adledger import schemas as S
from adledger.operators import billing, ingest
from adledger.plans import queries, stores, upkeep, writes
from adledger.sources import tables


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="adledger-upkeep-")


def at(day, hour=0):
    return dt.datetime(2026, 3, day, hour)


def plain_bill(rows):
    """(day, product) -> clicks, amount, disputed, repeats, by going through the deliveries in order."""
    events = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.publish_time, r.message_id)):
        events["event" if r.event_id is not None else "message", r.event_id if r.event_id is not None else r.message_id].append(r)
    out = defaultdict(lambda: [0, 0.0, 0, 0])
    for first, *more in events.values():
        if first.event_type == "click":
            line = out[first.publish_time.date(), first.product_id]
            if first.product_id is not None and first.revenue is not None and 0.01 <= first.revenue <= 1.5:
                line[0] += 1
                line[1] += first.revenue
            else:
                line[2] += 1
            line[3] += len(more)
    return {place: (n, round(amount, 6), disputed, repeats) for place, (n, amount, disputed, repeats) in out.items()}


def rounded(bill):
    return {(r.day, r.product_id): (r.clicks, round(r.amount, 6), r.disputed, r.repeats) for r in bill.collect()}


def test_each_click_is_billed_once(spark):
    rows = [
        ("m1", at(1), "e1", "click", "A", 0.5),
        ("m1", at(1), "e1", "click", "A", 0.5),
        ("m0", at(1), "e1", "click", "B", 0.7),
        ("m2", at(2), "e1", "click", "A", 0.5),
        ("m3", at(1), None, "click", "A", 1.5),
        ("m3", at(1), None, "click", "A", 1.5),
        ("m4", at(1), "m3", "click", "A", 0.01),
        ("m5", at(2), "e2", "impression", "A", 0.5),
        ("m6", at(3), "e2", "click", "A", 0.5),
        ("m7", at(3), "e3", "click", None, 0.5),
        ("m8", at(3), "e4", "click", "A", None),
        ("m9", at(3), "e5", "click", "A", 1.6),
        ("n1", at(3), "e6", "Click", "A", 1.0),
        ("n2", at(3), "", "click", "A", float("nan")),
    ]
    parsed = spark.createDataFrame([(*r, "u") for r in rows], "message_id string, publish_time timestamp, event_id string, event_type string, product_id string, revenue double, user_id string")
    got = rounded(billing.bill(billing.clicks_once(parsed)))
    assert got == plain_bill(parsed.collect())
    assert got[at(1).date(), "B"] == (1, 0.7, 0, 3) and got[at(3).date(), None] == (0, 0.0, 1, 0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_billing_of_the_queue(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    assert rounded(writes.bill_clicks(spark, tables_dir)) == plain_bill(queries.parse_events(spark, tables_dir).collect())


def test_erasure_takes_every_version_of_exactly_these_users(spark, root):
    names = ["u1", "u1", "U1", " u1", "u2", None, "None"]
    stores.write_history(spark.createDataFrame([(n, "click", "A", None, 0.5) for n in names], S.HISTORY_SCHEMA), f"{root}/history", 0)
    for batch, value in enumerate(["old", "new"]):
        keys = ["u1#1", "u1#2", "u1#x#1", "u2#1", "None#1"]
        cells = spark.createDataFrame([(k, "event_data", "event_type", value, None) for k in keys], S.CELL_SCHEMA)
        stores.write_timeline_batch(cells, f"{root}/timeline", batch)

    def erase():
        paths = f"{root}/history", f"{root}/timeline", ["u1", "None"], f"{root}/new/history", f"{root}/new/timeline"
        return bag(upkeep.erase_users(spark, *paths))

    want = {("history", "u1", 2, 0), ("history", "U1", 1, 1), ("history", " u1", 1, 1), ("history", "u2", 1, 1), ("history", None, 1, 1), ("history", "None", 1, 0)}
    want |= {("timeline", "u1", 4, 0), ("timeline", "u1#x", 2, 2), ("timeline", "u2", 2, 2), ("timeline", "None", 2, 0)}
    assert erase() == erase() == Counter(want)
    assert {r.row_key: r.event_type for r in stores.current_timeline(spark, f"{root}/new/timeline").collect()} == {"u1#x#1": "new", "u2#1": "new"}
    assert stores.read_history(spark, f"{root}/history").count() == 7


def test_merged_ids_change_nothing_else(spark, root):
    names = ["U1 ", "u1", "\u2003u1", None, "None", "É"]
    stores.write_history(spark.createDataFrame([(n, "click", "A", None, 0.5) for n in names], S.HISTORY_SCHEMA), f"{root}/history", 0)
    cells = [("U1#1", "a"), (" u1#1", "b"), ("u1#2", "c"), ("A#B#3", "d"), ("None#1", "e"), (" None#1", "f"), ("No Mark", "g"), ("U1#-4", "h")]
    cells = spark.createDataFrame([(k, "event_data", "event_type", v, at(1)) for k, v in cells], S.CELL_SCHEMA)
    stores.write_timeline_batch(cells, f"{root}/timeline", 0)
    stores.write_timeline_batch(cells.where("value = 'a'"), f"{root}/timeline", 1)
    want = {("u1#1", "b", 0), ("u1#1", "a", 1), ("u1#2", "c", 0), ("a#b#3", "d", 0), ("None#1", "e", 0), ("none#1", "f", 0), ("No Mark", "g", 0), ("u1#-4", "h", 0)}
    for old, new in (("", "/new"), ("/new", "/newer")):
        upkeep.merge_user_ids(spark, f"{root}{old}/history", f"{root}{old}/timeline", f"{root}{new}/history", f"{root}{new}/timeline")
        assert Counter(r.user_id for r in stores.read_history(spark, f"{root}{new}/history").collect()) == Counter(["u1"] * 3 + [None, "none", "é"])
        assert bag(stores.read_timeline_store(spark, f"{root}{new}/timeline").select("row_key", "value", "batch")) == Counter(want)


# Payloads that failed to parse, with the outcome and the reason after mending.
REJECTS = [
    (b'\xef\xbb\xbf{"user_id":"u1","event_timestamp":1,"revenue":0.5}', "both", None),
    (b'{"user_id":"u2","event_timestamp":"1.5e0","revenue":"-0.25"}', "both", None),
    (b'\xef\xbb\xbf{"user_id":"u3","event_timestamp":"2"}', "both", None),
    (b'{"user_id":"u4","revenue":"1"}', "history_only", "no_timestamp"),
    (b'\xef\xbb\xbf\xef\xbb\xbf{"user_id":"u5","event_timestamp":1}', "rejected", "malformed_json"),
    (b'{"user_id":"u6","event_timestamp":" 1"}', "rejected", "schema_mismatch"),
    (b'{"user_id":"u7","event_timestamp":"01"}', "rejected", "schema_mismatch"),
    (b'{"user_id":"u8","event_timestamp":"NaN"}', "rejected", "schema_mismatch"),
    (b'{"user_id":"u9","event_timestamp":1,"revenue":true}', "rejected", "schema_mismatch"),
    (b"{'user_id':'u9'}", "rejected", "malformed_json"),
    (b'\xef\xbb\xbf"text"', "rejected", "not_object"),
    (b"\xff", "rejected", "bad_utf8"),
]


def test_mended_rejects_reach_both_stores_once(spark, root):
    deliveries = [(str(i), at(1), bytearray(p)) for i, (p, _, _) in enumerate(REJECTS)] + [("0", at(1), bytearray(REJECTS[0][0])), ("key", at(1), bytearray(b"{}"))]
    rejects = ingest.rejected_events(ingest.decode(spark.createDataFrame(deliveries, S.MESSAGE_SCHEMA)))
    assert rejects.count() == len(deliveries)
    stores.write_quarantine(rejects, f"{root}/quarantine", 1)

    def run(quarantine, new, batch):
        out = upkeep.reingest_rejects(spark, quarantine, f"{root}/history", f"{root}/timeline", batch, new, f"{root}/staging")
        return {r.message_id: r for r in out.collect()}

    for _ in range(2):
        found = run(f"{root}/quarantine", f"{root}/new", 2)
        assert [(found[str(i)].outcome, found[str(i)].new_reason) for i in range(len(REJECTS))] == [r[1:] for r in REJECTS]
        assert found["1"].event_timestamp == 1.5 and found["1"].revenue == -0.25 and found["0"].old_reason == "malformed_json"
        history = Counter(r.user_id for r in stores.read_history(spark, f"{root}/history").collect())
        assert history == {"u1": 2, "u2": 1, "u3": 1, "u4": 1}
        assert {r.user_id for r in stores.current_timeline(spark, f"{root}/timeline").collect()} == {"u1", "u2", "u3"}
        waiting = {r.message_id: (r.stage, r.reason) for r in stores.read_quarantine(spark, f"{root}/new").collect()}
        assert set(waiting) == {"3", "key", *map(str, range(4, len(REJECTS)))}
        assert waiting["3"] == waiting["key"] == ("key", "no_timestamp") and waiting["10"] == ("parse", "malformed_json")
    # Nothing is left to mend.
    assert {r.outcome for r in run(f"{root}/new", f"{root}/newer", 3).values()} == {"rejected"}
    assert stores.read_history(spark, f"{root}/history").count() == 5


def plain_missing(history, timeline):
    """(missing_from, user, ms) by looking every event up in the other store."""
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    held = set()
    for r in history:
        if r.event_timestamp is not None:
            micros = (r.event_timestamp.astimezone(dt.timezone.utc) - epoch) // dt.timedelta(microseconds=1)
            held.add((r.user_id or ("None" if r.user_id is None else ""), int(micros / 1000)))
    shown = set()
    for r in timeline:
        user, mark, number = r.row_key.rpartition("#")
        if mark and number.lstrip("-").isdigit() and -62135596800000 <= S.MAX_TIMESTAMP_MS - int(number) < 253402300800000:
            shown.add((user, S.MAX_TIMESTAMP_MS - int(number)))
    out = set()
    for name, mine, other in (("timeline", held, shown), ("history", shown, held)):
        out |= {(name, u, m) for u, m in mine if not {(u, m - 1), (u, m), (u, m + 1)} & other}
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_missing_events_are_restored_once(spark, data_root, root, folder):
    history, timeline = f"{root}/history", f"{root}/timeline"
    stores.write_history(tables.history(spark, f"{data_root}/{folder}"), history, 0)
    stores.write_timeline_batch(tables.timeline_snapshot(spark, f"{data_root}/{folder}"), timeline, 0)
    old_history, old_rows = stores.read_history(spark, history), stores.current_timeline(spark, timeline).drop("batch")
    want, before = plain_missing(old_history.collect(), old_rows.collect()), (bag(old_history), bag(old_rows))

    missing = upkeep.reconcile_stores(spark, history, timeline, 1, f"{root}/staging")
    found = [(r.missing_from, r.user_id, S.MAX_TIMESTAMP_MS - int(r.row_key.rpartition("#")[2])) for r in missing.collect()]
    assert len(found) == len(set(found)) and set(found) == want
    after = bag(stores.read_history(spark, history)), bag(stores.current_timeline(spark, timeline).drop("batch"))
    assert all(not old - new for old, new in zip(before, after))
    assert [sum(new.values()) - sum(old.values()) for old, new in zip(before, after)] == [
        sum(m[0] == store for m in want) for store in ("history", "timeline")
    ]
    # The same batch again gives the same stores; a further one finds nothing.
    assert bag(upkeep.reconcile_stores(spark, history, timeline, 1, f"{root}/staging")) == bag(missing)
    assert after == (bag(stores.read_history(spark, history)), bag(stores.current_timeline(spark, timeline).drop("batch")))
    assert upkeep.reconcile_stores(spark, history, timeline, 2, f"{root}/staging").count() == 0
