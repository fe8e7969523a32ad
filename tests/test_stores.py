"""Tables made of batches: writing again, compacting and breaking off in any order loses nothing."""

from __future__ import annotations

import datetime as dt
import glob
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adledger import schemas as S
from adledger.plans import batches, jobs, stores
from adledger.sources import tables


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="adledger-store-")


def cells(spark, **values):
    """One event_type cell for each key."""
    return spark.createDataFrame([(key, "event_data", "event_type", value, None) for key, value in values.items()], S.CELL_SCHEMA)


def current(spark, path):
    return {r.row_key: r.event_type for r in stores.current_timeline(spark, path).collect()}


# A payload made up for these tests.
PAYLOAD = '{{"user_id": "user_{0}", "event_type": "{1}", "event_timestamp": {2}}}'


def messages(spark, *events):
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(str(i), at, bytearray(PAYLOAD.format(*e).encode())) for i, e in enumerate(events)], S.MESSAGE_SCHEMA)


def test_ingest_rerun_changes_nothing(spark, sf_dir, root):
    paths = [f"{root}/history", f"{root}/timeline", f"{root}/quarantine"]
    deliveries = tables.messages(spark, sf_dir)

    def state():
        return (
            bag(stores.read_history(spark, paths[0])),
            bag(stores.current_timeline(spark, paths[1])),
            bag(stores.read_quarantine(spark, paths[2])),
        )

    first = bag(jobs.ingest_batch(deliveries, *paths, f"{root}/staging", batch=1))
    before = state()
    assert bag(jobs.ingest_batch(deliveries, *paths, f"{root}/staging", batch=1)) == first
    assert state() == before
    # Both runs' files are still there.
    assert len(glob.glob(f"{paths[0]}/writer=job/batch=1/run=*")) == 2


def test_a_batch_written_again_without_rows_is_empty(spark, root):
    stores.write_timeline_batch(cells(spark, a="click", b="click"), root, 1)
    stores.write_timeline_batch(cells(spark, a="view"), root, 2)
    assert current(spark, root) == {"a": "view", "b": "click"}
    stores.write_timeline_batch(cells(spark), root, 2)
    assert current(spark, root) == {"a": "click", "b": "click"}
    stores.write_timeline_batch(cells(spark), root, 1)
    assert current(spark, root) == {}


def test_broken_off_runs_are_not_read(spark, root):
    path = stores.write_timeline_batch(cells(spark, a="click"), root, 1)
    # Rows that a later attempt left behind before its end.
    for batch in (1, 2):
        batches.read_run(spark, path).selectExpr("*", f"false AS {batches.END}").write.parquet(f"{root}/writer=job/batch={batch}/run=9")
    assert stores.read_timeline_store(spark, root).count() == 1
    stores.write_timeline_batch(cells(spark, b="click"), root, 2)
    assert current(spark, root) == {"a": "click", "b": "click"}


def test_a_value_returns_when_the_batch_that_hid_it_is_written_again(spark, root):
    stores.write_timeline_batch(cells(spark, a="old", b="old"), f"{root}/store", 1)
    stores.write_timeline_batch(cells(spark, a="new"), f"{root}/store", 2)
    stores.compact_store(spark, f"{root}/store", f"{root}/compact", rewritable_from=2)
    for store in (f"{root}/store", f"{root}/compact"):
        assert current(spark, store) == {"a": "new", "b": "old"}
        stores.write_timeline_batch(cells(spark, c="new"), store, 2)
        assert current(spark, store) == {"a": "old", "b": "old", "c": "new"}


def test_compaction_keeps_reads_and_refuses_folded_batches(spark, sf_dir, root):
    snapshot = tables.timeline_snapshot(spark, sf_dir)
    store, new = f"{root}/store", f"{root}/compact"
    stores.write_timeline_batch(snapshot, store, 0)
    stores.write_timeline_batch(cells(spark, a="click"), store, 20260301)
    before = bag(stores.current_timeline(spark, store).drop("batch"))
    folder = stores.compact_store(spark, store, new)
    assert bag(stores.current_timeline(spark, new).drop("batch")) == before
    assert stores.read_timeline_store(spark, new).count() == snapshot.select("row_key", "family", "qualifier").distinct().count() + 1
    # Every file is in key order, and files have key ranges of their own.
    ranges = []
    for name in sorted(glob.glob(f"{folder}/*.parquet")):
        keys = [r.row_key for r in batches.read_run(spark, name).collect()]
        assert keys == sorted(keys)
        ranges += [(keys[0], keys[-1])] if keys else []
    assert all(last < first for (_, last), (first, _) in zip(sorted(ranges), sorted(ranges)[1:]))
    for batch in (0, 1, 20260301):
        with pytest.raises(ValueError, match="folded"):
            stores.write_timeline_batch(cells(spark, a="late"), new, batch)
    stores.write_timeline_batch(cells(spark, a="later"), new, 20260302)
    assert current(spark, new)["a"] == "later"
    with pytest.raises(ValueError, match="nothing to fold"):
        stores.compact_store(spark, f"{root}/none", f"{root}/other")


def drain(query):
    query.awaitTermination()


def test_rewriting_keeps_batches_and_writers(spark, root):
    stores.write_history(spark.createDataFrame([("u1", "click", "P", None, 0.5), ("u2", "click", "P", None, 0.5)], S.HISTORY_SCHEMA), root, 1)
    stores.write_history(spark.createDataFrame([("u1", "view", "P", None, 0.0)], S.HISTORY_SCHEMA), root, 2, "stream")
    batches.rewrite_batches(spark, root, f"{root}-new", lambda rows: rows.where("user_id <> 'u1'"))
    kept = {(r.user_id, r.batch, r.writer) for r in stores.read_history(spark, f"{root}-new", with_batch=True).collect()}
    assert kept == {("u2", 1, "job")}
    assert stores.read_history(spark, root).count() == 3
    # Batch 2 is empty now, but its number is still taken.
    with pytest.raises(ValueError, match="stream"):
        stores.write_history(stores.read_history(spark, root), f"{root}-new", 2)
    batches.rewrite_batches(spark, root, root, lambda rows: rows.where("user_id <> 'u1'"))
    assert [r.user_id for r in stores.read_history(spark, root).collect()] == ["u2"]


def test_history_by_day_rerun_replaces_its_dates(spark, root):
    day = dt.datetime(2026, 3, 1, 12)
    both = spark.createDataFrame([("u1", "click", "P", day, 0.5), ("u2", "click", "P", None, 0.5), ("u2", "click", "P", None, 0.5)], S.HISTORY_SCHEMA)
    first = bag(jobs.history_by_day_write(both, root))
    assert bag(jobs.history_by_day_write(both, root)) == first and sum(first.values()) == 3
    jobs.history_by_day_write(both.where("event_timestamp IS NULL").limit(1), root)
    read = jobs.read_history_by_day(spark, root)
    assert Counter(r.event_date for r in read.collect()) == {day.date(): 1, None: 1}
    assert read.where("event_date = DATE'2026-03-01'").count() == 1


def test_hours_without_deliveries_write_no_batch(spark, root):
    # Twenty years lie between the two messages.
    rows = messages(spark, (1, "click", 1), (1, "click", 2)).withColumn("publish_time", F.expr("make_timestamp(2006 + 20 * message_id, 3, 1, 0, 0, 0)"))
    assert jobs.apply_hourly_batches(rows, f"{root}/timeline", f"{root}/staging") == 2
    assert stores.current_timeline(spark, f"{root}/timeline").count() == 2
    assert jobs.apply_hourly_batches(rows.limit(0), f"{root}/none", f"{root}/staging") == 0


def test_hourly_batches_decode_each_payload_once(spark, root):
    read = spark.sparkContext.accumulator(0)

    @F.udf("binary")
    def counted(payload):
        read.add(1)
        return payload

    rows = messages(spark, (1, "click", 1), (2, "view", 1)).withColumn("payload", counted("payload"))
    rows = rows.withColumn("publish_time", F.expr("make_timestamp(2026, 3, 1, 4 + 2 * message_id, 0, 0)"))
    assert jobs.apply_hourly_batches(rows, f"{root}/timeline", f"{root}/staging") == 2
    assert read.value == 2
    # Batches are counted from the earliest hour: 0 and 2.
    assert {r.batch for r in jobs.merged_timeline(spark, f"{root}/timeline").collect()} == {0, 2}
