"""Jobs that correct what the stores already hold.

Where rows have to go, the job writes a new table next to the old one and leaves
the old one complete.  Readers and writers move to the new table when the job has
returned; whoever owns the storage then removes the old one.  Each job can run
again with the same arguments and gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger import schemas as S
from adledger.functions import keys, time
from adledger.operators import ingest, reports
from adledger.operators import timeline as timeline_ops
from adledger.plans import batches, jobs, stores


def erase_users(spark: SparkSession, history: str, timeline: str, users: list[str], new_history: str, new_timeline: str) -> DataFrame:
    """Copy both stores without the events of exactly these users, in all versions.

    Returns the rows of every user text before and after: store, user_id,
    rows_before, rows_after.  Until the old tables are removed from the storage,
    they still hold the erased events.
    """
    places = [("history", F.col("user_id"), history, new_history), ("timeline", keys.key_user("row_key"), timeline, new_timeline)]
    counts = []
    for store, user, old, new in places:
        batches.rewrite_batches(spark, old, new, lambda rows, user=user: rows.where(~F.coalesce(user.isin(users), F.lit(False))))
        for path, column in ((old, "rows_before"), (new, "rows_after")):
            rows = batches.read_batches(spark, path).groupBy(user.alias("user_id")).agg(F.count(F.lit(1)).alias("n"))
            counts.append(rows.select(F.lit(store).alias("store"), "user_id", *[(F.col("n") if c == column else F.lit(0)).alias(c) for c in ("rows_before", "rows_after")]))
    every = counts[0]
    for part in counts[1:]:
        every = every.unionByName(part)
    return every.groupBy("store", "user_id").agg(F.sum("rows_before").alias("rows_before"), F.sum("rows_after").alias("rows_after"))


def _merged_history(rows: DataFrame) -> DataFrame:
    return rows.withColumn("user_id", keys.canonical_user(F.col("user_id")))


def _merged_timeline(rows: DataFrame) -> DataFrame:
    user = keys.key_user("row_key")
    merged = F.concat(keys.canonical_user(user), F.expr("substr(row_key, length(row_key) - length(substring_index(row_key, '#', -1)))"))
    has_user = F.col("row_key").contains("#") & (user != "None")
    place = [c for c in rows.columns if c not in ("row_key", "value")]
    return rows.withColumn("row_key", F.when(has_user, merged).otherwise(F.col("row_key"))).groupBy("row_key", *place).agg(F.max("value").alias("value"))


def merge_user_ids(spark: SparkSession, history: str, timeline: str, new_history: str, new_timeline: str) -> None:
    """Copy both stores with one spelling for each user id, so that a lookup finds all events.

    Surrounding white space and capitals of ids go; rows without a user stay as
    they are.  Old versions change too.  Where versions of one batch then share key,
    cell and time, the greatest value stays.
    """
    batches.rewrite_batches(spark, history, new_history, _merged_history)
    batches.rewrite_batches(spark, timeline, new_timeline, _merged_timeline)


def store_daily_revenue(history_rows: DataFrame, report: str, batch: int) -> None:
    """Add one ingest's share to the stored daily report, replacing an earlier attempt.

    The report is a table of shares, one batch per ingest: only the days that the
    ingest touches are written, and the history isn't read again.
    """
    batches.write_batch(reports.daily_revenue_by_product(history_rows), report, batch, stores.JOB)


def _added(shares: DataFrame) -> DataFrame:
    return shares.groupBy("day", "product_id").agg(*[F.sum(c).alias(c) for c in ("events", "clicks", "revenue")])


def read_daily_revenue(spark: SparkSession, report: str) -> DataFrame:
    """The stored report, as ``daily_revenue_by_product`` gives it over all ingested rows."""
    return _added(batches.read_batches(spark, report))


def restate_daily_revenue(new_rows: DataFrame, report: str, batch: int) -> DataFrame:
    """Bring the stored report up to date after ingest ``batch`` and return what changed.

    One row per day and product that the ingest touches: events, clicks and
    revenue before and after it.  Late events fall on days already reported.
    """
    store_daily_revenue(new_rows, report, batch)
    shares = batches.read_batches(new_rows.sparkSession, report).where(F.col("batch") <= batch)
    is_new = F.col("batch") == batch
    sums = []
    for name in ("events", "clicks", "revenue"):
        before = F.sum(F.when(~is_new, F.col(name)))
        sums += [(before if name == "revenue" else F.coalesce(before, F.lit(0))).alias(f"{name}_before"), F.sum(name).alias(f"{name}_after")]
    changed = shares.groupBy("day", "product_id").agg(F.max(is_new).alias("touched"), *sums).where("touched")
    columns = [f"{name}_{when}" for when in ("before", "after") for name in ("events", "clicks", "revenue")]
    return changed.select("day", "product_id", *columns)


def reingest_rejects(
    spark: SparkSession, quarantine: str, history: str, timeline: str, batch: int, new_quarantine: str, staging: str
) -> DataFrame:
    """Ingest quarantined payloads whose only faults are a byte-order mark or quoted numbers.

    They become batch ``batch`` of both sinks.  The new quarantine lacks those that
    reached both.  One that has no timeline key stays, now for that reason.
    Returns every payload that had failed to parse with its old reason and its
    outcome: 'both', 'history_only' or 'rejected'.
    """
    waiting = stores.read_quarantine(spark, quarantine).where(F.col("stage") == S.STAGE_PARSE)
    renamed = waiting.select("message_id", "publish_time", "payload", F.col("reason").alias("old_reason"))
    path = f"{staging}/run={batches.new_run_id()}"
    ingest.decode(renamed, mend=True).drop("payload").write.parquet(path)
    mended = spark.read.parquet(path)
    stores.write_history(ingest.history_rows(ingest.parse_events(mended)), history, batch)
    stores.write_timeline_batch(jobs.timeline_versions(mended), timeline, batch)

    def still_waiting(rows: DataFrame) -> DataFrame:
        again = ingest.decode(rows.withColumnsRenamed({"stage": "old_stage", "reason": "old_reason"}), mend=True)
        parse = F.col("old_stage") == S.STAGE_PARSE
        no_key = parse & F.col("stage").eqNullSafe(S.STAGE_KEY)
        kept = again.where(~(parse & F.col("keyable")))
        return kept.select(
            *[c for c in rows.columns if c not in ("stage", "reason")],
            F.when(no_key, F.col("stage")).otherwise(F.col("old_stage")).alias("stage"),
            F.when(no_key, F.col("reason")).otherwise(F.col("old_reason")).alias("reason"),
        )

    batches.rewrite_batches(spark, quarantine, new_quarantine, still_waiting)
    outcome = F.when(F.col("keyable"), "both").when(F.col("stage") == S.STAGE_KEY, "history_only").otherwise("rejected")
    return mended.select(
        "message_id", "publish_time", "old_reason", outcome.alias("outcome"), F.col("reason").alias("new_reason"), "event_timestamp", "revenue", "row_key"
    )


_EVENT = ["row_key", "user_id", *S.CELL_QUALIFIERS]


def missing_events(history: DataFrame, timeline: DataFrame) -> DataFrame:
    """Events that only one store holds: missing_from ('history' or 'timeline'), ms and the timeline's columns.

    ``timeline`` has one flat row per key.  An event is a user text and an epoch
    millisecond.  The stores round differently, so one millisecond apart counts as
    the same.  Keys without a time in the years 1 to 9999 are left out.

    Every event is also noted, without its cells, at the milliseconds next to it.
    One grouping then shows for each place which stores know it.
    """
    number = keys.key_number("row_key")
    ms = F.when(number.rlike(r"^-?[0-9]+\z"), F.expr(f"try_subtract({S.MAX_TIMESTAMP_MS}L, try_cast(substring_index(row_key, '#', -1) AS BIGINT))"))
    sides = [("history", jobs.rebuild_timeline_rows(history)), ("timeline", timeline.where(F.col("row_key").contains("#")))]
    noted = None
    for store, rows in sides:
        events = rows.select(F.lit(store).alias("store"), ms.alias("ms"), F.struct(*_EVENT).alias("event"), "user_id")
        events = events.where(F.col("ms").between(time.MIN_MICROS // 1000, time.END_MICROS // 1000 - 1))
        no_event = F.lit(None).cast(events.schema["event"].dataType)
        places = F.array(*[F.struct((F.col("ms") + d).alias("ms"), (F.col("event") if d == 0 else no_event).alias("event")) for d in (-1, 0, 1)])
        side = events.select("store", "user_id", F.inline(places))
        noted = side if noted is None else noted.unionByName(side)
    known = noted.groupBy("user_id", "ms").agg(
        F.min("store").alias("first_store"), F.max("store").alias("last_store"), F.max("event").alias("event")
    )
    alone = known.where("first_store = last_store AND event IS NOT NULL")
    other = F.when(F.col("first_store") == "history", "timeline").otherwise("history")
    return alone.select(other.alias("missing_from"), "ms", "event.*")


def reconcile_stores(spark: SparkSession, history: str, timeline: str, batch: int, staging: str) -> DataFrame:
    """Restore events that only one store holds in the other, as when one of an ingest's two writes failed.

    They become batch ``batch`` of the store that lacked them; existing rows stay as
    they are.  What an earlier attempt wrote as this batch is not counted as held, so
    the job can run again.  Returns the events that were missing.
    """
    other_batches = F.col("batch") != batch
    held = stores.read_history(spark, history, with_batch=True).where(other_batches).select(*S.HISTORY_COLUMNS)
    current = timeline_ops.resolve_store(stores.read_timeline_store(spark, timeline).where(other_batches))
    path = f"{staging}/run={batches.new_run_id()}"
    missing_events(held, current).withColumn("found_at", F.current_timestamp()).write.parquet(path)
    missing = spark.read.parquet(path)

    def stored(cell: str) -> F.Column:
        return F.when(~F.col(cell).isin("None", ""), F.col(cell))

    restored = missing.where("missing_from = 'history'").select(
        F.when(F.col("user_id") != "None", F.col("user_id")).alias("user_id"),
        stored("event_type").alias("event_type"),
        stored("product_id").alias("product_id"),
        F.timestamp_millis("ms").alias("event_timestamp"),
        F.col("revenue").try_cast("double").alias("revenue"),
    )
    stores.write_history(restored, history, batch)
    stores.write_timeline_batch(stores.rows_as_versions(missing.where("missing_from = 'timeline'"), "found_at"), timeline, batch)
    return missing.select("missing_from", *_EVENT)
