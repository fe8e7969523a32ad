"""Batch jobs that write: ingest, history rewrites, timeline maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adledger import schemas as S
from adledger.functions import cells as C
from adledger.functions import keys, time
from adledger.operators import ingest
from adledger.plans import batches, stores

# Columns that the sinks need of a decode, besides the payload.
_SINK_COLUMNS = [
    "message_id",
    "publish_time",
    "stage",
    "reason",
    "keyable",
    "row_key",
    "event_id",
    "user_id",
    "event_type",
    "product_id",
    "event_timestamp",
    "revenue",
    "present_keys",
]


def for_sinks(decoded: DataFrame) -> DataFrame:
    """What the sinks need of a decode: the payload, its largest column, only on rejected rows."""
    return decoded.select(*_SINK_COLUMNS, F.when(F.col("stage").isNotNull(), F.col("payload")).alias("payload"))


def stage_decoded(messages: DataFrame, staging_root: str) -> DataFrame:
    """Decode every delivery once and write the result; both sinks read it back.

    The written table (a fresh run folder under ``staging_root``) cuts the
    lineage, so a lost executor re-reads staged files instead of re-parsing
    payloads.
    """
    staged = for_sinks(ingest.decode(messages))
    path = f"{staging_root}/run={batches.new_run_id()}"
    staged.write.mode("errorifexists").parquet(path)
    return messages.sparkSession.read.parquet(path)


def timeline_versions(decoded: DataFrame) -> DataFrame:
    """Winning cell versions per key of one batch of deliveries.

    One aggregation on row_key gives the winner and cell_ts, the publish time
    of the latest delivery with the key (it only informs: the batch number
    orders versions).
    """
    wide = ingest.with_cells(ingest.keyable_events(decoded))
    per_key = wide.groupBy("row_key").agg(
        F.expr(f"max_by({ingest.WINNER_CELLS}, {ingest.WINNER_ORDER})").alias("w"),
        F.max("publish_time").alias("written_at"),
    )
    return stores.rows_as_versions(per_key.select("row_key", "w.*", "written_at"), "written_at")


def ingest_batch(
    messages: DataFrame,
    history_path: str,
    store_path: str,
    quarantine_path: str,
    staging_path: str,
    batch: int,
) -> DataFrame:
    """The dual-path ingest over one batch of deliveries.

    Parses once (staged), appends history rows, upserts keyable events as
    timeline batch ``batch`` and quarantines rejects.  Ingesting a batch again
    replaces its rows in every sink, so it changes nothing.  Returns what each
    sink received, counted from the written outputs.
    """
    spark = messages.sparkSession
    staged = stage_decoded(messages, staging_path)
    history = stores.write_history(ingest.history_rows(ingest.parse_events(staged)), history_path, batch)
    versions = stores.write_timeline_batch(timeline_versions(staged), store_path, batch)
    rejects = stores.write_quarantine(ingest.rejected_events(staged), quarantine_path, batch)
    counts = staged.agg(F.count(F.when(F.col("keyable"), 1)).alias("versions")).first()
    written = {
        "history": batches.read_run(spark, history).count(),
        "rejects": batches.read_run(spark, rejects).count(),
        "timeline_versions": counts["versions"],
        # Three cells per key in the written batch.
        "timeline_keys": batches.read_run(spark, versions).count() // len(S.CELL_QUALIFIERS),
    }
    return spark.createDataFrame(list(written.items()), "sink string, rows bigint")


def append_history(rows: DataFrame, history_path: str, batch: int) -> DataFrame:
    """Append history rows to the table at ``history_path`` (created if absent)."""
    stores.write_history(rows, history_path, batch)
    return stores.read_history(rows.sparkSession, history_path)


def history_by_day_write(history: DataFrame, out_path: str) -> DataFrame:
    """Rewrite history partitioned by UTC event date (null date: its own partition).

    One job writes every date's rows under a new ``run``, and a read takes each
    date's newest run.  A rerun thus replaces the dates it writes and leaves the
    others, and nothing is deleted.  Returns the table read back.
    """
    dated = history.select(*S.HISTORY_COLUMNS, time.utc_date("event_timestamp").alias("event_date"), F.lit(batches.new_run_id()).alias("run"))
    # Range partitioning on (date, time, row hash) spreads a busy date (and
    # the null-date rows) over several tasks while each task still writes
    # only one or two date folders; the hash is deterministic, so a retried
    # task reproduces its rows exactly.
    spread_key = F.xxhash64(*S.HISTORY_COLUMNS)
    (
        dated.repartitionByRange("event_date", "event_timestamp", spread_key)
        .write.mode("append")
        .partitionBy("event_date", "run")
        .parquet(out_path)
    )
    return read_history_by_day(history.sparkSession, out_path)


def read_history_by_day(spark: SparkSession, path: str) -> DataFrame:
    """The newest rows of every date; a filter on event_date reads only its folders."""
    rows = spark.read.schema(stores.HISTORY_DDL + ", event_date date, run string").parquet(path)
    runs = rows.groupBy("event_date", "run").agg(F.lit(1))
    newest = F.max("run").over(Window.partitionBy("event_date"))
    # Only replaced runs are listed; usually there are none.
    replaced = runs.withColumn("newest", newest).where("run < newest").select(F.date_format("event_date", "yyyy-MM-dd").alias("d"), "run").collect()
    if replaced:
        place = F.concat(F.coalesce(F.col("event_date").cast("string"), F.lit("")), F.lit("/"), "run")
        rows = rows.where(~place.isin([f"{r.d or ''}/{r.run}" for r in replaced]))
    return rows.drop("run")


REBUILD_ORDER = "struct(event_timestamp, event_type, product_id, revenue)"


def rebuild_timeline_rows(history: DataFrame) -> DataFrame:
    """Timeline rows recomputed from history: one per key, greatest event wins."""
    rows = history.where(F.col("event_timestamp").isNotNull()).select(
        keys.user_text("user_id").alias("user_id"),
        F.concat(
            keys.user_text("user_id"),
            F.lit("#"),
            # Milliseconds truncated toward zero, also before 1970.
            F.expr(f"{S.MAX_TIMESTAMP_MS}L - (unix_micros(event_timestamp) div 1000L)").cast("string"),
        ).alias("row_key"),
        "event_timestamp",
        "event_type",
        "product_id",
        "revenue",
    )
    winner = F.expr(f"max_by(struct(event_type, product_id, revenue), {REBUILD_ORDER})")
    agg = rows.groupBy("row_key").agg(
        F.first("user_id").alias("user_id"), winner.alias("w"), F.count(F.lit(1)).alias("versions")
    )
    return agg.select(
        "row_key",
        "user_id",
        C.stored_text_cell("w.event_type").alias("event_type"),
        C.stored_text_cell("w.product_id").alias("product_id"),
        F.when(F.col("w.revenue").isNull(), F.lit("None")).otherwise(C.number_text("w.revenue")).alias("revenue"),
        "versions",
    )


def rebuild_timeline_from_history(history: DataFrame, out_path: str) -> DataFrame:
    """Rebuild the timeline from history and write it as a table, sorted by key."""
    rows = rebuild_timeline_rows(history)
    rows.repartitionByRange("row_key").sortWithinPartitions("row_key").write.mode("errorifexists").parquet(out_path)
    return history.sparkSession.read.parquet(out_path)


def apply_hourly_batches(
    messages: DataFrame, store_path: str, staging_path: str, first_store_batch: int = 1
) -> int:
    """Apply keyable deliveries to the timeline store one publish hour at a time.

    One distributed job decodes everything once and resolves each hour's winning
    versions, staged partitioned by hour.  Batch b is the b-th UTC publish hour
    counted from the earliest staged one.  It is committed as store batch
    ``first_store_batch + b`` before batch b+1 starts; each commit reads only its
    own staged partition.  Re-running a batch overwrites its partition, so the
    result does not change.  Returns the number of batches written; hours without
    keyable deliveries have none.
    No data passes through the driver.
    """
    spark = messages.sparkSession
    wide = ingest.with_cells(ingest.keyable_events(ingest.decode(messages)))
    publish_hour = F.expr("unix_micros(publish_time) div 3600000000L").alias("hour")
    per_key = wide.groupBy(publish_hour, "row_key").agg(
        F.expr(f"max_by({ingest.WINNER_CELLS}, {ingest.WINNER_ORDER})").alias("w"),
        F.max("publish_time").alias("written_at"),
    )
    rows = per_key.select("hour", "row_key", "w.*", "written_at")
    staged_versions = rows.select(
        "hour",
        "row_key",
        F.lit(S.EVENT_FAMILY).alias("family"),
        F.inline(
            F.array(*[F.struct(F.lit(q).alias("qualifier"), F.col(q).alias("value")) for q in S.CELL_QUALIFIERS])
        ),
        F.col("written_at").alias("cell_ts"),
    )
    staging = f"{staging_path}/run={batches.new_run_id()}"
    staged_versions.repartitionByRange("hour", "row_key").sortWithinPartitions("hour", "row_key").write.mode("errorifexists").partitionBy("hour").parquet(staging)
    staged = spark.read.schema(staged_versions.schema).parquet(staging)
    # One row per publish hour that has deliveries; empty hours cost nothing.
    hours = sorted(r.hour for r in staged.select("hour").distinct().collect())
    if hours:
        batches.check_numbers(spark, store_path, first_store_batch, first_store_batch + hours[-1] - hours[0], stores.JOB)
    for hour in hours:
        # The staged rows of an hour lie in one partition, sorted by key.
        versions = staged.where(F.col("hour") == hour).select(*S.CELL_COLUMNS)
        batches.write_run(versions, store_path, first_store_batch + hour - hours[0], stores.JOB)
    return len(hours)


def merged_timeline(spark: SparkSession, store_path: str, first_store_batch: int = 1) -> DataFrame:
    """Current rows of the store with the hourly batch number (null for the snapshot)."""
    rows = stores.current_timeline(spark, store_path)
    return rows.withColumn(
        "batch", F.when(F.col("batch") >= first_store_batch, F.col("batch") - first_store_batch)
    )
