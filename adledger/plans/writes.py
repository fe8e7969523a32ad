"""Jobs that read the stored tables and write a new table of their own.

Each writes under a fresh folder in the session's shared checkpoint root and
returns the written table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adledger.plans import jobs
from adledger.session import configure, new_run_dir
from adledger.sources import tables


def history_by_day_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history table rewritten partitioned by UTC event date."""
    out = new_run_dir(configure(spark), "history_by_day") + "/history"
    return jobs.history_by_day_write(tables.history(spark, tables_dir), out)


def rebuild_timeline_from_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The timeline rebuilt from the history table, written as a key-sorted table."""
    out = new_run_dir(configure(spark), "rebuild_timeline") + "/timeline"
    return jobs.rebuild_timeline_from_history(tables.history(spark, tables_dir), out)


def publish_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history table serialised as queue messages, read back as text lines."""
    from adledger.operators import publish

    out = new_run_dir(configure(spark), "publish_events") + "/messages"
    publish.write_messages(publish.to_messages(tables.history(spark, tables_dir)), out)
    return spark.read.text(out)


def bill_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every paid click billed once per day and product; disputed clicks go to a table of their own."""
    from adledger.operators import billing, ingest

    out = new_run_dir(configure(spark), "bill_clicks")
    clicks = billing.clicks_once(ingest.parse_events(ingest.decode(tables.messages(spark, tables_dir))))
    clicks.write.partitionBy("billed").parquet(f"{out}/clicks")
    written = spark.read.schema(clicks.schema).parquet(f"{out}/clicks")
    return billing.bill(written)


def click_propensity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click probabilities for the queued impressions, from a model trained on history."""
    from adledger.operators import ingest, propensity

    configure(spark)
    model = propensity.train(tables.history(spark, tables_dir))
    impressions = ingest.keyable_events(ingest.decode(tables.messages(spark, tables_dir)))
    return propensity.score(model, impressions)


def user_timeline_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's full current timeline, newest first, written as one ordered export.

    The files are range-partitioned and sorted by (user_id, row_key), so each
    user's timeline is one contiguous run of rows, newest first; a user is
    never gathered into a single task or record.  Returns the export read
    back with each event's position in its user's timeline and the user's
    event count.
    """
    from pyspark.sql import functions as F

    from adledger.operators import profiles, timeline

    configure(spark)
    rows = timeline.flatten_cells(tables.timeline_snapshot(spark, tables_dir))
    out = new_run_dir(spark, "timeline_export") + "/timeline"
    (
        rows.repartitionByRange("user_id", "row_key")
        .sortWithinPartitions("user_id", "row_key")
        .withColumn("_id", F.monotonically_increasing_id())
        .write.parquet(out)
    )
    return profiles.rank_sorted_export(spark.read.parquet(out))
