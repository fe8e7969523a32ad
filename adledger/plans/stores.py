"""The tables that the ingest writes.

history     The fixed five-column schema.
timeline    Cell versions (row_key, family, qualifier, value, cell_ts).  A later
            batch hides earlier versions of the same cell on read.
quarantine  Rejected deliveries with stage and reason.

All are made of numbered batches (``adledger.plans.batches``): writing a batch
again replaces it, every other batch stays, and nothing is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger import schemas as S
from adledger.operators import timeline as timeline_ops
from adledger.plans import batches

# The writer of batches that come from jobs, not streams.
JOB = "job"

HISTORY_DDL = "user_id string, event_type string, product_id string, event_timestamp timestamp, revenue double"
CELL_DDL = "row_key string, family string, qualifier string, value string, cell_ts timestamp"
REJECT_DDL = "message_id string, publish_time timestamp, payload binary, stage string, reason string"


def _read(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    rows = batches.read_batches(spark, path, ddl)
    return rows if rows is not None else spark.createDataFrame([], ddl + ", writer string, batch bigint")


def write_history(rows: DataFrame, history_path: str, batch: int, writer: str = JOB) -> str:
    """Write history rows as one batch, replacing only that batch."""
    typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in S.HISTORY_SCHEMA.fields])
    return batches.write_batch(typed, history_path, batch, writer)


def read_history(spark: SparkSession, history_path: str, with_batch: bool = False) -> DataFrame:
    rows = _read(spark, history_path, HISTORY_DDL)
    return rows if with_batch else rows.select(*S.HISTORY_COLUMNS)


def write_timeline_batch(versions: DataFrame, store_path: str, batch: int, writer: str = JOB) -> str:
    """Write cell versions as one batch; each file is sorted by row key."""
    return batches.write_batch(versions.select(*S.CELL_COLUMNS).sortWithinPartitions("row_key"), store_path, batch, writer)


def read_timeline_store(spark: SparkSession, store_path: str) -> DataFrame:
    """All cell versions with their batch, hidden ones included."""
    return _read(spark, store_path, CELL_DDL).select(*S.CELL_COLUMNS, "batch")


def _newest_cells(versions: DataFrame) -> DataFrame:
    """Each cell's newest version (greatest batch, then cell_ts), in key order.

    Range partitioning gives every file a key range of its own, so Parquet
    statistics serve key lookups.
    """
    latest = versions.groupBy("row_key", "family", "qualifier").agg(
        F.max_by(F.struct("value", "cell_ts"), F.struct("batch", "cell_ts")).alias("v")
    )
    cells = latest.select("row_key", "family", "qualifier", "v.value", "v.cell_ts")
    return cells.repartitionByRange("row_key").sortWithinPartitions("row_key")


def compact_store(spark: SparkSession, store_path: str, new_path: str, rewritable_from: int | None = None) -> str:
    """Copy the store to ``new_path`` without the versions that later batches hide.

    The old store stays complete.  Readers and writers move to the new one when
    this has returned.  A batch that may be written again needs the versions that
    it hides, so batches from ``rewritable_from`` on are copied whole; writing an
    earlier one to the new store raises an error.  Returns the compacted batch's folder.
    """
    return batches.fold_batches(spark, store_path, new_path, _newest_cells, rewritable_from)


def current_timeline(spark: SparkSession, store_path: str) -> DataFrame:
    """What a read of the store returns: one flat row per key, newest batch winning."""
    return timeline_ops.resolve_store(read_timeline_store(spark, store_path))


def write_quarantine(rejects: DataFrame, quarantine_path: str, batch: int, writer: str = JOB) -> str:
    return batches.write_batch(rejects.select(*S.REJECT_COLUMNS), quarantine_path, batch, writer)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return _read(spark, quarantine_path, REJECT_DDL).select(*S.REJECT_COLUMNS)


def rows_as_versions(rows: DataFrame, cell_ts: str) -> DataFrame:
    """Flat rows (row_key + three cell columns) as long-form cell versions."""
    return rows.select(
        "row_key",
        F.lit(S.EVENT_FAMILY).alias("family"),
        F.inline(
            F.array(*[F.struct(F.lit(q).alias("qualifier"), F.col(q).alias("value")) for q in S.CELL_QUALIFIERS])
        ),
        F.col(cell_ts).alias("cell_ts"),
    )
