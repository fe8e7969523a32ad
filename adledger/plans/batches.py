"""Parquet tables made of numbered batches that can be written again.

A batch is a partition, and each time it is written it gets a ``run`` of its own:
``writer=<name>/batch=<number>/run=<time>``.  Spark commits a run like any other
Parquet write, and a read takes the newest finished run of every batch.  So

* a batch that is written again replaces its earlier rows, even with none;
* a run that died before its end is never read;
* no file is ever overwritten or removed.

The last row of every run only says that the run is complete.  A batch number
belongs to the writer that used it first (a job's name or a stream's id), so two
writers can't replace each other's rows by accident.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# True on the row that ends a run.
END = "_end"
PLACE = ("writer", "batch", "run")
_PLACE_DDL = "writer string, batch bigint, run string"
# The writer of batches that stand for all batches up to their number.
FOLDED = "folded"


def new_run_id() -> str:
    """Unique, and later runs sort after earlier ones."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"


def _read(spark: SparkSession, table: str, folders: str = "", schema: str | None = None) -> DataFrame | None:
    """All rows in ``folders`` of the table, ends and replaced runs included; None if there are none."""
    reader = spark.read.option("basePath", table)
    if schema is not None:
        reader = reader.schema(", ".join(filter(None, [schema, f"{END} boolean", _PLACE_DDL])))
    try:
        rows = reader.parquet(table + folders)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    return rows.withColumns({name: F.col(name).cast(kind) for name, kind in (part.split() for part in _PLACE_DDL.split(", "))})


def check_numbers(spark: SparkSession, table: str, first: int, last: int, writer: str) -> None:
    """Raise ValueError if ``writer`` can't write the batches from ``first`` to ``last``."""
    places = [f"/writer=*/batch={first}" if first == last else "", f"/writer={FOLDED}"]
    ends = [rows.where(END) for rows in (_read(spark, table, place, schema="") for place in places) if rows is not None]
    if not ends:
        return
    taken = ends[0] if len(ends) == 1 else ends[0].unionByName(ends[1])
    folded = F.col("writer") == FOLDED
    clash = taken.where((folded & (F.col("batch") >= first)) | (~folded & (F.col("writer") != writer) & F.col("batch").between(first, last))).first()
    if clash and clash.writer == FOLDED:
        raise ValueError(f"batch {first} of {table} can't be written again: batches up to {clash.batch} were folded into one")
    if clash:
        raise ValueError(f"batch {clash.batch} of {table} was written by {clash.writer}; {writer} needs a number of its own")


def write_run(rows: DataFrame, table: str, batch: int, writer: str) -> str:
    """``write_batch`` for a number that is known to be the writer's own."""
    path = f"{table}/writer={writer}/batch={batch}/run={new_run_id()}"
    end = rows.sparkSession.range(0, 1, 1, 1).select(F.lit(True).alias(END))
    rows.withColumn(END, F.lit(False)).unionByName(end, allowMissingColumns=True).write.parquet(path)
    return path


def write_batch(rows: DataFrame, table: str, batch: int, writer: str) -> str:
    """Write ``rows`` as the batch's current content; returns the folder of this run.

    Raises ValueError if another writer has the number, or if the batch was folded.
    """
    check_numbers(rows.sparkSession, table, batch, batch, writer)
    return write_run(rows, table, batch, writer)


def read_run(spark: SparkSession, path: str) -> DataFrame:
    """The rows of one run."""
    return spark.read.parquet(path).where(~F.col(END)).drop(END)


def _live(spark: SparkSession, table: str, schema: str | None) -> DataFrame | None:
    rows = _read(spark, table, schema=schema)
    if rows is None:
        return None
    runs = rows.groupBy("batch", "run").agg(F.max(END).alias("complete"))
    newest = F.max(F.when(F.col("complete"), F.col("run"))).over(Window.partitionBy("batch"))
    # Only rewritten and broken-off runs are listed, so that partitions are pruned by name.
    hidden = [r.run for r in runs.withColumn("newest", newest).where(~F.col("run").eqNullSafe(F.col("newest"))).select("run").collect()]
    return rows.where(~F.col("run").isin(hidden)) if hidden else rows


def read_batches(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame | None:
    """Every batch's current rows with ``batch`` and ``writer``; None if nothing was written.

    ``schema`` (DDL of the data columns) spares Spark from inferring it.
    """
    rows = _live(spark, table, schema)
    return None if rows is None else rows.where(~F.col(END)).drop(END, "run")


def rewrite_batches(spark: SparkSession, table: str, out: str, change: Callable[[DataFrame], DataFrame]) -> None:
    """Write every batch with ``change`` applied to its rows, in one job.

    ``change`` must keep the columns ``writer`` and ``batch``.  With ``out`` equal
    to ``table`` the new runs replace the old ones; else ``out`` becomes a new table
    in which the same writers can go on.
    """
    rows = _live(spark, table, None)
    if rows is None:
        return
    changed = change(rows.where(~F.col(END)).drop(END, "run")).withColumn(END, F.lit(False))
    ends = rows.where(END).select(END, "writer", "batch")
    out_rows = changed.unionByName(ends, allowMissingColumns=True).withColumn("run", F.lit(new_run_id()))
    out_rows.write.mode("append").partitionBy(*PLACE).parquet(out)


def fold_batches(spark: SparkSession, table: str, out: str, merge: Callable[[DataFrame], DataFrame], keep_from: int | None = None) -> str:
    """Write a new table ``out`` in which ``merge`` makes one batch of all batches.

    Batches from ``keep_from`` on stay as they are and can still be written again;
    the others can't, since the rows that they once replaced are gone.  Readers and
    writers move to ``out`` when this has returned.  Returns the folded batch's folder.
    """
    rows = _live(spark, table, None)
    before = F.lit(True) if keep_from is None else F.col("batch") < keep_from
    last = None if rows is None else rows.where(F.col(END) & before).agg(F.max("batch")).first()[0]
    if last is None:
        raise ValueError(f"nothing to fold in {table}")
    if keep_from is not None:
        rows.where(~before).write.mode("append").partitionBy(*PLACE).parquet(out)
    return write_run(merge(rows.where(~F.col(END) & before).drop(END, "run", "writer")), out, last, FOLDED)
