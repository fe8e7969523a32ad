"""Start-key scans for many start keys at once.

For each start key s, the answer is the first ``limit`` rows whose key is
>= s in byte order, with no upper bound: the wide-column "read rows from a
start key" call.  All start keys are answered in one pass:

1. start keys and row keys are range-partitioned together and sorted;
2. each partition is scanned once, vectorised over Arrow batches: a start
   key takes the next ``limit`` rows that follow it in the partition;
3. start keys near the end of a partition complete their answer from the
   first rows of the following partitions ("heads": at most ``limit`` rows
   per partition, so that table is bounded by the partition count).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adledger import schemas as S
from adledger.session import new_run_dir

_CELLS = list(S.CELL_QUALIFIERS)
SCAN_SCHEMA = (
    "kind string, start_key string, pos int, part int, row_key string, "
    "event_type string, product_id string, revenue string"
)
_FIELDS = ["kind", "start_key", "pos", "part", "row_key", *_CELLS]


def _scan_partition(limit: int):
    """The per-partition scan.  Self-contained (helpers nested), so it ships
    to executors by value and needs only numpy and pyarrow there."""
    cell_cols = list(_CELLS)
    fields = list(_FIELDS)

    def emit(kind, start_keys, pos, part, rows, n):
        cols = {
            "kind": pa.array([kind] * n, pa.string()),
            "start_key": start_keys if start_keys is not None else pa.nulls(n, pa.string()),
            "pos": pa.array(pos, pa.int32()) if pos is not None else pa.nulls(n, pa.int32()),
            "part": pa.array(np.full(n, part, dtype=np.int32)),
        }
        for c in ["row_key", *cell_cols]:
            cols[c] = rows.column(c).combine_chunks() if rows is not None else pa.nulls(n, pa.string())
        return pa.RecordBatch.from_arrays([cols[f] for f in fields], names=fields)

    def scan(batches):
        part = TaskContext.get().partitionId()
        pending_keys = pa.array([], pa.string())
        pending_found = np.zeros(0, dtype=np.int64)
        heads = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            is_row = np.asarray(table.column("is_row").to_numpy(zero_copy_only=False)) == 1
            data_idx = np.flatnonzero(is_row)
            mark_idx = np.flatnonzero(~is_row)
            data = table.take(pa.array(data_idx, pa.int64())).select(["row_key", *cell_cols])
            n_data = len(data_idx)

            # Start keys carried over from earlier batches take this batch's first rows.
            if len(pending_found):
                for t in range(limit):
                    ok = ((limit - pending_found) > t) & (t < n_data)
                    if ok.any():
                        sel = np.flatnonzero(ok)
                        rows = data.take(pa.array(np.full(len(sel), t), pa.int64()))
                        yield emit("hit", pending_keys.take(pa.array(sel)), pending_found[sel] + t + 1, part, rows, len(sel))
                pending_found = pending_found + np.minimum(limit - pending_found, n_data)
                keep = pending_found < limit
                pending_keys = pending_keys.filter(pa.array(keep))
                pending_found = pending_found[keep]

            # Start keys of this batch take the rows that follow them.
            if len(mark_idx):
                first = np.searchsorted(data_idx, mark_idx)
                keys = table.column("k").take(pa.array(mark_idx, pa.int64())).combine_chunks()
                for t in range(limit):
                    at = first + t
                    ok = at < n_data
                    if ok.any():
                        sel = np.flatnonzero(ok)
                        rows = data.take(pa.array(at[sel], pa.int64()))
                        yield emit("hit", keys.take(pa.array(sel)), np.full(len(sel), t + 1), part, rows, len(sel))
                found = np.minimum(n_data - first, limit)
                short = found < limit
                pending_keys = pa.concat_arrays([pending_keys, keys.filter(pa.array(short))])
                pending_found = np.concatenate([pending_found, found[short]])

            # The partition's first rows, for start keys of earlier partitions.
            have = 0 if heads is None else heads.num_rows
            if have < limit and n_data:
                take = data.slice(0, limit - have)
                heads = take if heads is None else pa.concat_tables([heads, take])

        if len(pending_found):
            yield emit("pending", pending_keys, pending_found, part, None, len(pending_found))
        if heads is not None and heads.num_rows:
            yield emit("head", None, np.arange(1, heads.num_rows + 1), part, heads, heads.num_rows)

    return scan


def scan_from_keys(start_keys: DataFrame, rows: DataFrame, limit: int = 5) -> DataFrame:
    """For each distinct ``start_key``, the first ``limit`` rows with row_key >= it.

    ``rows`` has row_key and the three cell columns.  Returns start_key, pos,
    row_key and the cells; a start key gets fewer rows only where the table ends.
    """
    spark = rows.sparkSession
    starts = start_keys.select(F.col("start_key").alias("k")).distinct()
    null = F.lit(None).cast("string")
    both = starts.select("k", F.lit(0).alias("is_row"), null.alias("row_key"), *[null.alias(c) for c in _CELLS]).unionByName(
        rows.select(F.col("row_key").alias("k"), F.lit(1).alias("is_row"), "row_key", *_CELLS)
    )
    # A start key sorts before an equal row key, so that row counts as ">= start".
    # No partition count: adaptive execution may merge adjacent ranges of a
    # small input, which keeps the global order the scan relies on.
    ranged = both.repartitionByRange("k", "is_row").sortWithinPartitions("k", "is_row")
    # The scan's output is small (about ``limit`` rows per start key plus the
    # heads).  It is written once to the shared folder so that its three uses
    # below see one and the same range partitioning: boundaries sampled from a
    # shuffled input could differ between re-evaluations.
    out = new_run_dir(spark, "keyscan")
    ranged.mapInArrow(_scan_partition(limit), SCAN_SCHEMA).write.parquet(out)
    scanned = spark.read.parquet(out)

    hits = scanned.where(F.col("kind") == "hit").select("start_key", "pos", "row_key", *_CELLS)
    pending = scanned.where(F.col("kind") == "pending").select("start_key", F.col("pos").alias("found"), "part")
    # At most ``limit`` rows per partition: bounded by the partition count.
    heads = scanned.where(F.col("kind") == "head").select("part", "pos", "row_key", *_CELLS)
    heads = heads.withColumn("g", F.row_number().over(Window.orderBy("part", "pos")))
    head_parts = heads.groupBy("part").agg(F.min("g").alias("gmin"))
    parts = head_parts.unionByName(pending.select("part", F.lit(None).cast("int").alias("gmin"))).groupBy("part").agg(
        F.min("gmin").alias("gmin")
    )
    later = Window.orderBy("part").rowsBetween(1, Window.unboundedFollowing)
    next_g = parts.select("part", F.min("gmin").over(later).alias("first_g")).where(F.col("first_g").isNotNull())
    wanted = pending.join(F.broadcast(next_g), "part").select(
        "start_key",
        F.posexplode(F.sequence(F.col("found") + 1, F.lit(limit))).alias("t", "pos"),
        "first_g",
    )
    carried = wanted.withColumn("g", F.col("first_g") + F.col("t")).join(F.broadcast(heads.drop("pos", "part")), "g")
    return hits.unionByName(carried.select("start_key", F.col("pos").cast("int").alias("pos"), "row_key", *_CELLS))
