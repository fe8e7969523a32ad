"""The timeline store's read side: version resolution and key-ordered lookups.

The store holds one row per cell version (row_key, family, qualifier, value,
cell_ts).  A read resolves each cell to its newest version; rows are ordered by
row_key bytes, and because the key ends in inverted milliseconds, ascending
order within a user is newest first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adledger import schemas as S
from adledger.functions import keys, time


def latest_versions(cells: DataFrame) -> DataFrame:
    """The newest version (greatest cell_ts) of every (row_key, family, qualifier)."""
    return cells.groupBy("row_key", "family", "qualifier").agg(
        F.max_by("value", "cell_ts").alias("value"),
        F.max("cell_ts").alias("cell_ts"),
    ).select(*S.CELL_COLUMNS)


def _newest(qualifier: str) -> F.Column:
    return F.expr(
        f"max_by(value, struct(cell_ts, family)) FILTER (WHERE qualifier = '{qualifier}')"
    ).alias(qualifier)


def flatten_cells(cells: DataFrame) -> DataFrame:
    """One flat record per row key with the newest value of each qualifier.

    The family name is dropped; if a qualifier occurs in several families the
    newest cell wins, then the greatest family.  A single shuffle on row_key
    with partial aggregation; the key spreads a hot user over many tasks.
    """
    return (
        cells.groupBy("row_key")
        .agg(*[_newest(q) for q in S.CELL_QUALIFIERS])
        .select("row_key", keys.key_user("row_key").alias("user_id"), *S.CELL_QUALIFIERS)
    )


def with_position(df: DataFrame, order_col: str = "row_key") -> DataFrame:
    """Number a small, already limited result 1..n by ``order_col``."""
    return df.withColumn("pos", F.row_number().over(Window.orderBy(order_col)).cast("int"))


def scan_from_key(rows: DataFrame, start_key: str, limit: int = 5) -> DataFrame:
    """The first ``limit`` rows with row_key >= start_key, with no upper bound.

    Other users' rows follow when the prefix has fewer rows.  The comparison
    reaches the Parquet scan; the limit plans as a per-partition top-k.
    """
    top = rows.where(F.col("row_key") >= F.lit(start_key)).orderBy("row_key").limit(limit)
    return with_position(top).select("pos", "row_key", "user_id", *S.CELL_QUALIFIERS)


def recent_events(cells: DataFrame, user_id: str, n: int = 5) -> DataFrame:
    """The ``n`` newest events of exactly ``user_id`` (no trimming or case folding).

    The key prefix ``user_id#`` is pushed to the scan, so sorted storage lets
    Parquet statistics skip every row group of other users.
    """
    mine = cells.where(F.col("row_key").startswith(user_id + "#"))
    rows = flatten_cells(mine).where(F.col("user_id") == F.lit(user_id))
    top = rows.orderBy("row_key").limit(n)
    return with_position(top).select("pos", "row_key", *S.CELL_QUALIFIERS)


def recent_events_per_user(rows: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest rows of every user in one job.

    ``row_number() <= n`` plans as a window group limit: each task keeps at
    most ``n`` rows per user before the shuffle on user_id, so a hot user
    costs no more than any other.
    """
    w = Window.partitionBy("user_id").orderBy("row_key")
    ranked = rows.withColumn("pos", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("pos") <= n).select("user_id", "pos", "row_key", *S.CELL_QUALIFIERS)


def anomalous_timeline_keys(cells: DataFrame) -> DataFrame:
    """Keys of unusual form: no user, non-canonical user text, negative or far times.

    'far_time' means the key's event time lies before 2000-01-01 or from
    2100-01-01 on.
    """
    k = cells.select("row_key").distinct()
    user = keys.key_user("row_key")
    num = keys.key_number("row_key")
    # The number text as an integer of any size (38 digits); null if it is not one.
    n = F.when(num.rlike(r"^-?[0-9]+\z"), num.try_cast("decimal(38,0)"))
    event_ms = F.lit(S.MAX_TIMESTAMP_MS).cast("decimal(38,0)") - n
    y2000_ms, y2100_ms = 946684800000, 4102444800000
    reasons = F.array_compact(
        F.array(
            F.when(user == "None", F.lit("no_user")),
            F.when((user != "None") & ~user.rlike(r"^user_[0-9]+\z"), F.lit("non_canonical_user")),
            F.when(num.startswith("-"), F.lit("negative_time")),
            F.when(
                n.isNotNull() & ((event_ms < y2000_ms) | (event_ms >= y2100_ms)),
                F.lit("far_time"),
            ),
        )
    )
    return (
        k.select("row_key", user.alias("user_id"), F.sort_array(reasons).alias("reasons"))
        .where(F.size("reasons") > 0)
    )


def resolve_store(cells: DataFrame) -> DataFrame:
    """Flat current rows of a store whose versions carry a ``batch`` column.

    Later batches hide earlier ones; within a batch the newest cell wins.
    The snapshot the store started from has batch null, which sorts lowest.
    """
    def newest(q: str) -> F.Column:
        return F.expr(
            f"max_by(value, struct(batch, cell_ts, family)) FILTER (WHERE qualifier = '{q}')"
        ).alias(q)

    return (
        cells.groupBy("row_key")
        .agg(*[newest(q) for q in S.CELL_QUALIFIERS], F.max("batch").alias("batch"))
        .select("row_key", keys.key_user("row_key").alias("user_id"), *S.CELL_QUALIFIERS, "batch")
    )


def version_debt(cells: DataFrame) -> DataFrame:
    """Superseded cell versions per UTC write day: what a compaction would drop.

    Per day of cell_ts: versions written, how many of them are already
    hidden by a newer version of the same cell, and the distinct keys
    written.  One shuffle on the cell, then a small per-day aggregation.
    """
    newest = F.max("cell_ts").over(Window.partitionBy("row_key", "family", "qualifier"))
    marked = cells.withColumn("hidden", F.col("cell_ts") < newest).withColumn("day", time.utc_date("cell_ts"))
    per_key_day = marked.groupBy("day", "row_key").agg(
        F.count(F.lit(1)).alias("versions"), F.count(F.when(F.col("hidden"), 1)).alias("hidden")
    )
    return per_key_day.groupBy("day").agg(
        F.sum("versions").alias("versions"),
        F.sum("hidden").alias("hidden_versions"),
        F.count(F.lit(1)).alias("keys_written"),
    )
