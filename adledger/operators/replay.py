"""What lookups were shown: the timeline as it stood when each request came.

A row of the timeline exists from its first cell on, so the newest events at some
moment are the smallest row keys written until then.  Requests and rows are put in
order of time, and five running minimums carry the five smallest keys along: what
a smaller key displaces from one minimum moves on to the next.

A busy user is cut into hours.  Each hour with requests starts from the smallest
keys of all earlier hours, which are found from at most five keys an hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from adledger import schemas as S
from adledger.functions import keys, time
from adledger.operators import ingest
from adledger.operators.profiles import lookup_profiles, requested_cells


def written_cells(snapshot: DataFrame, decoded: DataFrame) -> DataFrame:
    """All cell versions of an exported store and of the deliveries written to it since.

    ``version`` orders those of a cell: by cell_ts, then deliveries over the export,
    then as deliveries of one key win over each other.
    """
    new = ingest.timeline_cells(decoded, F.col("publish_time").alias("cell_ts"), F.expr(ingest.WINNER_ORDER).alias("event"))
    return snapshot.unionByName(new, allowMissingColumns=True).select(*S.CELL_COLUMNS, F.struct("cell_ts", "event", "family").alias("version"))


def _smallest_before(rows: DataFrame, order: WindowSpec, n: int) -> DataFrame:
    """Add ``smallest``: the up to ``n`` smallest row keys of the rows before each row, in order."""
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_moves_0", F.col("row_key"))
    for i in range(n):
        moves, low = F.col(f"_moves_{i}"), F.col(f"_low_{i}")
        displaced = F.when(moves.isNotNull() & low.isNotNull(), F.greatest(moves, low))
        rows = rows.withColumn(f"_low_{i}", F.min(moves).over(before)).withColumn(f"_moves_{i + 1}", displaced)
    lows = [f"_low_{i}" for i in range(n)]
    return rows.withColumn("smallest", F.array_compact(F.array(*lows))).drop(*lows, *[f"_moves_{i}" for i in range(n + 1)])


def newest_keys_at(moments: DataFrame, cells: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest row keys of a user at each moment (distinct user_id and received_at).

    Returns user_id, received_at, pos and row_key; nothing for users without rows then.
    """
    born = cells.groupBy("row_key").agg(F.min("cell_ts").alias("at")).where("at IS NOT NULL")
    rows = born.select(keys.key_user("row_key").alias("user_id"), time.utc_hour("at").alias("hour"), "at", "row_key", F.lit(0).alias("kind"))
    asked = moments.select("user_id", time.utc_hour("received_at").alias("hour"), F.col("received_at").alias("at"), F.lit(1).alias("kind"))
    asked_hours = asked.select("user_id", "hour").distinct()

    per_hour = F.row_number().over(Window.partitionBy("user_id", "hour").orderBy("row_key"))
    best = rows.withColumn("pos", per_hour).where(F.col("pos") <= n).select("user_id", "hour", "pos", "row_key")
    starts = best.unionByName(asked_hours.withColumn("pos", F.lit(0)), allowMissingColumns=True)
    starts = _smallest_before(starts, Window.partitionBy("user_id").orderBy("hour", "pos"), n).where("pos = 0")
    carried = starts.select("user_id", "hour", F.explode("smallest").alias("row_key"), F.lit(-1).alias("kind"))

    in_hour = rows.join(asked_hours, ["user_id", "hour"], "left_semi").unionByName(asked, allowMissingColumns=True)
    # Carried keys have no time, which puts them first.
    in_hour = in_hour.unionByName(carried, allowMissingColumns=True)
    seen = _smallest_before(in_hour, Window.partitionBy("user_id", "hour").orderBy(F.col("at").asc_nulls_first(), "kind"), n).where("kind = 1")
    return seen.select("user_id", F.col("at").alias("received_at"), F.posexplode("smallest").alias("pos", "row_key"))


def replay_lookups(requests: DataFrame, cells: DataFrame, n: int = 5) -> DataFrame:
    """Answer every request from the cell versions that were written by then.

    ``cells`` are ``written_cells``.  Statuses and columns are those of
    ``lookup_profiles``; a request without a time finds nobody.  Requests for one user
    at one moment are answered once.
    """
    wanted = requested_cells(requests, cells)
    moments = requests.where("user_id <> '' AND received_at IS NOT NULL").select("user_id", "received_at").distinct()
    shown = newest_keys_at(moments, wanted, n)
    versions = shown.join(wanted, "row_key").where("cell_ts <= received_at")
    newest = [F.expr(f"max_by(value, version) FILTER (WHERE qualifier = '{q}')").alias(q) for q in S.CELL_QUALIFIERS]
    events = versions.groupBy("user_id", "received_at", "pos", "row_key").agg(*newest)
    # At most n rows for each moment.
    in_order = F.sort_array(F.collect_list(F.struct("pos", F.struct("row_key", *S.CELL_QUALIFIERS).alias("event"))))
    profiles = events.groupBy("user_id", "received_at").agg(
        F.count(F.lit(1)).cast("int").alias("event_count"), F.transform(in_order, lambda e: e["event"]).alias("recent_events")
    )
    return lookup_profiles(requests, profiles, also_on=("received_at",))
