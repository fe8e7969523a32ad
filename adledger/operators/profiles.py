"""Lookups: per-user profiles, request answering and lookup reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adledger import schemas as S
from adledger.functions import keys, time
from adledger.operators import keyscan
from adledger.operators.timeline import recent_events_per_user

_EVENT_FIELDS = ("row_key", *S.CELL_QUALIFIERS)


def _event_struct() -> F.Column:
    return F.struct(*[F.col(c) for c in _EVENT_FIELDS])


def user_profiles(rows: DataFrame, n: int = 5) -> DataFrame:
    """One profile per user: page size (at most n) and the events in key order.

    The collect runs after the per-user limit, so no group exceeds n rows.
    """
    top = recent_events_per_user(rows, n)
    return top.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("int").alias("event_count"),
        F.transform(
            F.sort_array(F.collect_list(F.struct(F.col("pos"), _event_struct().alias("e")))),
            lambda x: x["e"],
        ).alias("recent_events"),
    )


def lookup_profiles(requests: DataFrame, profiles: DataFrame, also_on: tuple[str, ...] = ()) -> DataFrame:
    """Answer every request: 400 for null or '', 404 for an unknown id, else 200.

    Ids match exactly, and so do the columns ``also_on``.  One left join on user_id; adaptive execution picks a
    broadcast when the profiles turn out small and otherwise splits the
    partition of a hot requested user.
    """
    valid = F.col("r.user_id").isNotNull() & (F.col("r.user_id") != "")
    same = valid
    for name in ("user_id", *also_on):
        same = same & (F.col(f"r.{name}") == F.col(f"p.{name}"))
    joined = requests.alias("r").join(profiles.alias("p"), same, "left")
    empty = F.array().cast(f"array<{S.EVENT_STRUCT}>")
    return joined.select(
        F.col("r.request_id").alias("request_id"),
        F.col("r.received_at").alias("received_at"),
        F.col("r.user_id").alias("user_id"),
        F.when(~valid | F.col("r.user_id").isNull(), F.lit(400))
        .when(F.col("p.user_id").isNull(), F.lit(404))
        .otherwise(F.lit(200))
        .cast("int")
        .alias("status"),
        F.coalesce(F.col("p.event_count"), F.lit(0)).cast("int").alias("event_count"),
        F.coalesce(F.col("p.recent_events"), empty).alias("recent_events"),
    )


def requested_cells(requests: DataFrame, cells: DataFrame) -> DataFrame:
    """The timeline cells of the requested users only.

    One semi-join on each cell's key user, so that only those users' cells are
    resolved.  Adaptive execution broadcasts the distinct ids if they are small.
    """
    wanted = (
        requests.where(F.col("user_id").isNotNull() & (F.col("user_id") != ""))
        .select(F.col("user_id").alias("_wanted"))
        .distinct()
    )
    return cells.join(wanted, keys.key_user("row_key") == F.col("_wanted"), "left_semi")


def render_profiles_json(profiles: DataFrame) -> DataFrame:
    """Each profile as the JSON document the lookup returns."""
    doc = F.to_json(
        F.struct(F.col("user_id"), F.col("event_count"), F.col("recent_events")),
        {"ignoreNullFields": "false"},
    )
    return profiles.select("user_id", doc.alias("profile_json"))


def rank_sorted_export(exported: DataFrame) -> DataFrame:
    """Positions for an export written range-partitioned and sorted by (user_id, row_key).

    ``exported`` carries ``_id`` from ``monotonically_increasing_id`` taken
    after the sort: the partition in its upper bits, the row's place in the
    partition in its lower 33 bits.  Everything is keyed by (partition, user):
    range partitioning already splits a hot user across partitions, so no
    task ever holds more than one partition's share of any user.

    Per (partition, user): the first row's place and the row count.  A
    window over those small rows, ordered by partition, gives each user's
    rows in earlier partitions; a row's position is that offset plus its
    place after the user's first row in its own partition.
    """
    local = exported.withColumn("_part", F.shiftright("_id", 33)).withColumn(
        "_idx", F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    )
    per_part = local.groupBy("_part", "user_id").agg(
        F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    by_user = Window.partitionBy("user_id").orderBy("_part")
    per_part = per_part.withColumn(
        "_before", F.coalesce(F.sum("_n").over(by_user.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).withColumn("events", F.sum("_n").over(Window.partitionBy("user_id")))
    ranked = local.join(per_part, ["_part", "user_id"])
    return ranked.select(
        "user_id",
        (F.col("_before") + F.col("_idx") - F.col("_first") + 1).alias("pos"),
        "row_key",
        *S.CELL_QUALIFIERS,
        "events",
    )


def request_outcome_summary(requests: DataFrame, cells: DataFrame) -> DataFrame:
    """Requests per received hour and status, with distinct requested ids.

    A status only needs to know whether the timeline has the user, so no profile
    is built.
    """
    known = requested_cells(requests, cells).select(keys.key_user("row_key").alias("user_id")).distinct()
    no_profile = {"event_count": F.lit(None).cast("int"), "recent_events": F.lit(None).cast(f"array<{S.EVENT_STRUCT}>")}
    answers = lookup_profiles(requests, known.withColumns(no_profile))
    return answers.groupBy(time.utc_hour("received_at").alias("hour"), "status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("user_id").alias("distinct_users"),
    )


def most_requested_users(requests: DataFrame, rows: DataFrame, k: int = 10) -> DataFrame:
    """The k most requested ids (ties by id bytes) and whether the timeline knows them."""
    counts = (
        requests.where(F.col("user_id").isNotNull() & (F.col("user_id") != ""))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    order = [F.col("requests").desc(), F.col("user_id").asc()]
    top = counts.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    # Semi-join the k ids against the timeline's users: only k rows probe it.
    # k rows: a broadcast bounded by k.
    known = rows.select("user_id").join(F.broadcast(ranked.select("user_id")), "user_id", "left_semi").distinct()
    return ranked.join(known.withColumn("found", F.lit(True)), "user_id", "left").select(
        "rank", "user_id", "requests", F.coalesce(F.col("found"), F.lit(False)).alias("found")
    )


def literal_profile_scan(requests: DataFrame, rows: DataFrame, limit: int = 5) -> DataFrame:
    """Replay each request as a start-key scan with no upper bound.

    For start key ``user_id#`` the answer is the first ``limit`` timeline rows
    with row_key >= start key, so short or unknown users get the next users'
    rows.  Distinct start keys are answered in one range-partitioned pass
    (``adledger.operators.keyscan``) and joined back to the requests; a hot
    requested id is one start key, and adaptive execution splits its side of
    the join.
    """
    valid = requests.where(F.col("user_id").isNotNull() & (F.col("user_id") != ""))
    req = valid.select("request_id", "user_id", F.concat(F.col("user_id"), F.lit("#")).alias("start_key"))
    answers = keyscan.scan_from_keys(req.select("start_key"), rows.select("row_key", *S.CELL_QUALIFIERS), limit)
    return req.join(answers, "start_key").select(
        "request_id",
        "user_id",
        "pos",
        "row_key",
        *S.CELL_QUALIFIERS,
        F.col("row_key").startswith(F.col("start_key")).alias("own"),
    )
