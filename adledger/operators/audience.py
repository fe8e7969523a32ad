"""Reports on how a product's audience behaves, over the history table.

Text is compared exactly, a null product is a product of its own, and rows
without a user are left out.  A user's rows are reduced before they meet in a
shuffle, so a user with a large share of all rows costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adledger.functions import time


def _hour(micros: str) -> F.Column:
    return F.floor(F.col(micros) / 3_600_000_000)


def _rows_of(event_type: str) -> F.Column:
    return F.count(F.when(F.col("event_type") == event_type, 1))


def reach_by_frequency(history: DataFrame) -> DataFrame:
    """How many users saw each product's ads exactly so often, and how they responded.

    ``users_or_more`` counts those who saw them at least so often: the users whom
    a cap just below this frequency would spare something.
    """
    per_user = history.where("user_id IS NOT NULL").groupBy("user_id", "product_id").agg(
        _rows_of("impression").alias("frequency"), _rows_of("click").alias("clicks"), _rows_of("conversion").alias("conversions")
    )
    reached = per_user.where("frequency > 0").groupBy("product_id", "frequency").agg(
        F.count(F.lit(1)).alias("users"), F.sum("clicks").alias("clicks"), F.sum("conversions").alias("conversions")
    )
    # One row per product and frequency: a product seen n times has at most about sqrt(2n) of them.
    and_more = Window.partitionBy("product_id").orderBy(F.desc("frequency"))
    return reached.select(
        "product_id",
        "frequency",
        "users",
        F.sum("users").over(and_more).alias("users_or_more"),
        "clicks",
        "conversions",
        (F.col("clicks") / (F.col("users") * F.col("frequency"))).alias("ctr"),
    )


def weekly_retention(history: DataFrame) -> DataFrame:
    """Share of each week's new users who are active again in later weeks.

    Weeks start on Monday, 00:00 UTC.  A user's weeks are gathered as a set, whose
    first is the user's cohort; repeated rows change nothing.
    """
    day = time.utc_date("event_timestamp")
    seen = history.where("user_id IS NOT NULL AND event_timestamp IS NOT NULL").select("user_id", F.date_sub(day, F.weekday(day)).alias("week"))
    users = seen.groupBy("user_id").agg(F.collect_set("week").alias("weeks"))
    active = users.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    counts = active.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active_users"))
    # Everyone is active in the cohort's own week.
    cohort_users = F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_users", cohort_users).select(
        "cohort_week",
        (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        "cohort_users",
        "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("share"),
    )


def _medians(values: DataFrame, place: list[str]) -> DataFrame:
    """The exact median of ``value`` (whole numbers) for each ``place``, without a group in one task.

    Values are counted in blocks of 2**26; only the blocks that hold the middle
    are ordered.  Two middle values give their mean.
    """
    block = F.shiftright("value", 26)
    group = Window.partitionBy(*place)
    counts = values.groupBy(*place, block.alias("block")).agg(F.count(F.lit(1)).alias("n"))
    upto = counts.withColumn("before", F.sum("n").over(group.orderBy("block")) - F.col("n")).withColumn("total", F.sum("n").over(group))
    low, high = F.expr("(total + 1) div 2"), F.expr("total div 2 + 1")
    middle = upto.where((F.col("before") < high) & (F.col("before") + F.col("n") >= low))
    same = [F.col(f"v.{c}").eqNullSafe(F.col(f"m.{c}")) for c in (*place, "block")]
    near = values.withColumn("block", block).alias("v").join(middle.alias("m"), same).select("v.*", "before", "total")
    rank = F.col("before") + F.row_number().over(Window.partitionBy(*place, "block").orderBy("value"))
    return near.withColumn("rank", rank).where(F.col("rank").between(low, high)).groupBy(*place).agg(F.avg("value").alias("median"))


def conversion_funnel(history: DataFrame) -> DataFrame:
    """Per product: users who saw its ad, then clicked, then converted, and the median time between.

    A user's click counts from the first impression on, and the conversion from that
    click on; events at the same instant count as being in this order.

    Events are first reduced per user, product and hour to the first click and
    conversion, with and without the steps before them in that hour.  Only these
    hours meet per user, which keeps a busy user's events out of any one task.
    """
    step = F.expr("CASE event_type WHEN 'impression' THEN 1 WHEN 'click' THEN 2 WHEN 'conversion' THEN 3 END")
    events = history.select("user_id", "product_id", F.unix_micros("event_timestamp").alias("at"), step.alias("step"))
    events = events.where("user_id IS NOT NULL AND at IS NOT NULL AND step IS NOT NULL").withColumn("hour", _hour("at"))
    so_far = Window.partitionBy("user_id", "product_id", "hour").orderBy("at", "step")

    def earlier(condition: str) -> F.Column:
        return F.coalesce(F.max(F.expr(condition)).over(so_far), F.lit(False))

    marked = events.withColumn("led", F.expr("step = 2") & earlier("step = 1")).withColumns(
        {"clicked": earlier("step = 2"), "led_before": earlier("led")}
    )
    firsts = {
        "impression": "step = 1",
        "click": "step = 2",
        "led_click": "led",
        "conversion": "step = 3",
        "conversion_after_click": "step = 3 AND clicked",
        "conversion_after_led_click": "step = 3 AND led_before",
    }
    hours = marked.groupBy("user_id", "product_id", "hour").agg(*[F.min(F.when(F.expr(c), F.col("at"))).alias(n) for n, c in firsts.items()])
    whole = Window.partitionBy("user_id", "product_id")
    t1, t2 = _hour("t1"), _hour("t2")
    hour = F.col("hour")
    in_click_hour = F.when(t1 == t2, F.col("conversion_after_led_click")).otherwise(F.col("conversion_after_click"))
    users = (
        hours.withColumn("t1", F.min("impression").over(whole))
        .withColumn("t2", F.min(F.when(hour == t1, F.col("led_click")).when(hour > t1, F.col("click"))).over(whole))
        .withColumn("t3", F.min(F.when(hour == t2, in_click_hour).when(hour > t2, F.col("conversion"))).over(whole))
        # One row of each user and product: the hour of the first impression.
        .where(hour == t1)
    )
    counts = users.groupBy("product_id").agg(*[F.count(t).alias(n) for t, n in (("t1", "saw"), ("t2", "clicked"), ("t3", "converted"))])
    waits = users.select("product_id", F.expr("inline(array(struct(2 AS step, t2 - t1 AS value), struct(3 AS step, t3 - t2 AS value)))"))
    medians = _medians(waits.where("value IS NOT NULL"), ["product_id", "step"]).groupBy("product_id").agg(
        *[F.max(F.when(F.col("step") == n, F.col("median") / 1e6)).alias(name) for n, name in ((2, "median_to_click"), (3, "median_to_conversion"))]
    )
    both = counts.alias("c").join(medians.alias("m"), F.col("c.product_id").eqNullSafe(F.col("m.product_id")), "left")
    return both.select("c.*", "median_to_click", "median_to_conversion")
