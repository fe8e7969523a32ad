"""Mix sources to target weights by Pareto order sampling.

Each source gets a target number of words.  Its documents are taken as often
in full as the target allows (whole copies, certain for every document); the
remainder is a sample.  A document's odds of inclusion grow with its length, so
that long coherent texts are preferred to scraps.  Its rank is its random odds
divided by those odds, and the sample takes ranks in order until the words are
used up, so its size is fixed although membership is random.

Randomness comes from a hash of doc_id and text: reruns agree, and documents
without an id still differ.  Rows that repeat both are taken all or none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adledger.llm.common import free_name, saved, word_count

# Documents near the cut of a source that are fitted one by one.
ZONE = 400
# A document longer than this share of a source's sample comes after all shorter ones: where it
# doesn't fit any more, it would leave a large gap.
LARGE = 1 / 8


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), cap: float = 3) -> DataFrame:
    """Target words of each source.  ``sizes`` has source and source_size.

    Sources in code point order (null last) take the weights in turn.  They
    share the corpus's total by weight; none gets more than ``cap`` times its
    own size, and what it can't use goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weighted = sizes.withColumn("weight", F.array(*(F.lit(float(w)) for w in weights))[(F.row_number().over(order) - 1) % len(weights)])
    # The level t solves sum(min(weight * t, limit)) = total.  In order of limit / weight, a source
    # is at its limit if the level left by those before it would exceed the limit.
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    level = (F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    capped = (
        weighted.withColumn("limit", F.col("source_size") * F.lit(float(cap)))
        .withColumn("level", level)
        .withColumn("free_level", F.when(F.col("limit") > F.col("weight") * F.col("level"), F.col("level")))
    )
    # The first source below its limit has the right level; those after it count it as full.
    shared = F.max("free_level").over(whole)
    return capped.select("source", "source_size", F.least("limit", F.coalesce(F.col("weight") * shared, "limit")).alias("target"))


def draw(seed: int = 0) -> Column:
    """A random number strictly between 0 and 1 for each doc_id and text."""
    return (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)).cast("double") + 0.5) / float(1 << 52)


def _place() -> Column:
    """Place of a document in its source's sample, from 0 to 2, in order of Pareto rank.

    Rank r stands at r / (1 + r).  The cut is near rank 1, where places are spread
    evenly whatever the odds; those of large documents start at 1.  A source of up to
    ZONE documents needs no such order: all that follow its cut are tried singly.
    """
    large = (F.col("buckets") > 4) & (F.col("size") > LARGE * F.col("rest"))
    odds = F.col("mean_odds") * F.greatest("size", F.lit(1)) / F.col("mean_size")
    rank = F.col("draw") / (1 - F.col("draw")) / odds
    return rank / (1 + rank) + large.cast("int")


def _bucket() -> Column:
    return F.floor(_place() * F.col("buckets"))


def plan_mix(sized: DataFrame, weights: tuple[float, ...] = (1, 2, 3), cap: float = 3) -> DataFrame:
    """Per source: target, whole copies, mean odds and the cut of its sample.

    ``sized`` has source, size and draw.  Documents are counted in rank
    buckets of about ZONE / 4; only those of the buckets around the cut are
    looked at singly and taken in order of rank while they fit.
    """
    by_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    targets = source_targets(by_source.drop("n_docs"), weights, cap)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    sources = (
        targets.withColumnRenamed("source", "s")
        .join(by_source.select(F.col("source").alias("n_source"), "n_docs"), F.col("s").eqNullSafe(F.col("n_source")))
        .withColumn("copies", F.floor(ratio))
        .withColumn("chance", F.least(F.greatest(ratio - F.col("copies"), F.lit(1e-9)), F.lit(1 - 1e-9)))
        .withColumn("mean_odds", F.col("chance") / (1 - F.col("chance")))
        .withColumn("mean_size", F.greatest(F.col("source_size") / F.col("n_docs"), F.lit(1.0)))
        .withColumn("rest", F.greatest(F.col("target") - F.col("copies") * F.col("source_size"), F.lit(0.0)))
        .withColumn("buckets", F.least(F.ceil(F.col("n_docs") * 4 / ZONE), F.lit(1 << 20)))
        .select(F.col("s").alias("source"), "source_size", "target", "copies", "mean_odds", "mean_size", "rest", "buckets")
    )
    sources = saved(sources, "mix_sources")
    # Whole copies alone reach the target of a source without a rest.
    sampled = with_source(sized.select("source", "size", "draw"), sources.where("rest > 0"))
    ranked = sampled.withColumn("bucket", _bucket())
    counts = ranked.groupBy("source", "bucket").agg(F.sum("size").alias("words"), F.count("*").alias("docs"), F.first("rest").alias("rest"))
    so_far = Window.partitionBy("source").orderBy("bucket")
    filled = counts.withColumn("upto", F.sum("words").over(so_far)).withColumn("before", F.col("upto") - F.col("words"))
    late = filled.where("upto > rest").withColumn("docs_before", F.sum("docs").over(so_far) - F.col("docs"))
    zone = late.where(F.col("docs_before") < ZONE).groupBy("source").agg(
        F.min("bucket").alias("cut"), F.max("bucket").alias("last"), F.max(F.col("rest") - F.col("before")).alias("room")
    )
    zone = saved(
        sources.alias("a").join(zone.alias("b"), F.col("a.source").eqNullSafe(F.col("b.source")), "left").select("a.*", "cut", "last", "room"), "mix_zone"
    )
    near = with_source(sized.select("source", "size", "draw"), zone).withColumn("place", _place())
    near = near.where(_bucket().between(F.col("cut"), F.col("last"))).groupBy("source", "place").agg(F.sum("size").alias("size"), F.first("room").alias("room"))
    fitted = near.groupBy("source").agg(F.array_sort(F.collect_list(F.struct("place", "size"))).alias("near"), F.first("room").alias("room"))
    start = F.struct(F.col("room").cast("double").alias("left"), F.array().cast("array<double>").alias("taken"))
    fill = F.aggregate(
        "near",
        start,
        lambda acc, d: F.when(
            d["size"] <= acc["left"], F.struct((acc["left"] - d["size"]).alias("left"), F.array_append(acc["taken"], d["place"]).alias("taken"))
        ).otherwise(acc),
    )
    fitted = fitted.select("source", fill["taken"].alias("extra"))
    plan = zone.alias("a").join(fitted.alias("b"), F.col("a.source").eqNullSafe(F.col("b.source")), "left")
    return saved(plan.select("a.*", "extra"), "mix_plan")


def with_source(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Join each document with its source's row; null is a source like any other.

    Adaptive execution broadcasts the sources if they are few, and else splits a
    large source's documents over several tasks.
    """
    right = sources.withColumnRenamed("source", "_of_source")
    return docs.join(right, docs["source"].eqNullSafe(right["_of_source"])).drop("_of_source")


def copies_taken() -> Column:
    """How often a document (size, draw) joined with its source's plan is taken."""
    # Without a cut the rest takes every document of the source.
    before = _bucket() < F.col("cut")
    sampled = (F.col("rest") > 0) & (F.col("cut").isNull() | before | F.coalesce(F.array_contains("extra", _place()), F.lit(False)))
    return F.col("copies") + sampled.cast("long")


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    return saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), draw(seed).alias("draw")), "document_sizes")


def mix_report(docs: DataFrame, seed: int = 0, **settings) -> DataFrame:
    """What the mix takes of every document: doc_id, size, source_size, target, taken."""
    sized = _sized(docs, seed)
    return with_source(sized, plan_mix(sized, **settings)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies_taken()).alias("taken")
    )


def mixed_documents(docs: DataFrame, seed: int = 0, **settings) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken."""
    plan = plan_mix(_sized(docs, seed), **settings)
    packed = free_name(docs, "_row")
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias(packed)
    rows = docs.select(whole, "source", word_count(F.col("text")).alias("size"), draw(seed).alias("draw"))
    taken = with_source(rows, plan).select(packed, F.explode(F.array_repeat(F.lit(1), copies_taken().cast("int"))))
    return taken.select(f"{packed}.*")
