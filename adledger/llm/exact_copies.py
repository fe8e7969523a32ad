"""Exact deduplication by text digest, with frequent digests handled apart.

A text that a third of all rows share would send them all to one task.  A
Misra-Gries-type sketch names the digests that may be frequent.  Their true
counts and winners are few and broadcast, so their rows are settled where they
are read; only the other digests are shuffled.

Null texts count as empty.  Of equal texts the row with the largest doc_id
stays; a null doc_id loses to any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adledger.llm.common import free_name, saved

# At most this many digests are treated as frequent and broadcast (about 100 bytes each).
FREQUENT = 1000


def _digest(text: str):
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def frequent_winners(digests: DataFrame) -> DataFrame:
    """Exact group size and surviving doc_id of the digests that a sketch finds frequent.

    ``digests`` has doc_id and digest.  At most FREQUENT rows.
    """
    sketch = digests.agg(F.expr(f"approx_top_k(digest, {FREQUENT}, {16 * FREQUENT})").alias("top"))
    candidates = sketch.select(F.explode("top.item").alias("digest"))
    return (
        digests.join(F.broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
    )


def copy_groups(docs: DataFrame) -> DataFrame:
    """Every document with its group of equal texts.

    Returns doc_id, keep_id (the doc_id that stays), group_size, kept and
    text_sha256.  Repeated rows of one doc_id and text are reported alike.
    """
    digests = saved(docs.select("doc_id", _digest("text").alias("digest")), "text_digests")
    winners = saved(frequent_winners(digests), "frequent_texts")
    frequent = digests.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    others = digests.join(F.broadcast(winners), "digest", "left_anti").select(
        "digest", "doc_id", F.max("doc_id").over(group).alias("keep_id"), F.count("*").over(group).alias("group_size")
    )
    return frequent.unionByName(others).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256")
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each distinct text, with all its columns."""
    digest, keep, rank = (free_name(docs, n) for n in ("_digest", "_keep_id", "_rank"))
    winners = saved(frequent_winners(docs.select("doc_id", _digest("text").alias("digest"))), "frequent_texts")
    small = F.broadcast(winners.select(F.col("digest").alias(digest), F.struct("keep_id").alias(keep)))
    survivors = (
        docs.withColumn(digest, _digest("text"))
        .join(small, digest, "left")
        .where(F.col(keep).isNull() | F.col("doc_id").eqNullSafe(F.col(f"{keep}.keep_id")))
    )
    best = Window.partitionBy(digest).orderBy(F.col("doc_id").desc_nulls_last())
    return survivors.withColumn(rank, F.row_number().over(best)).where(F.col(rank) == 1).select(*(F.col(f"`{c}`") for c in docs.columns))
