"""Ranked search for terms, with the terms dealt to successive owners.

Documents are indexed in slices: a few thousand documents with the places and
counts of every term that some item asks for.  Each owner holds the terms of one
range of weights, the rarest first.  A bundle carries an item's scores for the
documents of one slice, as sparse (place, score) lists, from owner to owner; each
adds the contributions of its terms.  The last owner keeps each bundle's best
documents, and the best of all slices are the result.

Scores are whole numbers, so the order in which they are added doesn't matter.  A
bundle that can no longer change the result isn't cut short: every document with
a term is scored.

Every document row counts by itself, also if its id repeats or is null (such ids
come last among equal scores).  Items that share an id are one item with the terms
of all its texts; a null id is an id too.  Texts without terms match nothing.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adledger.llm.common import saved

# Owners by the least weight of their terms: terms in about 0.1%, 4% and more of all documents.
OWNERS = (6000, 3000, 0)
# About as many items share one task's scores.
ITEMS_TOGETHER = 256
# Terms are looked up in this many cells before they are indexed; a full table only saves less.
CELLS = 1 << 20

# Terms are runs of ASCII letters, digits and anything beyond ASCII; all other bytes become blanks.
_BLANKS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))

INDEX = "slice long, term binary, members array<long>, counts array<long>"
BUNDLE = "slice long, together int, item string, places array<int>, scores array<long>"


def terms(text: str | None) -> list[bytes]:
    """A text's terms in order, A-Z lower-cased, as UTF-8."""
    return (text or "").encode("utf-8", "replace").lower().translate(_BLANKS).split()


def _cell(term: bytes) -> int:
    return zlib.crc32(term) % CELLS


@F.pandas_udf(T.ArrayType(T.BinaryType()))
def _distinct_terms(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: sorted(set(terms(text))))


def index_documents(docs: DataFrame, asked: bytes) -> DataFrame:
    """Slices of documents, inverted: ``asked`` marks the cells of the terms to index.

    A row with a term lists the places in the slice of the documents that have it
    and how often each has it.  One row per slice, with a null term, lists the ids
    of its documents, ascending, and their numbers of terms.
    """

    def invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            texts = batch.column("text")
            members, lengths, places, counts = [], [], defaultdict(list), defaultdict(list)
            for row in sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i])):
                found = terms(texts[row].as_py())
                if not found:
                    continue
                for term, count in Counter(found).items():
                    if asked[_cell(term)]:
                        places[term].append(len(members))
                        counts[term].append(count)
                members.append(ids[row])
                lengths.append(len(found))
            if members:
                rows = {
                    "slice": [batch.column("slice")[0].as_py()] * (len(places) + 1),
                    "term": [None, *places],
                    "members": [members, *places.values()],
                    "counts": [lengths, *counts.values()],
                }
                yield pa.RecordBatch.from_pydict(rows, pa.schema([("slice", pa.int64()), ("term", pa.binary()), ("members", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))]))

    # The number of a batch's first row names its slice.
    numbered = docs.select(F.monotonically_increasing_id().alias("slice"), "doc_id", "text")
    return numbered.mapInArrow(invert, INDEX)


def _owner(n_docs: int, n_terms: int, best: int | None):
    """What one owner does with a slice: add its terms to the bundles; the last keeps the ``best``."""

    def add(bundles: pd.DataFrame, postings: pd.DataFrame) -> pd.DataFrame:
        slice_row = postings[postings.term.isna()].iloc[0]
        ids, lengths = slice_row.members, np.asarray(slice_row.counts, np.int64)
        scale = 20 * (100 - 50 + 50 * lengths * n_docs // n_terms)
        scores: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(lengths), np.int64))
        for item, places, values in zip(bundles["item"], bundles.places, bundles.scores):
            scores[item][places] = values
        for term, places, counts, weight, items in zip(postings.term, postings.members, postings.counts, postings.weight, postings["items"]):
            if term is not None:
                places, counts = np.asarray(places, np.int64), np.asarray(counts, np.int64)
                gain = int(weight) * (1_000_000_000 * counts // (1000 * counts + scale[places]))
                for item in items:
                    scores[item][places] += gain
        if best is None:
            rows = [(slice_row.slice, slice_row.together, item, np.flatnonzero(s).astype(np.int32), s[s > 0]) for item, s in scores.items()]
            return pd.DataFrame(rows, columns=["slice", "together", "item", "places", "scores"])
        chosen = [(item, np.argsort(-s, kind="stable")[:best], s) for item, s in scores.items()]
        rows = [(item, ids[place], s[place]) for item, places, s in chosen for place in places if s[place] > 0]
        out = pd.DataFrame(rows, columns=["item", "doc_id", "score"])
        return out.astype({"doc_id": "Int64", "score": "int64"})

    return add


def ranked_documents(items: DataFrame, docs: DataFrame, best: int = 50) -> DataFrame:
    """Each item's ``best`` documents: item_id, rank (from 1), doc_id, score.

    ``items`` has item_id and text, ``docs`` doc_id and text.  With df of all N
    documents holding a term, its weight is floor(1000 ln((2N+2) / (2df+1))); the
    gain from its tf occurrences levels off, sooner in short documents.  Equal
    scores rank by ascending doc_id; documents that score 0 aren't listed.
    """
    spark = docs.sparkSession
    # Texts stand for ids, so that a null id needs no special case.
    item = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    wanted = saved(items.select(item.alias("item"), F.explode(_distinct_terms("text")).alias("term")).distinct(), "search_terms")
    asked = np.zeros(CELLS, np.uint8)
    asked[[r.cell for r in wanted.select((F.crc32("term") % CELLS).alias("cell")).distinct().collect()]] = 1

    index = saved(index_documents(docs, asked.tobytes()), "search_index")
    slices, postings = index.where("term IS NULL"), index.where("term IS NOT NULL")
    size = slices.agg(F.sum(F.size("members")).alias("docs"), F.sum(F.expr("aggregate(counts, 0L, (a, n) -> a + n)")).alias("terms")).first()
    n_docs, n_terms = size.docs or 0, size.terms or 1

    frequency = postings.groupBy("term").agg(F.sum(F.size("members")).alias("df"))
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2.0 * F.col("df") + 1))).cast("long")
    groups = 1 + wanted.select("item").distinct().count() // ITEMS_TOGETHER
    together = F.pmod(F.xxhash64("item"), F.lit(groups)).cast("int")
    asking = wanted.withColumn("together", together).groupBy("term", "together").agg(F.collect_list("item").alias("items"))
    routes = saved(asking.join(frequency.select("term", weight.alias("weight")), "term"), "search_routes")

    everywhere = slices.withColumn("together", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    everywhere = everywhere.withColumns({"weight": F.lit(None).cast("long"), "items": F.lit(None).cast("array<string>")})
    bundles, above = spark.createDataFrame([], BUNDLE), None
    for least in OWNERS:
        owned = routes.where((F.col("weight") >= least) & (F.col("weight") < above if above else F.lit(True)))
        visited = postings.join(owned, "term").unionByName(everywhere)
        last = least == OWNERS[-1]
        step = _owner(n_docs, n_terms, best if last else None)
        by_slice = bundles.groupBy("slice", "together").cogroup(visited.groupBy("slice", "together"))
        bundles, above = by_slice.applyInPandas(step, "item string, doc_id long, score long" if last else BUNDLE), least

    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = bundles.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    item_id = F.nullif("item", F.lit("")).cast(items.schema["item_id"].dataType)
    return ranked.select(item_id.alias("item_id"), "rank", "doc_id", "score")
