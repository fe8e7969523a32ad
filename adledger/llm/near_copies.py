"""Groups of near copies: an exact Jaccard join on word shingles.

Shingles are hashed into groups.  How many of a document's shingles fall into
each group is its count vector, a point whose coordinates bound any overlap:
two documents share at most the sum of the coordinate-wise minima.  An R-tree
over these points finds the pairs that the bound allows, and those are verified
on the shingles themselves.

One tree over a whole corpus neither fits a machine nor prunes well, so the
groups also deal the work out.  Two documents above the threshold differ in a
limited number of shingles; with more groups than that, at least one group is
the same in both.  Documents meet where they share a whole group, which a
common passage alone hardly ever causes.

Pairs are needed only to connect groups of copies.  So each document is first
compared with a few pivots of the places where it meets others; the trees then
search only for pairs between documents that are not connected yet: first for
just enough of them to connect each place, then for all that are left.  Work
stays near linear in the size of a group of copies, and no link between
different groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.llm.common import free_name, saved
from adledger.llm.shingles import mix, shingle_set

# Coordinates of a count vector.
GROUPS = 128
# Size classes grow by this factor.  Similar documents are in one class or in neighbouring ones.
CLASS_GROWTH = 1.6
# Orders in which pivots are chosen; each document meets at least this many.
PIVOT_ORDERS = 4
# Texts whose keys a task has sent already, so that copies are sent once per task.
REMEMBERED = 1_000_000
# Bits of the filter that spares other documents the trip (8 MB, whatever the corpus size).
FILTER_BITS = 1 << 26
# Documents of one meeting place that are searched in one task.
TILE = 4096
# Groups whose parities go with a document into the search (512 bytes, whatever its length).
MARKS = 4096


def node_of(shingles: np.ndarray) -> int:
    """One number for a set: equal sets are one node of the graph of links."""
    return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def size_class(size: int) -> int:
    return int(np.log(size) / np.log(CLASS_GROWTH) + 1e-9)


def group_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set's fullest groups, such that sets above the threshold share a key.

    Two linked sets of sizes a and b differ in at most (a + b)(1 - t)/(1 + t)
    shingles, each of which changes one group.  Groups are ranked by content,
    fullest first, so unchanged groups have the same order in both sets.  If a
    set names one group more than can differ, it names the first unchanged
    one.  Full groups are rarely equal by chance or through a shared passage.
    """
    n = len(shingles)
    largest = 100 * n // percent
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles))))
    keys = [np.zeros(0, np.uint64)]
    for c in range(size_class(n), size_class(largest) + 1):
        most = int(CLASS_GROWTH ** (c + 1) + 1)
        differences = (n + min(largest, most)) * (100 - percent) // (100 + percent)
        if not differences:
            continue  # only equal sets are linked, and those are one node already
        groups = int(1.25 * (2 * most * (100 - percent) // (100 + percent) + 1)) + 2
        edges = np.searchsorted(shingles, (np.arange(1, groups, dtype=np.float64) / groups * 2.0**64).astype(np.uint64))
        edges = np.concatenate(([0], edges, [n]))
        key = mix((total[edges[1:]] - total[edges[:-1]]) ^ mix(np.arange(groups, dtype=np.uint64) + np.uint64(c << 32)))
        keys.append(key[np.lexsort((key, np.diff(edges)))[-differences - 1 :]])
    return np.concatenate(keys).view(np.int64)


def count_vector(shingles: np.ndarray) -> np.ndarray:
    return np.bincount((mix(shingles) >> np.uint64(57)).astype(np.int64), minlength=GROUPS).astype(np.int32)


def parities(shingles: np.ndarray, groups: int | None = None) -> bytes:
    """Whether each of many fine groups holds an odd number of shingles, one bit a group.

    Wherever two sets' bits differ, so do their counts: the number of such
    bits is a lower bound of the shingles that only one set has.
    """
    groups = groups or 1 << max(10, (2 * len(shingles) - 1).bit_length())
    counts = np.bincount((mix(shingles) & np.uint64(groups - 1)).astype(np.int64), minlength=groups)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """Lower bound of the shingles that only one of two sets has, from their parities."""
    fine, coarse = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len, reverse=True)
    folded = np.bitwise_xor.reduce(fine.reshape(-1, len(coarse)), axis=0)
    return int(np.bitwise_count(folded ^ coarse).sum())


class CountTree:
    """R-tree over count vectors: every node keeps its points' coordinate-wise maxima and their least size."""

    FANOUT = 16

    def __init__(self, counts: np.ndarray):
        sizes = counts.sum(1)
        # Neighbours in size, then in the halves of the vector, share a leaf.
        half = counts[:, : GROUPS // 2].sum(1)
        self.order = np.lexsort((half, sizes // np.maximum(1, sizes // 16)))
        self.upper, self.least = [counts[self.order]], [sizes[self.order]]
        while len(self.upper[-1]) > self.FANOUT:
            starts = np.arange(0, len(self.upper[-1]), self.FANOUT)
            self.upper.append(np.maximum.reduceat(self.upper[-1], starts))
            self.least.append(np.minimum.reduceat(self.least[-1], starts))

    def search(self, point: np.ndarray, percent: int) -> np.ndarray:
        """Positions of all points whose overlap bound with ``point`` reaches the threshold."""
        size, at = point.sum(), np.arange(len(self.upper[-1]))
        for level in range(len(self.upper) - 1, -1, -1):
            bound = np.minimum(self.upper[level][at], point).sum(1)
            at = at[bound * (100 + percent) >= percent * (size + self.least[level][at])]
            if level:
                at = (at[:, None] * self.FANOUT + np.arange(self.FANOUT)).ravel()
                at = at[at < len(self.upper[level - 1])]
        return self.order[at]


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node (``root``) of every node in ``edges`` (a, b).

    Alternates large-star and small-star steps, which halve the distance to
    the root, until nothing changes.
    """
    edges = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lower = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lower, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
        edges = saved(small.unionByName(lower.select("a", F.col("m").alias("b"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def _texts(batches: Iterator[pd.DataFrame], width: int):
    """(row, shingles, node) of every text, and whether this task meets the node for the first time."""
    seen: set[int] = set()
    for batch in batches:
        for row in batch.itertuples(index=False):
            shingles = shingle_set(row.text, width)
            node = node_of(shingles) if len(shingles) else None
            new = node is not None and node not in seen
            if new:
                if len(seen) >= REMEMBERED:
                    seen.clear()
                seen.add(node)
            yield row, shingles, node, new


def _in_blocks(rows: Iterator[tuple], columns: list[str], size: int = 2000) -> Iterator[pd.DataFrame]:
    # As objects: next to a null, pandas would turn 64-bit numbers into inexact floats.
    block = []
    for row in rows:
        block.append(row)
        if len(block) == size:
            yield pd.DataFrame(block, columns=columns, dtype=object)
            block = []
    yield pd.DataFrame(block, columns=columns, dtype=object)


def _filter_bits(values: DataFrame) -> np.ndarray:
    """Bitmap of fixed size with a bit set for every ``value``."""
    bit = F.pmod("value", F.lit(FILTER_BITS))
    parts = (
        values.select(F.bitmap_bucket_number(bit).alias("part"), F.bitmap_bit_position(bit).alias("at"))
        .groupBy("part")
        .agg(F.bitmap_construct_agg("at").alias("bits"))
        .collect()
    )
    bits = np.zeros(FILTER_BITS // 8 + 2 * 4096, np.uint8)
    for part in parts:
        # Bucket 1 starts at value 1; value 0 is the last of bucket 0.
        bits[part.part * 4096 : part.part * 4096 + len(part.bits)] = np.frombuffer(part.bits, np.uint8)
    return bits


def _has_bit(bits: np.ndarray, value: int) -> bool:
    value %= FILTER_BITS
    bucket, position = (1 + (value - 1) // 32768, (value - 1) % 32768) if value > 0 else (0, 0)
    return bool(bits[bucket * 4096 + position // 8] >> (position % 8) & 1)


def _verified(pairs: DataFrame, points: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) that reach the threshold.

    Parities rule most others out.  Only the sets of the remaining pairs are
    built again from their texts and compared.
    """

    def possible(batches):
        for batch in batches:
            least = np.array([least_difference(p, q) for p, q in zip(batch.p, batch.q)], np.int64)
            yield batch.loc[least * (100 + percent) <= batch.sizes * (100 - percent), ["a", "b", "text_a", "text_b"]]

    near = (
        pairs.join(points.select(F.col("node").alias("a"), F.col("n_shingles").alias("m"), F.col("parities").alias("p"), F.col("text_key").alias("text_a")), "a")
        .join(points.select(F.col("node").alias("b"), F.col("n_shingles").alias("n"), F.col("parities").alias("q"), F.col("text_key").alias("text_b")), "b")
        .where(100 * F.least("m", "n") >= percent * F.greatest("m", "n"))
        .select("a", "b", "p", "q", "text_a", "text_b", (F.col("m") + F.col("n")).alias("sizes"))
        .mapInPandas(possible, "a long, b long, text_a long, text_b long")
    )
    near = saved(near, "near_pairs")
    wanted = near.select(F.explode(F.array("text_a", "text_b")).alias("value"))
    bits = texts.sparkSession.sparkContext.broadcast(_filter_bits(wanted))

    def shingles(batches):
        few = (batch[[_has_bit(bits.value, key) for key in batch.text_key]] for batch in batches)
        yield from _in_blocks(((node, s.view(np.int64)) for _, s, node, new in _texts(few, width) if new), ["node", "shingles"], 200)

    sets = texts.mapInPandas(shingles, "node long, shingles array<long>")
    sets = sets.join(near.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node", "left_semi")
    sets = saved(sets.dropDuplicates(["node"]), "candidate_sets")
    shared = F.size(F.array_intersect("x.shingles", "y.shingles")).cast("long")
    return (
        near.join(sets.alias("x"), F.col("a") == F.col("x.node"))
        .join(sets.alias("y"), F.col("b") == F.col("y.node"))
        .where(100 * shared >= percent * (F.size("x.shingles") + F.size("y.shingles") - shared))
        .select("a", "b")
    )


def _dealt(rooted: DataFrame) -> DataFrame:
    """Documents of the places that hold several roots: key, node, root and the tiles (t, u) that meet.

    Pivots were compared with everyone they met, so only places with three or
    more documents matter.  Crowded places are cut into tiles.  Documents of a
    place's largest root are connected already, so their tiles don't meet each
    other, only the tiles of the documents outside it.
    """
    who = F.sum(F.xxhash64("node").cast("decimal(38,0)"))
    open_places = (
        rooted.groupBy("key", "root")
        .agg(F.count("*").alias("docs"), who.alias("who"))
        .groupBy("key")
        .agg(F.sum("docs").alias("n"), F.max("docs").alias("inside"), F.max_by("root", "docs").alias("largest"), F.sum("who").alias("who"))
        .where("n > 2 AND inside < n")
        # The same documents mostly meet in many places; one will do.
        .groupBy("who", "n")
        .agg(F.min("key").alias("key"), F.min_by("largest", "key").alias("largest"), F.min_by("inside", "key").alias("inside"))
    )
    crowded, connected = F.col("n") > TILE, F.col("root") == F.col("largest")
    outer = F.when(crowded, F.ceil((F.col("n") - F.col("inside")) / TILE)).otherwise(1).cast("int")
    inner = F.when(crowded, F.ceil(F.col("inside") / TILE)).otherwise(0).cast("int")
    hashed = F.xxhash64("node")
    own = F.when(crowded & connected, F.col("outer") + F.pmod(hashed, F.col("inner"))).otherwise(F.pmod(hashed, F.col("outer"))).cast("int")
    last = F.when(crowded & connected, F.col("outer")).otherwise(F.col("outer") + F.col("inner")) - 1
    return (
        rooted.join(open_places.select("key", "n", "largest", outer.alias("outer"), inner.alias("inner")), "key")
        .select("key", "node", "root", own.alias("own"), F.explode(F.sequence(F.lit(0), last)).alias("other"))
        .select("key", "node", "root", F.least("own", "other").alias("t"), F.greatest("own", "other").alias("u"))
    )


def _unconnected_pairs(met: DataFrame, roots: DataFrame, points: DataFrame, percent: int, every: bool) -> DataFrame:
    """Pairs that met, are not connected yet and pass the bounds.

    Unless ``every`` pair is wanted, a place gives only as many as would connect
    its documents if all were links, each document's closest ones.

    The tree bounds the overlap by count vectors.  Parities of finer groups
    then rule out most of its finds before they leave the task.
    """
    rooted = met.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    members = _dealt(rooted).join(points.select("node", "counts", "marks"), "node")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def pairs(rows: list) -> pd.DataFrame:
            place = pd.DataFrame(rows, columns=["node", "root", "counts", "marks"])
            nodes, of = place.node.to_numpy(), place.root.to_numpy(copy=True)
            counts = np.stack(place.counts.to_numpy())
            sizes, marks = counts.sum(1), np.frombuffer(b"".join(place.marks), np.uint64).reshape(len(place), -1)
            tree, found = CountTree(counts), [np.zeros((0, 2), np.int64)]
            # Of two documents with different roots, at least one is outside the largest.
            _, which, docs = np.unique(of, return_inverse=True, return_counts=True)
            outside = which != docs.argmax()
            for i in np.flatnonzero(outside):
                hit = tree.search(counts[i], percent)
                hit = hit[(of[hit] != of[i]) & (~outside[hit] | (nodes[hit] < nodes[i]))]
                apart = np.bitwise_count(marks[hit] ^ marks[i]).sum(1, dtype=np.int64)
                near = apart * (100 + percent) <= (sizes[hit] + sizes[i]) * (100 - percent)
                hit = hit[near]
                if len(hit) and not every:
                    hit = hit[np.argsort(apart[near], kind="stable")]
                    joined, closest = np.unique(of[hit], return_index=True)
                    hit = hit[closest]
                    of[np.isin(of, joined)] = of[i]
                found.append(np.stack((np.maximum(nodes[hit], nodes[i]), np.minimum(nodes[hit], nodes[i])), 1))
            return pd.DataFrame(np.concatenate(found), columns=["a", "b"])

        place, rows = None, []
        for batch in batches:
            for row in batch.itertuples(index=False):
                if place != (row.key, row.t, row.u):
                    if rows:
                        yield pairs(rows)
                    place, rows = (row.key, row.t, row.u), []
                rows.append((row.node, row.root, row.counts, row.marks))
        if rows:
            yield pairs(rows)

    placed = members.repartition("key", "t", "u").sortWithinPartitions("key", "t", "u")
    return placed.mapInPandas(search, "a long, b long").distinct()


def near_copy_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every document; see ``_grouped``."""
    return _grouped(docs, width, percent).drop("text_key")


def _grouped(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """doc_id, text_key, n_shingles and component_id of every document.

    Documents link when their sets of ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100; component_id is the smallest
    doc_id reachable by links.  Texts without words (null, empty) have no
    shingles and link with nothing.  Equal texts are linked.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))

    def describe(batches):
        for row, s, node, new in _texts(batches, width):
            once = (count_vector(s), parities(s), parities(s, MARKS), group_keys(s, percent)) if new else (None,) * 4
            yield row.doc_id, len(s), node, row.text_key, *once

    columns = "doc_id long, n_shingles long, node long, text_key long, counts array<int>, parities binary, marks binary, keys array<long>"
    names = [column.split()[0] for column in columns.split(", ")]
    described = saved(texts.mapInPandas(lambda batches: _in_blocks(describe(batches), names), columns), "shingle_sets")
    # Equal texts of different tasks are told apart no more.
    points = described.where("counts IS NOT NULL").drop("doc_id", "keys").dropDuplicates(["node"])

    turn = F.pmod("key", F.lit(PIVOT_ORDERS))
    places = described.select("node", F.explode("keys").alias("key"))
    # Different nodes have different hashes in a turn, so each place has one pivot.
    pivots = places.groupBy("key").agg(F.min_by("node", F.xxhash64("node", turn)).alias("pivot"), F.count("*").alias("n")).where("n > 1")
    met = saved(places.join(pivots.drop("n"), "key").where("node != pivot").distinct(), "shared_groups")
    met_all = met.select("key", "node").unionByName(met.select("key", F.col("pivot").alias("node"))).distinct()
    first_pairs = met.select(F.greatest("node", "pivot").alias("a"), F.least("node", "pivot").alias("b")).distinct()

    links = saved(_verified(first_pairs, points, texts, width, percent), "verified_links")
    for every in (False, True):
        late = _unconnected_pairs(met_all, components(links), points, percent, every).join(first_pairs, ["a", "b"], "left_anti")
        links = saved(links.unionByName(_verified(late, points, texts, width, percent)), "verified_links")
    roots = components(links)

    placed = described.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = placed.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("least"))
    return placed.join(smallest, "root", "left").select("doc_id", "text_key", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near copies (the smallest doc_id), with all columns.

    Rows without doc_id can't be named by a group and stay.
    """
    groups = _grouped(docs, width, percent).where("doc_id != component_id")
    kept_id, key = free_name(docs, "_kept_id"), free_name(docs, "_text_key")
    # With the text: another text under the same doc_id may have no copy.
    dropped = saved(groups.select(F.col("doc_id").alias(kept_id), F.col("text_key").alias(key)).distinct(), "near_copies")
    return docs.join(dropped, (F.col("doc_id") == F.col(kept_id)) & (F.xxhash64("text") == F.col(key)), "left_anti")
