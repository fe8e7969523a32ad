"""Pack tokenised documents into few sequences by hierarchical residual packing.

Each task packs its own pieces by best fit.  Nearly full sequences are final.
The underfull ones become items themselves: several tasks' leftovers meet in
one, are packed again, and so on up a tree until few are left.  Only leftovers
ever travel, and a task holds a bounded number of items at a time.

Documents longer than a sequence are cut into full pieces, the first of which
may be shorter; no other document is cut and no token is lost.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.llm.common import saved
from adledger.llm.encoding import Encoder, default_vocabulary
from adledger.llm.fitting import best_fit_decreasing

SEPARATOR = 2
# Pieces that a task packs at a time.
BATCH = 100_000
# A sequence at least this full is final.
NEARLY_FULL = 0.99
# How many tasks' leftovers meet in one, and how often.
FAN_IN, LEVELS = 16, 3

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, length: int = 1024, vocabulary: str | None = None) -> DataFrame:
    """The pieces of every document: doc_id, piece, start, length, ids_crc32.

    Null text counts as empty.  Every document ends with the separator id.
    """
    path = vocabulary or default_vocabulary()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.doc_id, batch.text):
                ids = encoder.packed_ids(text or "")
                ids.append(SEPARATOR)
                edges = [0, *range(len(ids) % length or length, len(ids) + 1, length)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(edges, edges[1:]))] if len(ids) > length else [(doc_id, 0, 0, len(ids), zlib.crc32(ids))]
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(cut, PIECES)


def _fit_again(length: int, level: int):
    """Packs bins (rows with equal ``sequence_id``, adjacent) as items into fuller ones."""

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        # Numbers never repeat: level, then task, then a count within the task.
        base = (level << 58) + (TaskContext.get().partitionId() << 34)
        held: list[pd.DataFrame] = []
        n_held = 0

        def pack(rows: pd.DataFrame) -> pd.DataFrame:
            nonlocal base
            _, first, item = np.unique(rows.sequence_id.to_numpy(), return_index=True, return_inverse=True)
            bins, offsets = (np.array(x, np.int64) for x in best_fit_decreasing(rows.used.to_numpy()[first].tolist(), length))
            used = np.bincount(bins, rows.used.to_numpy()[first]).astype(np.int64)
            out = rows.assign(sequence_id=base + bins[item], offset=rows.offset + offsets[item], used=used[bins[item]])
            base += len(used)
            return out

        for batch in batches:
            held.append(batch)
            n_held += len(batch)
            if n_held >= BATCH:
                rows = pd.concat(held, ignore_index=True)
                # The last bin may go on in the next batch.
                whole = rows.sequence_id != rows.sequence_id.iloc[-1]
                held, n_held = [rows[~whole]], int((~whole).sum())
                if whole.any():
                    yield pack(rows[whole].reset_index(drop=True))
        if n_held:
            yield pack(pd.concat(held, ignore_index=True))

    return fit


def pack_pieces(pieces: DataFrame, length: int = 1024) -> DataFrame:
    """Place every piece: adds sequence_id and offset, gapless from 0 in each sequence."""
    columns = pieces.columns
    rows = pieces.select("*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"), F.col("length").alias("used"))
    schema = rows.schema
    placed, final = rows, []
    for level in range(1, LEVELS + 2):
        if level > 1:
            tasks = max(1, placed.rdd.getNumPartitions() // FAN_IN)
            placed = placed.repartition(tasks, "sequence_id").sortWithinPartitions("sequence_id")
        placed = saved(placed.mapInPandas(_fit_again(length, level), schema), "packed_pieces")
        full = F.col("used") >= NEARLY_FULL * length
        final.append(placed.where(full))
        placed = placed.where(~full)
    result = placed
    for part in final:
        result = result.unionByName(part)
    return result.select(*columns, "sequence_id", "offset")


def pack_documents(docs: DataFrame, length: int = 1024, vocabulary: str | None = None) -> DataFrame:
    """Tokenise, cut and place all documents; one row per piece."""
    return pack_pieces(saved(token_pieces(docs, length, vocabulary), "token_pieces"), length)
