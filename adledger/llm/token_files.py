"""Write a corpus as packed matrices of token ids.

Documents are packed by best-fit decreasing; those longer than a row are cut
without loss.  A matrix holds up to ROWS sequences.  Its binary columns are
little-endian and in row order: ``input_ids`` and ``position_ids`` (which
restart at 0 with every segment), both unsigned 16-bit.  ``cu_seqlens`` has the
cumulative segment lengths of each row, from 0, as variable-length attention
takes them.  Rows are padded with the separator id after the last segment.

The files are Parquet, written through Spark's committer: a task that is lost
and run again leaves no partial or double file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.llm.encoding import Encoder, default_vocabulary
from adledger.llm.fitting import best_fit_decreasing

SEPARATOR = 2
ROWS = 64
# Tokens that a task gathers before it packs them (4 bytes each).
BATCH_TOKENS = 8_000_000

MATRICES = (
    "n_rows int, row_length int, input_ids binary, position_ids binary, cu_seqlens array<array<int>>, "
    "doc_ids array<array<long>>, starts array<array<long>>"
)


def _matrices(segments: list[tuple[int | None, int, np.ndarray]], length: int) -> Iterator[tuple]:
    """Pack (doc_id, start, ids) segments and yield one matrix after another."""
    bins, offsets = best_fit_decreasing([len(s[2]) for s in segments], length)
    order = sorted(range(len(segments)), key=lambda i: (bins[i], offsets[i]))
    n_bins = max(bins, default=-1) + 1
    rows: list[list[int]] = [[] for _ in range(n_bins)]
    for i in order:
        rows[bins[i]].append(i)
    for first in range(0, n_bins, ROWS):
        part = rows[first : first + ROWS]
        ids = np.full((len(part), length), SEPARATOR, "<u2")
        positions = np.zeros((len(part), length), "<u2")
        for r, row in enumerate(part):
            for i in row:
                at = slice(offsets[i], offsets[i] + len(segments[i][2]))
                ids[r, at] = segments[i][2]
                positions[r, at] = np.arange(len(segments[i][2]))
        ends = [[0, *(offsets[i] + len(segments[i][2]) for i in row)] for row in part]
        yield (
            len(part), length, ids.tobytes(), positions.tobytes(), ends,
            [[segments[i][0] for i in row] for row in part], [[segments[i][1] for i in row] for row in part],
        )


def token_matrices(docs: DataFrame, length: int = 1024, vocabulary: str | None = None) -> DataFrame:
    """Packed matrices of all documents (null text: empty), each ended by the separator id.

    ``doc_ids`` and ``starts`` say which document, from which of its tokens on, each segment holds.
    """
    path = vocabulary or default_vocabulary()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(path)
        names = ["n_rows", "row_length", "input_ids", "position_ids", "cu_seqlens", "doc_ids", "starts"]
        held: list[tuple] = []
        tokens = 0
        for batch in batches:
            for doc_id, text in zip(batch.doc_id, batch.text):
                ids = np.array([*encoder.ids(text or ""), SEPARATOR], np.uint16)
                doc = None if pd.isna(doc_id) else int(doc_id)
                held += [(doc, at, ids[at : at + length]) for at in range(0, len(ids), length)]
                tokens += len(ids)
                if tokens >= BATCH_TOKENS:
                    for matrix in _matrices(held, length):
                        yield pd.DataFrame([matrix], columns=names)
                    held, tokens = [], 0
        for matrix in _matrices(held, length):
            yield pd.DataFrame([matrix], columns=names)

    return docs.select("doc_id", "text").mapInPandas(pack, MATRICES)


def write_token_files(docs: DataFrame, path: str, length: int = 1024, vocabulary: str | None = None) -> DataFrame:
    """Write the matrices under ``path``; returns an index with one row per sequence.

    file, matrix_crc32 (of its ids), row, n_tokens, n_segments, doc_ids, starts, cu_seqlens.
    """
    token_matrices(docs, length, vocabulary).write.option("compression", "zstd").parquet(path)
    matrices = docs.sparkSession.read.parquet(path)
    rows = matrices.select(
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("file"),
        F.crc32("input_ids").alias("matrix_crc32"),
        F.posexplode(F.arrays_zip("doc_ids", "starts", "cu_seqlens")).alias("row", "s"),
    )
    return rows.select(
        "file", "matrix_crc32", "row", F.element_at("s.cu_seqlens", -1).alias("n_tokens"), F.size("s.doc_ids").alias("n_segments"),
        "s.doc_ids", "s.starts", "s.cu_seqlens",
    )
