"""From raw documents to packed training sequences, in five stages.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written before the next stage reads it.  All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.llm import exact_copies, mixing, near_copies, packing
from adledger.llm.common import documents, saved
from adledger.llm.queries import TOXIC, toxicity_model
from adledger.session import configure


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Rejects documents that the toxicity model scores at its threshold or above."""
    model = toxicity_model(configure(spark), tables_dir, docs)
    return docs.where(model.column(F.col("text")) < TOXIC)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each distinct text."""
    return exact_copies.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group with a similarity of 0.8 on five-word shingles."""
    return near_copies.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats and samples documents until each source has its share of words."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places every document's tokens in sequences of 1024."""
    return packing.pack_documents(docs)


STAGES = [
    ("drop_toxic", drop_toxic),
    ("drop_exact_copies", drop_exact_copies),
    ("drop_near_copies", drop_near_copies),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order over the documents in ``tables_dir``."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name)
    return docs
