"""Small helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.session import configure, new_run_dir
from adledger.sources.tables import read_table

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus: doc_id, text, lang, source, n_chars."""
    return read_table(configure(spark), tables_dir, "documents")


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate table to the cluster's shared folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a re-computation.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
