"""Corpus jobs over the stored tables, with production settings.

Each takes (spark, tables_dir) and reads its tables in that folder whole:
documents, labels, pages, benchmark or embeddings (.parquet).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.llm import (
    exact_copies,
    html_text,
    language,
    lexical_search,
    line_quality,
    mixing,
    near_copies,
    packing,
    token_counts,
    token_files,
    toxicity,
    web_archive,
    whitening,
)
from adledger.llm.common import documents
from adledger.session import configure, new_run_dir
from adledger.sources.tables import read_table

# A document at or above this score counts as toxic.
TOXIC = 0.7


def _fold(folds: int) -> Column:
    """Fold of a document, from its id alone; one fold is held out to measure accuracy."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def token_count_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document before and after its repeated lines are removed."""
    return token_counts.count_tokens(documents(spark, tables_dir))


def toxicity_model(spark: SparkSession, tables_dir: str, docs: DataFrame) -> toxicity.ToxicityModel:
    """Trained on the labelled documents of folds 0 and 2."""
    labels = read_table(spark, tables_dir, "labels").where(_fold(3) != 1)
    return toxicity.train(docs, labels)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted."""
    docs = documents(spark, tables_dir)
    model = toxicity_model(spark, tables_dir, docs)
    scored = docs.select("doc_id", (_fold(3) == 1).alias("held_out"), model.column(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred, score."""
    docs = documents(spark, tables_dir)
    model = language.train(docs.where(_fold(5) != 0))
    return docs.select("doc_id", (_fold(5) == 0).alias("held_out"), model.column(F.col("text")).alias("p")).select("doc_id", "held_out", "p.*")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page: page_id, url, text, n_chars."""
    return html_text.extract_text(read_table(configure(spark), tables_dir, "pages"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the weighted mix takes of every document."""
    return mixing.mix_report(documents(spark, tables_dir))


def near_copy_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents connected by a similarity of 0.85 on 4-word shingles."""
    return near_copies.near_copy_groups(documents(spark, tables_dir), width=4, percent=85)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 1024 tokens."""
    return packing.pack_documents(documents(spark, tables_dir))


def packed_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the corpus as packed token matrices; returns the index of their sequences."""
    docs = documents(spark, tables_dir)
    return token_files.write_token_files(docs, new_run_dir(spark, "token_files"))


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts and the document of each that stays."""
    return exact_copies.copy_groups(documents(spark, tables_dir))


def line_quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    return line_quality.quality_report(documents(spark, tables_dir))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents closest in words to each benchmark item: item_id, rank, doc_id, score."""
    docs = documents(spark, tables_dir)
    return lexical_search.ranked_documents(read_table(spark, tables_dir, "benchmark"), docs)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16 widest whitened components of every embedding."""
    return whitening.whitened_components(read_table(configure(spark), tables_dir, "embeddings"))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives every web page as a WARC record and reports on the records read back."""
    pages = read_table(configure(spark), tables_dir, "pages")
    return web_archive.archived_pages(pages, new_run_dir(spark, "web_archive"))
