"""Answer lookup requests as they arrive, against a materialised profile table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adledger.operators import profiles
from adledger.plans import batches
from adledger.streaming.ingest import stream_writer


def write_profiles(profile_rows: DataFrame, path: str) -> DataFrame:
    """Materialise the profiles once, sorted by user id, so micro-batches read a table, not a plan.

    Sorted, range-partitioned files let Parquet statistics skip most row
    groups when a batch asks for few users.
    """
    profile_rows.repartitionByRange("user_id").sortWithinPartitions("user_id").write.mode("errorifexists").parquet(path)
    return profile_rows.sparkSession.read.parquet(path)


def answer_batch(requests: DataFrame, profile_table: DataFrame) -> DataFrame:
    """Answers for one micro-batch of requests.

    A semi-join takes only the profiles of the requested ids; adaptive
    execution broadcasts the distinct ids if they are small.
    """
    wanted = requests.select("user_id").where("user_id IS NOT NULL AND user_id <> ''").distinct()
    found = profile_table.join(wanted, "user_id", "left_semi")
    return profiles.lookup_profiles(requests, found)


def start_answering(
    requests: DataFrame, profile_table: DataFrame, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Answer each micro-batch and write its answers as one batch.

    A replayed micro-batch replaces its earlier answers, so every request
    is answered exactly once across stops and restarts.
    """

    def run(batch: DataFrame, epoch_id: int) -> None:
        writer = stream_writer(batch)
        batch = batch.persist()
        try:
            batches.write_batch(answer_batch(batch, profile_table), out_path, epoch_id, writer)
        finally:
            batch.unpersist()

    writer = requests.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_answers(spark: SparkSession, out_path: str) -> DataFrame:
    return batches.read_batches(spark, out_path).drop("batch", "writer")
