"""The ingest's per-delivery operators: decode, reject, shape for each sink.

All of them are narrow (no shuffle) except ``timeline_from_messages``, which
groups by row key.  They work unchanged on streaming micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger import schemas as S
from adledger.functions import cells, keys, payload, time


def decode(messages: DataFrame, mend: bool = False) -> DataFrame:
    """Every delivery with its parse outcome, key outcome and timeline key.

    Adds ``stage``/``reason`` (null for keyable events), the parsed fields,
    ``row_key`` (null unless keyable) and ``keyable``.  This is the single
    parse that every ingest output derives from.  ``mend`` overlooks known
    producers' faults (see ``payload.decode_payloads``).
    """
    d = payload.decode_payloads(messages, mend)
    inv = keys.inverted_ms("event_timestamp")
    parsed = F.col("stage").isNull()
    keyable = parsed & F.col("event_timestamp").isNotNull() & inv.isNotNull()
    # All at once: each expression reads the columns as the payload decode left them.
    return d.withColumns(
        {
            "keyable": keyable,
            "stage": F.when(parsed & ~keyable, F.lit(S.STAGE_KEY)).otherwise(F.col("stage")),
            "reason": F.when(parsed & ~keyable, F.lit(S.REASON_NO_TIMESTAMP)).otherwise(F.col("reason")),
            "row_key": F.when(keyable, keys.row_key("user_id", "event_timestamp")),
        }
    )


def parse_events(decoded: DataFrame) -> DataFrame:
    """Accepted deliveries as typed events; repeated deliveries stay separate."""
    return decoded.where(F.col("stage").isNull() | (F.col("stage") == S.STAGE_KEY)).select(
        *S.PARSED_COLUMNS
    )


def rejected_events(decoded: DataFrame) -> DataFrame:
    """Deliveries the ingest drops: stage 'parse' (not an event) or 'key' (no key)."""
    return decoded.where(F.col("stage").isNotNull()).select(*S.REJECT_COLUMNS)


def history_rows(parsed: DataFrame) -> DataFrame:
    """The five-column history record; events without a timestamp are kept."""
    return parsed.select(
        "user_id",
        "event_type",
        "product_id",
        time.seconds_to_timestamp("event_timestamp").alias("event_timestamp"),
        F.col("revenue").cast("double").alias("revenue"),
    )


def keyable_events(decoded: DataFrame) -> DataFrame:
    """Accepted events whose timeline key can be computed (hot path only)."""
    return decoded.where(F.col("keyable")).select(*S.PARSED_COLUMNS)


def timeline_keys(decoded: DataFrame) -> DataFrame:
    """Row key of each keyable delivery."""
    return decoded.where(F.col("keyable")).select(
        "message_id",
        "event_id",
        keys.user_text("user_id").alias("user_id"),
        "event_timestamp",
        "row_key",
    )


def with_cells(keyable: DataFrame) -> DataFrame:
    """Keyable deliveries with their key and the three cell texts as columns."""
    return keyable.select(
        "*",
        keys.user_text("user_id").alias("key_user"),
        keys.row_key("user_id", "event_timestamp").alias("row_key"),
        cells.text_cell("event_type").alias("event_type_cell"),
        cells.text_cell("product_id").alias("product_id_cell"),
        cells.revenue_cell("revenue").alias("revenue_cell"),
    )


def timeline_cells(decoded: DataFrame, *columns: str | F.Column) -> DataFrame:
    """Three cells per keyable delivery, in family event_data (long form).

    ``columns`` of the delivery with its cells come first, by default its message_id.
    """
    wide = with_cells(keyable_events(decoded))
    return wide.select(
        *(columns or ("message_id",)),
        "row_key",
        F.lit(S.EVENT_FAMILY).alias("family"),
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(q).alias("qualifier"), F.col(f"{q}_cell").alias("value"))
                    for q in S.CELL_QUALIFIERS
                ]
            )
        ),
    )


WINNER_ORDER = "struct(event_timestamp, event_id, event_type_cell, product_id_cell, revenue_cell)"
WINNER_CELLS = "struct(event_type_cell AS event_type, product_id_cell AS product_id, revenue_cell AS revenue)"


def timeline_from_messages(decoded: DataFrame) -> DataFrame:
    """One current row per key from the deliveries alone.

    The winner has the greatest (event_timestamp, event_id, cells), nulls
    lowest.  One shuffle on row_key, with partial aggregation before it; the
    hot user spreads over many keys, so no task holds a whole user.
    """
    wide = with_cells(keyable_events(decoded))
    agg = wide.groupBy("row_key").agg(
        F.first("key_user").alias("user_id"),
        F.expr(f"max_by({WINNER_CELLS}, {WINNER_ORDER})").alias("w"),
        F.count(F.lit(1)).alias("versions"),
    )
    return agg.select(
        "row_key", "user_id", "w.event_type", "w.product_id", "w.revenue", "versions"
    )
