"""Strict decoding of raw queue payloads into typed event fields.

A payload is accepted when it is valid UTF-8, exactly one JSON value with
only JSON whitespace around it (no byte-order mark, NaN, Infinity or single
quotes), an object, and its ``event_timestamp`` and ``revenue`` are each
missing, null or a JSON number.  A VARIANT parse and two cheap structural scans
decide that.  The fields of accepted payloads then come from one parse with a
fixed schema, which keeps the digits of long numbers, the order of nested keys and
the sign of -0.0.  No Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adledger import schemas as S

_NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")

_EVENT = "event_id string, user_id string, event_type string, product_id string, event_timestamp double, revenue double"

BYTE_ORDER_MARK = "\ufeff"
JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Names of the helper columns added by ``decode_payloads``.
TEXT = "_text"
DOC = "_doc"
FIELDS = "_fields"
EVENT = "_event"


def _type_of(field: str) -> Column:
    """The JSON type of a top-level field: null when absent, 'VOID' for JSON null."""
    return F.expr(f"schema_of_variant(variant_get({DOC}, '$.{field}'))")


def _absent_null_or_number(type_col: str) -> Column:
    t = F.col(type_col)
    return t.isNull() | (t == "VOID") | t.isin(*_NUMERIC_TYPES) | t.startswith("DECIMAL(")


def _field_text(field: str) -> Column:
    return F.expr(f"variant_get({DOC}, '$.{field}', 'string')")


def _quoted_number(field: str, type_col: str) -> Column:
    """True when a field is a string whose whole text is a JSON number."""
    return (F.col(type_col) == "STRING") & _field_text(field).rlike(JSON_NUMBER)


def _single_json_value(text: str) -> Column:
    """True when nothing but JSON whitespace follows the first JSON value.

    The VARIANT parser stops after the first value.  Framing the text as the
    only element of an array must give length 1; the array closes early only
    when the trailing text starts with ']', which the second framing (with a
    sentinel element) exposes.  The second scan runs only if ']' occurs.
    """
    one = F.expr(f"json_array_length(concat('[', {text}, ']')) <=> 1")
    two = F.expr(
        f"CASE WHEN instr({text}, ']') = 0 THEN true "
        f"ELSE json_array_length(concat('[', {text}, ',0]')) <=> 2 END"
    )
    return one & two


def decode_payloads(messages: DataFrame, mend: bool = False) -> DataFrame:
    """Add ``stage``/``reason`` (null when accepted) and the typed event fields.

    Keeps every input column and adds: event_id, user_id, event_type,
    product_id (text), event_timestamp, revenue (double), present_keys.
    Field values are null on rejected rows.  With ``mend``, two faults of known
    producers are overlooked: one leading byte-order mark, and an event_timestamp
    or revenue given as a string that is a JSON number.

    The decoded record is produced by a one-row generator.  Predicates on its
    fields cannot be pushed below a generator, so a later filter such as
    "accepted only" reads the record instead of re-running the JSON parse
    inside the filter.
    """
    doc = messages.withColumn(TEXT, F.expr("try_validate_utf8(CAST(payload AS STRING))"))
    if mend:
        doc = doc.withColumn(TEXT, F.when(F.col(TEXT).startswith(BYTE_ORDER_MARK), F.substring(TEXT, 2, 2**31 - 1)).otherwise(F.col(TEXT)))
    doc = doc.withColumn(DOC, F.expr(f"try_parse_json({TEXT})"))
    doc = doc.withColumn(FIELDS, F.expr(f"try_variant_get({DOC}, '$', 'map<string,variant>')"))
    # Each numeric field's JSON type, computed once per payload.
    doc = doc.withColumn("_ts_type", _type_of("event_timestamp")).withColumn("_rev_type", _type_of("revenue"))

    ts_ok = _absent_null_or_number("_ts_type")
    rev_ok = _absent_null_or_number("_rev_type")
    if mend:
        ts_ok, rev_ok = ts_ok | _quoted_number("event_timestamp", "_ts_type"), rev_ok | _quoted_number("revenue", "_rev_type")
    reason = (
        F.when(F.col(TEXT).isNull(), F.lit(S.REASON_BAD_UTF8))
        .when(F.col(DOC).isNull() | ~_single_json_value(TEXT), F.lit(S.REASON_MALFORMED))
        .when(F.col(FIELDS).isNull(), F.lit(S.REASON_NOT_OBJECT))
        .when(~(ts_ok & rev_ok), F.lit(S.REASON_SCHEMA))
    )
    doc = doc.withColumn("reason", reason)
    doc = doc.withColumn(EVENT, F.when(F.col("reason").isNull(), F.from_json(TEXT, _EVENT)))

    def number(name: str, type_col: str) -> Column:
        value = F.col(f"{EVENT}.{name}")
        if mend:
            accepted = F.col("reason").isNull() & (F.col(type_col) == "STRING")
            value = F.when(accepted, _field_text(name).cast("double")).otherwise(value)
        return value

    record = F.struct(
        F.when(F.col("reason").isNotNull(), F.lit(S.STAGE_PARSE)).alias("stage"),
        F.col("reason").alias("reason"),
        *[F.col(f"{EVENT}.{name}") for name in ("event_id", "user_id", "event_type", "product_id")],
        number("event_timestamp", "_ts_type").alias("event_timestamp"),
        number("revenue", "_rev_type").alias("revenue"),
        F.when(F.col("reason").isNull(), F.sort_array(F.map_keys(F.col(FIELDS)))).alias("present_keys"),
    )
    return doc.select(*messages.columns, F.inline(F.array(record)))
