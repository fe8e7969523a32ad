"""The payload decode against a plain-Python reading of the acceptance rules."""

from __future__ import annotations

import decimal
import json
import math

import pytest

from adledger import schemas as S
from adledger.operators import ingest
from adledger.sources import tables


def _reject_constant(name):
    raise ValueError(name)


def plain_decode(payload: bytes):
    """(reason, fields) by the rules: UTF-8, one strict JSON value, an object, numeric times."""
    try:
        text = payload.decode("utf-8")
    except UnicodeDecodeError:
        return S.REASON_BAD_UTF8, None
    if text.startswith("﻿"):
        return S.REASON_MALFORMED, None
    try:
        doc = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return S.REASON_MALFORMED, None
    if not isinstance(doc, dict):
        return S.REASON_NOT_OBJECT, None
    for key in ("event_timestamp", "revenue"):
        v = doc.get(key)
        if v is not None and (isinstance(v, bool) or not isinstance(v, (int, float))):
            return S.REASON_SCHEMA, None
    return None, doc


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _num(v):
    return None if v is None else float(v)


# Payloads made up for this test, one per rule, including odd spellings.
HAND_MADE = [
    (b'{"event_id":"e1","user_id":"u1","event_type":"click","product_id":"PROD-A","event_timestamp":1700000000.1239,"revenue":0.75}', None),
    (b'{"user_id":"u1","event_timestamp":1700000001,"extra":[1]}', None),
    (b'{"user_id":"u1","event_timestamp":1700000002,"product_id":null,"revenue":null}', None),
    (b'{"user_id":"u1"}', None),
    (b"{}", None),
    (b'{"user_id":7,"event_timestamp":1700000004}', None),
    (b'{"user_id":"a","user_id":"b","event_timestamp":1700000005}', None),
    (b'{"user_id":"u1",', S.REASON_MALFORMED),
    (b"", S.REASON_MALFORMED),
    (b"   ", S.REASON_MALFORMED),
    (b'{"user_id":"u1"} junk', S.REASON_MALFORMED),
    (b'{"user_id":"u1"}] x', S.REASON_MALFORMED),
    (b'{"user_id":"u1"},0] x', S.REASON_MALFORMED),
    (b"{'user_id':'u1'}", S.REASON_MALFORMED),
    (b'\xef\xbb\xbf{"user_id":"u1"}', S.REASON_MALFORMED),
    (b'{"user_id":"u1","event_timestamp":NaN}', S.REASON_MALFORMED),
    (b"null", S.REASON_NOT_OBJECT),
    (b"42", S.REASON_NOT_OBJECT),
    (b"[1]", S.REASON_NOT_OBJECT),
    (b'{"user_id":"\xff"}', S.REASON_BAD_UTF8),
    (b'{"user_id":"u1","event_timestamp":"1700000000"}', S.REASON_SCHEMA),
    (b'{"user_id":"u1","revenue":"NaN"}', S.REASON_SCHEMA),
    (b'{"user_id":"u1","revenue":true}', S.REASON_SCHEMA),
    (b'\n\t{"user_id":"u1"}\r\n', None),
]


def test_hand_made_payloads(spark):
    rows = [(str(i), None, p) for i, (p, _) in enumerate(HAND_MADE)]
    msgs = spark.createDataFrame(rows, S.MESSAGE_SCHEMA)
    got_all = {r.message_id: (r.stage, r.reason) for r in ingest.decode(msgs).select("message_id", "stage", "reason").collect()}
    for i, (payload, expected) in enumerate(HAND_MADE):
        stage, reason = got_all[str(i)]
        if expected is None:
            no_time = plain_decode(payload)[1].get("event_timestamp") is None
            assert (stage, reason) == ((S.STAGE_KEY, S.REASON_NO_TIMESTAMP) if no_time else (None, None)), payload
        else:
            assert (stage, reason) == (S.STAGE_PARSE, expected), (payload, stage, reason)
        assert plain_decode(payload)[0] == expected, payload


# Odd but valid fields made up for this test, with the text or the number that they give.
FIELDS = [
    ("user_id", "7.0", "7.0"),
    ("user_id", "12345678901234567890123456789012345678901", "12345678901234567890123456789012345678901"),
    ("user_id", "12345678901234567890123456789012345678902", "12345678901234567890123456789012345678902"),
    ("product_id", '{ "b":1, "a":2.5, "s":"x  y" }', '{"b":1,"a":2.5,"s":"x  y"}'),
    ("event_type", '[true, null, "\\u00e9"]', '[true,null,"é"]'),
    ("event_id", '"  as sent \\n"', "  as sent \n"),
    ("event_id", "false", "false"),
    ("revenue", "-0.0", "-0.0"),
    ("revenue", "0.1234567890123456789", "0.12345678901234568"),
    ("event_timestamp", "123456789012345678901234567890", "1.2345678901234568e+29"),
]


def test_fields_keep_their_exact_values(spark):
    rows = [(str(i), None, bytearray(f'{{"{name}": {value}}}'.encode())) for i, (name, value, _) in enumerate(FIELDS)]
    parsed = {r.message_id: r for r in ingest.parse_events(ingest.decode(spark.createDataFrame(rows, S.MESSAGE_SCHEMA))).collect()}
    # repr tells -0.0 from 0.0.
    got = [parsed[str(i)][name] for i, (name, _, _) in enumerate(FIELDS)]
    assert [v if isinstance(v, str) else repr(v) for v in got] == [want for _, _, want in FIELDS]


def test_negative_zero_revenue_keeps_its_sign_in_the_cell(spark):
    rows = [("1", None, bytearray(b'{"event_timestamp": 1, "revenue": -0.0}'))]
    cells_out = ingest.timeline_cells(ingest.decode(spark.createDataFrame(rows, S.MESSAGE_SCHEMA)))
    assert {r.qualifier: r.value for r in cells_out.collect()}["revenue"] == "-0.0"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_matches_plain_reading_on_tables(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    decoded = ingest.decode(tables.messages(spark, tables_dir)).select(
        "message_id", "payload", "stage", "reason", *S.PARSED_COLUMNS[2:]
    )
    mismatches = []
    for r in decoded.toLocalIterator():
        reason, doc = plain_decode(bytes(r.payload))
        spark_reason = r.reason if r.stage == S.STAGE_PARSE else None
        if spark_reason != reason:
            mismatches.append((r.message_id, bytes(r.payload)[:80], spark_reason, reason))
            continue
        if doc is None:
            continue
        want = (
            _text(doc.get("event_id")),
            _text(doc.get("user_id")),
            _text(doc.get("event_type")),
            _text(doc.get("product_id")),
            _num(doc.get("event_timestamp")),
            _num(doc.get("revenue")),
            sorted(doc),
        )
        have = (r.event_id, r.user_id, r.event_type, r.product_id, r.event_timestamp, r.revenue, list(r.present_keys))
        if want != have:
            mismatches.append((r.message_id, want, have))
    assert not mismatches, mismatches[:5]


def java_double_text(v: float) -> str:
    """The cell spelling of a number: shortest digits, plain in [1e-3, 1e7), else E-notation."""
    if v == 0:
        return "-0.0" if math.copysign(1, v) < 0 else "0.0"
    d = decimal.Decimal(repr(v))
    sign = "-" if v < 0 else ""
    if 1e-3 <= abs(v) < 1e7:
        plain = format(abs(d), "f")
        return sign + (plain if "." in plain else plain + ".0")
    _, ds, e = abs(d).as_tuple()
    point = len(ds) + e
    digits = "".join(map(str, ds)).lstrip("0")
    lead = len(ds) - len(digits)
    digits = digits.rstrip("0") or "0"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{point - lead - 1}"
