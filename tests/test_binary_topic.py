"""Avro payloads decoded by column expressions, against a plain decoder."""

from __future__ import annotations

import datetime as dt
import json
import struct
from collections import defaultdict

import pytest

import brute_force as bf
from compare import norm
from geonest.functions.avro import decode
from geonest.plans import binary_topic
from pyspark.sql import functions as F

EPOCH = dt.datetime(1970, 1, 1)


def read(schema, data, at):
    """The value at a position and where it ends; any error means that the payload is malformed."""
    if isinstance(schema, list):
        branch, at = read("long", data, at)
        if branch < 0:
            raise IndexError
        return read(schema[branch], data, at)
    kind = schema["type"] if isinstance(schema, dict) else schema
    if kind == "null":
        return None, at
    if kind == "record":
        out = {}
        for f in schema["fields"]:
            out[f["name"]], at = read(f["type"], data, at)
        return out, at
    if kind in ("float", "double"):
        size = 4 if kind == "float" else 8
        return struct.unpack("<f" if size == 4 else "<d", data[at : at + size])[0], at + size
    if kind == "boolean":
        return data[at] == 1, at + 1
    value = shift = 0
    while True:
        byte = data[at]
        value |= (byte & 127) << shift
        at, shift = at + 1, shift + 7
        if byte < 128:
            break
    value = (value >> 1) ^ -(value & 1)
    if kind == "string":
        if value < 0 or at + value > len(data):
            raise IndexError
        return data[at : at + value].decode(), at + value
    if kind == "enum":
        if value < 0:
            raise IndexError
        return schema["symbols"][value], at
    if isinstance(schema, dict) and schema.get("logicalType"):
        return EPOCH + dt.timedelta(microseconds=value), at
    return value, at


def expected(data_dir):
    schemas = {r["schema_id"]: (r["version"], json.loads(r["schema_text"])) for r in bf.rows(data_dir, "registered_schemas")}
    newest = max(schemas.values(), key=lambda s: s[0])[1]["fields"]
    out = {}
    for r in bf.rows(data_dir, "binary_topic_records"):
        data, fields, schema_id = r["record_value"], None, None
        if data is None:
            reason = "tombstone"
        elif len(data) < 5 or data[0]:
            reason = "framing"
        else:
            schema_id, reason = int.from_bytes(data[1:5], "big"), "unknown_schema"
            if schema_id in schemas:
                try:
                    value, end = read(schemas[schema_id][1], data, 5)
                    reason = None if end == len(data) else "malformed"
                    fields = {f["name"]: value.get(f["name"], f.get("default")) for f in newest}
                except (IndexError, struct.error, UnicodeDecodeError):
                    reason = "malformed"
        row = {c: r[c] for c in ("topic", "kafka_partition", "kafka_offset", "record_key")} | {"broker_ts": bf.utc_naive(r["broker_ts"])}
        own = fields if reason is None else dict.fromkeys(f["name"] for f in newest)
        out[r["topic"], r["kafka_partition"], r["kafka_offset"]] = row | {"schema_id": schema_id, "reason": reason} | own
    return out


@pytest.fixture(params=["sf0.01", "odd"])
def data(request, data_root):
    return f"{data_root}/{request.param}"


def test_every_record_decodes_or_has_a_reason(spark, data):
    wanted = expected(data)
    rows = binary_topic.topic_avro_decode(spark, data).collect()
    assert len(rows) == len(wanted)
    for r in rows:
        found = r.asDict(recursive=True)
        assert {k: norm(v) for k, v in found.items()} == {k: norm(v) for k, v in wanted[r.topic, r.kafka_partition, r.kafka_offset].items()}
    assert len({r["reason"] for r in wanted.values()}) >= 4


def test_numbers_and_odd_payloads(spark):
    """Payloads made up for the test."""
    reals = [0.0, -0.0, 1.5, -2.25e-300, 5e-324, 1.7976931348623157e308, float("inf"), -123456.789]
    schema = {"type": "record", "name": "R", "fields": [{"name": "d", "type": "double"}, {"name": "f", "type": "float"}, {"name": "b", "type": "boolean"}]}
    rows = [(i, bytearray(struct.pack("<dfB", v, 0.1 * i, i % 2))) for i, v in enumerate(reals)]
    own, whole, columns = decode(spark.createDataFrame(rows, "i int, p binary"), "p", 1, schema, schema)
    found = {r.i: r for r in own.select("i", whole.alias("whole"), *columns).collect()}
    for i, v in enumerate(reals):
        assert (found[i].whole, struct.pack("<d", found[i].d), found[i].b) == (True, struct.pack("<d", v), i % 2 == 1)
        assert found[i].f == struct.unpack("<f", struct.pack("<f", 0.1 * i))[0]
    schema = {"type": "record", "name": "R", "fields": [{"name": "n", "type": "long"}, {"name": "s", "type": ["string", "null"]}]}
    payloads = {b"\x01\x02": (-1, None), b"\xff\xff\xff\xff\xff\xff\xff\xff\xff\x01\x00\x02a": (-(2**63), "a"), b"\x02\x00\x00": (1, ""),
                b"\x02\x00\x04a": None, b"\x02\x00\x02\xff": None, b"\x02": None, b"": None, b"\x02\x04": None, b"\x02\x02a": None, b"\x02\x00\x01": None, b"\x80": None}
    own, whole, columns = decode(spark.createDataFrame([(bytearray(p),) for p in payloads], "p binary"), "p", 1, schema, schema)
    found = {bytes(r.p): (r.n, r.s) if r.whole else None for r in own.select("p", whole.alias("whole"), *columns).collect()}
    assert found == payloads


def test_unreadable_schemas_are_refused(spark):
    rows = spark.createDataFrame([(bytearray(b""),)], "p binary")
    for kind in ({"type": "array", "items": "int"}, ["int", "string"], ["null", "int", "string"]):
        schema = {"type": "record", "name": "R", "fields": [{"name": "x", "type": kind}]}
        with pytest.raises(ValueError):
            decode(rows, "p", 1, schema, schema)


def test_conflicts_between_sources(spark, data):
    order = ("event_time", "broker_ts", "topic", "kafka_partition", "kafka_offset", "op")
    judged = defaultdict(lambda: [None] * 6)
    for k, records in ((1, bf.decoded_records(data)), (2, [r for r in expected(data).values() if r["reason"] is None])):
        last = {}
        for r in records:
            pair = r["aglomeracao_id"], r["municipio_id"]
            last[pair] = max(last.get(pair, ()), tuple(r.get(c, "") for c in order))
        for pair, event in last.items():
            judged[pair][k], judged[pair][k + 3] = "member" if event[-1] == "upsert" else "absent", event[0]
    docs = [d for d in bf.rows(data, "agglomeration_docs") if d["id"] is not None]
    times = {}
    for d in docs:
        times[d["id"]] = max(times.get(d["id"], d["extracted_at"]), d["extracted_at"])
    listed = {(d["id"], m["id"]) for d in docs if d["extracted_at"] == times[d["id"]] for m in d["municipios"] or [] if m and m["id"] is not None}
    for pair in listed | judged.keys():
        if pair[0] in times:
            judged[pair][0], judged[pair][3] = "member" if pair in listed else "absent", bf.utc_naive(times[pair[0]])
    wanted = sorted((norm((*pair, *row)) for pair, row in judged.items() if {"member", "absent"} <= set(row[:3])), key=repr)
    assert wanted
    assert sorted((norm(r) for r in binary_topic.membership_source_conflicts(spark, data).collect()), key=repr) == wanted
