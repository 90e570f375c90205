"""proto3 codec: fixed byte strings, defaults, broken payloads, round trips."""

import math
import struct

from quarry.functions import protobuf
from quarry.plans import sensors

FIELDS = sensors.READING_FIELDS


def _msg(sensor=None, ts=None, temp=None, hum=None, extra=b""):
    out = b""
    if sensor is not None:
        b = sensor.encode()
        out += b"\x0a" + bytes([len(b)]) + b
    if ts is not None:
        b = ts.encode()
        out += b"\x12" + bytes([len(b)]) + b
    if temp is not None:
        out += b"\x1d" + struct.pack("<f", temp)
    if hum is not None:
        out += b"\x25" + struct.pack("<f", hum)
    return out + extra


def _decode(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value binary")
    return {r["i"]: r for r in protobuf.decode(df, FIELDS).collect()}


def test_fixed_bytes_decode(spark):
    raw = b"\n\x08sensor-1\x12\r1709507159267\x1d\xc3\xf5\x88@%)\\\x99B"
    r = _decode(spark, [raw])[0]
    assert r["decoded"] and r["sensorId"] == "sensor-1" and r["event_ms"] == "1709507159267"
    assert r["temperature"] == struct.unpack("<f", b"\xc3\xf5\x88@")[0]
    assert r["humidity"] == struct.unpack("<f", b")\\\x99B")[0]


def test_absent_fields_are_proto3_defaults(spark):
    r = _decode(spark, [_msg("s", "1")])[0]
    assert r["decoded"] and r["temperature"] == 0.0 and r["humidity"] == 0.0
    r = _decode(spark, [b""])[0]
    assert r["decoded"] and r["sensorId"] == "" and r["event_ms"] == ""


def test_broken_payloads_are_undecodable(spark):
    # deliberately corrupted payloads, made up for the test
    good = _msg("sensor-2", "1700000000000", 20.0, 50.0)
    values = [
        good[:5],                                   # cut inside a string
        b"\x0a\x02\xff\xfe",                        # invalid UTF-8 in a string
        b"\x28\x01",                                # only field 5, which the shape does not have
        b"\x3e\x70\x81",                            # invalid wire type
        None,
    ]
    out = _decode(spark, values)
    for i in range(len(values)):
        assert out[i]["decoded"] is False
        assert out[i]["sensorId"] is None


def test_further_fields_are_ignored(spark):
    # made-up reading of a sender that added a field
    r = _decode(spark, [_msg("sensor-2", "1700000000000", 20.0, 50.0, extra=b"\x28\x01")])[0]
    assert r["decoded"] and (r["sensorId"], r["temperature"], r["humidity"]) == ("sensor-2", 20.0, 50.0)


def test_encode_is_canonical_and_round_trips(spark):
    raw = _msg("sensor-9", "1700000000000", 21.5, 0.0)
    decoded = protobuf.decode(spark.createDataFrame([(raw,)], "value binary"), FIELDS)
    again = protobuf.encode(decoded.drop("value"), FIELDS, "value").collect()[0]
    # humidity 0 is the proto3 default and is left out of the encoding
    assert bytes(again["value"]) == _msg("sensor-9", "1700000000000", 21.5)


def test_reading_reasons(spark):
    # made-up readings for the test, one per validation outcome
    rows = [
        ("ok-low", _msg("a", "1", -50.0, 0.0)),
        ("ok-high", _msg("a", "1", 150.0, 100.0)),
        ("zero", _msg("a", "1")),
        ("hot", _msg("a", "1", 150.01, 10.0)),
        ("nan", _msg("a", "1", math.nan, 10.0)),
        ("wet", _msg("a", "1", 10.0, 100.5)),
        ("nosensor", _msg(None, "1", 10.0, 10.0)),
        ("badts", _msg("a", "17e3", 10.0, 10.0)),
        ("garbage", b"\xff\xff\xff"),
    ]
    df = spark.createDataFrame(
        [("sensor-readings", 0, i, None, v) for i, (_, v) in enumerate(rows)],
        "topic string, `partition` int, `offset` bigint, `timestamp` timestamp, value binary")
    got = {r["offset"]: r["reason"] for r in sensors.decode_readings(df).collect()}
    expected = [None, None, None, "temperature_range", "temperature_range", "humidity_range",
                "missing_sensor", "bad_timestamp", "undecodable"]
    assert [got[i] for i in range(len(rows))] == expected
