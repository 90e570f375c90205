"""Sensor jobs without an SQL equivalent, checked against a plain-Python
computation over the same stored messages (decoded message by message)."""

import datetime as dt
import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from google.protobuf import descriptor_pb2, descriptor_pool, message_factory, unknown_fields

from quarry.plans import sensor_stream, sensors
from tests.helpers import assert_same_rows, data_dir, spark_rows

UTC = dt.timezone.utc


def _reading_class():
    fdp = descriptor_pb2.FileDescriptorProto(name="check.proto", package="check", syntax="proto3")
    msg = fdp.message_type.add(name="Reading")
    kinds = [("sensorId", descriptor_pb2.FieldDescriptorProto.TYPE_STRING),
             ("timestamp", descriptor_pb2.FieldDescriptorProto.TYPE_STRING),
             ("temperature", descriptor_pb2.FieldDescriptorProto.TYPE_FLOAT),
             ("humidity", descriptor_pb2.FieldDescriptorProto.TYPE_FLOAT)]
    for number, (name, kind) in enumerate(kinds, 1):
        msg.field.add(name=name, number=number, type=kind, label=descriptor_pb2.FieldDescriptorProto.LABEL_OPTIONAL)
    pool = descriptor_pool.DescriptorPool()
    pool.Add(fdp)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName("check.Reading"))


def _in(v, lo, hi):
    return not math.isnan(v) and lo <= v <= hi


@pytest.fixture(scope="module")
def expected():
    base = data_dir("sf0.01")
    table = pq.read_table(os.path.join(base, "sensor_messages.parquet")).to_pylist()
    cls = _reading_class()
    seen, out = set(), []
    for row in table:
        ident = (row["topic"], row["partition"], row["offset"])
        if row["topic"] != "sensor-readings" or ident in seen:
            continue
        seen.add(ident)
        m = cls()
        try:
            m.ParseFromString(row["value"])
            ok = len(unknown_fields.UnknownFieldSet(m)) == 0
        except Exception:
            ok = False
        rec = {"partition": row["partition"], "offset": row["offset"], "broker": row["timestamp"]}
        if not ok:
            rec.update(reason="undecodable", sensorId=None)
        else:
            rec.update(sensorId=m.sensorId, ts=m.timestamp, t=m.temperature, h=m.humidity)
            digits = m.timestamp.isdigit() and m.timestamp.isascii()
            if m.sensorId == "":
                rec["reason"] = "missing_sensor"
            elif not digits:
                rec["reason"] = "bad_timestamp"
            elif not _in(m.temperature, -50, 150):
                rec["reason"] = "temperature_range"
            elif not _in(m.humidity, 0, 100):
                rec["reason"] = "humidity_range"
            else:
                rec["reason"] = None
            if digits:
                rec["event"] = dt.datetime.fromtimestamp(int(m.timestamp) / 1000, UTC)
                rec["counted"] = m.sensorId != ""
                rec["anomaly"] = not (_in(m.temperature, -50, 150) and _in(m.humidity, 0, 100))
        out.append(rec)
    return base, out


def _summary(recs):
    acc = defaultdict(list)
    for r in recs:
        acc[r["sensorId"]].append(r)
    rows = []
    for s, rs in acc.items():
        ts, hs = [r["t"] for r in rs], [r["h"] for r in rs]
        rows.append((s, sum(ts) / len(ts), sum(hs) / len(hs), min(ts), max(ts), min(hs), max(hs), len(rs)))
    return rows


def test_invalid_messages(spark, expected):
    base, recs = expected
    want = [(r["partition"], r["offset"], r["sensorId"], r["reason"]) for r in recs if r["reason"]]
    assert_same_rows(spark_rows(sensors.sensor_invalid_messages(spark, base)), want)


def test_valid_readings(spark, expected):
    base, recs = expected
    want = [(r["partition"], r["offset"], r["sensorId"], r["event"], r["t"], r["h"]) for r in recs if not r["reason"]]
    assert_same_rows(spark_rows(sensors.sensor_decode_validate(spark, base)), want)


def test_running_summary_and_merge(spark, expected):
    base, recs = expected
    want = _summary([r for r in recs if not r["reason"]])
    assert_same_rows(spark_rows(sensors.summarize(sensors.valid_readings(sensors.readings(spark, base)))), want)
    assert_same_rows(spark_rows(sensor_stream.sensor_running_summary(spark, base)), want)


def test_hourly_summary_and_retention(spark, expected):
    base, recs = expected
    valid = [dict(r, sensorId=(r["sensorId"], r["event"].replace(minute=0, second=0, microsecond=0)))
             for r in recs if not r["reason"]]
    want = [(row[0][0], row[0][1]) + tuple(row[1:]) for row in _summary(valid)]
    assert_same_rows(spark_rows(sensors.sensor_hourly_summary(spark, base)), want)
    as_of = dt.datetime(2024, 3, 11, 6, tzinfo=UTC)
    hours = defaultdict(int)
    for r in recs:
        if not r["reason"]:
            hours[r["event"].replace(minute=0, second=0, microsecond=0)] += 1
    want = [(h, n, h + dt.timedelta(hours=1) <= as_of - dt.timedelta(days=7)) for h, n in hours.items()]
    assert_same_rows(spark_rows(sensors.sensor_retention_plan(spark, base)), want)


def test_anomalies(spark, expected):
    base, recs = expected
    counted = [r for r in recs if r.get("counted")]
    per = defaultdict(lambda: [0, 0])
    for r in counted:
        per[r["sensorId"]][0] += 1
        per[r["sensorId"]][1] += r["anomaly"]
    assert_same_rows(spark_rows(sensors.sensor_anomaly_counts(spark, base)), [(k, a, b) for k, (a, b) in per.items()])
    hours = defaultdict(lambda: [0, 0, set()])
    for r in counted:
        h = hours[r["event"].replace(minute=0, second=0, microsecond=0)]
        h[0] += 1
        h[1] += r["anomaly"]
        h[2].add(r["sensorId"])
    want = [(k, a, b, b / a, len(s)) for k, (a, b, s) in hours.items()]
    assert_same_rows(spark_rows(sensors.sensor_hourly_anomaly_rate(spark, base)), want)


def test_outages(spark, expected):
    base, recs = expected
    until, hour = dt.datetime(2024, 3, 11, tzinfo=UTC), dt.timedelta(hours=1)
    seen = defaultdict(list)
    for r in recs:
        if r.get("counted") and r["event"] <= until:
            seen[r["sensorId"]].append(r["event"])
    want = []
    for sensor, times in seen.items():
        times.sort()
        pairs = [*zip(times, times[1:]), (times[-1], None)]
        want += [(sensor, a, b, round(((b or until) - a) / dt.timedelta(milliseconds=1))) for a, b in pairs if (b or until) - a > hour]
    assert_same_rows(spark_rows(sensors.sensor_outages(spark, base)), want, places=15)


def test_latest_snapshot_labels_and_page(spark, expected):
    base, recs = expected
    valid = [r for r in recs if not r["reason"]]
    newest = max(r["event"].replace(minute=0, second=0, microsecond=0) for r in valid)
    want = [(r["partition"], r["offset"], r["sensorId"], r["event"], r["t"], r["h"]) for r in valid
            if newest <= r["event"] < newest + dt.timedelta(hours=1)]
    assert_same_rows(spark_rows(sensors.sensor_latest_snapshot(spark, base)), want)

    def label(t):
        return t.strftime("%Y/%m/%d/%H")
    want = [(r["partition"], r["offset"], r["event"].strftime("%Y-%m-%d %H:%M:%S") + " UTC", label(r["event"]),
             label(r["event"] - dt.timedelta(hours=1))) for r in valid]
    assert_same_rows(spark_rows(sensors.sensor_reading_labels(spark, base)), want)

    summary = sorted((row for row in _summary(valid) if row[0].lower().startswith("sensor-1")), key=lambda x: x[0])
    pages = -(-len(summary) // 10)
    want = [(s[0], s[1], s[2], s[7], pages) for s in summary[10:20]]
    assert_same_rows(spark_rows(sensors.sensor_table_page(spark, base)), want)
