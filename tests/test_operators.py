"""Operators on small rows built here, including odd ones."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from quarry.functions.dates import millis_text, millis_to_timestamp
from quarry.functions.text import message_key, remap_values
from quarry.operators.aggregates import money
from quarry.operators.cleaning import checked_fields, parse_delimited
from quarry.plans import messaging
from quarry.session import MERGE_PARTITIONS, setting
from quarry.sources.files import GROUPS_PER_PARENT, read_partitioned, write_partitioned
from quarry.sources.messages import as_messages

MSG = "topic string, `partition` int, `offset` bigint, `timestamp` timestamp, key binary, value binary"
T0 = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


def _messages(spark, topic, payloads):
    rows = [(topic, 0, i, T0 + dt.timedelta(seconds=i), b"k", p.encode() if isinstance(p, str) else p)
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, MSG)


def test_routing_by_type_with_dead_letters(spark):
    # made-up payloads for the test
    payloads = ['{"messageType": "NetworkMessage", "message": "m"}', '{"messageType": "CloudMessage"}',
                '{"messageType": "AppMessage", "message": "é ✓"}', '{"messageType": "appmessage"}',
                '{"message": "no type"}', '{"messageType": null}', '{"messageType": 5}', '{"messageType": "Net',
                '[1, 2]', '']
    got = [(r.destination, r.error) for r in messaging.route(_messages(spark, "inbound-messages", payloads))
           .orderBy("offset").collect()]
    assert got == [("network-message", None), ("cloud-message", None), ("app-message", None),
                   ("dead-letter", "unknown_type"), ("dead-letter", "unknown_type"), ("dead-letter", "unknown_type"),
                   ("dead-letter", "unknown_type"), ("dead-letter", "malformed"), ("dead-letter", "malformed"),
                   ("dead-letter", "malformed")]


def test_reminder_decoding_checks_json_types(spark):
    # made-up reminders for the test
    eq = ('{"messageType": "equipment", "equipmentId": 4, "equipmentName": "Laptop 1", "userId": 7, '
          '"allocatedDate": 1709000000000, "returnDate": 1709100000000, "email": "u7@x", "condition": ""}')
    mt = ('{"messageType": "meeting", "meetingId": 6, "name": "Sync", "userId": 2, "startTime": 1709200000000, '
          '"endTime": 1709203600000, "isReminderSent": false, "email": "a@x,b@x"}')
    payloads = [eq, mt, eq.replace('"userId": 7', '"userId": "7"'), mt.replace('"isReminderSent": false, ', ''),
                eq.replace('"condition": ""', '"condition": null'), mt.replace('"meeting"', '"Meeting"'),
                eq.replace('"equipmentId": 4', '"equipmentId": 4.5'), '{"messageType": "equipment"']
    d = messaging.decode_reminders(_messages(spark, "equipment-reminder", payloads)).orderBy("offset").collect()
    assert [r.error for r in d] == [None, None, "incomplete", "incomplete", "incomplete", "unknown_type",
                                    "incomplete", "malformed"]
    assert (d[0].kind, d[0].item_id, d[0].user_id, d[0].end_ms) == ("equipment", 4, 7, 1709100000000)
    notes = messaging.notifications(messaging.decode_reminders(_messages(spark, "meeting-reminder", [eq, mt]))
                                    .where("error IS NULL")).collect()
    kinds = sorted((r.offset, r.notification) for r in notes)
    assert kinds == [(0, "equipment_return"), (1, "meeting_scheduled"), (1, "meeting_start")]
    start = [r.due_at for r in notes if r.notification == "meeting_start"][0]
    assert start == dt.datetime.fromtimestamp(1709200000000 / 1000 - 60, dt.timezone.utc).replace(tzinfo=None) or \
        start.timestamp() == 1709200000000 / 1000 - 60


def test_fan_in_keeps_duplicate_payloads(spark):
    a = _messages(spark, "network-message", ["x", "y"])
    b = _messages(spark, "app-message", ["x"])
    out = messaging.fan_in(a.unionByName(b), "all-messages").collect()
    assert len(out) == 3 and {r.topic for r in out} == {"all-messages"}
    assert sorted((r.source_topic, r.source_offset) for r in out) == [
        ("app-message", 0), ("network-message", 0), ("network-message", 1)]


def test_parse_delimited_types_fields(spark):
    df = spark.createDataFrame([("1,Ann,Norvale,5",), ("2,Bo,,x",), ("3",)], "line string")
    got = [(r.id, r.name, r.city, r.salary) for r in
           parse_delimited(df, "line", "id bigint, name string, city string, salary int").orderBy("line").collect()]
    assert got == [(1, "Ann", "Norvale", 5), (2, "Bo", None, None), (3, None, None, None)]


def test_quotes_mean_nothing_in_lines(spark):
    # made up for the test
    lines = ['1,"a,b",c,5', '2,"Ann",Norvale,-7,x,y', "3,two\nlines,,+08,d,,", "4,Bo,,9,,", "5,Cy,X, 9,d", "x,Di,X,9,d",
             "99999999999999999999,Ed,X,9,d", "6,Flo,X,3000000000,d", "", ",,,,", None, "7,,,1,d"]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    assert parse_delimited(df.limit(1), "line", "id bigint, name string").first()[1:] == (1, '"a')
    fits, fields = checked_fields("line", "id bigint, name string, city string, salary int, department string")
    got = [tuple(r)[1:] if r.fits else None for r in df.select(fits.alias("fits"), *fields).collect()]
    assert got == [None, (2, '"Ann"', "Norvale", -7, "x"), (3, "two\nlines", "", 8, "d"), None, None, None, None, None, None, None, None,
                   (7, "", "", 1, "d")]


def test_text_helpers(spark):
    df = spark.createDataFrame([("Sci-Fi", "Room  A", 0), ("Drama", "Ünï code", 1709200000123)],
                               "g string, n string, ms bigint")
    got = df.select(remap_values(F.col("g"), {"Sci-Fi": "Science Fiction"}).alias("g"),
                    message_key("meeting_reminder_", F.col("n")).alias("k"), millis_text(F.col("ms")).alias("t")).collect()
    assert [tuple(r) for r in got] == [("Science Fiction", "meeting_reminder_Room__A", "1970-01-01 00:00:00 UTC"),
                                       ("Drama", "meeting_reminder_Ünï_code", "2024-02-29 09:46:40 UTC")]


def test_as_messages_encodes_key_and_value(spark):
    df = spark.createDataFrame([("s-1", '{"a": 1}')], "k string, v string")
    r = as_messages(df, F.col("k"), F.col("v"), "out").collect()[0]
    assert (bytes(r.key), bytes(r.value), r.topic) == (b"s-1", b'{"a": 1}', "out")


def test_objects_that_repeat_a_key_are_well_formed(spark):
    # made-up message for the test
    m = _messages(spark, "inbound-messages", ['{"messageType": "Other", "messageType": "AppMessage"}'])
    assert [(r.destination, r.error) for r in messaging.route(m).collect()] == [("app-message", None)]


def test_times_and_amounts_at_their_limits(spark):
    late = spark.createDataFrame([(1_700_000_000_000_000,), (2**63 - 1,)], "ms bigint")
    assert [r[0] for r in late.select(F.year(millis_to_timestamp(F.col("ms")))).collect()] == [55840, None]
    amounts = spark.createDataFrame([(1.005,), (float("nan"),), (float("-inf"),), (None,)], "x double")
    assert [str(r[0]) for r in amounts.select(money("x")).collect()] == ["1.01", "None", "None", "None"]
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        spark.createDataFrame([(1e17,)], "x double").select(money("x")).collect()


def test_small_folders_are_written_by_many_tasks(spark, scratch):
    rows = spark.range(300).selectExpr("id % 60 AS k", "id")
    merging = spark.conf.get(MERGE_PARTITIONS)
    write_partitioned(rows, f"{scratch}/out", ["k"])
    back = read_partitioned(spark, f"{scratch}/out", "k bigint, id bigint")
    assert sorted(map(tuple, back.select("k", "id").collect())) == sorted((i % 60, i) for i in range(300))
    files = [name for _, _, names in os.walk(f"{scratch}/out") for name in names if name.startswith("part-")]
    assert len(files) == 60 and len({name.split("-")[1] for name in files}) > 4
    assert spark.conf.get(MERGE_PARTITIONS) == merging


def test_folders_of_one_parent_are_written_by_few_tasks(spark, scratch):
    rows = spark.range(400).selectExpr("1 AS a", "id % 200 AS b", "id")
    with setting(spark, "spark.sql.shuffle.partitions", "100"):
        write_partitioned(rows, f"{scratch}/out", ["a", "b"])
    back = read_partitioned(spark, f"{scratch}/out", "a int, b bigint, id bigint")
    assert sorted(map(tuple, back.select("a", "b", "id").collect())) == sorted((1, i % 200, i) for i in range(400))
    files = [name for _, _, names in os.walk(f"{scratch}/out/a=1") for name in names if name.startswith("part-")]
    assert len(files) == 200 and 4 < len({name.split("-")[1] for name in files}) <= GROUPS_PER_PARENT


def test_a_failed_write_leaves_no_rows_in_place(spark, scratch):
    # the folder written last holds a date that Parquet refuses
    last = spark.range(100).where(F.pmod(F.hash("id"), F.lit(8)) == 7).first().id
    rows = spark.range(100).select("id", F.when(F.col("id") == last, F.lit("1001-01-01")).otherwise("2024-01-01").cast("date").alias("day"))
    with setting(spark, "spark.sql.parquet.datetimeRebaseModeInWrite", "EXCEPTION"), pytest.raises(Exception):
        write_partitioned(rows, f"{scratch}/out", ["id"])
    assert not [name for _, _, names in os.walk(f"{scratch}/out") for name in names if name.startswith("part-")]


def test_small_folders_hold_no_checksum_files(spark, scratch):
    write_partitioned(spark.range(20).selectExpr("id AS k", "id"), f"{scratch}/out", ["k"])
    names = [name for folder, _, names in os.walk(f"{scratch}/out") if "k=" in folder for name in names]
    assert len(names) == 20 and not [name for name in names if name.endswith(".crc")]
