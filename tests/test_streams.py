"""Streams over split inputs: any batch split, stop and restart, and a
replayed batch all end with the batch result."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quarry.plans import messaging, purchase_streams, sales, sales_stream, sensors
from quarry.sources.messages import replay_topics
from quarry.streaming import percentiles, seen
from quarry.streaming import sensors as sensor_stream
from quarry.streaming import upkeep
from tests.helpers import assert_same_rows, data_dir, duckdb_rows, spark_rows


def split_table(src_base, dst_base, name, parts, keep=None):
    """Copy a table into ``parts`` files in arrival order (the first ``keep`` only)."""
    table = pq.read_table(os.path.join(src_base, f"{name}.parquet"))
    if "timestamp" in table.column_names and name.endswith("messages"):
        table = table.sort_by([("timestamp", "ascending"), ("partition", "ascending"), ("offset", "ascending")])
    folder = os.path.join(dst_base, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    for i in range(parts if keep is None else keep):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        if not os.path.exists(path):
            pq.write_table(table.slice(i * size, size), path)


def batch_summary(spark, base):
    return sensors.summarize(sensors.valid_readings(sensors.readings(spark, base)))


def run_sensors(spark, base, out):
    sensor_stream.run_sensor_stream(replay_topics(spark, base, "sensor_messages", 1), out, f"{out}/_checkpoint")


def test_sensor_stream_split_restart_and_replay(spark, scratch):
    src = data_dir("sf0.001")
    inp, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    split_table(src, inp, "sensor_messages", 3, keep=2)
    run_sensors(spark, inp, out)
    split_table(src, inp, "sensor_messages", 3)
    run_sensors(spark, inp, out)  # restart from the checkpoint with one more file
    expected = spark_rows(batch_summary(spark, src))
    assert_same_rows(spark_rows(sensor_stream.read_summary(spark, out)), expected, places=12)

    archive = sensor_stream.read_archive(spark, out)
    valid = sensors.valid_readings(sensors.readings(spark, src))
    want = valid.select(F.date_format("event_time", "yyyy/MM/dd/HH").alias("hour"), "partition", "offset", "sensorId")
    assert_same_rows(spark_rows(archive.drop("value")), spark_rows(want))
    archived = archive.count()
    assert archived == archive.select("partition", "offset").distinct().count()

    # replaying the batch that read the last file changes nothing
    last = spark.read.parquet(f"{out}/archive").agg(F.max("batch_id")).collect()[0][0]
    one_file = spark.read.schema(
        "key binary, value binary, topic string, `partition` int, `offset` bigint, `timestamp` timestamp, "
        "timestampType int").parquet(os.path.join(inp, "sensor_messages.parquet", "part-002.parquet")).dropDuplicates(
        ["topic", "partition", "offset"])
    sensor_stream.process_batch(one_file, last, out)
    assert_same_rows(spark_rows(sensor_stream.read_summary(spark, out)), expected, places=12)
    assert sensor_stream.read_archive(spark, out).count() == archived


def test_sales_stream_any_split_equals_batch(spark, scratch):
    src = data_dir("sf0.001")
    inp, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    os.makedirs(inp, exist_ok=True)
    for t in ("store_features", "stores"):
        if not os.path.exists(os.path.join(inp, f"{t}.parquet")):
            os.symlink(os.path.join(src, f"{t}.parquet"), os.path.join(inp, f"{t}.parquet"))
    split_table(src, inp, "weekly_sales", 4, keep=1)
    sales_stream.run_sales_stream(spark, inp, out, max_files_per_trigger=1)
    split_table(src, inp, "weekly_sales", 4)
    sales_stream.run_sales_stream(spark, inp, out, max_files_per_trigger=2)
    _, history = duckdb_rows(src, sales_stream.SALES_ENRICHED_HISTORY_SQL)
    assert_same_rows(spark_rows(sales_stream.read_enriched(spark, out)), history)
    got = sales_stream.read_department_report(spark, out)
    raw = spark.read.parquet(os.path.join(src, "weekly_sales.parquet"))
    want = sales.department_totals(sales.sales_totals(sales_stream.prepare(raw)))
    assert_same_rows(spark_rows(got), spark_rows(want))
    history = spark.read.parquet(f"{out}/history")
    assert history.count() == sales_stream.prepare(raw).count()
    # the newest update of every (store, department) is its row in the final report
    updates = spark.read.schema(sales_stream.UPDATES_SCHEMA).parquet(f"{out}/updates")
    assert updates.select("batch_id").distinct().count() >= 2
    newest = updates.groupBy("Store", "Dept").agg(F.max_by(F.struct(*[c for c in updates.columns if c not in (
        "Store", "Dept", "batch_id")]), "batch_id").alias("u")).select("Store", "Dept", "u.*")
    assert_same_rows(spark_rows(newest), spark_rows(got))


@pytest.mark.parametrize("parts, batch_messages", [(1, 1_000_000), (4, 400)])
def test_transaction_windows_stay_within_bounds(spark, scratch, parts, batch_messages):
    src = data_dir("sf0.01")
    inp, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    split_table(src, inp, "topic_messages", parts)
    purchase_streams.run_window_updates(spark, inp, out, batch_messages=batch_messages)
    u = spark.read.parquet(f"{out}/updates")
    assert (u.select("batch_id").distinct().count() > 2) == (batch_messages == 400)
    final = {}
    for r in u.collect():
        if r.window_start not in final or r.batch_id > final[r.window_start][0]:
            final[r.window_start] = (r.batch_id, r.total_amount)
    msgs = (spark.read.parquet(os.path.join(src, "topic_messages.parquet")).where("topic = 'transactions'")
            .dropDuplicates(["topic", "partition", "offset"]).orderBy("timestamp", "partition", "offset"))
    parsed = msgs.select(F.from_json(F.col("value").cast("string"), purchase_streams.TRANSACTION).alias("p")).collect()
    upper, lower, seen_max = {}, {}, None
    for r in parsed:
        p = r.p
        if p is None or p.eventTime is None:
            continue
        start = (p.eventTime // 10_000) * 10_000
        late = seen_max is not None and p.eventTime < seen_max - 10_000
        seen_max = p.eventTime if seen_max is None else max(seen_max, p.eventTime)
        if p.amount is None:
            continue
        upper[start] = upper.get(start, 0) + p.amount
        if not late:
            lower[start] = lower.get(start, 0) + p.amount
    got = {int(k.timestamp() * 1000): v for k, (_, v) in final.items()}
    assert set(lower) <= set(got) <= set(upper)
    for k, v in got.items():
        assert lower.get(k, 0) <= v <= upper[k]


def test_archive_latest_hour_is_the_newest_folder(spark):
    from quarry.plans import sensor_stream

    base = data_dir("sf0.001")
    got = sensor_stream.sensor_archive_latest_hour(spark, base)
    rows = got.collect()
    valid = sensors.valid_readings(sensors.readings(spark, base))
    newest = valid.select(F.max(F.date_format("event_time", "yyyy/MM/dd/HH"))).collect()[0][0]
    want = valid.where(F.date_format("event_time", "yyyy/MM/dd/HH") == newest)
    assert {r.hour for r in rows} == {newest}
    assert sorted((r.partition, r.offset) for r in rows) == sorted((r.partition, r.offset) for r in want.collect())


def test_dead_letter_summary_counts_every_invalid_message(spark):
    base = data_dir("sf0.01")
    total = sensors.sensor_dead_letter_summary(spark, base).agg(F.sum("messages")).collect()[0][0]
    assert total == sensors.sensor_invalid_messages(spark, base).count()


def test_order_enrichment_restart_neither_loses_nor_repeats(spark, scratch):
    src = data_dir("sf0.001")
    inp, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    os.makedirs(inp, exist_ok=True)
    os.symlink(os.path.join(src, "users.parquet"), os.path.join(inp, "users.parquet"))
    split_table(src, inp, "topic_messages", 3, keep=1)
    purchase_streams.run_order_enrichment(spark, inp, out)
    split_table(src, inp, "topic_messages", 3)
    purchase_streams.run_order_enrichment(spark, inp, out)
    got = spark.read.schema(purchase_streams.ENRICHED_ORDER_SCHEMA).json(f"{out}/data")
    want = purchase_streams.order_stream_enrichment(spark, src)
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_reminder_stream_restart_and_replay(spark, scratch):
    from quarry.plans import messaging

    src = data_dir("sf0.001")
    inp, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    split_table(src, inp, "topic_messages", 4, keep=2)
    messaging.run_reminder_stream(spark, inp, out)
    split_table(src, inp, "topic_messages", 4)
    messaging.run_reminder_stream(spark, inp, out)
    got = spark.read.schema(messaging.REMINDER_SCHEMA).parquet(f"{out}/reminders").drop("broker_time")
    want = messaging.reminder_decode(spark, src)
    assert_same_rows(spark_rows(got.select(*want.columns)), spark_rows(want))


def test_run_drops_only_its_own_older_versions(spark, scratch):
    from quarry.streaming.versions import RunVersions, complete_versions, latest_version, write_version

    base = os.path.join(scratch, "v")
    df = spark.range(3)
    write_version(df, base, 0)  # written by an earlier run: never removed
    run = RunVersions(keep=2)
    for v in (1, 2, 3, 4):
        write_version(df, base, v)
        run.wrote(spark, [base], v)
    assert complete_versions(spark, base) == [0, 3, 4]
    assert latest_version(spark, base) == 4 and latest_version(spark, base, before=4) == 3


def test_sales_stream_keeping_one_version_still_equals_batch(spark, scratch):
    src = data_dir("sf0.001")
    inp, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    os.makedirs(inp, exist_ok=True)
    for t in ("store_features", "stores"):
        os.symlink(os.path.join(src, f"{t}.parquet"), os.path.join(inp, f"{t}.parquet"))
    split_table(src, inp, "weekly_sales", 3)
    sales_stream.run_sales_stream(spark, inp, out, max_files_per_trigger=1, keep_versions=1)
    raw = spark.read.parquet(os.path.join(src, "weekly_sales.parquet"))
    want = sales.department_totals(sales.sales_totals(sales_stream.prepare(raw)))
    assert_same_rows(spark_rows(sales_stream.read_department_report(spark, out)), spark_rows(want))
    assert len([d for d in os.listdir(f"{out}/state") if d.startswith("version=")]) == 1


@pytest.fixture(scope="module")
def newest_first(tmp_path_factory):
    """Topic tables with a file for each partition or slice, the newest messages in the file that is read first."""
    base = str(tmp_path_factory.mktemp("newest-first"))
    for name in ("topic_messages", "sensor_messages"):
        table = pq.read_table(os.path.join(data_dir("sf0.001"), f"{name}.parquet")).sort_by(
            [("timestamp", "descending"), ("partition", "ascending"), ("offset", "ascending")])
        os.makedirs(os.path.join(base, f"{name}.parquet"))
        size = -(-table.num_rows // 4)
        for i in range(4):
            path = os.path.join(base, f"{name}.parquet", f"part-{i}.parquet")
            pq.write_table(table.slice(i * size, size), path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))  # files are read by age
    return base


@pytest.mark.parametrize("job", [
    messaging.message_routing, messaging.message_fan_in, messaging.reminder_decode, messaging.reminder_dead_letters,
    messaging.reminder_schedule,
])
def test_late_batches_with_older_messages_lose_nothing(spark, newest_first, monkeypatch, job):
    expected = spark_rows(job(spark, data_dir("sf0.001")))
    monkeypatch.setattr(messaging, "replay_topics", lambda s, base, table: replay_topics(s, base, table, 1))
    assert_same_rows(spark_rows(job(spark, newest_first)), expected)


def test_sensor_summary_of_newest_batches_first(spark, newest_first, scratch):
    run_sensors(spark, newest_first, scratch)
    expected = spark_rows(batch_summary(spark, data_dir("sf0.001")))
    assert_same_rows(spark_rows(sensor_stream.read_summary(spark, scratch)), expected, places=9)
    # every published version stays
    assert len([d for d in os.listdir(f"{scratch}/summary") if not d.startswith(("_", "."))]) == 4


def test_batches_are_bounded_by_size(spark, newest_first, scratch):
    messages = replay_topics(spark, newest_first, "sensor_messages", batch_bytes=1)
    sensor_stream.run_sensor_stream(messages, scratch, f"{scratch}/_checkpoint", outputs=("summary",))
    assert len([d for d in os.listdir(f"{scratch}/summary") if d.startswith("version=")]) == 4
    expected = spark_rows(batch_summary(spark, data_dir("sf0.001")))
    assert_same_rows(spark_rows(sensor_stream.read_summary(spark, scratch)), expected, places=9)


def test_newest_hour_skips_rows_without_one(spark, scratch):
    spark.createDataFrame([(1, "2024-03-01-09"), (2, "2024-03-01-10"), (3, None), (4, "+33658-09-27-01")],
                          "`partition` int, hour string").write.partitionBy("hour").parquet(f"{scratch}/archive")
    assert [r.partition for r in sensor_stream.newest_archived_hour(spark, scratch).collect()] == [4]


def test_an_empty_topic_has_no_readings(spark, scratch):
    from quarry.tables import read_table

    read_table(spark, data_dir("sf0.001"), "sensor_messages").limit(0).write.parquet(f"{scratch}/sensor_messages.parquet")
    assert sensors.sensor_decode_validate(spark, scratch).collect() == []


def test_percentiles_are_near_for_any_split_and_replay(spark, scratch):
    src = data_dir("sf0.01")
    inp, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    measures = {}
    for r in sensors.valid_readings(sensors.readings(spark, src)).select("sensorId", *sensors.MEASURES).collect():
        for name in sensors.MEASURES:
            measures.setdefault((r.sensorId, name), []).append(r[name])

    def check(found):
        assert {(r.sensorId, m) for r in found for m in sensors.MEASURES} == measures.keys()
        for r in found:
            for name in sensors.MEASURES:
                values = measures[r.sensorId, name]
                n, slack = len(values), max(1, len(values) / 100)
                assert r.reading_count == n
                for p in percentiles.PERCENTILES:
                    value = r[f"{name}_p{p}"]
                    assert min(values) <= value <= max(values)
                    assert sum(v <= value for v in values) >= n * p / 100 - slack
                    assert sum(v >= value for v in values) >= n * (100 - p) / 100 - slack

    def run():
        percentiles.run_percentile_stream(replay_topics(spark, inp, "sensor_messages", 1), out, f"{out}/_checkpoint")

    split_table(src, inp, "sensor_messages", 3, keep=2)
    run()
    split_table(src, inp, "sensor_messages", 3)
    run()  # restart from the checkpoint with one more file
    check(percentiles.read_percentiles(spark, out).collect())

    # the last batch again, as after a loss before its commit
    commits = os.path.join(out, "_checkpoint", "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.remove(os.path.join(commits, name))
    run()
    check(percentiles.read_percentiles(spark, out).collect())


def test_a_sensor_takes_no_more_room_with_more_readings(spark):
    valid = spark.range(400_000).selectExpr(
        "if(id < 20000, 'few', 'many') AS sensorId", "cast(rand(1) AS float) AS temperature", "cast(1 AS float) AS humidity")
    size = {r.sensorId: len(r.temperature) for r in percentiles.sketch_state(valid).collect()}
    assert size["many"] < 1.2 * size["few"]


def test_upkeep_keeps_the_same_hours_after_restart_and_repetition(spark, scratch):
    src, as_of = data_dir("sf0.001"), "2024-03-11 06:00:00"
    inp, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    valid = sensors.valid_readings(sensors.readings(spark, src)).withColumn("hour", F.date_trunc("hour", "event_time"))
    hours = valid.groupBy("hour").agg(F.count("*").alias("n"), F.count_distinct("sensorId"))
    expected = spark_rows(hours.where("hour + INTERVAL 1 HOUR > TIMESTAMP '2024-03-11 06:00:00' - INTERVAL 7 DAYS"))
    assert 0 < len(expected) < hours.count()

    split_table(src, inp, "sensor_messages", 3, keep=2)
    first = upkeep.ArchiveUpkeep(spark, out)
    run_sensors(spark, inp, out)
    first.run(as_of, 7)
    assert [len([n for n in os.listdir(f"{out}/{name}") if n.startswith("version")]) for name in upkeep.SUMMARIES] == [1, 1, 1]
    split_table(src, inp, "sensor_messages", 3)
    second = upkeep.ArchiveUpkeep(spark, out)  # another process goes on with the stream
    run_sensors(spark, inp, out)
    for _ in range(2):
        second.run(as_of, 7)
        found = upkeep.kept_hours(spark, out)
        assert_same_rows(spark_rows(found.drop("file_count")), expected)
        assert {r.file_count for r in found.collect()} == {1}
    assert_same_rows(spark_rows(sensor_stream.read_summary(spark, out)), spark_rows(batch_summary(spark, src)), places=12)
    kept = upkeep.read_kept(spark, out)
    assert kept.count() == kept.select("partition", "offset").distinct().count() == sum(r[1] for r in expected)


def test_messages_travel_in_packs_of_one_stretch(monkeypatch):
    offsets = [5, 2 * seen.STRETCH, 6, 5, 7]
    batch = pa.RecordBatch.from_pydict({
        "topic": ["t"] * 5, "partition": pa.array([0, 0, 0, 0, None], pa.int32()), "offset": offsets,
        "value": [b"a", b"b", b"c", b"a", b"d"], "stretch": [o // seen.STRETCH for o in offsets]})
    packs = pa.Table.from_batches(seen.pack_stretches([batch]))
    assert packs.select(seen.STRETCH_KEYS).to_pylist() == [
        {"topic": "t", "partition": p, "stretch": s} for p, s in ((0, 0), (0, 2), (None, 0))]
    messages = pa.Table.from_batches(seen.unpack_messages(packs.select(["messages"]).to_batches()))
    assert messages["offset"].to_pylist() == [5, 6, 5, 2 * seen.STRETCH, 7]
    assert messages["value"].to_pylist() == [b"a", b"c", b"a", b"b", b"d"]

    monkeypatch.setattr(seen, "PACK_BYTES", 1)  # large messages travel alone
    assert sum(part.num_rows for part in seen.pack_stretches([batch])) == 5
