"""Semantic decisions on small rows built here (including odd rows)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from quarry.functions.text import code_points, line_tokens
from quarry.operators import ledger
from quarry.operators.aggregates import agg_dedup_audit, agg_duplicate_keys, agg_first_n, agg_holiday_comparison
from quarry.operators.cleaning import filter_delimited, filter_modulo, in_ranges
from quarry.operators.hierarchy import subtrees, tree_paths
from quarry.plans import access, organization, sales, sensors
from quarry.plans.purchase_streams import window_totals
from quarry.plans.ratings import movie_genres, repair_titles
from quarry.sources.files import scan_latest_partition

SALES = "Store bigint, Dept int, Date date, Weekly_Sales double, IsHoliday boolean"


def test_range_check_keeps_closed_ends_and_drops_null_and_nan(spark):
    df = spark.createDataFrame([(v,) for v in [-50.0, 0.0, 150.0, 150.01, None, float("nan")]], "temperature double")
    kept = [r[0] for r in df.where(in_ranges({"temperature": (-50.0, 150.0)})).collect()]
    assert sorted(kept) == [-50.0, 0.0, 150.0]


def test_modulo_keeps_even_including_negative(spark):
    df = spark.range(-4, 11).withColumnRenamed("id", "k")
    assert sorted(r.k for r in filter_modulo(df, "k").collect()) == [-4, -2, 0, 2, 4, 6, 8, 10]


def test_delimited_filter_keeps_matches(spark):
    df = spark.createDataFrame([("a,b,20",), ("c,d,15",), ("e,f,25",), ("g,h,17",), ("short",)], "line string")
    out = filter_delimited(df, "line", 2, lambda f: f.try_cast("int") < 18)
    assert sorted(r.line for r in out.collect()) == ["c,d,15", "g,h,17"]


def test_trend_uses_previous_valid_row(spark):
    d = dt.date(2022, 1, 7)
    rows = [(1, 1, d, 10.0, False), (1, 1, d + dt.timedelta(7), -5.0, False), (1, 1, d + dt.timedelta(14), 30.0, None)]
    out = sales.weekly_trend(sales.valid_sales(spark.createDataFrame(rows, SALES))).orderBy("Date").collect()
    assert [(r.Previous_Weekly_Sales, r.Weekly_Trend) for r in out] == [(None, None), (10.0, 20.0)]


def test_holiday_sides_stay_null_and_null_flags_drop(spark):
    d = dt.date(2022, 1, 7)
    rows = [(1, 1, d, 5.0, True), (1, 2, d, 7.0, None), (1, 3, d, 1.0, False), (1, 3, d, 2.0, True)]
    out = {(r.Store, r.Dept): (r.Holiday_Sales, r.Non_Holiday_Sales)
           for r in agg_holiday_comparison(spark.createDataFrame(rows, SALES), ["Store", "Dept"], "IsHoliday",
                                           "Weekly_Sales").collect()}
    assert out == {(1, 1): (Decimal("5.00"), None), (1, 3): (Decimal("2.00"), Decimal("1.00"))}


def test_store_report_sums_exactly_and_orders(spark):
    d = dt.date(2022, 1, 7)
    rows = [(2, 1, d, 0.1, False)] * 3 + [(1, 1, d, 0.2, False), (1, 2, d, 0.1, True), (3, 1, d, -1.0, False),
                                          (3, None, d, 9.0, False)]
    out = sales.store_report(sales.sales_totals(sales.valid_sales(spark.createDataFrame(rows, SALES)))).collect()
    assert [r.Store for r in out] == [1, 2]  # equal totals 0.3: ties by store
    assert out[0].Average_Weekly_Sales == 0.15 and out[1].Total_Weekly_Sales_Millions == 0.3 / 1e6


def test_title_repair(spark):
    movies = spark.createDataFrame(
        [(1, "Heat (1995)", "Action"), (2, "Nameless", "Drama"), (3, "Lost", None), (4, "In (1999) Middle", "X")],
        "movieId bigint, title string, genres string")
    meta = spark.createDataFrame([(1, "2001-01-01"), (2, "1987"), (4, "")], "movieId bigint, release_date string")
    got = {r.movieId: r.title for r in repair_titles(movies, meta).collect()}
    assert got == {1: "Heat (1995)", 2: "Nameless (1987)", 3: "Lost", 4: "In (1999) Middle"}


def test_genres_are_trimmed_renamed_and_distinct(spark):
    movies = spark.createDataFrame(
        [(1, "Comedy| Sci-Fi |"), (1, "Comedy"), (2, None), (3, "sci-fi|(no genres listed)")],
        "movieId bigint, genres string")
    got = sorted((r.movieId, r.genre) for r in movie_genres(movies).collect())
    assert got == [(1, "Comedy"), (1, "Science Fiction"), (3, "(no genres listed)"), (3, "sci-fi")]


def test_dedup_keeps_rows_differing_in_any_column(spark):
    schema = "movieId bigint, title string, genres string"
    df = spark.createDataFrame([(1, "A", "x"), (1, "A", "x"), (1, "A", "y"), (2, None, None), (2, None, None)], schema)
    assert df.distinct().count() == 3
    assert df.distinct().distinct().count() == 3
    dup = {(r.movieId, r.title): r["count"] for r in agg_duplicate_keys(df, ["movieId", "title"]).collect()}
    assert dup == {(1, "A"): 3, (2, None): 2}
    audit = agg_dedup_audit(df).collect()[0]
    assert (audit.rows_before, audit.rows_after, audit.rows_removed) == (5, 3, 2)


def test_tumbling_windows_are_half_open(spark):
    base = dt.datetime(2024, 3, 4, 0, 0, 0, tzinfo=dt.timezone.utc)
    rows = [("t", 0, 1, 5, base + dt.timedelta(seconds=9.999)), ("t", 0, 2, 7, base + dt.timedelta(seconds=10)),
            ("t", 0, 2, 7, base + dt.timedelta(seconds=10))]  # a stored copy
    df = spark.createDataFrame(rows, "topic string, `partition` int, `offset` bigint, amount bigint, event_time timestamp")
    got = sorted((r.window_start.second, r.total_amount) for r in window_totals(df).collect())
    assert got == [(0, 5), (10, 7)]


def _events(spark, rows):
    return spark.createDataFrame(
        rows, "item_id bigint, start_stock int, kind string, request_id bigint, ref_id bigint, quantity int, "
              "ts timestamp, part int, off bigint")


def test_ledger_rejected_request_uses_no_stock(spark):
    t = dt.datetime(2024, 1, 1)
    ev = _events(spark, [(1, 5, "allocate", 10 + i, None, q, t + dt.timedelta(minutes=i), 0, i)
                         for i, q in enumerate([3, 4, 2])])
    got = {r.request_id: (r.ok, r.reason, r.stock_after) for r in ledger.decide(ev).collect()}
    assert got == {10: (True, None, 2), 11: (False, "insufficient_stock", 2), 12: (True, None, 0)}


def test_ledger_returns_free_only_their_own_allocation(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [
        (1, 4, "allocate", 1, None, 3, t, 0, 0),
        (1, 4, "return", 2, 99, None, t + dt.timedelta(minutes=1), 0, 1),   # names nothing open
        (1, 4, "return", 3, 1, None, t + dt.timedelta(minutes=2), 0, 2),
        (1, 4, "return", 4, 1, None, t + dt.timedelta(minutes=3), 0, 3),    # already returned
        (1, 4, "allocate", 5, None, 0, t + dt.timedelta(minutes=4), 0, 4),
        (2, 0, "allocate", 6, None, 1, t, 0, 0),
    ]
    got = {r.request_id: (r.ok, r.reason, r.stock_after, r.units) for r in ledger.decide(_events(spark, rows), 3).collect()}
    assert got[1] == (True, None, 1, 3)
    assert got[2][0] is False and got[4][0] is False
    assert got[3] == (True, None, 4, 3)
    assert got[5] == (False, "bad_quantity", 4, None)
    assert got[6] == (False, "insufficient_stock", 0, None)


def test_changes_delete_wins_and_last_update_applies(spark):
    # made-up accounts and change messages for the test
    users = spark.createDataFrame(
        [(1, "a@x", "A", "user", 10, 100, True, "C", 5), (2, "b@x", "B", "user", 10, 100, True, "C", 6),
         (3, "c@x", "C", "admin", 11, 100, True, "C", 7)],
        "id bigint, email string, name string, role string, department_id bigint, organization_id bigint, "
        "is_active boolean, city string, salary int")
    t = dt.datetime(2024, 1, 1)
    changes = spark.createDataFrame(
        [("delete", 1, None, None, None, None, t, 0, 0), ("update", 1, "A2", "admin", 12, False, t, 0, 1),
         ("update", 2, "B1", "user", 10, True, t, 0, 2), ("update", 2, "B2", None, 13, False, t, 1, 0),
         ("update", 9, "Z", "user", 1, True, t, 0, 3)],
        "op string, id bigint, name string, role string, departmentId bigint, isActive boolean, ts timestamp, "
        "part int, off bigint")
    got = {r.id: r for r in organization.apply_changes(users, changes).collect()}
    assert set(got) == {2, 3}
    assert (got[2].name, got[2].role, got[2].department_id, got[2].is_active) == ("B2", None, 13, False)
    assert got[3].name == "C"


def test_access_rules(spark):
    # made-up users, units and requests for the test
    users = spark.createDataFrame([(1, "ADMIN"), (2, "manager"), (3, "user"), (4, None)], "id bigint, role string")
    units = spark.createDataFrame(
        [(100, "organization", True, False), (200, "department", True, True)],
        "unit_id bigint, kind string, meeting_enabled boolean, equipment_enabled boolean")
    reqs = spark.createDataFrame(
        [(1, 1, 100, "create_department"), (2, 2, 100, "read_user"), (3, 3, 100, "read_equipment"),
         (4, 3, 100, "delete_user"), (5, 3, 200, "read_user"), (6, 9, 100, "read_user"), (7, 4, 100, "read_user"),
         (8, 1, 100, "read_meeting"), (9, 1, 100, "launch_rocket")],
        "requestId bigint, userId bigint, organizationId bigint, permission string")
    got = {r.request_id: r.reason for r in access.audit(reqs, users, units, access.default_grants(spark)).collect()}
    assert got == {1: None, 2: "unknown_role", 3: "module_disabled", 4: "not_permitted",
                   5: "unknown_organization", 6: "unknown_user", 7: "unknown_role", 8: None, 9: "not_permitted"}


def test_role_grants_expand_inheritance(spark):
    got = {}
    for r in access.default_grants(spark).collect():
        got.setdefault(r.role, set()).add(r.permission)
    assert {k: len(v) for k, v in got.items()} == {"user": 6, "department_head": 14, "admin": 18, "super_admin": 20}
    expected, inherited = {}, set()
    for role in ("user", "department_head", "admin", "super_admin"):
        expected[role] = inherited = inherited | set(access.ROLE_OWN_PERMISSIONS[role])
    assert got == expected


def test_tree_paths_roots_cycles_and_depth(spark):
    units = spark.createDataFrame(
        [(1, None, "Org"), (2, 1, "Dept"), (3, 2, "Team"), (4, 99, "Orphan"), (5, 6, "C1"), (6, 5, "C2")],
        "unit_id bigint, parent_id bigint, name string")
    got = {r.unit_id: (r.root_id, r.depth, list(r.path_ids), list(r.path_names)) for r in tree_paths(units).collect()}
    assert got == {1: (1, 0, [1], ["Org"]), 2: (1, 1, [1, 2], ["Org", "Dept"]),
                   3: (1, 2, [1, 2, 3], ["Org", "Dept", "Team"]), 4: (4, 0, [4], ["Orphan"])}
    anchors = units.where(F.col("unit_id").isin(2, 5))
    sub = sorted((r.anchor_id, r.unit_id, r.levels) for r in subtrees(units, anchors).collect())
    assert sub == [(2, 2, 0), (2, 3, 1), (5, 5, 0), (5, 6, 1)]


def test_long_chains_and_cycles_end(spark):
    rows = [(i, i - 1 if i else None, f"u{i}") for i in range(1000)] + [(2000 + i, 2000 + (i + 1) % 5, "c") for i in range(5)] + [(3000, 2002, "t")]
    units = spark.createDataFrame(rows, "unit_id bigint, parent_id bigint, name string")
    paths = tree_paths(units).collect()
    assert sorted((r.unit_id, r.root_id, r.depth) for r in paths) == [(i, 0, i) for i in range(1000)]
    assert all(list(r.path_ids) == [*range(r.unit_id + 1)] for r in paths)
    below = subtrees(units, units.where("unit_id IN (990, 2000, 3000)")).collect()
    assert sorted(map(tuple, below)) == [(990, 990 + i, i) for i in range(10)] + [
        (2000, 2000, 0), (2000, 2001, 4), (2000, 2002, 3), (2000, 2003, 2), (2000, 2004, 1), (2000, 3000, 4), (3000, 3000, 0)]


def test_roles_that_inherit_in_a_circle(spark):
    own = spark.createDataFrame([("a", "x"), ("b", "y"), ("c", "z")], "role string, permission string")
    parents = spark.createDataFrame([("a", "b"), ("b", "a"), ("c", "a"), ("d", "c")], "role string, parent string")
    held = sorted(map(tuple, access.role_grants(own, parents).collect()))
    assert held == [(r, p) for r, ps in (("a", "xy"), ("b", "xy"), ("c", "xyz"), ("d", "xyz")) for p in ps]


def test_latest_partition_compares_hours_as_times(spark, scratch):
    from datetime import datetime

    rows = [(1, "2023-12-31-23"), (2, "2024-01-01-00"), (3, "2024-01-01-00")]
    spark.createDataFrame(rows, "v int, hour string").write.partitionBy("hour").parquet(f"{scratch}/a")
    got = scan_latest_partition(spark, f"{scratch}/a", "hour", "v int, hour string",
                                order_key=lambda v: datetime.strptime(v, "%Y-%m-%d-%H"))
    assert sorted(r.v for r in got.collect()) == [2, 3]
    assert scan_latest_partition(spark, f"{scratch}/missing", "hour", "v int, hour string").count() == 0


def test_latest_hour_of_readings(spark):
    t = dt.datetime(2023, 12, 31, 23, 59, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(1, t), (2, t + dt.timedelta(minutes=2)), (3, t + dt.timedelta(minutes=61))],
                               "offset bigint, event_time timestamp")
    assert sorted(r.offset for r in sensors.latest_hour(df).collect()) == [3]


def test_tokens_and_code_points(spark):
    df = spark.createDataFrame([(" a  b  ",), ("   ",), ("",), ("x\ty",), ("😀é\r",)], "line string")
    toks = [list(r.t) for r in df.select(line_tokens(F.col("line")).alias("t")).collect()]
    assert toks == [["", "a", "", "b"], [], [], ["x\ty"], ["😀é\r"]]
    chars = [list(r.c) for r in df.select(code_points(F.col("line")).alias("c")).collect()]
    assert chars == [[" ", "a", " ", " ", "b", " ", " "], [" ", " ", " "], [], ["x", "\t", "y"], ["😀", "é", "\r"]]


def test_merge_published_summaries(spark):
    schema = sensors.SUMMARY_SCHEMA
    old = spark.createDataFrame([("a", 10.0, 1.0, 1.0, 2.0, 0.0, 5.0, 3), ("b", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1)], schema)
    new = spark.createDataFrame([("a", 20.0, 3.0, 0.5, 9.0, 1.0, 4.0, 1), ("c", 2.0, 2.0, 2.0, 2.0, 2.0, 2.0, 2)], schema)
    got = {r.sensorId: r for r in sensors.merge_published(old, new).collect()}
    assert got["a"].avgTemperature == 12.5 and got["a"].weight == 4
    assert (got["a"].minTemperature, got["a"].maxTemperature) == (0.5, 9.0)
    assert got["b"].weight == 1 and got["c"].weight == 2


def test_state_merge_of_any_split_equals_whole(spark):
    rows = [("s%d" % (i % 3), float(i % 7) - 2.5, float(i % 11)) for i in range(60)]
    df = spark.createDataFrame(rows, "sensorId string, temperature float, humidity float")
    whole = {r.sensorId: r for r in sensors.summarize(df).collect()}
    parts = [df.where(F.col("humidity") < 4), df.where((F.col("humidity") >= 4) & (F.col("humidity") < 8)),
             df.where(F.col("humidity") >= 8)]
    state = sensors.summary_state(parts[0])
    for p in parts[1:]:
        state = sensors.merge_states(state, sensors.summary_state(p))
    merged = {r.sensorId: r for r in sensors.publish(state).collect()}
    for k, w in whole.items():
        m = merged[k]
        assert m.weight == w.weight and m.minTemperature == w.minTemperature and m.maxHumidity == w.maxHumidity
        assert abs(m.avgTemperature - w.avgTemperature) < 1e-9


def test_first_n_per_group_keeps_repeats(spark):
    df = spark.createDataFrame([(0, 5), (0, 1), (0, 1), (0, 9), (1, 3)], "g int, k bigint")
    got = {r.g: list(r.first) for r in agg_first_n(df, ["g"], "k", 3, "first").collect()}
    assert got == {0: [1, 1, 5], 1: [3]}


def test_sorted_pairs_text_folder_keeps_the_order(spark):
    from quarry.plans import commerce
    from tests.helpers import data_dir

    base = data_dir("sf0.001")
    numbered = commerce.sorted_pairs_text(spark, base)
    back = commerce.sorted_pairs_text_readback(spark, base)
    assert [tuple(r) for r in back.orderBy("position").collect()] == \
        [tuple(r) for r in numbered.orderBy("position").collect()]


def test_nan_amounts_do_not_break_money_sums(spark):
    d = dt.date(2022, 1, 7)
    rows = [(1, 1, d, float("nan"), False), (1, 1, d, 2.5, False), (1, 2, d, float("inf"), True)]
    out = {r.Store: r for r in sales.store_report(sales.sales_totals(sales.valid_sales(spark.createDataFrame(rows, SALES)))).collect()}
    assert out[1].Total_Weekly_Sales_Millions == 2.5 / 1e6
