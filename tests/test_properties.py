"""Property tests on random inputs: the stock ledger equals a plain
sequential fold and never overdraws; deduplication is idempotent."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.operators import ledger

EVENT_SCHEMA = ("item_id bigint, start_stock int, kind string, request_id bigint, ref_id bigint, quantity int, "
                "ts timestamp, part int, off bigint")

events_strategy = st.lists(
    st.tuples(
        st.integers(1, 3),                      # item
        st.sampled_from(["allocate", "return"]),
        st.integers(-1, 6),                     # quantity (allocations)
        st.integers(0, 40),                     # named allocation (returns)
    ),
    min_size=1, max_size=40,
)


def reference_fold(rows, stocks):
    stock = dict(stocks)
    open_allocations = {}
    out = {}
    for item, kind, rid, ref, qty in rows:
        if kind == "allocate":
            if qty is None or qty < 1 or qty > stock[item]:
                out[rid] = (False, stock[item])
            else:
                stock[item] -= qty
                open_allocations[rid] = (item, qty)
                out[rid] = (True, stock[item])
        else:
            hit = open_allocations.get(ref)
            if hit is not None and hit[0] == item:
                del open_allocations[ref]
                stock[item] += hit[1]
                out[rid] = (True, stock[item])
            else:
                out[rid] = (False, stock[item])
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=events_strategy, stocks=st.tuples(st.integers(0, 8), st.integers(0, 8), st.integers(0, 8)))
def test_ledger_matches_a_sequential_fold(spark, events, stocks):
    start = {1: stocks[0], 2: stocks[1], 3: stocks[2]}
    t0 = dt.datetime(2024, 1, 1)
    rows, item_of = [], {}
    for i, (item, kind, qty, ref) in enumerate(events):
        if kind == "return":
            # a return belongs to the item of the allocation it names
            item = item_of.get(ref, item)
            rows.append((item, "return", i, ref, None))
        else:
            item_of[i] = item
            rows.append((item, "allocate", i, None, qty))
    data = [(item, start[item], kind, rid, ref, qty, t0 + dt.timedelta(seconds=rid), 0, rid)
            for item, kind, rid, ref, qty in rows]
    got = {r.request_id: (r.ok, r.stock_after) for r in ledger.decide(spark.createDataFrame(data, EVENT_SCHEMA), 3).collect()}
    assert got == reference_fold(rows, start)
    assert all(stock >= 0 for _, stock in got.values())


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.integers(0, 3), st.sampled_from(["A", "B", None]), st.sampled_from(["x|y", "x", None])),
                     max_size=30))
def test_deduplication_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "movieId bigint, title string, genres string")
    once = sorted(map(tuple, df.distinct().collect()), key=repr)
    twice = sorted(map(tuple, df.distinct().distinct().collect()), key=repr)
    assert once == twice == sorted(set(rows), key=repr)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(readings=st.lists(st.tuples(st.sampled_from(["s1", "s2", "s3"]),
                                   st.floats(-50, 150, width=32), st.floats(0, 100, width=32),
                                   st.integers(0, 3)), min_size=1, max_size=40))
def test_merged_summaries_of_any_split_equal_the_whole(spark, readings):
    from quarry.plans import sensors

    df = spark.createDataFrame(readings, "sensorId string, temperature float, humidity float, part int")
    whole = {r.sensorId: r for r in sensors.summarize(df).collect()}
    state = None
    for p in range(4):
        piece = sensors.summary_state(df.where(df.part == p))
        state = piece if state is None else sensors.merge_states(state, piece)
    merged = {r.sensorId: r for r in sensors.publish(state).collect()}
    assert set(merged) == set(whole)
    for k, w in whole.items():
        m = merged[k]
        assert (m.weight, m.minTemperature, m.maxTemperature, m.minHumidity, m.maxHumidity) == \
            (w.weight, w.minTemperature, w.maxTemperature, w.minHumidity, w.maxHumidity)
        assert abs(m.avgTemperature - w.avgTemperature) <= 1e-9 * max(1.0, abs(w.avgTemperature))
        assert abs(m.avgHumidity - w.avgHumidity) <= 1e-9 * max(1.0, abs(w.avgHumidity))


@given(st.lists(st.lists(st.integers(0, 60), max_size=30), max_size=6))
@settings(max_examples=200, deadline=None)
def test_seen_offsets_are_kept_as_ranges(batches):
    """Every offset passes once, and the ranges are those of a plain set."""
    import pandas as pd

    from quarry.streaming.seen import SeenOffsets

    class Value:
        held = None

        def exists(self):
            return self.held is not None

        def get(self):
            return self.held

        def update(self, value):
            self.held = value

    processor, seen = SeenOffsets(), set()
    processor.ranges = Value()
    for offsets in batches:
        half = len(offsets) // 2
        frames = [pd.DataFrame({"offset": pd.Series(part, dtype="int64")}) for part in (offsets[:half], offsets[half:])]
        passed = [o for frame in processor.handleInputRows((), iter(frames), None) for o in frame["offset"]]
        assert sorted(passed) == sorted(set(offsets) - seen)
        seen |= set(offsets)
        starts = [o for o in sorted(seen) if o - 1 not in seen]
        ends = [o + 1 for o in sorted(seen) if o + 1 not in seen]
        assert (processor.ranges.held or ([], [])) == (starts, ends)
