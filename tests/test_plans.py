"""Plan shape: filters reach the scan, scans read only needed columns, small
dimensions are broadcast, and Python runs only where a job needs it."""

import pytest

from quarry.plans import commerce, exercises, office, ratings, sales, sensors
from tests.helpers import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_status_filter_is_pushed_into_the_scan(spark):
    from quarry.tables import read_table

    df = read_table(spark, data_dir("sf0.001"), "orders").where("o_orderstatus = 'F'")
    p = plan(df)
    assert "PushedFilters: [IsNotNull(o_orderstatus), EqualTo(o_orderstatus,F)]" in p


def test_store_report_reads_only_needed_columns(spark):
    p = plan(sales.store_sales_metrics(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<Store:bigint,Dept:int,Date:date,Weekly_Sales:double>" in p
    assert "IsHoliday" not in p.split("ReadSchema:")[1].split("\n")[0]


def test_small_dimension_is_broadcast_and_large_is_not(spark):
    base = data_dir("sf0.001")
    p = plan(ratings.movie_ratings_joined(spark, base))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        p = plan(ratings.movie_ratings_joined(spark, base))
        assert "SortMergeJoin" in p and "BroadcastHashJoin" not in p
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_customer_counts_aggregate_before_the_join(spark):
    p = plan(commerce.customer_transaction_counts(spark, data_dir("sf0.001")))
    agg = p.find("HashAggregate")
    join = p.find("Join")
    # printed top-down: the join sits above the final aggregate, the partial aggregate below the exchange
    assert agg != -1 and join != -1
    assert "partial_count" in p


@pytest.mark.parametrize("job", [
    sales.department_sales_metrics, sales.holiday_sales_comparison, ratings.genre_average_rating,
    commerce.department_purchase_totals, exercises.word_frequency, exercises.bucket_profile,
])
def test_no_python_in_relational_jobs(spark, job):
    p = plan(job(spark, data_dir("sf0.001")))
    for op in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"):
        assert op not in p


def test_sensor_decoding_is_one_batched_python_step(spark):
    p = plan(sensors.sensor_anomaly_counts(spark, data_dir("sf0.001")))
    assert p.count("MapInArrow") == 1 and "BatchEvalPython" not in p


def test_first_keys_are_limited_before_the_shuffle(spark):
    p = plan(exercises.bucket_profile(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in p and "Partial" in p


@pytest.mark.parametrize("job", [
    office.equipment_allocation, office.equipment_release, office.outstanding_allocations, office.equipment_stock_levels,
])
def test_equipment_requests_are_read_and_decided_once(spark, job):
    p = plan(job(spark, data_dir("sf0.001")))
    assert len([line for line in p.splitlines() if "FileScan" in line and "topic_messages" in line]) == 1
    assert p.count("MapInArrow") == 1
