"""Forecasts, recommendations and regressions on made-up series, ratings and rows with a known structure, and on the tables."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from quarry.operators.forecast import seasonal_forecast
from quarry.operators.regression import grouped_effects
from quarry.plans import sales
from quarry.tables import read_table
from tests.helpers import data_dir, duckdb_rows


def test_forecast_finds_season_and_level(spark):
    # made-up weekly series that share a season
    def amount(series, week):
        return (series + 1) * 100 * (2 + math.sin(2 * math.pi * week / 52.18)) * (2 if series == 3 and week > 100 else 1)

    first = dt.date(2021, 1, 1)
    rows = [(s, first + dt.timedelta(weeks=w), amount(s, w)) for s in range(6) for w in range(157)] + [(9, first + dt.timedelta(weeks=150), 5.0)]
    series = spark.createDataFrame(rows, "id int, day date, amount double")
    past, future = series.where("day < '2023-10-01'"), series.where("day >= '2023-10-01'")
    found = seasonal_forecast(past, future, ["id"], "day", "amount").collect()
    assert len(found) == 6 * 13  # series 9 has no past
    assert sum(abs(r.forecast / r.amount - 1) for r in found) / len(found) < 0.1
    empty = seasonal_forecast(past.withColumn("amount", F.lit(0.0)), future, ["id"], "day", "amount")
    assert {r.forecast for r in empty.collect()} == {0.0}


def naive_forecasts(weeks):
    return weeks.where("Date < '2023-10-01'").groupBy("Store", "Dept").agg(F.max_by("Actual_Sales", "Date").alias("naive"))


def test_sales_forecast_beats_the_last_week_and_ignores_later_sales(spark, scratch):
    base = data_dir("sf0.01")
    found = sales.weekly_sales_forecast(spark, base)
    weeks = sales.valid_sales(read_table(spark, base, "weekly_sales")).distinct().groupBy("Store", "Dept", "Date").agg(
        F.sum("Weekly_Sales").alias("Actual_Sales"))
    errors = found.join(naive_forecasts(weeks), ["Store", "Dept"]).agg(
        F.sum(F.abs(F.col("Forecast_Sales") - F.col("Actual_Sales"))), F.sum(F.abs(F.col("naive") - F.col("Actual_Sales")))).first()
    assert errors[0] <= 0.9 * errors[1]

    changed = read_table(spark, base, "weekly_sales").withColumn(
        "Weekly_Sales", F.when(F.col("Date") >= "2023-10-01", F.col("Weekly_Sales") * 3 + 1).otherwise(F.col("Weekly_Sales")))
    changed.write.parquet(f"{scratch}/weekly_sales.parquet")
    forecasts = [{(r.Store, r.Dept, r.Date): round(r.Forecast_Sales, 6) for r in df.collect() if r.Actual_Sales > 1}
                 for df in (found, sales.weekly_sales_forecast(spark, scratch))]
    assert forecasts[0].items() <= forecasts[1].items()


def best_share(rows):
    """Explained share by plain least squares with one column for each base."""
    bases = sorted({r[0] for r in rows})
    drivers = np.array([r[1:-1] for r in rows], float)
    dummies = np.array([[r[0] == b for b in bases] for r in rows], float)
    target = np.array([r[-1] for r in rows], float)
    scale = np.abs(drivers).max(axis=0) + 1e-9
    both = np.hstack([dummies, drivers / scale])
    left = target - both @ np.linalg.lstsq(both, target, rcond=None)[0]
    level = target - dummies @ np.linalg.lstsq(dummies, target, rcond=None)[0]
    return 1 - (left @ left) / (level @ level) if level @ level > 1e-9 else 0.0


def test_effects_are_found_beside_base_amounts(spark):
    # made-up rows: group 1 follows known effects, in group 2 a driver repeats another, group 3 never changes
    rng = random.Random(4)
    rows = []
    for n in range(400):
        base, x, y = n % 5, rng.random(), rng.random() * 1000 + 1e6
        rows += [(1, base, x, y, 100.0 * base + 7 * x - 0.5 * y), (2, base, x, 3 * x, 4 * x + rng.random())]
    rows += [(3, 0, 1.0, 2.0, 5.0)] * 3 + [(4, 0, 1.0, 2.0, 5.0)]
    found = {r.g: r for r in grouped_effects(
        spark.createDataFrame(rows, "g int, base int, x double, y double, amount double"), "g", "base", ["x", "y"], "amount").collect()}
    assert abs(found[1].x_effect - 7) < 1e-3 and abs(found[1].y_effect + 0.5) < 1e-6 and found[1].explained_share > 0.999999
    assert abs(found[2].explained_share - best_share([r[1:] for r in rows if r[0] == 2])) < 1e-6
    assert tuple(found[3]) == (3, 3, 0.0, 0.0, 0.0) and tuple(found[4]) == (4, 1, 0.0, 0.0, 0.0)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sales_drivers_explain_as_much_as_plain_least_squares(spark, scale):
    base = data_dir(scale)
    names = ["holiday", "markdown", "temperature", "fuel_price", "cpi", "unemployment"]
    _, rows = duckdb_rows(base, sales.SALES_WITH_DRIVERS_SQL)
    stores = {}
    for store, *row in rows:
        stores.setdefault(store, []).append(row)
    found = {r.Store: r for r in sales.sales_drivers(spark, base).collect()}
    assert found.keys() == stores.keys()
    for store, row in found.items():
        assert row.sale_count == len(stores[store])
        assert row.explained_share >= 0.999 * best_share(stores[store]) - 1e-9
        # the share is that of the effects given
        levels = {}
        for dept, *drivers, amount in stores[store]:
            rest = amount - sum(row[f"{n}_effect"] * d for n, d in zip(names, drivers))
            levels.setdefault(dept, []).append((amount, rest))
        spread = [sum(np.var([pair[i] for pair in level]) * len(level) for level in levels.values()) for i in (0, 1)]
        assert abs(row.explained_share - (1 - spread[1] / spread[0] if spread[0] else 0)) < 1e-6
