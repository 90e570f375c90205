"""Seasonal forecasts of many weekly series at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def seasonal_forecast(past: DataFrame, future: DataFrame, keys: Sequence[str], date: str, amount: str,
                      half_life: int = 12, steadiness: float = 4.0) -> DataFrame:
    """``future`` with a ``forecast`` for each row whose series is in ``past``.

    A forecast is the series' level times the season of its calendar week.
    Seasons are shared: what all series sold in a week of the year, against
    their own means. Weeks that few sales tell of stay near 1, as if
    ``steadiness`` average ones were added. The level is a mean of the past
    without its seasons, in which a week counts half as much as one
    ``half_life`` weeks later. ``past`` has one row for each series and date,
    with amounts of 0 or more.

    Only weeks of the year and series are grouped, both by partial aggregates.
    """
    series = Window.partitionBy(*keys)
    weeks = past.select(*keys, date, F.col(amount).cast("double").alias("amount")).withColumns({
        "week": F.weekofyear(date), "mean": F.avg("amount").over(series), "newest": F.max(date).over(series)})
    season = weeks.groupBy("week").agg(
        F.try_divide(F.sum("amount") + steadiness * F.avg("mean"), F.sum("mean") + steadiness * F.avg("mean")).alias("season"))
    # nothing sold at all says nothing about a season
    season = season.withColumn("season", F.when(F.col("season") > 0, F.col("season")).otherwise(1.0))
    weight = F.pow(F.lit(0.5), F.datediff("newest", date) / (7 * half_life))
    level = weeks.join(season, "week").groupBy(*keys).agg(
        (F.sum(weight * F.col("amount") / F.col("season")) / F.sum(weight)).alias("level"))
    return future.withColumn("week", F.weekofyear(date)).join(level, list(keys)).join(season, "week", "left").select(
        *(future[c] for c in future.columns), (F.col("level") * F.coalesce("season", F.lit(1.0))).alias("forecast"))
