"""Approximate aggregates for reporting at scale.

Both sketches merge partial states on the map side, so a group's work is spread
over every task that holds its rows and only small sketch states are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calora.functions import periods
from calora.operators.selection import of_room_sensors

# Rank accuracy of the quantile sketch: the rank error is at most n / ACCURACY.
QUANTILE_ACCURACY = 10_000
# Base-2 logarithm of the distinct-count sketch's size (HyperLogLog): a relative standard deviation of 0.8 %.
DISTINCT_LOG_SIZE = 14


def temperature_quantiles(hourly: DataFrame, probabilities=(0.1, 0.5, 0.9)) -> DataFrame:
    """p10, p50 and p90 of hourly mean temperature per building and UTC month.

    Each quantile is an actual value of the group.
    """
    values = hourly.where(F.col("temperature").isNotNull())
    q = F.percentile_approx("temperature", list(probabilities), QUANTILE_ACCURACY)
    agg = values.groupBy("building_id", periods.month_label(F.col("hour_start")).alias("month")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    names = [f"p{round(p * 100):02d}" for p in probabilities]
    return agg.select("building_id", "month", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def active_sensors(readings: DataFrame, params: DataFrame | None = None) -> DataFrame:
    """Approximate distinct room sensors and exact readings per building and UTC day.

    With ``params``, only entities that match their building's pattern count.
    Readings are first counted per entity and day, so only these counts are
    shuffled and matched. The sketch takes a few bytes per sensor while a
    building has few of them, so many buildings and days fit into a task.
    """
    days = readings.groupBy("building_id", "entity_id", F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("readings"))
    if params is not None:
        days = of_room_sensors(days, params)
    entity = F.concat("entity_id", F.lit("."))  # the sketch would pass over an empty id
    return days.groupBy("building_id", "day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(entity, DISTINCT_LOG_SIZE)).alias("sensors"),
        F.sum("readings").alias("readings"),
    )
