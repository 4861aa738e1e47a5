"""Hourly room climate: the mean of each gauge per sensor and UTC hour.

Hours are UTC instants, so a local clock change never merges two hours. NULL
(and NaN, already NULL after the scan) readings are skipped; an hour whose
readings of a gauge are all missing has a NULL mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calora.functions import periods

GAUGES = ("temperature", "humidity", "co2")


def hourly_means(readings: DataFrame) -> DataFrame:
    """One row per building, entity and UTC hour with a reading."""
    return readings.groupBy(
        "building_id", "entity_id", periods.hour_start(F.col("ts")).alias("hour_start")
    ).agg(*[F.avg(g).alias(g) for g in GAUGES])


def hourly_sums(readings: DataFrame) -> DataFrame:
    """Sum and number of each gauge's values per building, entity and UTC hour, to be added up later."""
    sums = [c for g in GAUGES for c in (F.sum(g).alias(f"{g}_sum"), F.count(g).alias(f"{g}_count"))]
    return readings.groupBy("building_id", "entity_id", periods.hour_start(F.col("ts")).alias("hour_start")).agg(*sums)


def means_of_sums(parts: DataFrame, *keys: str) -> DataFrame:
    """Means per ``keys`` over rows of :func:`hourly_sums` that count different readings."""
    return parts.groupBy(*keys).agg(*[F.try_divide(F.sum(f"{g}_sum"), F.sum(f"{g}_count")).alias(g) for g in GAUGES])
