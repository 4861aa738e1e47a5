"""Devices that stopped reporting.

A silence is longer than a day, so it always lies between the last reading of
one day and the first reading of a later one. Readings are therefore reduced to
two instants per device and day before they are put in order, which keeps a
meter that sends a large share of all rows cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from calora import schemas
from calora.functions import periods
from calora.operators.selection import restrict

HOUR_MICROS = 3_600_000_000


def silent_devices(telemetry: DataFrame, as_of, gap_days: int = 7) -> DataFrame:
    """Every stretch of more than ``gap_days`` (at least 1) days without a reading, up to ``as_of`` 00:00.

    A reading has at least one measure. ``silent_until`` is NULL while a
    device is still silent; the time before its first reading does not count.
    """
    if gap_days < 1:
        raise ValueError("gap_days must be at least 1")
    readings = restrict(telemetry, end=as_of, end_inclusive=False).where(F.coalesce(*schemas.MEASURES).isNotNull())
    days = readings.groupBy("building_id", "entity_id", F.to_date("ts").alias("day")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("silent_from")
    )
    device = Window.partitionBy("building_id", "entity_id").orderBy("day")
    gaps = days.withColumn("silent_until", F.lead("first").over(device))
    end = F.coalesce("silent_until", periods.midnight(as_of))
    hours = (F.unix_micros(end) - F.unix_micros("silent_from")) / F.lit(float(HOUR_MICROS))
    return gaps.select("building_id", "entity_id", "silent_from", "silent_until", hours.alias("silent_hours")).where(
        F.col("silent_hours") > 24 * gap_days
    )
