"""Energy left in each building's wood-chip silo.

The silo holds ``initial_kwh`` (capacity times calorific value, truncated) at
its refill date. Each day's biomass usage is the range of the counter that
day; the balance is the initial energy minus the running total. There is no
floor at zero: a negative balance means the silo would already be empty, and a
meter reset shows as a sharp drop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calora.operators import running, usage
from calora.operators.selection import meter_readings


def daily_biomass_usage(telemetry: DataFrame, params: DataFrame) -> DataFrame:
    """Biomass usage per building and UTC day since the refill date."""
    rows = meter_readings(telemetry, params)
    return rows.groupBy("building_id", F.to_date("ts").alias("day")).agg(
        usage.counter_range(F.col("biomass_meter")).alias("usage_kwh")
    )


def cumulative_usage(telemetry: DataFrame, params: DataFrame) -> DataFrame:
    return running.cumulative_usage(daily_biomass_usage(telemetry, params)).select(
        "building_id", "day", "usage_kwh", "consumed_kwh"
    )


def balance(cumulative: DataFrame, params: DataFrame) -> DataFrame:
    """Add ``initial_kwh`` and ``remaining_kwh`` to a cumulative daily series."""
    initial = params.select("building_id", "initial_kwh")
    return cumulative.join(initial, "building_id", "inner").select(
        "building_id",
        "day",
        "usage_kwh",
        "consumed_kwh",
        "initial_kwh",
        (F.col("initial_kwh").cast("double") - F.col("consumed_kwh")).alias("remaining_kwh"),
    )


def silo_autonomy(telemetry: DataFrame, params: DataFrame) -> DataFrame:
    return balance(cumulative_usage(telemetry, params), params)


def with_pct(autonomy: DataFrame) -> DataFrame:
    return autonomy.withColumn(
        "remaining_pct",
        F.try_divide(F.col("remaining_kwh"), F.col("initial_kwh").cast("double")) * F.lit(100.0),
    )


def silo_autonomy_pct(telemetry: DataFrame, params: DataFrame) -> DataFrame:
    return with_pct(silo_autonomy(telemetry, params)).select(
        "building_id", "day", "remaining_kwh", "remaining_pct"
    )


def latest_level(pct: DataFrame, params: DataFrame) -> DataFrame:
    """The most recent day's balance per building, and days since the refill."""
    latest = pct.groupBy("building_id").agg(
        F.max_by(F.struct("day", "remaining_kwh", "remaining_pct"), F.col("day")).alias("r")
    )
    refill = params.select("building_id", "refill_date")
    return latest.join(refill, "building_id", "inner").select(
        "building_id",
        F.col("r.day").alias("day"),
        F.col("r.remaining_kwh").alias("remaining_kwh"),
        F.col("r.remaining_pct").alias("remaining_pct"),
        F.datediff(F.col("r.day"), F.col("refill_date")).alias("days_since_refill"),
    )
