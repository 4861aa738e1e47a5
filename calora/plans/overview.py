"""Portfolio overview: one row per building with its headline indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calora.plans import comfort, savings, silo


def building_overview(telemetry: DataFrame, params: DataFrame, as_of, threshold_pct: float) -> DataFrame:
    """Latest silo level, last whole month's energy saving and dwellings in alarm.

    Every building in the settings table has a row; missing indicators are NULL
    and missing alarm counts are 0. Each input is already reduced to one row per
    building before the joins.
    """
    level = silo.latest_level(silo.silo_autonomy_pct(telemetry, params), params).select(
        "building_id", F.col("day").alias("silo_day"), "remaining_pct"
    )
    monthly = savings.energy_saving(telemetry, params, as_of, whole_months=True)
    last = monthly.groupBy("building_id").agg(
        F.max_by(F.struct("month", "saving_pct"), F.col("month")).alias("m")
    ).select("building_id", F.col("m.month").alias("last_month"), F.col("m.saving_pct").alias("energy_saving_pct"))
    alarms = comfort.discomfort_alarm(telemetry, params, as_of, threshold_pct).groupBy("building_id").agg(
        F.count(F.lit(1)).alias("dwellings_observed"),
        F.count(F.when(F.col("alarm"), F.lit(1))).alias("dwellings_in_alarm"),
    )
    out = (
        params.select("building_id")
        .join(level, "building_id", "left")
        .join(last, "building_id", "left")
        .join(alarms, "building_id", "left")
    )
    return out.select(
        "building_id",
        "silo_day",
        "remaining_pct",
        "last_month",
        "energy_saving_pct",
        F.coalesce("dwellings_observed", F.lit(0)).cast("bigint").alias("dwellings_observed"),
        F.coalesce("dwellings_in_alarm", F.lit(0)).cast("bigint").alias("dwellings_in_alarm"),
    )
