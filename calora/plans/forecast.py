"""Forecasts built on the indicator series.

Silo depletion: the building's daily use over the last year (the median of each
month, robust to reset spikes) scales the monthly heating profile. The scaled
profile is then burned day by day until the remaining energy is used up, so a
silo that stands idle in summer still gets a date. There is no horizon.

Next-day discomfort: the forecast for day d+1 blends the dwelling's hours on
day d with its mean over the seven days up to d. Each forecast row carries the
actual hours of its target day when known, so accuracy can be measured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from calora import settings
from calora.functions import savings
from calora.plans import comfort, silo

YEAR_DAYS = 365
# Four years with their leap day.
CYCLE_DAYS = 1461
BLEND = 0.5


def silo_depletion_forecast(telemetry: DataFrame, params: DataFrame) -> DataFrame:
    """When each silo runs empty, by its own use over the last year and the heating profile.

    ``daily_rate_kwh`` is the burn expected on the last day with readings. The
    status is ``empty``, ``idle`` (nothing burned in the last year) or ``forecast``.
    """
    settings.checkpoint_root(telemetry.sparkSession)
    daily = silo.silo_autonomy(telemetry, params).checkpoint()
    known = daily.where(F.col("remaining_kwh").isNotNull())
    last = known.groupBy("building_id").agg(
        F.max("day").alias("last_day"),
        F.max_by("remaining_kwh", "day").alias("remaining_kwh"),
        F.min(F.when(F.col("remaining_kwh") <= 0, F.col("day"))).alias("empty_since"),
    )
    months = (
        daily.join(last.select("building_id", "last_day"), "building_id")
        .where((F.col("day") > F.date_sub("last_day", YEAR_DAYS)) & F.col("usage_kwh").isNotNull())
        .groupBy("building_id", F.month("day").alias("month"))
        .agg(F.percentile_approx("usage_kwh", 0.5, 10_000).alias("usage_kwh"))
    )
    scale = months.groupBy("building_id").agg(
        (F.sum("usage_kwh") / F.sum(savings.profile_weight("energy", F.col("month")))).alias("scale")
    )
    base = last.join(scale, "building_id", "left")
    burning = base.where((F.col("remaining_kwh") > 0) & (F.col("scale") > 0))
    days = burning.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(CYCLE_DAYS))))
    days = days.withColumn("burn", F.col("scale") * savings.profile_weight("energy", F.month(F.date_add("last_day", F.col("k")))))
    so_far = Window.partitionBy("building_id").orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("building_id")
    days = days.withColumns({"burned": F.sum("burn").over(so_far), "cycle_kwh": F.sum("burn").over(whole)})
    # Whole four-year cycles burn alike, so only the last one is searched for its day.
    cycles = F.greatest(F.ceil(F.col("remaining_kwh") / F.col("cycle_kwh")) - 1, F.lit(0))
    days = days.withColumn("cycles", cycles)
    first_empty = (
        days.where(F.col("burned") >= F.col("remaining_kwh") - F.col("cycles") * F.col("cycle_kwh"))
        .groupBy("building_id")
        .agg(F.min(F.date_add("last_day", (F.col("cycles") * CYCLE_DAYS + F.col("k")).cast("int"))).alias("projected_empty"))
    )
    depletion = F.when(F.col("remaining_kwh") <= 0, F.col("empty_since")).otherwise(F.col("projected_empty"))
    status = (
        F.when(F.col("remaining_kwh") <= 0, F.lit("empty"))
        .when(F.col("projected_empty").isNull(), F.lit("idle"))
        .otherwise(F.lit("forecast"))
    )
    return base.join(first_empty, "building_id", "left").select(
        "building_id",
        "last_day",
        "remaining_kwh",
        (F.col("scale") * savings.profile_weight("energy", F.month("last_day"))).alias("daily_rate_kwh"),
        depletion.alias("depletion_date"),
        F.datediff(depletion, F.col("last_day")).alias("days_left"),
        status.alias("status"),
    )


def discomfort_forecast(
    telemetry: DataFrame, params: DataFrame, threshold_pct: float = 50.0, blend: float = BLEND
) -> DataFrame:
    flags = comfort.flag_hours(comfort.hourly_climate(telemetry, params), params)
    daily = flags.groupBy("building_id", "dwelling_id", "day").agg(
        F.count(F.lit(1)).alias("obs"), F.sum("discomfort").alias("hours")
    )
    by_day = Window.partitionBy("building_id", "dwelling_id").orderBy(F.unix_date("day"))
    week, tomorrow = by_day.rangeBetween(-6, 0), by_day.rangeBetween(1, 1)
    out = daily.select(
        "building_id",
        "dwelling_id",
        F.date_add("day", 1).alias("day"),
        (F.lit(blend) * F.col("hours") + F.lit(1 - blend) * F.avg("hours").over(week)).alias("predicted_hours"),
        (F.lit(blend) * F.col("obs") + F.lit(1 - blend) * F.avg("obs").over(week)).alias("expected_hours"),
        F.max("hours").over(tomorrow).cast("bigint").alias("actual_hours"),
    )
    pct = F.try_divide(F.col("predicted_hours"), F.col("expected_hours")) * F.lit(100.0)
    return out.select(
        "building_id",
        "dwelling_id",
        "day",
        "predicted_hours",
        pct.alias("predicted_pct"),
        (pct > F.lit(float(threshold_pct))).alias("warning"),
        "actual_hours",
    )
