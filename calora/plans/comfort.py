"""Dwelling comfort: hours outside the comfort limits.

Room sensors are the entities whose whole id matches the building's pattern.
Their readings are averaged per sensor and UTC hour, each hourly mean is tested
against the building's seasonal limits, and flagged hours are summed per
dwelling (the five-character code in the entity id) and day. Two sensors in one
dwelling both count, so a day can exceed 24 hours.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calora.functions import comfort, periods
from calora.operators.climate import hourly_means
from calora.operators.selection import of_room_sensors, restrict

LIMITS = (
    "building_id",
    "temp_min_summer",
    "temp_max_summer",
    "temp_min_winter",
    "temp_max_winter",
    "humidity_min_summer",
    "humidity_max_summer",
    "humidity_min_winter",
    "humidity_max_winter",
    "co2_max",
    "summer_after_doy",
    "summer_before_doy",
)

FLAG_COLUMNS = (
    "building_id",
    "entity_id",
    "dwelling_id",
    "hour_start",
    "temperature",
    "humidity",
    "co2",
    "season",
    "discomfort",
)


def hourly_climate(telemetry: DataFrame, params: DataFrame, start=None, end=None, end_inclusive: bool = True) -> DataFrame:
    """Hourly means per room sensor, optionally within a reading range.

    All entities are averaged first, so ids are matched per hour and not per reading.
    """
    hourly = hourly_means(restrict(telemetry, start, end, end_inclusive))
    return of_room_sensors(hourly, params).select(
        "building_id", "entity_id", "dwelling_id", "hour_start", "temperature", "humidity", "co2"
    )


def flag_hours(hourly: DataFrame, params: DataFrame, day_tz: str | Column | None = None, breakdown: bool = False) -> DataFrame:
    """Test each sensor-hour against its building's seasonal limits.

    With ``day_tz`` the season and the ``day`` column come from the hour's
    local time; the hour itself stays a UTC bucket. A zone that differs between
    buildings is a column of ``hourly``. ``breakdown`` adds one 0/1 column per
    measure and the local hour.
    """
    joined = hourly.join(params.select(*LIMITS), "building_id", "inner")
    local = F.col("hour_start") if day_tz is None else F.from_utc_timestamp(F.col("hour_start"), day_tz)
    season = comfort.season_of(local)
    cols: list[Column | str] = [
        "building_id",
        "entity_id",
        "dwelling_id",
        "hour_start",
        "temperature",
        "humidity",
        "co2",
        season.alias("season"),
        comfort.discomfort(season).alias("discomfort"),
        F.to_date(local).alias("day"),
    ]
    if breakdown:
        cols += [
            comfort.as_flag(comfort.temperature_breach(season)).alias("temperature_flag"),
            comfort.as_flag(comfort.humidity_breach(season)).alias("humidity_flag"),
            comfort.as_flag(comfort.co2_breach()).alias("co2_flag"),
            F.hour(local).alias("local_hour"),
        ]
    return joined.select(*cols)


def discomfort_flag(telemetry: DataFrame, params: DataFrame, start, end) -> DataFrame:
    """Hourly verdict per room sensor for readings from ``start`` to ``end`` 00:00."""
    return flag_hours(hourly_climate(telemetry, params, start, end), params).select(*FLAG_COLUMNS)


def daily_hours(flags: DataFrame) -> DataFrame:
    return flags.groupBy("building_id", "dwelling_id", "day").agg(
        F.sum("discomfort").cast("bigint").alias("discomfort_hours")
    )


def daily_discomfort(telemetry: DataFrame, params: DataFrame, start, end, day_tz: str | None = None) -> DataFrame:
    """Discomfort hours per dwelling and day (UTC, or local with ``day_tz``)."""
    flags = flag_hours(hourly_climate(telemetry, params, start, end), params, day_tz=day_tz)
    return daily_hours(flags)


def discomfort_by_measure(telemetry: DataFrame, params: DataFrame, start, end) -> DataFrame:
    """Hours per dwelling and day breaching each measure's limit separately."""
    flags = flag_hours(hourly_climate(telemetry, params, start, end), params, breakdown=True)
    return flags.groupBy("building_id", "dwelling_id", "day").agg(
        F.sum("temperature_flag").cast("bigint").alias("temperature_hours"),
        F.sum("humidity_flag").cast("bigint").alias("humidity_hours"),
        F.sum("co2_flag").cast("bigint").alias("co2_hours"),
        F.sum("discomfort").cast("bigint").alias("discomfort_hours"),
    )


def discomfort_by_local_hour(telemetry: DataFrame, zoned_params: DataFrame) -> DataFrame:
    """Sensor-hours and breaches per building, season and hour of the local day.

    ``zoned_params`` also holds each building's ``time_zone``. When clocks go
    back, both hours with the same local label count.
    """
    hourly = hourly_climate(telemetry, zoned_params).join(zoned_params.select("building_id", "time_zone"), "building_id")
    flags = flag_hours(hourly, zoned_params, day_tz=F.col("time_zone"), breakdown=True)
    hours = flags.groupBy("building_id", "season", "local_hour").agg(
        F.count(F.lit(1)).alias("observed_hours"),
        F.sum("temperature_flag").cast("bigint").alias("temperature_hours"),
        F.sum("humidity_flag").cast("bigint").alias("humidity_hours"),
        F.sum("co2_flag").cast("bigint").alias("co2_hours"),
        F.sum("discomfort").cast("bigint").alias("discomfort_hours"),
    )
    return hours.withColumn("discomfort_pct", F.col("discomfort_hours") / F.col("observed_hours") * F.lit(100.0))


def _alarm_columns(threshold_pct: float) -> list[Column]:
    pct = F.col("discomfort_hours").cast("double") / F.col("observed_hours").cast("double") * F.lit(100.0)
    return [pct.alias("discomfort_pct"), (pct > F.lit(float(threshold_pct))).alias("alarm")]


def discomfort_alarm(telemetry: DataFrame, params: DataFrame, as_of, threshold_pct: float) -> DataFrame:
    """Share of discomfort hours per dwelling over the seven days before ``as_of``.

    The threshold is required: an alarm fires when the share is strictly above it.
    """
    end = periods.as_date(as_of)
    start = end - dt.timedelta(days=7)
    flags = flag_hours(hourly_climate(telemetry, params, start, end, end_inclusive=False), params)
    agg = flags.groupBy("building_id", "dwelling_id").agg(
        F.count(F.lit(1)).alias("observed_hours"),
        F.sum("discomfort").cast("bigint").alias("discomfort_hours"),
    )
    return agg.select("building_id", "dwelling_id", "observed_hours", "discomfort_hours", *_alarm_columns(threshold_pct))


def rolling_discomfort_alarm(telemetry: DataFrame, params: DataFrame, threshold_pct: float, days: int = 7) -> DataFrame:
    """For every dwelling-day with readings, the alarm over the ``days`` days ending that day.

    Sensor-hours are first reduced to one row per dwelling and day, so the
    range window runs over a short daily series per dwelling.
    """
    flags = flag_hours(hourly_climate(telemetry, params), params)
    daily = flags.groupBy("building_id", "dwelling_id", "day").agg(
        F.count(F.lit(1)).alias("obs"), F.sum("discomfort").alias("flagged")
    )
    w = Window.partitionBy("building_id", "dwelling_id").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    rolled = daily.select(
        "building_id",
        "dwelling_id",
        "day",
        F.sum("obs").over(w).cast("bigint").alias("observed_hours"),
        F.sum("flagged").over(w).cast("bigint").alias("discomfort_hours"),
    )
    return rolled.select(
        "building_id", "dwelling_id", "day", "observed_hours", "discomfort_hours", *_alarm_columns(threshold_pct)
    )


def monthly_comfort_summary(telemetry: DataFrame, params: DataFrame) -> DataFrame:
    """Per dwelling and UTC month: sensor-hours observed, hours in discomfort and their share.

    Each measure's breaches are counted too, for monthly comfort reports.
    """
    flags = flag_hours(hourly_climate(telemetry, params), params, breakdown=True)
    agg = flags.groupBy("building_id", "dwelling_id", periods.month_label(F.col("hour_start")).alias("month")).agg(
        F.count(F.lit(1)).alias("observed_hours"),
        F.sum("discomfort").cast("bigint").alias("discomfort_hours"),
        F.sum("temperature_flag").cast("bigint").alias("temperature_hours"),
        F.sum("humidity_flag").cast("bigint").alias("humidity_hours"),
        F.sum("co2_flag").cast("bigint").alias("co2_hours"),
    )
    return agg.select(
        "building_id",
        "dwelling_id",
        "month",
        "observed_hours",
        "discomfort_hours",
        (F.col("discomfort_hours").cast("double") / F.col("observed_hours").cast("double") * F.lit(100.0)).alias(
            "discomfort_pct"
        ),
        "temperature_hours",
        "humidity_hours",
        "co2_hours",
    )


def dwelling_sensors(telemetry: DataFrame, params: DataFrame) -> DataFrame:
    """Which room sensors feed each dwelling, over what time, and how many per dwelling."""
    per_entity = telemetry.groupBy("building_id", "entity_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("readings")
    )
    per_entity = of_room_sensors(per_entity, params).select(
        "building_id", "entity_id", "dwelling_id", "first_ts", "last_ts", "readings"
    )
    w = Window.partitionBy("building_id", "dwelling_id")
    return per_entity.withColumn("sensors_in_dwelling", F.count(F.lit(1)).over(w))
