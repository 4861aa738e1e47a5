"""The nightly run: take in new readings, and correct every daily result that they change.

Only readings received since the last night are read from telemetry. With what
earlier nights kept of theirs (:mod:`calora.sinks.arrivals`), each touched
result is computed as it was before the night and as it is after it. The days
that differ are replaced in the result stores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calora import schemas, settings
from calora.functions import periods
from calora.operators.broadcast import bounded_broadcast
from calora.operators.climate import GAUGES
from calora.operators.running import running_total
from calora.operators.selection import of_room_sensors, with_ids
from calora.plans import comfort
from calora.sinks import arrivals, layout, store

#: Results that differ by less count as equal.
TOLERANCE = 0.001


def _changes(rows: DataFrame, kpi_id: str, dwelling: Column) -> DataFrame:
    """Rows whose ``value`` is new (not ``known`` before) or differs from ``previous_value``."""
    value, previous = F.col("value"), F.col("previous_value")
    same = F.coalesce(F.abs(value - previous) < TOLERANCE, value.isNull() & previous.isNull())
    return rows.where(~F.col("known") | ~same).select(
        "building_id", F.lit(kpi_id).alias("kpi_id"), dwelling.alias("dwelling_id"), "day", "value", "previous_value"
    )


def changed_silo_days(meter_days: DataFrame, params: DataFrame) -> DataFrame:
    """Days whose silo balance the new meter readings change: theirs, and all later ones."""
    own = params.select("building_id", F.col("energy_entity").alias("entity_id"), "refill_date", "initial_kwh")
    days = with_ids(meter_days, "entity_id", own).join(own, ["building_id", "entity_id"]).where("day >= refill_date")
    touched = days.where("is_new").select("building_id").distinct()

    def usage(*, before: bool) -> Column:
        high, low = (F.when(~F.col("is_new"), F.col(c)) if before else F.col(c) for c in ("biomass_high", "biomass_low"))
        return F.max(high) - F.min(low)

    daily = days.join(bounded_broadcast(touched), "building_id", "left_semi").groupBy("building_id", "day", "initial_kwh").agg(
        usage(before=False).alias("usage"), usage(before=True).alias("usage_before"), F.bool_or(~F.col("is_new")).alias("known")
    )
    full = F.col("initial_kwh").cast("double")
    balance = daily.withColumns({"value": full - running_total("usage"), "previous_value": full - running_total("usage_before")})
    return _changes(balance, layout.SILO_KPI, F.lit(""))


def _daily_hours(hours: DataFrame, params: DataFrame, suffix: str, name: str) -> DataFrame:
    means = [F.try_divide(f"{g}_sum{suffix}", f"{g}_count{suffix}").alias(g) for g in GAUGES]
    flags = comfort.flag_hours(hours.select("building_id", "entity_id", "dwelling_id", "hour_start", *means), params)
    daily = comfort.daily_hours(flags)
    return daily.withColumn(name, F.col("discomfort_hours").cast("double")).drop("discomfort_hours")


def changed_comfort_days(sensor_hours: DataFrame, params: DataFrame) -> DataFrame:
    """Dwelling days whose discomfort hours the new sensor readings change."""
    day = F.to_date("hour_start")
    new = of_room_sensors(sensor_hours.where("is_new").select("building_id", "entity_id", day.alias("day")).distinct(), params)
    touched = new.select("building_id", "entity_id", "dwelling_id", "day").checkpoint()
    days = [row[0] for row in touched.select("day").distinct().collect()]  # bounded by the calendar
    dwellings = touched.select("building_id", "dwelling_id", "day").distinct()
    hours = sensor_hours.where(day.isin(days)).withColumn("day", day)
    hours = of_room_sensors(hours, params).join(bounded_broadcast(dwellings), ["building_id", "dwelling_id", "day"], "left_semi")
    sums = [f"{g}_{kind}" for g in GAUGES for kind in ("sum", "count")]
    hours = hours.groupBy("building_id", "entity_id", "dwelling_id", "hour_start").agg(
        *(F.sum(c).alias(c) for c in sums),
        *(F.sum(F.when(~F.col("is_new"), F.col(c))).alias(f"{c}_before") for c in sums),
        F.bool_or(~F.col("is_new")).alias("known"),
    )
    after = _daily_hours(hours, params, "", "value")
    before = _daily_hours(hours.where("known"), params, "_before", "previous_value").withColumn("known", F.lit(True))
    both = after.join(before, ["building_id", "dwelling_id", "day"], "left").withColumn("known", F.coalesce("known", F.lit(False)))
    return _changes(both, layout.COMFORT_KPI, F.col("dwelling_id"))


def _replace_days(spark: SparkSession, path: str, schema, kpi_id: str, rows: DataFrame) -> None:
    """Put ``rows`` into the store in place of those for the same days; every other row stays."""
    buildings = rows.select("building_id").distinct()
    stored = store.read_slices(spark, path, schema, kpi_id, buildings).alias("stored")
    # Labels of silo days carry no year, so the start of the day decides where a stored row has one.
    keys = [c for c in ("building_id", "dwelling_id", "period") if c in schema.fieldNames()]
    fresh = rows.select(*keys, "period_start").alias("fresh")
    same_day = F.coalesce(F.col("stored.period_start") == F.col("fresh.period_start"), F.lit(True))
    for key in keys:
        same_day = same_day & (F.col(f"stored.{key}") == F.col(f"fresh.{key}"))
    kept = stored.join(fresh, same_day, "left_anti")
    store.replace_slices(spark, path, schema, kpi_id, buildings, kept.unionByName(rows))


def take_in(readings: DataFrame, path: str, since, until) -> None:
    """Keep what arrived from ``since`` to ``until``, and before that whatever no earlier night took in."""
    spans = arrivals.kept_spans(readings.sparkSession, path).where(F.col("until") <= periods.midnight(since))
    last = spans.agg(F.to_date(F.max("until"))).first()[0]
    if last != periods.as_date(since):
        arrivals.keep_span(readings, path, last, since)
    arrivals.keep_span(readings, path, since, until)


def nightly_refresh(
    spark: SparkSession, readings: DataFrame, params: DataFrame, kept_path: str, store_path: str, dwelling_store_path: str, since, until
) -> DataFrame:
    """Take in the readings received from ``since`` to ``until`` and correct both stores; returns what changed.

    ``readings`` is telemetry with ``received_at``. One row per changed silo
    balance or dwelling day, with its ``value`` after the night and the
    ``previous_value``. Repeating a night, finished or not, gives the same.
    """
    settings.checkpoint_root(spark)
    take_in(readings, kept_path, since, until)
    meter_days = arrivals.read_kept(spark, kept_path, "meter_days", arrivals.METER_DAYS, since, until)
    sensor_hours = arrivals.read_kept(spark, kept_path, "sensor_hours", arrivals.SENSOR_HOURS, since, until)
    silo = changed_silo_days(meter_days, params).checkpoint()
    hours = changed_comfort_days(sensor_hours, params).checkpoint()
    silo_rows = layout.silo_rows(silo.withColumnRenamed("value", "remaining_kwh"))
    comfort_rows = layout.comfort_rows(hours.withColumnRenamed("value", "discomfort_hours"))
    _replace_days(spark, store_path, schemas.BUILDING_STORE, layout.SILO_KPI, silo_rows)
    _replace_days(spark, dwelling_store_path, schemas.DWELLING_STORE, layout.COMFORT_KPI, comfort_rows)
    return silo.unionByName(hours)
