"""Correct monthly savings where newly arrived meter readings can change them.

The arrivals are read first; they name the buildings and months to recompute.
Only readings of those months are then read again, so a correction costs as
much as the months that it touches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calora import schemas, settings
from calora.functions import periods
from calora.operators import usage
from calora.operators.broadcast import bounded_broadcast
from calora.plans import savings
from calora.sinks import layout, store


def _own_meter(telemetry: DataFrame, params: DataFrame) -> DataFrame:
    keys = params.select("building_id", F.col("energy_entity").alias("entity_id"))
    return telemetry.join(keys, ["building_id", "entity_id"]).withColumn("month", periods.month_label(F.col("ts")))


def in_months(telemetry: DataFrame, months: list[str]) -> DataFrame:
    """Only the readings of some months (``yyyy-MM``), as ranges that reach the scan; on a day-partitioned table also of ``day``."""
    wanted = F.lit(False)
    for month in months:
        first = dt.date.fromisoformat(f"{month}-01")
        after = (first + dt.timedelta(days=31)).replace(day=1)
        within = (F.col("ts") >= periods.midnight(first)) & (F.col("ts") < periods.midnight(after))
        if "day" in telemetry.columns:
            within = within & (F.col("day") >= F.lit(first)) & (F.col("day") < F.lit(after))
        wanted = wanted | within
    return telemetry.where(wanted)


def late_months(telemetry: DataFrame, params: DataFrame, since, until) -> DataFrame:
    """Whole-month savings of every building and month with a meter reading received in ``[since, until)``.

    ``telemetry`` carries ``received_at``. ``new_readings`` counts the arrivals,
    repeats included, and ``previous_kwh`` is the use known before them.
    """
    settings.checkpoint_root(telemetry.sparkSession)
    is_new = F.col("received_at") >= periods.midnight(since)
    known = telemetry.where(F.col("received_at") < periods.midnight(until))
    touched = (
        _own_meter(known.where(is_new), params)
        .groupBy("building_id", "month")
        .agg(F.count("*").alias("new_readings"))
        .checkpoint()
    )
    known = in_months(known, [row[0] for row in touched.select("month").distinct().collect()])  # bounded by the calendar

    def before(counter: str) -> Column:
        return usage.counter_range(F.when(~is_new, F.col(counter)))

    rows = _own_meter(known, params).join(
        bounded_broadcast(touched.select("building_id", "month", "new_readings")), ["building_id", "month"]
    )
    monthly = rows.groupBy("building_id", "month", "new_readings").agg(
        usage.counter_range(F.col("biomass_meter")).alias("biomass_kwh"),
        usage.counter_range(F.col("gas_meter")).alias("gas_kwh"),
        (before("biomass_meter") + before("gas_meter")).alias("previous_kwh"),
    )
    report = savings.with_settings(monthly, params).select(
        "building_id",
        "month",
        "new_readings",
        "previous_kwh",
        *savings.energy_columns("energy_saving_pct"),
        *savings.co2_columns("co2_saving_pct"),
    )
    return report.select(
        "building_id", "month", "new_readings", "actual_kwh", "energy_saving_pct", "saving_eur",
        "actual_kg", "co2_saving_pct", "saving_tonnes", "previous_kwh",
    )


def late_readings_refresh(
    spark: SparkSession, telemetry: DataFrame, params: DataFrame, store_path: str, since, until
) -> DataFrame:
    """Put the corrected months into the building store and return them; every other stored row stays as it was."""
    report = late_months(telemetry, params, since, until).checkpoint()
    months = report.select("building_id", F.col("month").alias("period"))
    for kpi_id, rows in (
        (layout.ENERGY_KPI, layout.energy_rows_from_report(report)),
        (layout.CO2_KPI, layout.co2_rows_from_report(report)),
    ):
        stored = store.read_slices(spark, store_path, schemas.BUILDING_STORE, kpi_id, months)
        kept = stored.join(months, ["building_id", "period"], "left_anti").select(*rows.columns)
        store.replace_slices(spark, store_path, schemas.BUILDING_STORE, kpi_id, months, kept.unionByName(rows))
    return report
