"""Declared schemas of the inputs and outputs.

Inputs are checked against these before any row is read, so a missing or
mistyped column fails the job at planning time instead of deep inside a task.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw telemetry as it lands: counters are named by channel, not by fuel.
RAW_TELEMETRY = T.StructType(
    [
        T.StructField("building_id", T.StringType()),
        T.StructField("entity_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("thermal_1", T.DoubleType()),
        T.StructField("thermal_2", T.DoubleType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("co2", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# The measure columns, in the indicator schema.
MEASURES = ("biomass_meter", "gas_meter", "temperature", "humidity", "co2")

# Telemetry in the indicator schema (what every operator consumes).
TELEMETRY = T.StructType(
    [
        T.StructField("building_id", T.StringType()),
        T.StructField("entity_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("biomass_meter", T.DoubleType()),
        T.StructField("gas_meter", T.DoubleType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("co2", T.DoubleType()),
    ]
)

# Ingested telemetry: indicator schema plus arrival time and the day partition.
INGESTED_TELEMETRY = T.StructType(
    TELEMETRY.fields
    + [
        T.StructField("received_at", T.TimestampType()),
        T.StructField("day", T.DateType()),
    ]
)

BUILDING_PARAMS = T.StructType(
    [
        T.StructField("building_id", T.StringType()),
        T.StructField("energy_entity", T.StringType()),
        T.StructField("floor_area_m2", T.DoubleType()),
        T.StructField("baseline_kwh_m2", T.DoubleType()),
        T.StructField("refill_date", T.DateType()),
        T.StructField("silo_capacity_kg", T.DoubleType()),
        T.StructField("calorific_kwh_kg", T.DoubleType()),
        T.StructField("temp_min_summer", T.DoubleType()),
        T.StructField("temp_max_summer", T.DoubleType()),
        T.StructField("temp_min_winter", T.DoubleType()),
        T.StructField("temp_max_winter", T.DoubleType()),
        T.StructField("humidity_min_summer", T.DoubleType()),
        T.StructField("humidity_max_summer", T.DoubleType()),
        T.StructField("humidity_min_winter", T.DoubleType()),
        T.StructField("humidity_max_winter", T.DoubleType()),
        T.StructField("co2_max", T.DoubleType()),
        T.StructField("summer_after_doy", T.IntegerType()),
        T.StructField("summer_before_doy", T.IntegerType()),
        T.StructField("vent_pattern", T.StringType()),
        T.StructField("energy_price_eur_kwh", T.DoubleType()),
        T.StructField("gas_scale", T.DoubleType()),
        T.StructField("gas_factor", T.DoubleType()),
        T.StructField("baseline_factor", T.DoubleType()),
    ]
)

# Readings of meters that have since been replaced.
METER_ARCHIVE = T.StructType([RAW_TELEMETRY[name] for name in ("building_id", "entity_id", "ts", "thermal_1", "thermal_2")])

# Where each building stands, and its boilers' meter channels.
BUILDING_SITES = T.StructType(
    [
        T.StructField("building_id", T.StringType()),
        T.StructField("time_zone", T.StringType()),
        T.StructField("biomass_channel", T.IntegerType()),
        T.StructField("gas_channel", T.IntegerType()),
    ]
)

# Result store per building and period. Value slots mean what kpi_id says.
BUILDING_STORE = T.StructType(
    [
        T.StructField("building_id", T.StringType()),
        T.StructField("kpi_id", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("v_01", T.DoubleType()),
        T.StructField("v_02", T.DoubleType()),
        T.StructField("v_03", T.DoubleType()),
        T.StructField("period_start", T.TimestampType()),
    ]
)

# Result store per dwelling and day.
DWELLING_STORE = T.StructType(
    [
        T.StructField("building_id", T.StringType()),
        T.StructField("kpi_id", T.StringType()),
        T.StructField("dwelling_id", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("v_01", T.DoubleType()),
        T.StructField("period_start", T.TimestampType()),
    ]
)


class SchemaMismatch(ValueError):
    """A source lacks a required column or carries it with another type."""


def check_columns(actual: T.StructType, required: T.StructType, source: str) -> None:
    """Raise :class:`SchemaMismatch` unless every required field is present with its type.

    Extra columns are allowed; they are pruned by the projection that follows.
    """
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in required.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name} ({field.dataType.simpleString()})")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{source}: " + "; ".join(problems))
