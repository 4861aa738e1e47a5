"""Per-building settings.

Each building has one row of settings; a NULL means "use the shipped default".
Resolving them once, on the dimension table, keeps the per-reading plans free
of ``coalesce`` calls and lets the full-silo energy be computed once per
building.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calora import schemas

# Shipped defaults, one per setting, in table order.
DEFAULTS = {
    "energy_entity": "urn:ngsd-ld:prod:energia",
    "floor_area_m2": 2920.4,
    "baseline_kwh_m2": 84.0,
    "refill_date": dt.date(2022, 4, 6),
    "silo_capacity_kg": 9760.0,
    "calorific_kwh_kg": 4.196,
    "temp_min_summer": 17.0,
    "temp_max_summer": 26.0,
    "temp_min_winter": 17.0,
    "temp_max_winter": 26.0,
    "humidity_min_summer": 30.0,
    "humidity_max_summer": 62.5,
    "humidity_min_winter": 30.0,
    "humidity_max_winter": 55.0,
    "co2_max": 1200.0,
    "summer_after_doy": 79,
    "summer_before_doy": 265,
    "vent_pattern": ".*:vent",
    "energy_price_eur_kwh": 0.08,
    "gas_scale": 0.67,
    "gas_factor": 0.182,
    "baseline_factor": 0.202,
}


def read_building_params(spark: SparkSession, path: str) -> DataFrame:
    """Open the settings table and check its columns before reading rows."""
    schemas.check_columns(spark.read.parquet(path).schema, schemas.BUILDING_PARAMS, path)
    return spark.read.schema(schemas.BUILDING_PARAMS).parquet(path)


def resolve_params(params: DataFrame) -> DataFrame:
    """Fill every NULL setting with its default and add ``initial_kwh``.

    Set values are kept as they are, however odd. ``initial_kwh`` is the energy
    of a full silo, truncated toward zero to a whole kWh.
    """
    cols = [F.col("building_id")]
    for name, field in zip(schemas.BUILDING_PARAMS.fieldNames()[1:], schemas.BUILDING_PARAMS.fields[1:]):
        default = F.lit(DEFAULTS[name]).cast(field.dataType)
        cols.append(F.coalesce(F.col(name), default).alias(name))
    resolved = params.select(*cols)
    return resolved.withColumn(
        "initial_kwh", (F.col("silo_capacity_kg") * F.col("calorific_kwh_kg")).cast("bigint")
    )


def load_params(spark: SparkSession, path: str) -> DataFrame:
    """Settings with defaults filled in."""
    return resolve_params(read_building_params(spark, path))
