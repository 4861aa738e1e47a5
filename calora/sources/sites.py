"""Where each building stands and how its boilers are wired to the energy meter."""

from __future__ import annotations

from zoneinfo import available_timezones

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calora import schemas
from calora.sources.telemetry import DEFAULT_CHANNELS, to_indicator_schema

DEFAULT_TIME_ZONE = "Europe/Madrid"
# IANA names that Spark doesn't know, and zones with the same time.
SAME_TIME = {"Factory": "UTC", "ROC": "Asia/Taipei"}


def read_sites(spark: SparkSession, path: str) -> DataFrame:
    """Open the sites table and check its columns before reading rows."""
    schemas.check_columns(spark.read.parquet(path).schema, schemas.BUILDING_SITES, path)
    return spark.read.schema(schemas.BUILDING_SITES).parquet(path)


def with_time_zone(params: DataFrame, sites: DataFrame) -> DataFrame:
    """Add each building's ``time_zone``: the default where it is NULL, unknown or not listed."""
    names = sorted(available_timezones() - {"localtime"} - SAME_TIME.keys())
    known = F.when(F.col("time_zone").isin(names), F.col("time_zone"))
    for name, same in SAME_TIME.items():
        known = known.when(F.col("time_zone") == name, same)
    zones = params.join(sites.select("building_id", "time_zone"), "building_id", "left")
    return zones.withColumn("time_zone", F.coalesce(known, F.lit(DEFAULT_TIME_ZONE)))


def wired_telemetry(raw: DataFrame, sites: DataFrame) -> DataFrame:
    """Landing rows in the indicator schema, with each building's counters taken from its own channels.

    Only a biomass boiler on channel 2 and a gas boiler on channel 1 depart from
    the usual wiring; any other value, NULL or no row means the usual one.
    """
    wiring = sites.select("building_id", "biomass_channel", "gas_channel")
    wired = raw.join(wiring, "building_id", "left").withColumns(
        {
            "biomass": F.when(F.col("biomass_channel") == 2, F.col("thermal_2")).otherwise(F.col("thermal_1")),
            "gas": F.when(F.col("gas_channel") == 1, F.col("thermal_1")).otherwise(F.col("thermal_2")),
        }
    )
    return to_indicator_schema(wired, {**DEFAULT_CHANNELS, "biomass_meter": "biomass", "gas_meter": "gas"})
