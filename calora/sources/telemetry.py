"""Telemetry sources.

Landing data names its counters by channel (``thermal_1``, ``thermal_2``); the
indicators speak of the biomass and gas meters. The mapping is a parameter
because buildings wire their boilers to different channels.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from calora import schemas
from calora.sources.landing import read_checked

# Default channel-to-meter mapping: channel 1 is the biomass boiler, channel 2 gas.
DEFAULT_CHANNELS: Mapping[str, str] = {"biomass_meter": "thermal_1", "gas_meter": "thermal_2"}


def nan_to_null(c: Column) -> Column:
    """NaN readings carry no value; make them NULL so aggregates skip them."""
    return F.when(~F.isnan(c), c)


def raw_required(channels: Mapping[str, str] = DEFAULT_CHANNELS, with_received: bool = True):
    """The landing schema required for a given channel mapping."""
    fields = [
        schemas.RAW_TELEMETRY["building_id"],
        schemas.RAW_TELEMETRY["entity_id"],
        schemas.RAW_TELEMETRY["ts"],
    ]
    for channel in (channels["biomass_meter"], channels["gas_meter"]):
        fields.append(T.StructField(channel, T.DoubleType()))
    for name in ("temperature", "humidity", "co2"):
        fields.append(schemas.RAW_TELEMETRY[name])
    if with_received:
        fields.append(schemas.RAW_TELEMETRY["received_at"])
    return T.StructType(fields)


def read_landing(
    spark: SparkSession,
    path: str,
    channels: Mapping[str, str] = DEFAULT_CHANNELS,
    with_received: bool = True,
) -> DataFrame:
    """Open landing Parquet with the declared schema; files not seen before are checked first (see :mod:`calora.sources.landing`)."""
    return read_checked(spark, path, raw_required(channels, with_received))


def to_indicator_schema(
    raw: DataFrame,
    channels: Mapping[str, str] = DEFAULT_CHANNELS,
    keep_received: bool = False,
) -> DataFrame:
    """Rename channels to meters, turn NaN into NULL, keep ids byte for byte."""
    cols = [
        F.col("building_id"),
        F.col("entity_id"),
        F.col("ts"),
        nan_to_null(F.col(channels["biomass_meter"])).alias("biomass_meter"),
        nan_to_null(F.col(channels["gas_meter"])).alias("gas_meter"),
        nan_to_null(F.col("temperature")).alias("temperature"),
        nan_to_null(F.col("humidity")).alias("humidity"),
        nan_to_null(F.col("co2")).alias("co2"),
    ]
    if keep_received:
        cols.append(F.col("received_at"))
    return raw.select(*cols)


def scan_telemetry(
    spark: SparkSession, path: str, channels: Mapping[str, str] = DEFAULT_CHANNELS
) -> DataFrame:
    """Telemetry in the indicator schema, one row per landing row, repeats kept."""
    return to_indicator_schema(read_landing(spark, path, channels, with_received=False), channels)


def scan_meter_archive(spark: SparkSession, path: str) -> DataFrame:
    """Readings of meters that have since been replaced, in the columns of the indicator schema that they fill."""
    rows = read_checked(spark, path, schemas.METER_ARCHIVE)
    meters = (nan_to_null(F.col(channel)).alias(name) for name, channel in DEFAULT_CHANNELS.items())
    return rows.select("building_id", "entity_id", "ts", *meters)
