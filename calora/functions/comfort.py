"""Comfort tests on hourly means.

A mean exactly on a limit is comfortable, a NULL mean never breaches, and
several breaches in one hour count once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from calora.functions import periods


def season_of(ts: Column) -> Column:
    """Season from the day of year of ``ts``, with each building's bounds."""
    return periods.season(F.dayofyear(ts), F.col("summer_after_doy"), F.col("summer_before_doy"))


def _band(season: Column, summer: str, winter: str) -> Column:
    return F.when(season == "summer", F.col(summer)).otherwise(F.col(winter))


def temperature_breach(season: Column) -> Column:
    t = F.col("temperature")
    return (t < _band(season, "temp_min_summer", "temp_min_winter")) | (
        t > _band(season, "temp_max_summer", "temp_max_winter")
    )


def humidity_breach(season: Column) -> Column:
    h = F.col("humidity")
    return (h < _band(season, "humidity_min_summer", "humidity_min_winter")) | (
        h > _band(season, "humidity_max_summer", "humidity_max_winter")
    )


def co2_breach() -> Column:
    return F.col("co2") > F.col("co2_max")


def as_flag(cond: Column) -> Column:
    """1 when the condition holds, else 0 (a NULL condition gives 0)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def discomfort(season: Column) -> Column:
    return as_flag(temperature_breach(season) | humidity_breach(season) | co2_breach())
