"""Map indicator rows onto the generic value slots of the result stores.

Operators return descriptive column names; only here do they become ``v_01``
to ``v_03``. Unused slots are typed NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calora.functions import periods

SILO_KPI = "KPI_03"
COMFORT_KPI = "KPI_06"
ENERGY_KPI = "KPI_19"
CO2_KPI = "KPI_20"



def no_value() -> Column:
    """A typed NULL for an unused value slot."""
    return F.lit(None).cast("double")


def _building_rows(df: DataFrame, kpi_id: str, period: Column, v1: Column, v2: Column, start: Column) -> DataFrame:
    return df.select(
        F.col("building_id"),
        F.lit(kpi_id).alias("kpi_id"),
        period.alias("period"),
        v1.cast("double").alias("v_01"),
        v2.cast("double").alias("v_02"),
        no_value().alias("v_03"),
        start.cast("timestamp").alias("period_start"),
    )


def silo_rows(autonomy: DataFrame) -> DataFrame:
    """KPI_03: ``MM-dd`` label (no year), remaining kWh; keyed by the day itself."""
    return _building_rows(
        autonomy,
        SILO_KPI,
        F.date_format("day", periods.SILO_LABEL),
        F.col("remaining_kwh"),
        no_value(),
        F.col("day").cast("timestamp"),
    )


def energy_rows(saving: DataFrame) -> DataFrame:
    """KPI_19: month label, saving percentage and cost saving."""
    return _building_rows(
        saving,
        ENERGY_KPI,
        F.col("month"),
        F.col("saving_pct"),
        F.col("saving_eur"),
        periods.parse_month_label(F.col("month")),
    )


def co2_rows(saving: DataFrame, pct: str = "saving_pct") -> DataFrame:
    """KPI_20: month label, CO2 saving percentage and tonnes avoided."""
    return _building_rows(
        saving,
        CO2_KPI,
        F.col("month"),
        F.col(pct),
        F.col("saving_tonnes"),
        periods.parse_month_label(F.col("month")),
    )


def energy_rows_from_report(report: DataFrame) -> DataFrame:
    return energy_rows(report.withColumnRenamed("energy_saving_pct", "saving_pct"))


def co2_rows_from_report(report: DataFrame) -> DataFrame:
    return co2_rows(report, pct="co2_saving_pct")


def comfort_rows(daily: DataFrame) -> DataFrame:
    """KPI_06: one row per dwelling and day, hours as a double."""
    return daily.select(
        "building_id",
        F.lit(COMFORT_KPI).alias("kpi_id"),
        "dwelling_id",
        F.date_format("day", periods.DAY_LABEL).alias("period"),
        F.col("discomfort_hours").cast("double").alias("v_01"),
        F.col("day").cast("timestamp").alias("period_start"),
    )
