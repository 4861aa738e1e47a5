"""Calendar tables derived from the reading instants in telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calora.functions import periods


def calendar_buckets(telemetry: DataFrame) -> DataFrame:
    """Per distinct reading instant: hour, day and month buckets and their labels."""
    ts = telemetry.select("ts").distinct()
    hour = periods.hour_start(F.col("ts"))
    day = periods.day_start(F.col("ts"))
    month = periods.month_start(F.col("ts"))
    return ts.select(
        "ts",
        hour.alias("hour_start"),
        day.alias("day_start"),
        month.alias("month_start"),
        periods.label(hour, periods.HOUR_LABEL).alias("hour_label"),
        periods.label(day, periods.DAY_LABEL).alias("day_label"),
        periods.label(month, periods.MONTH_LABEL).alias("month_label"),
        periods.label(day, periods.SILO_LABEL).alias("silo_label"),
        periods.parse_month_label(periods.label(month, periods.MONTH_LABEL)).alias("month_label_start"),
    )


def reading_dates(telemetry: DataFrame) -> DataFrame:
    return telemetry.select(F.to_date("ts").alias("day")).distinct()


def reporting_window(telemetry: DataFrame) -> DataFrame:
    """Reporting-year bounds for every date with a reading, taken as a run date."""
    as_of = F.col("day")
    return reading_dates(telemetry).select(
        as_of.alias("as_of"),
        periods.window_start(as_of).alias("start_date"),
        periods.window_end(as_of).alias("end_date"),
        periods.whole_start(as_of).alias("whole_start"),
        periods.whole_end(as_of).alias("whole_end"),
    )


def season_label(telemetry: DataFrame) -> DataFrame:
    """Day of year and comfort season, with the default bounds, per reading date."""
    doy = F.dayofyear("day")
    return reading_dates(telemetry).select("day", doy.alias("day_of_year"), periods.season(doy).alias("season"))
