"""Counter usage: the range (max minus min) of cumulative readings per bucket.

Usage between buckets is lost and a meter reset shows as a large range; both
are intended, so no ``lag`` differences are taken. Max and min are algebraic,
so Spark aggregates partially on the map side and only one row per bucket and
task crosses the shuffle, whatever the skew between buildings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calora.functions import periods


def counter_range(c: Column) -> Column:
    """``max - min`` of a counter; NULL when no value, 0 for a single value."""
    return F.max(c) - F.min(c)


def daily_usage(meter_rows: DataFrame) -> DataFrame:
    """Daily usage of both counters per building and UTC day."""
    return meter_rows.groupBy("building_id", F.to_date("ts").alias("day")).agg(
        counter_range(F.col("biomass_meter")).alias("biomass_kwh"),
        counter_range(F.col("gas_meter")).alias("gas_kwh"),
    )


def monthly_usage(meter_rows: DataFrame) -> DataFrame:
    """Monthly usage of both counters per building and UTC month label."""
    return meter_rows.groupBy("building_id", periods.month_label(F.col("ts")).alias("month")).agg(
        counter_range(F.col("biomass_meter")).alias("biomass_kwh"),
        counter_range(F.col("gas_meter")).alias("gas_kwh"),
    )


def day_extremes(meter_rows: DataFrame) -> DataFrame:
    """Per building and day: counter extremes over the whole day and at 00:00 only.

    A reporting window ends at a day's 00:00 inclusive, so its last day
    contributes only the readings taken exactly at midnight. Keeping both
    extremes lets many windows be evaluated from one pass over the readings.
    """
    at_midnight = F.col("ts") == F.date_trunc("day", F.col("ts"))

    def mid(c: str) -> Column:
        return F.when(at_midnight, F.col(c))

    return meter_rows.groupBy("building_id", F.to_date("ts").alias("day")).agg(
        F.min("biomass_meter").alias("b_min"),
        F.max("biomass_meter").alias("b_max"),
        F.min("gas_meter").alias("g_min"),
        F.max("gas_meter").alias("g_max"),
        F.min(mid("biomass_meter")).alias("b_mid_min"),
        F.max(mid("biomass_meter")).alias("b_mid_max"),
        F.min(mid("gas_meter")).alias("g_mid_min"),
        F.max(mid("gas_meter")).alias("g_mid_max"),
        F.max(at_midnight.cast("int")).alias("has_midnight"),
    )


def windowed_monthly_usage(extremes: DataFrame, runs: DataFrame) -> DataFrame:
    """Monthly usage for many reporting windows at once.

    ``runs`` holds ``as_of, start_date, end_date`` (inclusive dates; the end day
    counts only at 00:00). A run's window depends only on its month: it covers
    the days from the first of that month minus 366 days to the day before it.
    So a day can only belong to runs of the (at most 13) months after it, up to
    366 days ahead; each daily row lists those months and joins the runs on
    their month, an equi-join.
    """
    candidates = extremes.withColumn(
        "run_month",
        F.explode(
            F.sequence(
                F.add_months(F.trunc("day", "MM"), 1),
                F.trunc(F.date_add("day", 366), "MM"),
                F.expr("INTERVAL 1 MONTH"),
            )
        ),
    )
    r = runs.withColumn("run_month", F.trunc("as_of", "MM"))
    joined = candidates.join(r, "run_month", "inner").where(
        (F.col("day") >= F.col("start_date")) & (F.col("day") <= F.col("end_date"))
    )
    last = F.col("day") == F.col("end_date")
    keep = (~last) | (F.col("has_midnight") == 1)

    def pick(full: str, midnight_only: str) -> Column:
        return F.when(last, F.col(midnight_only)).otherwise(F.col(full))

    return (
        joined.where(keep)
        .groupBy("as_of", "building_id", F.date_format("day", periods.MONTH_LABEL).alias("month"))
        .agg(
            (F.max(pick("b_max", "b_mid_max")) - F.min(pick("b_min", "b_mid_min"))).alias("biomass_kwh"),
            (F.max(pick("g_max", "g_mid_max")) - F.min(pick("g_min", "g_mid_min"))).alias("gas_kwh"),
        )
    )
