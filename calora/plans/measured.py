"""Measured saving: metered energy per month against the same month a year earlier.

Unlike the indicators, which compare with a building-code baseline, this shows
what a renovation or new settings really changed. It therefore follows a
building across a meter replacement and past meter faults.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calora.functions import periods
from calora.operators.counters import counter_days, rise


def _seconds(ts: Column) -> Column:
    return F.unix_micros(ts.cast("timestamp")) / 1e6


def _months(start: Column, end: Column) -> Column:
    """First days of the months from that of ``start`` to that of ``end``."""
    return F.sequence(F.trunc(start, "MM"), F.trunc(end, "MM"), F.expr("INTERVAL 1 MONTH"))


def _spread(kwh: Column, start: Column, end: Column) -> Column:
    """Split use between two instants over the months between them, by time."""

    def part(month: Column) -> Column:
        inside = F.least(_seconds(end), _seconds(F.add_months(month, 1))) - F.greatest(_seconds(start), _seconds(month))
        return F.struct(month.alias("month"), (kwh * inside / (_seconds(end) - _seconds(start))).alias("kwh"))

    return F.transform(_months(start, end), part)


def monthly_metered_use(meter_rows: DataFrame) -> DataFrame:
    """Use per building and UTC month (its first day), summed over the meters that cover the month.

    A meter covers a month if its first reading lies before the month's second
    day and its last one on or after its last day. Use between two readings is
    spread evenly over the time between them.
    """
    meter = Window.partitionBy("building_id", "entity_id")
    by_day = Window.partitionBy("building_id", "entity_id", "counter").orderBy("day")
    days = (
        counter_days(meter_rows)
        .where("readings > 0")
        .withColumns({"meter_first": F.min("first.ts").over(meter), "meter_last": F.max("last.ts").over(meter)})
        .withColumn("previous", F.lag("last").over(by_day))
    )
    within = F.array(F.struct(F.trunc("day", "MM").alias("month"), F.col("used_kwh").alias("kwh")))
    overnight = _spread(rise(F.col("previous.kwh"), F.col("first.kwh")), F.col("previous.ts"), F.col("first.ts"))
    # A month in which a covering meter was never read has a row as well.
    whole_span = F.transform(
        _months(F.col("meter_first"), F.col("meter_last")), lambda m: F.struct(m.alias("month"), F.lit(0.0).alias("kwh"))
    )
    parts = F.concat(
        within,
        F.when(F.col("previous").isNotNull(), overnight).otherwise(F.array()),
        F.when(F.col("first.ts") == F.col("meter_first"), whole_span).otherwise(F.array()),
    )
    covered = (F.col("meter_first") < F.date_add("month", 1)) & (F.col("meter_last") >= F.last_day("month"))
    return (
        days.select("building_id", "meter_first", "meter_last", F.inline(parts))
        .where(covered)
        .groupBy("building_id", "month")
        .agg(F.sum("kwh").alias("used_kwh"))
    )


def measured_saving(meter_rows: DataFrame) -> DataFrame:
    """Monthly use, that of the same month a year earlier, and the saving in percent.

    ``meter_rows`` holds the readings of all meters a building has had. Without
    a row twelve months earlier, ``previous_kwh`` and ``saving_pct`` are NULL.
    """
    number = F.year("month") * 12 + F.month("month")
    year_before = Window.partitionBy("building_id").orderBy(number).rangeBetween(-12, -12)
    previous = F.col("previous_kwh")
    return (
        monthly_metered_use(meter_rows)
        .withColumn("previous_kwh", F.max("used_kwh").over(year_before))
        .select(
            "building_id",
            F.date_format("month", periods.MONTH_LABEL).alias("month"),
            "used_kwh",
            "previous_kwh",
            F.when(previous != 0.0, (previous - F.col("used_kwh")) / previous * 100.0).alias("saving_pct"),
        )
    )
