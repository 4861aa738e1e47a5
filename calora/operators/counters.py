"""What a meter's cumulative counters did on each day.

A counter may read 0.0 after a reboot, stand still, or start again lower after
a replacement, so its use is the sum of its rises from one reading to the next
(not the day's range). Readings are split by meter *and* day: one shuffle
serves every step here, and a meter that holds a large share of all readings is
still spread over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Counters and the columns that hold their readings.
COUNTERS = {"biomass": "biomass_meter", "gas": "gas_meter"}


def rise(before: Column, after: Column) -> Column:
    """Use between two readings: their difference, or 0 if the counter fell."""
    return F.greatest(after - before, F.lit(0.0))


def counter_days(meter_rows: DataFrame) -> DataFrame:
    """One row per building, entity, UTC day and counter with a reading.

    Zeros count as no reading, except in ``zeros`` (instants that read 0.0). Of
    several readings at one instant only the largest counts, so repeated rows
    change nothing. ``first`` and ``last`` are the day's outermost readings
    (``ts``, ``kwh``; NULL if there are only zeros), ``used_kwh`` the sum of
    the rises between its readings, ``largest_rise`` the largest of them,
    ``fell`` whether the counter ever fell, and ``readings`` their number.
    """
    meter_day = ["building_id", "entity_id", "day"]
    instants = (
        meter_rows.withColumn("day", F.to_date("ts"))
        .repartition(*meter_day)
        .groupBy(*meter_day, "ts")
        .agg(*(F.max(c).alias(c) for c in COUNTERS.values()))
    )
    by_time = Window.partitionBy(*meter_day).orderBy("ts")
    earlier = by_time.rowsBetween(Window.unboundedPreceding, -1)
    value = {name: F.when(F.col(c) != 0.0, F.col(c)) for name, c in COUNTERS.items()}
    steps = instants.withColumns({f"{name}_before": F.last(v, ignorenulls=True).over(earlier) for name, v in value.items()})

    def summary(name: str) -> Column:
        v, before = value[name], F.col(f"{name}_before")
        reading = F.when(v.isNotNull(), F.struct("ts", v.alias("kwh")))
        return F.struct(
            F.lit(name).alias("counter"),
            F.min(reading).alias("first"),
            F.max(reading).alias("last"),
            F.coalesce(F.sum(F.when(v.isNotNull(), rise(before, v))), F.lit(0.0)).alias("used_kwh"),
            F.coalesce(F.max(F.when(v.isNotNull(), rise(before, v))), F.lit(0.0)).alias("largest_rise"),
            F.coalesce(F.max(v < before), F.lit(False)).alias("fell"),
            F.count(v).alias("readings"),
            F.count_if(F.col(COUNTERS[name]) == 0.0).alias("zeros"),
        )

    days = steps.groupBy(*meter_day).agg(F.array(*(summary(name) for name in COUNTERS)).alias("counters"))
    return days.select(*meter_day, F.inline("counters")).where("readings > 0 OR zeros > 0")
