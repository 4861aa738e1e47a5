"""Abnormal meter days: resets, reboots, stuck counters and outlying usage.

The readings are reduced to one row per meter, day and counter first (see
:mod:`calora.operators.counters`); all checks run on those rows:

- ``reset``: the counter fell to a lower, non-zero value (meter replacement),
  within the day or since the last reading before it;
- ``reboot``: it read exactly 0.0, though it had counted before or did so that day;
- ``stuck``: several readings without any change, and either the building uses
  energy on most days of that month, or the counter later jumped by more than a
  day's use to catch up. Days without heating are neither;
- ``outlier``: several times the use of a working day in that month or in the
  months beside it, so the first cold days of autumn aren't flagged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calora.operators.counters import counter_days, rise

#: An outlier uses more than so many times a usual working day.
TIMES_USUAL = 3.0
#: From this share of days with use on, a month's days without use need an explanation.
STEADY_SHARE = 0.8

_SERIES = ("building_id", "entity_id", "counter")


def _with_usual_use(days: DataFrame) -> DataFrame:
    """Add what a counter's days are compared with.

    ``usual_kwh`` is the median use of the days with use in the same calendar
    month, ``active_share`` their share, and ``season_kwh`` the highest median
    of that month and the two beside it. Windows over the daily rows keep this
    to the one pass over the readings.
    """
    used = F.when(F.col("readings") >= 2, F.col("used_kwh"))
    by_month = Window.partitionBy(*_SERIES, "month")
    medians = F.collect_set(F.struct("month", "usual_kwh")).over(Window.partitionBy(*_SERIES))
    near = F.filter("medians", lambda m: F.pmod(m["month"] - F.col("month") + 1, F.lit(12)) <= 2)
    return (
        days.withColumn("month", F.month("day"))
        .withColumns(
            {
                "usual_kwh": F.percentile_approx(F.when(used > 0, used), 0.5, 1_000).over(by_month),
                "active_share": F.avg((used > 0).cast("int")).over(by_month),
            }
        )
        .withColumn("medians", medians)
        .withColumn("season_kwh", F.array_max(F.transform(near, lambda m: m["usual_kwh"])))
    )


def meter_anomaly_days(meter_rows: DataFrame, times_usual: float = TIMES_USUAL) -> DataFrame:
    """Flagged days only, one row per building, meter, day and counter.

    ``usual_kwh`` is the median use of the days with use in the same calendar
    month, NULL if there are none. Repeated rows change nothing.
    """
    by_day = Window.partitionBy(*_SERIES).orderBy("day")
    before = F.last("last", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    still = (F.col("readings") >= 2) & (F.col("largest_rise") == 0) & ~F.col("fell")
    overnight = F.coalesce(rise(F.col("before.kwh"), F.col("first.kwh")), F.lit(0.0))
    # A counter that catches up does so from one reading to the next; on a day of heavy use, every reading is higher.
    at_once = F.greatest("largest_rise", "overnight")
    jump = F.when(at_once > 0, F.when(at_once * 2 > F.col("overnight") + F.col("used_kwh"), at_once).otherwise(0.0))
    next_jump = F.first("jump", ignorenulls=True).over(by_day.rowsBetween(1, Window.unboundedFollowing))
    series = (
        _with_usual_use(counter_days(meter_rows))
        .withColumn("before", before)
        .withColumn("overnight", overnight)
        .withColumn("jump", jump)
        .withColumn("next_jump", next_jump)
    )

    def flag(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(False))

    expected = (F.col("active_share") >= STEADY_SHARE) | (F.col("next_jump") > F.col("season_kwh"))
    return series.select(
        "building_id",
        "entity_id",
        "day",
        "counter",
        "used_kwh",
        "usual_kwh",
        "readings",
        flag(F.col("fell") | (F.col("first.kwh") < F.col("before.kwh"))).alias("reset"),
        flag((F.col("zeros") > 0) & ((F.col("readings") > 0) | F.col("before").isNotNull())).alias("reboot"),
        flag(still & expected).alias("stuck"),
        flag(F.col("used_kwh") > times_usual * F.col("season_kwh")).alias("outlier"),
    ).where("reset OR reboot OR stuck OR outlier")
