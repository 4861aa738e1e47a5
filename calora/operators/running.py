"""Running totals over a building's daily series.

The window is partitioned by building and runs over one row per day, so a
partition holds at most a few thousand rows however many readings a building
sends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(value: str, keys=("building_id",), order: str = "day") -> Column:
    """Sum of non-NULL ``value`` up to this row; NULL on a row whose value is NULL.

    Later rows carry on from the earlier total, so one missing day does not
    reset the balance.
    """
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.when(F.col(value).isNotNull(), F.sum(value).over(w))


def cumulative_usage(daily: DataFrame) -> DataFrame:
    """Add ``consumed_kwh``, the running total of ``usage_kwh`` per building."""
    return daily.withColumn("consumed_kwh", running_total("usage_kwh"))
