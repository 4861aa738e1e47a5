"""Data-quality checks on landing telemetry and on the result store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calora import schemas

RAW_MEASURES = ("thermal_1", "thermal_2", "temperature", "humidity", "co2")


def telemetry_quality(raw: DataFrame) -> DataFrame:
    """Per building and UTC day: arrivals, exact repeats, NaN, empty, early and late rows.

    Repeats are found by grouping on all nine columns. Grouping keys treat NULL
    as equal to NULL and NaN as equal to NaN, and the partial aggregation folds
    a hot group of copies into one row per task before the shuffle. The second
    aggregation then runs over one row per distinct reading.
    """
    cols = schemas.RAW_TELEMETRY.fieldNames()
    distinct = raw.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    any_nan = F.lit(False)
    all_empty = F.lit(True)
    for m in RAW_MEASURES:
        any_nan = any_nan | F.coalesce(F.isnan(m), F.lit(False))
        all_empty = all_empty & (F.col(m).isNull() | F.isnan(m))
    delay_us = F.unix_micros("received_at") - F.unix_micros("ts")

    def copies_where(cond):
        return F.sum(F.when(cond, F.col("copies")).otherwise(F.lit(0)))

    return distinct.groupBy("building_id", F.to_date("ts").alias("day")).agg(
        F.sum("copies").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        copies_where(any_nan).cast("bigint").alias("nan_rows"),
        copies_where(all_empty).cast("bigint").alias("empty_rows"),
        copies_where(F.col("received_at") < F.col("ts")).cast("bigint").alias("early_rows"),
        F.max(delay_us).alias("_max_delay_us"),
    ).select(
        "building_id",
        "day",
        "row_count",
        "distinct_rows",
        "nan_rows",
        "empty_rows",
        "early_rows",
        # Whole seconds, truncated toward zero (``div`` on longs truncates).
        F.expr("_max_delay_us div 1000000").cast("bigint").alias("max_delay_s"),
    )


def distinct_store_rows(store: DataFrame) -> DataFrame:
    """One row per distinct store row, all columns compared, NULL equal to NULL."""
    return store.distinct()
