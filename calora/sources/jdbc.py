"""Telemetry from a relational database, read in parallel time ranges.

Spark's JDBC reader splits a numeric or timestamp column into ``num_partitions``
strides between a lower and an upper bound. The first range also takes every
row below the lower bound (and NULLs), the last every row above the upper
bound, and each stride is half-open, so a reading exactly on a boundary is read
once. The bounds come from one ``min``/``max`` query run by the database.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from calora.sources.telemetry import DEFAULT_CHANNELS, to_indicator_schema


def ts_bounds(spark: SparkSession, url: str, table: str, properties: Mapping[str, str]):
    """``(min(ts), max(ts))`` of ``table``, computed by the database."""
    row = (
        spark.read.format("jdbc")
        .options(url=url, query=f"SELECT MIN(ts) AS lo, MAX(ts) AS hi FROM {table}", **properties)
        .load()
        .first()
    )
    return row[0], row[1]


def read_telemetry_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    num_partitions: int,
    properties: Mapping[str, str] | None = None,
    channels: Mapping[str, str] = DEFAULT_CHANNELS,
) -> DataFrame:
    """Landing telemetry from ``table``, split into ``num_partitions`` ranges of ``ts``."""
    properties = dict(properties or {})
    lo, hi = ts_bounds(spark, url, table, properties)
    reader = spark.read.format("jdbc").options(url=url, dbtable=table, **properties)
    if lo is not None and hi is not None and lo < hi:
        reader = reader.options(
            partitionColumn="ts",
            lowerBound=lo.isoformat(sep=" "),
            upperBound=hi.isoformat(sep=" "),
            numPartitions=str(num_partitions),
        )
    raw = reader.load()
    return to_indicator_schema(raw, channels, keep_received="received_at" in raw.columns)

