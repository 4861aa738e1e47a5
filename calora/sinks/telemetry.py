"""Typed, day-partitioned telemetry table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calora import schemas
from calora.sources.telemetry import DEFAULT_CHANNELS, read_landing, to_indicator_schema


def ingest_telemetry(
    spark: SparkSession, landing_path: str, table_path: str, channels=DEFAULT_CHANNELS, landing: str | None = None
) -> None:
    """Load landing telemetry into ``table_path``, partitioned by the UTC day of ``ts``.

    The landing schema is checked before any row is read. Within a day each
    landing has a folder of its own, named by ``landing`` or else by a hash of
    its path. Loading the same landing again replaces its own rows only, so
    nothing is duplicated, and a later landing adds its late readings to the
    day. A day's rows are split by size, so it gets few files. Each file is
    sorted by entity, so a job that needs only the energy meters skips the row
    groups that hold room sensors.
    """
    landing = landing or hashlib.sha256(landing_path.rstrip("/").encode()).hexdigest()[:16]
    raw = read_landing(spark, landing_path, channels)
    rows = to_indicator_schema(raw, channels, keep_received=True).withColumn("day", F.to_date("ts"))
    rows = rows.withColumn("landing", F.lit(landing)).hint("rebalance", "day")
    rows = rows.sortWithinPartitions("day", "landing", "entity_id", "ts")
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day", "landing")
        .parquet(table_path)
    )


def scan_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The ingested table in the indicator schema, keeping ``day`` for partition pruning.

    Time bounds applied by the selection operators are then also applied to
    ``day``, so only the day folders in range are listed and read.
    """
    return read_ingested(spark, table_path).drop("received_at")


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The ingested table, with ``day`` and ``building_id`` read back with their declared types."""
    return spark.read.schema(schemas.INGESTED_TELEMETRY).parquet(table_path).select(
        *schemas.INGESTED_TELEMETRY.fieldNames()
    )
