"""What is kept of all readings that have arrived, so that a nightly run reads only new ones.

Two tables hold, per span of arrival times, each meter's lowest and highest
counter readings per day, and each entity's sums and numbers of climate
readings per hour. Both add up over spans, so a late reading only adds a row.
They depend on no setting, so changed limits, patterns or refill dates need no
new scan of old telemetry.

Every span is written under a run id of its own and then listed in ``spans``.
Readers take each span from the last run that lists it: a run that stops
midway counts for nothing, and one that is repeated replaces the former.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calora.functions import periods
from calora.operators.climate import GAUGES, hourly_sums

SPANS = "since timestamp, until timestamp, version long, run string"
METER_DAYS = (
    "building_id string, entity_id string, day date, "
    "biomass_low double, biomass_high double, gas_low double, gas_high double, run string"
)
SENSOR_HOURS = (
    "building_id string, entity_id string, hour_start timestamp, "
    + ", ".join(f"{g}_sum double, {g}_count long" for g in GAUGES)
    + ", run string"
)


def kept_spans(spark: SparkSession, path: str) -> DataFrame:
    """The last run of every span of arrival times, if anything is kept at ``path`` yet."""
    try:
        spans = spark.read.schema(SPANS).parquet(f"{path}/spans")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        spans = spark.createDataFrame([], SPANS)
    return spans.groupBy("since", "until").agg(F.max("version").alias("version"), F.max_by("run", "version").alias("run"))


def _meter_days(readings: DataFrame) -> DataFrame:
    # A reading without any value still shows that its meter was there that day.
    meters = readings.where(
        F.col("biomass_meter").isNotNull() | F.col("gas_meter").isNotNull() | F.coalesce(*GAUGES).isNull()
    )
    return meters.groupBy("building_id", "entity_id", F.to_date("ts").alias("day")).agg(
        F.min("biomass_meter").alias("biomass_low"), F.max("biomass_meter").alias("biomass_high"),
        F.min("gas_meter").alias("gas_low"), F.max("gas_meter").alias("gas_high"),
    )


def _sensor_hours(readings: DataFrame) -> DataFrame:
    sensors = readings.where(F.coalesce(*GAUGES).isNotNull() | F.coalesce("biomass_meter", "gas_meter").isNull())
    return hourly_sums(sensors)


def keep_span(readings: DataFrame, path: str, since, until) -> None:
    """Keep the readings that arrived from ``since`` (None: the beginning) to ``until``, both at 00:00.

    ``readings`` carry ``received_at``. A span may be kept again, but must not
    overlap another one.
    """
    spark = readings.sparkSession
    start, end = (F.lit(None).cast("timestamp") if day is None else periods.midnight(day) for day in (since, until))
    known = kept_spans(spark, path)
    same = F.col("since").eqNullSafe(start) & (F.col("until") == end)
    overlap = (F.col("since").isNull() | (F.col("since") < end)) & (start.isNull() | (F.col("until") > start))
    if not known.where(overlap & ~same).isEmpty():
        raise ValueError(f"readings received from {since} to {until} are already kept in part")
    version, run = known.agg(F.coalesce(F.max("version"), F.lit(0)) + 1).first()[0], uuid.uuid4().hex
    arrived = readings.where(F.col("received_at") < end)
    if since is not None:
        arrived = arrived.where(F.col("received_at") >= start)
    for name, rows, order in (("meter_days", _meter_days(arrived), "day"), ("sensor_hours", _sensor_hours(arrived), "hour_start")):
        ordered = rows.withColumn("run", F.lit(run)).sortWithinPartitions(order)
        ordered.write.mode("append").partitionBy("run").parquet(f"{path}/{name}")
    span = spark.range(1).select(start.alias("since"), end.alias("until"), F.lit(version).cast("long").alias("version"), F.lit(run).alias("run"))
    span.coalesce(1).write.mode("append").parquet(f"{path}/spans")


def read_kept(spark: SparkSession, path: str, name: str, schema: str, since, until) -> DataFrame:
    """Everything kept of readings that arrived before ``until``; ``is_new`` marks what arrived from ``since`` on."""
    spans = kept_spans(spark, path).where(F.col("until") <= periods.midnight(until))
    runs = spans.select("run", F.coalesce(F.col("since") >= periods.midnight(since), F.lit(False)).alias("is_new"))
    return spark.read.schema(schema).parquet(f"{path}/{name}").join(F.broadcast(runs), "run").drop("run")
