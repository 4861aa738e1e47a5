"""Streaming telemetry jobs.

Landing files are read as a stream with the declared landing schema. Late
readings are never dropped. The hourly and comfort jobs keep no state: each
micro-batch logs its own sums and counts per sensor and hour, which add up when
the log is read. The daily meter jobs keep one state entry per building and
day, without a watermark; on a cluster use the RocksDB state store provider so
that it lives on local disk rather than the JVM heap. Each job keeps its
progress and state in ``checkpoint_path``; stopping and restarting resumes from
there without loss or double counting.
Results go to change logs (see :mod:`calora.streaming.tables`); the
``current_*`` readers give the up-to-date tables.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from calora import schemas, settings
from calora.operators.broadcast import bounded_broadcast, checked_dimension
from calora.operators.climate import GAUGES, hourly_sums, means_of_sums
from calora.operators.running import cumulative_usage
from calora.operators.selection import energy_meter_rows, meter_readings, of_room_sensors
from calora.plans import comfort, silo
from calora.sources.telemetry import to_indicator_schema
from calora.streaming import tables

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("building_id", T.StringType()),
        T.StructField("entity_id", T.StringType()),
        T.StructField("dwelling_id", T.StringType()),
        T.StructField("hour_start", T.TimestampType()),
        *[T.StructField(f"{g}_sum", T.DoubleType()) for g in GAUGES],
        *[T.StructField(f"{g}_count", T.LongType()) for g in GAUGES],
        T.StructField(tables.ATTEMPT_COLUMN, T.LongType()),
        T.StructField("day", T.DateType()),
    ]
)
HOURLY_KEYS = ("building_id", "entity_id", "dwelling_id", "hour_start")
#: Rows of the hourly log that one task adds up, on average.
ROWS_PER_TASK = 250_000

DAILY_USAGE_SCHEMA = T.StructType(
    [
        T.StructField("building_id", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("biomass_kwh", T.DoubleType()),
        T.StructField("gas_kwh", T.DoubleType()),
    ]
)

DAILY_DISCOMFORT_SCHEMA = T.StructType(
    [
        T.StructField("building_id", T.StringType()),
        T.StructField("dwelling_id", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("discomfort_hours", T.LongType()),
    ]
)

SILO_USAGE_SCHEMA = T.StructType(
    [
        T.StructField("building_id", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("usage_kwh", T.DoubleType()),
        T.StructField("month", T.StringType()),
    ]
)

SILO_SCHEMA = T.StructType(
    [
        T.StructField("building_id", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("usage_kwh", T.DoubleType()),
        T.StructField("consumed_kwh", T.DoubleType()),
        T.StructField("initial_kwh", T.LongType()),
        T.StructField("remaining_kwh", T.DoubleType()),
    ]
)


def read_landing_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing Parquet as a stream, with the declared landing schema."""
    reader = spark.readStream.schema(schemas.RAW_TELEMETRY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def start_ingest(
    spark: SparkSession, landing: DataFrame, target_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Append arriving readings, in the indicator schema, to a day-partitioned table.

    The file sink commits each micro-batch in its metadata log, so a restart
    never duplicates or loses files; read the table back with Spark to see
    exactly the committed rows. A micro-batch's rows are brought together by
    day and split by size, so a day gets few files.
    """
    settings.use_utc(spark)
    rows = to_indicator_schema(landing, keep_received=True).withColumn("day", F.to_date("ts")).hint("rebalance", "day")
    writer = (
        rows.writeStream.format("parquet")
        .option("path", target_path)
        .option("checkpointLocation", checkpoint_path)
        .partitionBy("day")
        .outputMode("append")
    )
    return _trigger(writer, available_now).start()


def _hourly_parts(batch: DataFrame, params: DataFrame) -> DataFrame:
    """What one micro-batch adds to the sums and counts of each room sensor's hours."""
    return of_room_sensors(hourly_sums(batch), params).withColumn("day", F.to_date("hour_start"))


def _hourly_means(log: DataFrame) -> DataFrame:
    """Hourly means over all micro-batches in a log of their sums and counts.

    Few rows of a log share an hour, so they are dealt out before they are added
    up, to more tasks the more rows there are, so that none holds more than a
    small part of the hours.
    """
    tasks = max(int(log.sparkSession.conf.get("spark.sql.shuffle.partitions")), ceil(log.count() / ROWS_PER_TASK))
    return means_of_sums(tables.once_per_batch(log).repartition(tasks, *HOURLY_KEYS), *HOURLY_KEYS)


def _start_stateless_stream(rows: DataFrame, checkpoint_path: str, handler, available_now: bool) -> StreamingQuery:
    writer = rows.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(handler)
    return _trigger(writer, available_now).start()


def _start_update_stream(updates: DataFrame, checkpoint_path: str, handler, available_now: bool) -> StreamingQuery:
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(handler)
    )
    return _trigger(writer, available_now).start()


def start_hourly_climate(
    spark: SparkSession,
    landing: DataFrame,
    params: DataFrame,
    target_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep hourly means per room sensor current; a late reading updates its hour."""
    settings.use_utc(spark)
    params = checked_dimension(params)
    tables.ensure_table(spark, target_path, tables.log_schema(HOURLY_SCHEMA), ["day"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        tables.append_parts(_hourly_parts(batch, params), batch_id, target_path, HOURLY_SCHEMA, ["day"])

    return _start_stateless_stream(to_indicator_schema(landing), checkpoint_path, handle, available_now)


def start_daily_meter_usage(
    spark: SparkSession,
    landing: DataFrame,
    params: DataFrame,
    target_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep daily usage of both counters per building current."""
    settings.use_utc(spark)
    params = checked_dimension(params)
    tables.ensure_table(spark, target_path, tables.log_schema(DAILY_USAGE_SCHEMA), ["day"])
    rows = energy_meter_rows(to_indicator_schema(landing), params)
    updates = rows.groupBy("building_id", F.to_date("ts").alias("day")).agg(
        (F.max("biomass_meter") - F.min("biomass_meter")).alias("biomass_kwh"),
        (F.max("gas_meter") - F.min("gas_meter")).alias("gas_kwh"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        tables.append_versions(batch, batch_id, target_path, DAILY_USAGE_SCHEMA, ["day"])

    return _start_update_stream(updates, checkpoint_path, handle, available_now)


def start_daily_discomfort(
    spark: SparkSession,
    landing: DataFrame,
    params: DataFrame,
    hourly_path: str,
    daily_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep daily discomfort hours per dwelling current.

    Hourly sums are logged first; every dwelling-day a micro-batch touches
    is then recomputed from the hourly change log, so a late reading can flip an
    hour's flag either way and the day follows.
    """
    settings.use_utc(spark)
    params = checked_dimension(params)
    tables.ensure_table(spark, hourly_path, tables.log_schema(HOURLY_SCHEMA), ["day"])
    tables.ensure_table(spark, daily_path, tables.log_schema(DAILY_DISCOMFORT_SCHEMA), ["day"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        parts = _hourly_parts(batch, params).persist()
        tables.append_parts(parts, batch_id, hourly_path, HOURLY_SCHEMA, ["day"])
        touched = parts.select("building_id", "dwelling_id", "day").distinct()
        # The days a micro-batch touches are calendar-bounded (a few hundred at
        # most), so they become a literal partition filter on the log; the
        # touched dwellings then narrow the rows that are recomputed.
        days = tables.touched_values(parts, "day")
        log = (
            tables.read_table(spark, hourly_path, tables.log_schema(HOURLY_SCHEMA))
            .where(F.col("day").isin(days))
            .join(bounded_broadcast(touched), ["building_id", "dwelling_id", "day"], "left_semi")
        )
        daily = comfort.daily_hours(comfort.flag_hours(_hourly_means(log), params))
        tables.append_versions(daily, batch_id, daily_path, DAILY_DISCOMFORT_SCHEMA, ["day"])
        parts.unpersist()

    return _start_stateless_stream(to_indicator_schema(landing), checkpoint_path, handle, available_now)


def start_silo_autonomy(
    spark: SparkSession,
    landing: DataFrame,
    params: DataFrame,
    usage_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep each building's daily biomass usage since its refill current.

    The stream maintains only the daily usage, as a change log partitioned by
    month (one row per building and day is small, so a month folder stays
    small), and a micro-batch writes what it changed and nothing more. The balance
    is a running total over that series and is computed when it is read
    (:func:`current_silo_autonomy`), so a late reading revises its day and every
    later balance without rewriting them.
    """
    settings.use_utc(spark)
    params = checked_dimension(params)
    tables.ensure_table(spark, usage_path, tables.log_schema(SILO_USAGE_SCHEMA), ["month"])
    rows = meter_readings(to_indicator_schema(landing), params)
    updates = rows.groupBy("building_id", F.to_date("ts").alias("day")).agg(
        (F.max("biomass_meter") - F.min("biomass_meter")).alias("usage_kwh")
    ).withColumn("month", F.date_format("day", "yyyy-MM"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        tables.append_versions(batch, batch_id, usage_path, SILO_USAGE_SCHEMA, ["month"])

    return _start_update_stream(updates, checkpoint_path, handle, available_now)


DAILY_USAGE_KEYS = ("building_id", "day")
DAILY_DISCOMFORT_KEYS = ("building_id", "dwelling_id", "day")


def current_hourly_climate(spark: SparkSession, path: str) -> DataFrame:
    """Current hourly means from the change log written by :func:`start_hourly_climate`."""
    return _hourly_means(tables.read_table(spark, path, tables.log_schema(HOURLY_SCHEMA)))


def current_daily_meter_usage(spark: SparkSession, path: str) -> DataFrame:
    return tables.current(spark, path, DAILY_USAGE_SCHEMA, DAILY_USAGE_KEYS)


def current_daily_discomfort(spark: SparkSession, path: str) -> DataFrame:
    return tables.current(spark, path, DAILY_DISCOMFORT_SCHEMA, DAILY_DISCOMFORT_KEYS)


def current_silo_autonomy(spark: SparkSession, usage_path: str, params: DataFrame) -> DataFrame:
    """Current silo balance per building and day, from the usage log of :func:`start_silo_autonomy`.

    The window runs over one row per building and day, after the log is reduced
    to its latest versions.
    """
    usage = tables.current(spark, usage_path, SILO_USAGE_SCHEMA, ("building_id", "day")).drop("month")
    return silo.balance(cumulative_usage(usage), params).select(*SILO_SCHEMA.fieldNames())
