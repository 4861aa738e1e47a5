"""Change-log tables for ``foreachBatch`` sinks.

A streaming aggregation in update mode emits, per micro-batch, the complete
current value of every key it changed; a stream without state emits what the
micro-batch adds to each key. Each micro-batch appends those rows,
tagged with its ``batch_id``, to a log partitioned by a coarse column (the
day). Writing is proportional to the micro-batch, never to the table, which is
what keeps a late reading cheap at scale. The current table is the latest
version of each key, or the total of its parts; a micro-batch replayed after a failure appends the very
same rows again under the same ``batch_id``, so the current view does not
change, and of repeated parts only the last count. :func:`compact` rewrites partitions of complete values down to their
latest versions.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from calora import settings

BATCH_COLUMN = "batch_id"
#: When a micro-batch was written, in logs of parts.
ATTEMPT_COLUMN = "attempt"


def log_schema(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])


def ensure_table(spark: SparkSession, path: str, schema: T.StructType, partition_by: Sequence[str]) -> None:
    """Create an empty table at ``path`` unless one is there already."""
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(*partition_by).parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def touched_values(batch: DataFrame, column: str) -> list:
    """Distinct values of a calendar partition column in one micro-batch.

    The list is bounded by the calendar span of the batch, not by its rows, so
    it can be used as a literal partition filter.
    """
    return [r[0] for r in batch.select(column).distinct().collect()]


def append_versions(
    updates: DataFrame, batch_id: int, path: str, schema: T.StructType, partition_by: Sequence[str]
) -> None:
    """Append one micro-batch's rows as new versions; each touched partition is split by its size."""
    rows = updates.select(*schema.fieldNames()).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
    rows.hint("rebalance", *partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)


def current(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """The latest version of every key in a change log."""
    log = read_table(spark, path, log_schema(schema))
    return latest(log, schema, keys)


def latest(log: DataFrame, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    values = [c for c in schema.fieldNames() if c not in keys]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
    return newest.select(*[F.col(k) for k in keys], *[F.col(f"_v.{c}").alias(c) for c in values]).select(
        *schema.fieldNames()
    )


def append_parts(
    parts: DataFrame, batch_id: int, path: str, schema: T.StructType, partition_by: Sequence[str]
) -> None:
    """Append what one micro-batch adds to each key. ``schema`` has the column ``attempt``, which is filled here."""
    append_versions(parts.withColumn(ATTEMPT_COLUMN, F.lit(time.time_ns())), batch_id, path, schema, partition_by)


def once_per_batch(log: DataFrame) -> DataFrame:
    """A log of parts without the rows of attempts that were made again later."""
    last = log.groupBy(BATCH_COLUMN).agg(F.max(ATTEMPT_COLUMN).alias(ATTEMPT_COLUMN))
    return log.join(F.broadcast(last), [BATCH_COLUMN, ATTEMPT_COLUMN], "left_semi")


def compact(
    spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str], partition_by: Sequence[str]
) -> None:
    """Rewrite the log keeping only the latest version of each key (run between batches)."""
    settings.checkpoint_root(spark)
    log = read_table(spark, path, log_schema(schema))
    values = [c for c in log_schema(schema).fieldNames() if c not in keys]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
    rows = newest.select(*[F.col(k) for k in keys], *[F.col(f"_v.{c}").alias(c) for c in values])
    rows = rows.select(*log_schema(schema).fieldNames()).checkpoint(eager=True)
    (
        rows.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
