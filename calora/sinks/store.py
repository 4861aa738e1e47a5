"""Result stores whose (building, indicator) slices are replaced as a whole.

A refresh never touches stored files. It writes its rows under a run id of its
own (``rows/kpi_id=<id>/run=<run>/``) and then, in one small file, which slices
these rows replace (``slices/``). Readers take each slice from the last run
that lists it, so a refresh that fails at any point leaves every old row in
place, and a slice that comes out empty is listed without rows. One writer at
a time may refresh a store.

Readers open only the runs that still hold a current slice, however many older
ones there are. Nothing is ever deleted here; :func:`replaced_runs` lists the
folders that no reader opens any more, with the time since when, for the
retention rules of the storage. Reads pass the declared schema, so ids such as
``000007`` stay strings.
"""

from __future__ import annotations

import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SAFE_KPI = re.compile(r"[A-Za-z0-9_.-]+")
SLICES = "kpi_id string, building_id string, version long, run string"


def _slices(spark: SparkSession, path: str) -> DataFrame:
    """What every run replaced; no rows when nothing has been written at ``path`` yet."""
    try:
        return spark.read.schema(SLICES).parquet(f"{path.rstrip('/')}/slices")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        return spark.createDataFrame([], SLICES)


def _read_runs(spark: SparkSession, path: str, runs: list[str], schema: T.StructType) -> DataFrame:
    """The rows of some runs; a run whose slices all came out empty has no folder."""
    rows = f"{path.rstrip('/')}/rows"
    try:
        return spark.read.schema(schema).option("basePath", rows).parquet(f"{rows}/kpi_id=*/run={{{','.join(runs)}}}")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_store(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All current rows of the store."""
    current = _slices(spark, path).groupBy("kpi_id", "building_id").agg(F.max_by("run", "version").alias("run"))
    runs = [row["run"] for row in current.select("run").distinct().collect()]
    stored = T.StructType([*schema.fields, T.StructField("run", T.StringType())])
    rows = _read_runs(spark, path, runs, stored)
    return rows.join(current, ["kpi_id", "building_id", "run"], "left_semi").select(*schema.fieldNames())


def replaced_runs(spark: SparkSession, path: str) -> DataFrame:
    """``folder`` and ``replaced_at`` of every indicator's run whose slices were all replaced by later runs.

    A reader that started before ``replaced_at`` may still need the folder, so
    delete it only after the longest job has ended.
    """
    slices = _slices(spark, path)
    if slices.isEmpty():
        return spark.createDataFrame([], "folder string, replaced_at timestamp")
    later = Window.partitionBy("kpi_id", "building_id").orderBy("version")
    slices = slices.withColumn("written_at", F.col("_metadata.file_modification_time"))
    slices = slices.withColumn("replaced_at", F.lead("written_at").over(later))
    runs = slices.groupBy("kpi_id", "run").agg(F.max("replaced_at").alias("replaced_at"), F.bool_and(F.col("replaced_at").isNotNull()).alias("all"))
    folder = F.concat(F.lit(f"{path.rstrip('/')}/rows/kpi_id="), "kpi_id", F.lit("/run="), "run")
    return runs.where("all").select(folder.alias("folder"), "replaced_at")


def _write_run(rows: DataFrame, slices: DataFrame, path: str, schema: T.StructType, version: int) -> None:
    run = uuid.uuid4().hex
    # A slice holds one row per period; rows are kept in order of building, dwelling (where there is one) and time.
    order = [c for c in ("building_id", "dwelling_id", "period_start", "period") if c in schema.fieldNames()]
    (
        rows.select(*schema.fieldNames(), F.lit(run).alias("run"))
        .repartition("kpi_id", "building_id")
        .sortWithinPartitions("kpi_id", *order)
        .write.mode("append")
        .partitionBy("kpi_id", "run")
        .parquet(f"{path.rstrip('/')}/rows")
    )
    replaced = slices.select("kpi_id", "building_id").distinct()
    (
        replaced.select("kpi_id", "building_id", F.lit(version).cast("long").alias("version"), F.lit(run).alias("run"))
        .coalesce(1)
        .write.mode("append")
        .parquet(f"{path.rstrip('/')}/slices")
    )


def write_store(rows: DataFrame, path: str, schema: T.StructType) -> None:
    """Write rows as a new store; ``path`` must not hold one yet."""
    if not _slices(rows.sparkSession, path).isEmpty():
        raise ValueError(f"{path} already holds a store")
    _write_run(rows, rows, path, schema, 0)


def _next_version(spark: SparkSession, path: str) -> int:
    last = _slices(spark, path).agg(F.max("version")).first()[0]
    return 0 if last is None else last + 1


def replace_slices(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    kpi_id: str,
    buildings: DataFrame,
    new_rows: DataFrame,
) -> None:
    """Replace the (b, ``kpi_id``) slice of every building b in ``buildings``.

    ``new_rows`` must all carry ``kpi_id`` and a requested building. Running the
    same refresh twice leaves the same store.
    """
    if not _SAFE_KPI.fullmatch(kpi_id):
        raise ValueError(f"indicator id {kpi_id!r} is not a plain partition value")
    fresh = new_rows.where(F.col("kpi_id") == F.lit(kpi_id))
    slices = buildings.select(F.lit(kpi_id).alias("kpi_id"), "building_id")
    _write_run(fresh, slices, path, schema, _next_version(spark, path))


def read_slices(spark: SparkSession, path: str, schema: T.StructType, kpi_id: str, buildings: DataFrame) -> DataFrame:
    """The stored rows of the requested (building, ``kpi_id``) slices."""
    stored = read_store(spark, path, schema).where(F.col("kpi_id") == F.lit(kpi_id))
    return stored.join(buildings.select("building_id").distinct(), "building_id", "left_semi").select(
        *schema.fieldNames()
    )


def deduplicate_store(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Replace every slice by its distinct rows (all columns, NULL equal to NULL)."""
    rows = read_store(spark, path, schema)
    _write_run(rows.distinct(), rows, path, schema, _next_version(spark, path))
