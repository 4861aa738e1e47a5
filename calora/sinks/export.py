"""API export documents: one JSON document per building and indicator.

A document is ``{"columns": [...], "data": [[...], ...]}`` with one array per
period in ascending order and values in column order; NULL and NaN become
``null``. Rows are grouped per (building, indicator), which holds one row per
month of a reporting year, so each group is small and bounded. Mixed-type rows
are built by casting each cell to ``variant`` before ``to_json``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ENERGY_COLUMNS = ("building_id", "kpi_id", "period", "v_01")
CO2_COLUMNS = ("building_id", "kpi_id", "period", "v_01", "v_02")


def _cell(c: Column) -> Column:
    return c.cast("variant")


def _number(c: Column) -> Column:
    return F.when(~F.isnan(c), c).cast("variant")


def documents(rows: DataFrame, columns: tuple[str, ...], kpi_id: str, buildings: DataFrame) -> DataFrame:
    """One ``doc`` per requested building from one indicator's rows in store layout.

    A building without rows gets a document without data, which takes the
    place of an earlier run's document.
    """
    values = [c for c in columns if c not in ("building_id", "kpi_id", "period")]
    grouped = rows.groupBy("building_id", "kpi_id").agg(
        F.array_sort(F.collect_list(F.struct("period", *values))).alias("_rows")
    )
    requested = buildings.select("building_id", F.lit(kpi_id).alias("kpi_id")).distinct()
    nothing = F.array().cast(grouped.schema["_rows"].dataType)
    grouped = requested.join(grouped, ["building_id", "kpi_id"], "left").withColumn("_rows", F.coalesce("_rows", nothing))

    def to_array(x: Column) -> Column:
        cells = []
        for c in columns:
            if c in ("building_id", "kpi_id"):
                cells.append(_cell(F.col(c)))
            elif c == "period":
                cells.append(_cell(x["period"]))
            else:
                cells.append(_number(x[c]))
        return F.array(*cells)

    doc = F.to_json(
        F.struct(
            F.array(*[F.lit(c) for c in columns]).alias("columns"),
            F.transform("_rows", to_array).alias("data"),
        )
    )
    return grouped.select("building_id", "kpi_id", doc.alias("doc"))


def write_documents(docs: DataFrame, path: str) -> None:
    """Write each document as a file under ``building_id=<b>/kpi_id=<k>/``.

    A (building, indicator) pair is one row, so each folder gets one file.
    Rewriting an indicator replaces that indicator's documents only.
    """
    (
        docs.select("building_id", "kpi_id", "doc")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("building_id", "kpi_id")
        .text(path)
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """The documents that have data."""
    back = spark.read.schema("value string, building_id string, kpi_id string").text(path)
    back = back.where(F.get_json_object("value", "$.data[0]").isNotNull())
    return back.select("building_id", "kpi_id", F.col("value").alias("doc"))
