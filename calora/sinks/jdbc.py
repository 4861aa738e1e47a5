"""Append indicator rows or telemetry to relational tables.

The database sink of the indicator jobs is append-only: Spark's JDBC writer
has no keyed delete, so slice replacement belongs to the file stores
(:mod:`calora.sinks.store`). String columns take the database dialect's own
unbounded text type, so ids of any length fit and ``000007`` stays a string.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from calora import schemas


def append_rows(
    rows: DataFrame,
    url: str,
    table: str,
    schema: T.StructType,
    properties: Mapping[str, str] | None = None,
    num_partitions: int | None = None,
) -> None:
    """Append ``rows`` (selected in ``schema`` order) to ``table``."""
    out = rows.select(*schema.fieldNames())
    if num_partitions:
        out = out.repartition(num_partitions)
    (
        out.write.format("jdbc")
        .mode("append")
        .options(
            url=url,
            dbtable=table,
            **dict(properties or {}),
        )
        .save()
    )


def append_building_kpi(rows: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None) -> None:
    append_rows(rows, url, table, schemas.BUILDING_STORE, properties)


def append_telemetry(raw: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None) -> None:
    append_rows(raw, url, table, schemas.RAW_TELEMETRY, properties)
