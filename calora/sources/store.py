"""Flat exports of the result stores (one Parquet table, no partition folders)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from calora import schemas


def read_flat_store(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Open a flat store export, checking its columns before any row is read."""
    schemas.check_columns(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)
