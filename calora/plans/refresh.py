"""Whole indicator jobs: compute, replace the store slices, export.

Each job computes its rows once, keeps them in a reliable checkpoint (so the
store write and the export see the same rows and a lost executor does not force
a rescan of telemetry), replaces the slices of every building in the settings
table, and returns the rows now stored in those slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from calora import schemas, settings
from calora.plans import comfort, savings, silo
from calora.sinks import export, layout, store


def _stable(spark: SparkSession, df: DataFrame) -> DataFrame:
    settings.checkpoint_root(spark)
    return df.checkpoint(eager=True)


def _write_building_kpi(spark, store_path, kpi_id, params, rows) -> DataFrame:
    store.replace_slices(spark, store_path, schemas.BUILDING_STORE, kpi_id, params, rows)
    return store.read_slices(spark, store_path, schemas.BUILDING_STORE, kpi_id, params)


def silo_autonomy_refresh(spark: SparkSession, telemetry: DataFrame, params: DataFrame, store_path: str) -> DataFrame:
    """Daily silo balance since each building's refill, written over its KPI_03 slice."""
    rows = _stable(spark, layout.silo_rows(silo.silo_autonomy(telemetry, params)))
    return _write_building_kpi(spark, store_path, layout.SILO_KPI, params, rows)


def _monthly_refresh(spark, store_path, export_path, params, rows, kpi_id, columns) -> DataFrame:
    rows = _stable(spark, rows)
    written = _write_building_kpi(spark, store_path, kpi_id, params, rows)
    if export_path is not None:
        export.write_documents(export.documents(rows, columns, kpi_id, params), export_path)
    return written


def energy_saving_refresh(
    spark: SparkSession, telemetry: DataFrame, params: DataFrame, store_path: str, export_path: str | None, as_of
) -> DataFrame:
    """Monthly energy saving written over KPI_19 slices and exported per building."""
    rows = layout.energy_rows(savings.energy_saving(telemetry, params, as_of))
    return _monthly_refresh(spark, store_path, export_path, params, rows, layout.ENERGY_KPI, export.ENERGY_COLUMNS)


def co2_saving_refresh(
    spark: SparkSession, telemetry: DataFrame, params: DataFrame, store_path: str, export_path: str | None, as_of
) -> DataFrame:
    """Monthly CO2 saving written over KPI_20 slices and exported per building."""
    rows = layout.co2_rows(savings.co2_saving(telemetry, params, as_of))
    return _monthly_refresh(spark, store_path, export_path, params, rows, layout.CO2_KPI, export.CO2_COLUMNS)


def discomfort_refresh(
    spark: SparkSession, telemetry: DataFrame, params: DataFrame, dwelling_store_path: str, start, end
) -> DataFrame:
    """Daily discomfort hours written over each building's KPI_06 slice, all dwellings at once."""
    rows = _stable(spark, layout.comfort_rows(comfort.daily_discomfort(telemetry, params, start, end)))
    store.replace_slices(spark, dwelling_store_path, schemas.DWELLING_STORE, layout.COMFORT_KPI, params, rows)
    return store.read_slices(spark, dwelling_store_path, schemas.DWELLING_STORE, layout.COMFORT_KPI, params)


def portfolio_refresh(
    spark: SparkSession,
    telemetry: DataFrame,
    params: DataFrame,
    store_path: str,
    dwelling_store_path: str,
    export_path: str | None,
    as_of,
    start,
    end,
) -> DataFrame:
    """All four indicators for every building; returns the building store afterwards.

    One reading of the meters feeds both monthly indicators. Every write
    adds a whole new version of its slices, so a job that stops at any point
    leaves the earlier results readable and is repaired by running it again.
    """
    silo_autonomy_refresh(spark, telemetry, params, store_path)
    report = _stable(spark, savings.monthly_savings_report(telemetry, params, as_of))
    _monthly_refresh(
        spark, store_path, export_path, params, layout.energy_rows_from_report(report),
        layout.ENERGY_KPI, export.ENERGY_COLUMNS,
    )
    _monthly_refresh(
        spark, store_path, export_path, params, layout.co2_rows_from_report(report),
        layout.CO2_KPI, export.CO2_COLUMNS,
    )
    discomfort_refresh(spark, telemetry, params, dwelling_store_path, start, end)
    return store.read_store(spark, store_path, schemas.BUILDING_STORE)
