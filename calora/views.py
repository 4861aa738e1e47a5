"""Temporary views for Spark SQL over the inputs and the indicators.

``register_views`` names each lazy DataFrame as a session view, so analysts can
write ``SELECT ... FROM energy_saving WHERE saving_pct < 0`` and Catalyst plans
the SQL together with the indicator (filters on the view still reach the scan).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from calora import jobs


def register_views(
    spark: SparkSession,
    data_dir: str,
    as_of=jobs.MONTHLY_AS_OF,
    start=jobs.COMFORT_START,
    end=jobs.COMFORT_END,
) -> list[str]:
    """Register the inputs and the main indicators as temporary views; return their names."""
    views = {
        "telemetry": jobs.telemetry_scan(spark, data_dir),
        "building_params": jobs.building_params(spark, data_dir),
        "hourly_climate": jobs.hourly_climate(spark, data_dir),
        "daily_meter_usage": jobs.daily_meter_usage(spark, data_dir),
        "monthly_meter_usage": jobs.monthly_meter_usage(spark, data_dir, as_of=as_of),
        "energy_saving": jobs.energy_saving(spark, data_dir, as_of=as_of),
        "co2_saving": jobs.co2_saving(spark, data_dir, as_of=as_of),
        "monthly_savings_report": jobs.monthly_savings_report(spark, data_dir, as_of=as_of),
        "silo_autonomy": jobs.silo_autonomy(spark, data_dir),
        "daily_discomfort": jobs.daily_discomfort(spark, data_dir, start=start, end=end),
        "discomfort_flag": jobs.discomfort_flag(spark, data_dir, start=start, end=end),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)
