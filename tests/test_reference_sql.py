"""Every batch job against its reference SQL, on the sf0.01 tables."""

import os

import pytest

from calora import jobs
from calora.operators import reference_sql as op_sql
from calora.plans import comfort_sql, measured_sql, overview_sql, savings_sql, silo_sql, upkeep_sql
from calora.sources import reference_sql as src_sql
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck

CASES = {
    "telemetry_scan": src_sql.TELEMETRY_SCAN_SQL,
    "telemetry_ingest": src_sql.TELEMETRY_INGEST_SQL,
    "building_params": src_sql.BUILDING_PARAMS_SQL,
    "meter_readings": src_sql.METER_READINGS_SQL,
    "dwelling_readings": src_sql.DWELLING_READINGS_SQL,
    "telemetry_quality_report": src_sql.TELEMETRY_QUALITY_SQL,
    "calendar_buckets": op_sql.CALENDAR_BUCKETS_SQL,
    "reporting_window": op_sql.REPORTING_WINDOW_SQL,
    "season_label": op_sql.SEASON_LABEL_SQL,
    "daily_meter_usage": op_sql.DAILY_METER_USAGE_SQL,
    "monthly_meter_usage": op_sql.MONTHLY_METER_USAGE_SQL,
    "hourly_climate": op_sql.HOURLY_CLIMATE_SQL,
    "monthly_baseline": savings_sql.MONTHLY_BASELINE_SQL,
    "energy_saving": savings_sql.ENERGY_SAVING_SQL,
    "co2_saving": savings_sql.CO2_SAVING_SQL,
    "energy_saving_whole_months": savings_sql.ENERGY_SAVING_WHOLE_MONTHS_SQL,
    "co2_saving_whole_months": savings_sql.CO2_SAVING_WHOLE_MONTHS_SQL,
    "monthly_savings_report": savings_sql.MONTHLY_SAVINGS_REPORT_SQL,
    "annual_energy_saving": savings_sql.ANNUAL_ENERGY_SAVING_SQL,
    "annual_co2_saving": savings_sql.ANNUAL_CO2_SAVING_SQL,
    "portfolio_monthly_saving": savings_sql.PORTFOLIO_MONTHLY_SAVING_SQL,
    "energy_saving_history": savings_sql.ENERGY_SAVING_HISTORY_SQL,
    "co2_saving_history": savings_sql.CO2_SAVING_HISTORY_SQL,
    "measured_saving": measured_sql.MEASURED_SAVING_SQL,
    "monthly_comfort_summary": comfort_sql.MONTHLY_COMFORT_SUMMARY_SQL,
    "cumulative_usage": silo_sql.CUMULATIVE_USAGE_SQL,
    "silo_autonomy": silo_sql.SILO_AUTONOMY_SQL,
    "silo_autonomy_pct": silo_sql.SILO_AUTONOMY_PCT_SQL,
    "silo_latest_level": silo_sql.SILO_LATEST_LEVEL_SQL,
    "discomfort_flag": comfort_sql.DISCOMFORT_FLAG_SQL,
    "daily_discomfort": comfort_sql.DAILY_DISCOMFORT_SQL,
    "daily_discomfort_local_day": comfort_sql.DAILY_DISCOMFORT_LOCAL_DAY_SQL,
    "discomfort_by_measure": comfort_sql.DISCOMFORT_BY_MEASURE_SQL,
    "discomfort_alarm": comfort_sql.DISCOMFORT_ALARM_SQL,
    "rolling_discomfort_alarm": comfort_sql.ROLLING_DISCOMFORT_ALARM_SQL,
    "discomfort_by_local_hour": comfort_sql.DISCOMFORT_BY_LOCAL_HOUR_SQL,
    "silent_devices": upkeep_sql.SILENT_DEVICES_SQL,
    "dwelling_sensors": comfort_sql.DWELLING_SENSORS_SQL,
    "building_overview": overview_sql.BUILDING_OVERVIEW_SQL,
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sf001, con, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same_rows(df, con, CASES[name])


@pytest.fixture(scope="module")
def odd_dir():
    path = data_dir("odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables next to the scale folders")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    assert_same_rows(df, duck(odd_dir), CASES[name])
