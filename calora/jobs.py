"""Runnable jobs over a folder of tables.

Each function takes a session and the folder holding the tables
(``telemetry.parquet``, ``building_params.parquet``, ``building_kpi.parquet``,
``dwelling_kpi.parquet``, ``building_sites.parquet``, ``meter_archive.parquet``)
and returns a lazy DataFrame. Run dates and ranges are keyword arguments; the
defaults are the portfolio's example dates and the jobs never read the clock.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calora import schemas, settings
from calora.functions.periods import as_date
from calora.operators.broadcast import checked_dimension
from calora.operators import calendar, quality, selection, sketches, usage
from calora.plans import anomaly, comfort, forecast, late, measured, nightly, overview, refresh, savings, silence, silo
from calora.sinks import export, layout, store
from calora.sinks import telemetry as telemetry_table
from calora.sources.params import load_params, read_building_params, resolve_params
from calora.sources.sites import read_sites, wired_telemetry, with_time_zone
from calora.sources.telemetry import read_landing, scan_meter_archive, scan_telemetry, to_indicator_schema

# Example run dates used when none is given.
MONTHLY_AS_OF = "2024-02-10"
WHOLE_MONTHS_AS_OF = "2025-01-10"
ALARM_AS_OF = "2024-12-20"
COMFORT_START = "2024-12-10"
COMFORT_END = "2024-12-17"
ALARM_THRESHOLD_PCT = 50.0
LOCAL_TZ = "Europe/Madrid"
HISTORY_FIRST_RUN = "2023-02-01"
HISTORY_LAST_RUN = "2025-01-01"
SILENCE_AS_OF = "2025-01-01"
LATE_SINCE = "2024-12-01"
LATE_UNTIL = "2025-01-01"
NIGHT_SINCE = "2024-12-31"
NIGHT_UNTIL = "2025-01-01"
# Longest list of chosen buildings that is also pushed into the telemetry scan; a longer one only joins.
PUSHED_IDS = 1_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    telemetry = telemetry_scan(spark, data_dir)
    params = checked_dimension(load_params(spark, table_path(data_dir, "building_params")))
    return telemetry, params


def _all_meters(spark: SparkSession, data_dir: str, telemetry: DataFrame, params: DataFrame) -> DataFrame:
    """Readings of each building's energy meter and of those that it replaced."""
    archive = scan_meter_archive(spark, table_path(data_dir, "meter_archive"))
    return selection.energy_meter_rows(telemetry, params).unionByName(archive)


# Sources -------------------------------------------------------------------

def telemetry_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry in the indicator schema: channels renamed to meters, NaN as NULL, one row per reading.

    If the folder holds the day-partitioned table ``telemetry`` that
    :func:`telemetry_ingest` writes, that is read instead of the landing data,
    and time bounds prune its day folders.
    """
    settings.use_utc(spark)
    try:
        return telemetry_table.scan_ingested(spark, f"{data_dir.rstrip('/')}/telemetry")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
    return scan_telemetry(spark, table_path(data_dir, "telemetry"))


def building_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each building's settings with every NULL replaced by its default, plus the energy of a full silo."""
    settings.use_utc(spark)
    return resolve_params(read_building_params(spark, table_path(data_dir, "building_params")))


def meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each building's energy-meter readings since its silo refill date."""
    telemetry, params = _inputs(spark, data_dir)
    return selection.meter_readings(telemetry, params)


def dwelling_readings(spark: SparkSession, data_dir: str, start=COMFORT_START, end=COMFORT_END) -> DataFrame:
    """Room-sensor readings from ``start`` to ``end`` 00:00 (both included), with the dwelling code."""
    telemetry, params = _inputs(spark, data_dir)
    return selection.dwelling_readings(telemetry, params, start, end)


# Calendar ------------------------------------------------------------------

def calendar_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, day and month buckets and labels of every distinct reading instant, in UTC."""
    return calendar.calendar_buckets(telemetry_scan(spark, data_dir))


def reporting_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting-year bounds of the monthly indicators for every date with a reading, taken as a run date."""
    return calendar.reporting_window(telemetry_scan(spark, data_dir))


def season_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day of year and comfort season (default bounds) for every date with a reading."""
    return calendar.season_label(telemetry_scan(spark, data_dir))


# Usage and climate -----------------------------------------------------------

def daily_meter_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily usage of both counters of each building's energy meter (range of the day's readings)."""
    telemetry, params = _inputs(spark, data_dir)
    return usage.daily_usage(selection.energy_meter_rows(telemetry, params))


def monthly_meter_usage(spark: SparkSession, data_dir: str, as_of=MONTHLY_AS_OF) -> DataFrame:
    """Monthly usage of both counters in the reporting window of a run on ``as_of``."""
    telemetry, params = _inputs(spark, data_dir)
    return savings.monthly_meter_usage(telemetry, params, as_of)


def hourly_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean temperature, humidity and CO2 of every room sensor."""
    telemetry, params = _inputs(spark, data_dir)
    return comfort.hourly_climate(telemetry, params)


def monthly_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Building-code baseline energy per building, profile and calendar month."""
    return savings.monthly_baseline(building_params(spark, data_dir))


# Savings -------------------------------------------------------------------

def energy_saving(spark: SparkSession, data_dir: str, as_of=MONTHLY_AS_OF) -> DataFrame:
    """Monthly energy and cost saving per building over the reporting year of ``as_of``."""
    telemetry, params = _inputs(spark, data_dir)
    return savings.energy_saving(telemetry, params, as_of)


def co2_saving(spark: SparkSession, data_dir: str, as_of=MONTHLY_AS_OF) -> DataFrame:
    """Monthly CO2 saving per building against the gas-only baseline, reporting year of ``as_of``."""
    telemetry, params = _inputs(spark, data_dir)
    return savings.co2_saving(telemetry, params, as_of)


def energy_saving_whole_months(spark: SparkSession, data_dir: str, as_of=WHOLE_MONTHS_AS_OF) -> DataFrame:
    """Monthly energy saving over exactly the twelve whole months before ``as_of``'s month."""
    telemetry, params = _inputs(spark, data_dir)
    return savings.energy_saving(telemetry, params, as_of, whole_months=True)


def co2_saving_whole_months(spark: SparkSession, data_dir: str, as_of=WHOLE_MONTHS_AS_OF) -> DataFrame:
    """Monthly CO2 saving over exactly the twelve whole months before ``as_of``'s month."""
    telemetry, params = _inputs(spark, data_dir)
    return savings.co2_saving(telemetry, params, as_of, whole_months=True)


def annual_energy_saving(spark: SparkSession, data_dir: str, as_of=WHOLE_MONTHS_AS_OF) -> DataFrame:
    """Annual energy reduction per building over the last twelve whole months."""
    monthly = energy_saving_whole_months(spark, data_dir, as_of)
    return savings.annual_saving(monthly, "actual_kwh", "baseline_kwh")


def annual_co2_saving(spark: SparkSession, data_dir: str, as_of=WHOLE_MONTHS_AS_OF) -> DataFrame:
    """Annual CO2 reduction per building over the last twelve whole months."""
    monthly = co2_saving_whole_months(spark, data_dir, as_of)
    return savings.annual_saving(monthly, "actual_kg", "baseline_kg", with_tonnes=True)


def monthly_savings_report(spark: SparkSession, data_dir: str, as_of=MONTHLY_AS_OF) -> DataFrame:
    """Energy, cost and CO2 savings side by side per building and month, from one reading of the meters."""
    telemetry, params = _inputs(spark, data_dir)
    return savings.monthly_savings_report(telemetry, params, as_of)


def portfolio_monthly_saving(spark: SparkSession, data_dir: str, as_of=WHOLE_MONTHS_AS_OF) -> DataFrame:
    """Portfolio totals per month: actual use and baselines of the buildings with known use."""
    telemetry, params = _inputs(spark, data_dir)
    report = savings.monthly_savings_report(telemetry, params, as_of, whole_months=True)
    return savings.portfolio_monthly_saving(report)


def energy_saving_history(
    spark: SparkSession, data_dir: str, first_run=HISTORY_FIRST_RUN, last_run=HISTORY_LAST_RUN
) -> DataFrame:
    """The monthly energy job as it would have run on the first of each month in a range."""
    telemetry, params = _inputs(spark, data_dir)
    runs = savings.monthly_runs(as_date(first_run), as_date(last_run))
    return savings.energy_saving_history(spark, telemetry, params, runs)


def co2_saving_history(
    spark: SparkSession, data_dir: str, first_run=HISTORY_FIRST_RUN, last_run=HISTORY_LAST_RUN
) -> DataFrame:
    """The monthly CO2 job as it would have run on the first of each month in a range."""
    telemetry, params = _inputs(spark, data_dir)
    runs = savings.monthly_runs(as_date(first_run), as_date(last_run))
    return savings.co2_saving_history(spark, telemetry, params, runs)


def measured_saving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metered energy use per building and month against the same month a year earlier, old meters included."""
    telemetry, params = _inputs(spark, data_dir)
    return measured.measured_saving(_all_meters(spark, data_dir, telemetry, params))


# Silo ----------------------------------------------------------------------

def cumulative_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of daily biomass usage per building since its refill date."""
    telemetry, params = _inputs(spark, data_dir)
    return silo.cumulative_usage(telemetry, params)


def silo_autonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy left in each silo at the end of every day since its last refill."""
    telemetry, params = _inputs(spark, data_dir)
    return silo.silo_autonomy(telemetry, params)


def silo_autonomy_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silo energy left as a percentage of a full silo, per building and day."""
    telemetry, params = _inputs(spark, data_dir)
    return silo.silo_autonomy_pct(telemetry, params)


def silo_latest_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each building's most recent silo balance and the days since its refill."""
    telemetry, params = _inputs(spark, data_dir)
    return silo.latest_level(silo.silo_autonomy_pct(telemetry, params), params)


# Comfort -------------------------------------------------------------------

def discomfort_flag(spark: SparkSession, data_dir: str, start=COMFORT_START, end=COMFORT_END) -> DataFrame:
    """Hourly comfort verdict per room sensor for readings from ``start`` to ``end``."""
    telemetry, params = _inputs(spark, data_dir)
    return comfort.discomfort_flag(telemetry, params, start, end)


def daily_discomfort(spark: SparkSession, data_dir: str, start=COMFORT_START, end=COMFORT_END) -> DataFrame:
    """Hours per dwelling and UTC day outside the comfort limits, from ``start`` to ``end``."""
    telemetry, params = _inputs(spark, data_dir)
    return comfort.daily_discomfort(telemetry, params, start, end)


def daily_discomfort_local_day(
    spark: SparkSession, data_dir: str, start=COMFORT_START, end=COMFORT_END, day_tz=LOCAL_TZ
) -> DataFrame:
    """Daily discomfort hours with days and seasons in the local time zone ``day_tz``."""
    telemetry, params = _inputs(spark, data_dir)
    return comfort.daily_discomfort(telemetry, params, start, end, day_tz=day_tz)


def discomfort_by_measure(spark: SparkSession, data_dir: str, start=COMFORT_START, end=COMFORT_END) -> DataFrame:
    """Discomfort hours per dwelling and day split by the measure that breached its limit."""
    telemetry, params = _inputs(spark, data_dir)
    return comfort.discomfort_by_measure(telemetry, params, start, end)


def discomfort_alarm(
    spark: SparkSession, data_dir: str, as_of=ALARM_AS_OF, threshold_pct=ALARM_THRESHOLD_PCT
) -> DataFrame:
    """Alarm per dwelling when its share of discomfort hours in the seven days before ``as_of`` is too high."""
    telemetry, params = _inputs(spark, data_dir)
    return comfort.discomfort_alarm(telemetry, params, as_of, threshold_pct)


def rolling_discomfort_alarm(spark: SparkSession, data_dir: str, threshold_pct=ALARM_THRESHOLD_PCT) -> DataFrame:
    """The seven-day alarm for every dwelling and day with readings, for alarm history."""
    telemetry, params = _inputs(spark, data_dir)
    return comfort.rolling_discomfort_alarm(telemetry, params, threshold_pct)


def monthly_comfort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed and discomfort hours per dwelling and month, with the share and per-measure hours."""
    telemetry, params = _inputs(spark, data_dir)
    return comfort.monthly_comfort_summary(telemetry, params)


def dwelling_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Room sensors per dwelling: first and last reading, readings, and sensors sharing the dwelling."""
    telemetry, params = _inputs(spark, data_dir)
    return comfort.dwelling_sensors(telemetry, params)


def discomfort_by_local_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """At which hours of the local day homes are uncomfortable, and by which measure, per building and season."""
    telemetry, params = _inputs(spark, data_dir)
    sites = read_sites(spark, table_path(data_dir, "building_sites"))
    return comfort.discomfort_by_local_hour(telemetry, checked_dimension(with_time_zone(params, sites)))


# Quality -------------------------------------------------------------------

def telemetry_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per building and day: arrivals, exact repeats, NaN, empty, early rows and the largest delay."""
    settings.use_utc(spark)
    return quality.telemetry_quality(read_landing(spark, table_path(data_dir, "telemetry")))


def silent_devices(spark: SparkSession, data_dir: str, as_of=SILENCE_AS_OF, gap_days=7) -> DataFrame:
    """Meters and room sensors that stopped reporting for more than ``gap_days``, and for how long."""
    return silence.silent_devices(telemetry_scan(spark, data_dir), as_of, int(gap_days))


# Store refreshes and exports -------------------------------------------------

def silo_autonomy_refresh(spark: SparkSession, data_dir: str, store_path: str) -> DataFrame:
    """Write the daily silo balance over every building's KPI_03 store slice; return the rows written."""
    telemetry, params = _inputs(spark, data_dir)
    return refresh.silo_autonomy_refresh(spark, telemetry, params, store_path)


def energy_saving_refresh(
    spark: SparkSession, data_dir: str, store_path: str, export_path: str | None = None, as_of=MONTHLY_AS_OF
) -> DataFrame:
    """Write monthly energy saving over KPI_19 slices and export documents; return the rows written."""
    telemetry, params = _inputs(spark, data_dir)
    return refresh.energy_saving_refresh(spark, telemetry, params, store_path, export_path, as_of)


def co2_saving_refresh(
    spark: SparkSession, data_dir: str, store_path: str, export_path: str | None = None, as_of=MONTHLY_AS_OF
) -> DataFrame:
    """Write monthly CO2 saving over KPI_20 slices and export documents; return the rows written."""
    telemetry, params = _inputs(spark, data_dir)
    return refresh.co2_saving_refresh(spark, telemetry, params, store_path, export_path, as_of)


def discomfort_refresh(
    spark: SparkSession, data_dir: str, dwelling_store_path: str, start=COMFORT_START, end=COMFORT_END
) -> DataFrame:
    """Write daily discomfort hours over every building's KPI_06 dwelling slice; return the rows written."""
    telemetry, params = _inputs(spark, data_dir)
    return refresh.discomfort_refresh(spark, telemetry, params, dwelling_store_path, start, end)


def portfolio_refresh(
    spark: SparkSession,
    data_dir: str,
    store_path: str,
    dwelling_store_path: str,
    export_path: str | None = None,
    as_of=MONTHLY_AS_OF,
    start=COMFORT_START,
    end=COMFORT_END,
) -> DataFrame:
    """Refresh all four indicators for every building; return the building store afterwards."""
    telemetry, params = _inputs(spark, data_dir)
    return refresh.portfolio_refresh(
        spark, telemetry, params, store_path, dwelling_store_path, export_path, as_of, start, end
    )


def selected_buildings_refresh(
    spark: SparkSession,
    data_dir: str,
    buildings,
    store_path: str,
    dwelling_store_path: str,
    export_path: str | None = None,
    as_of=MONTHLY_AS_OF,
    start=COMFORT_START,
    end=COMFORT_END,
) -> DataFrame:
    """Refresh all four indicators of some buildings only, each with its own meter wiring.

    ``buildings`` is a list of ids, or one string with commas between them.
    Ids without settings are ignored. Returns the building store afterwards.
    """
    settings.use_utc(spark)
    ids = sorted(set(buildings.split(",") if isinstance(buildings, str) else buildings))
    chosen = spark.createDataFrame([(b,) for b in ids], "building_id string")
    params = load_params(spark, table_path(data_dir, "building_params")).join(chosen, "building_id", "left_semi")
    sites = checked_dimension(read_sites(spark, table_path(data_dir, "building_sites")))
    raw = read_landing(spark, table_path(data_dir, "telemetry"), with_received=False)
    if len(ids) <= PUSHED_IDS:
        raw = raw.where(F.col("building_id").isin(ids))
    return refresh.portfolio_refresh(
        spark, wired_telemetry(raw, sites), checked_dimension(params),
        store_path, dwelling_store_path, export_path, as_of, start, end,
    )


def late_readings_refresh(
    spark: SparkSession, data_dir: str, store_path: str, since=LATE_SINCE, until=LATE_UNTIL
) -> DataFrame:
    """Correct the stored monthly savings that meter readings received from ``since`` to ``until`` can change."""
    settings.use_utc(spark)
    params = checked_dimension(load_params(spark, table_path(data_dir, "building_params")))
    telemetry = to_indicator_schema(read_landing(spark, table_path(data_dir, "telemetry")), keep_received=True)
    return late.late_readings_refresh(spark, telemetry, params, store_path, since, until)


def nightly_refresh(
    spark: SparkSession, data_dir: str, kept_path: str, store_path: str, dwelling_store_path: str, since=NIGHT_SINCE, until=NIGHT_UNTIL
) -> DataFrame:
    """Take in the readings received from ``since`` to ``until``, correct the silo balances and discomfort hours they change.

    ``kept_path`` holds what earlier nights kept of their readings. Nights that were missed are caught up.
    """
    settings.use_utc(spark)
    params = checked_dimension(load_params(spark, table_path(data_dir, "building_params")))
    readings = to_indicator_schema(read_landing(spark, table_path(data_dir, "telemetry")), keep_received=True)
    return nightly.nightly_refresh(spark, readings, params, kept_path, store_path, dwelling_store_path, since, until)


def kpi_store_dedup(spark: SparkSession, store_path: str) -> DataFrame:
    """Rewrite a building store without the rows repeated by failed reruns."""
    settings.use_utc(spark)
    store.deduplicate_store(spark, store_path, schemas.BUILDING_STORE)
    return store.read_store(spark, store_path, schemas.BUILDING_STORE)


def json_export(spark: SparkSession, data_dir: str, export_path: str | None = None, as_of=MONTHLY_AS_OF) -> DataFrame:
    """Write the KPI_19 and KPI_20 documents of every building and read them back."""
    telemetry, params = _inputs(spark, data_dir)
    export_path = export_path or settings.run_folder(spark, "export")
    settings.checkpoint_root(spark)
    report = savings.monthly_savings_report(telemetry, params, as_of).checkpoint(eager=True)
    docs = export.documents(layout.energy_rows_from_report(report), export.ENERGY_COLUMNS, layout.ENERGY_KPI, params).unionByName(
        export.documents(layout.co2_rows_from_report(report), export.CO2_COLUMNS, layout.CO2_KPI, params)
    )
    export.write_documents(docs, export_path)
    return export.read_documents(spark, export_path)


# Sketches and overview -------------------------------------------------------

def hourly_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p10, p50 and p90 of hourly room temperature per building and month."""
    telemetry, params = _inputs(spark, data_dir)
    return sketches.temperature_quantiles(comfort.hourly_climate(telemetry, params))


def active_sensors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct room sensors and exact readings per building and day."""
    telemetry, params = _inputs(spark, data_dir)
    return sketches.active_sensors(telemetry, params)


def building_overview(
    spark: SparkSession, data_dir: str, as_of=ALARM_AS_OF, threshold_pct=ALARM_THRESHOLD_PCT
) -> DataFrame:
    """One row per building: latest silo level, last whole month's saving and dwellings in alarm."""
    telemetry, params = _inputs(spark, data_dir)
    return overview.building_overview(telemetry, params, as_of, threshold_pct)


# Ingest ----------------------------------------------------------------------

def telemetry_ingest(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Load the landing telemetry into a day-partitioned table and read it back."""
    settings.use_utc(spark)
    out = output_path or settings.run_folder(spark, "telemetry")
    telemetry_table.ingest_telemetry(spark, table_path(data_dir, "telemetry"), out)
    return telemetry_table.read_ingested(spark, out)


# Forecasts and anomalies -----------------------------------------------------

def silo_depletion_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast date each silo runs empty from its recent burn rate and the heating profile."""
    telemetry, params = _inputs(spark, data_dir)
    return forecast.silo_depletion_forecast(telemetry, params)


def discomfort_forecast(spark: SparkSession, data_dir: str, threshold_pct=ALARM_THRESHOLD_PCT) -> DataFrame:
    """Next-day discomfort hours per dwelling from its recent days, with the actual hours when known."""
    telemetry, params = _inputs(spark, data_dir)
    return forecast.discomfort_forecast(telemetry, params, threshold_pct)


def meter_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a building's meter, or one that it replaced, was reset, rebooted, stuck or far above its usual use."""
    telemetry, params = _inputs(spark, data_dir)
    return anomaly.meter_anomaly_days(_all_meters(spark, data_dir, telemetry, params))
