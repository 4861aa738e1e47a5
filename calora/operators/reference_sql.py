"""Reference SQL (DuckDB dialect) for the calendar and usage operators."""

from calora.sources.reference_sql import METER_CTE, PARAMS_CTE, SCAN_CTE, SENSOR_CTE, with_ctes

CALENDAR_BUCKETS_SQL = """
WITH t AS (SELECT DISTINCT ts AT TIME ZONE 'UTC' AS ts FROM telemetry)
SELECT ts,
       date_trunc('hour', ts) AS hour_start,
       date_trunc('day', ts) AS day_start,
       date_trunc('month', ts) AS month_start,
       strftime(date_trunc('hour', ts), '%Y-%m-%d %H:%M') AS hour_label,
       strftime(ts, '%Y-%m-%d') AS day_label,
       strftime(ts, '%Y-%m') AS month_label,
       strftime(ts, '%m-%d') AS silo_label,
       strptime(strftime(ts, '%Y-%m'), '%Y-%m') AS month_label_start
FROM t"""

REPORTING_WINDOW_SQL = """
WITH d AS (SELECT DISTINCT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS as_of FROM telemetry)
SELECT as_of,
       CAST(date_trunc('month', as_of) - INTERVAL 366 DAY AS DATE) AS start_date,
       CAST(date_trunc('month', as_of) - INTERVAL 1 DAY AS DATE) AS end_date,
       CAST(date_trunc('month', as_of) - INTERVAL 12 MONTH AS DATE) AS whole_start,
       CAST(date_trunc('month', as_of) AS DATE) AS whole_end
FROM d"""

SEASON_LABEL_SQL = """
WITH d AS (SELECT DISTINCT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM telemetry)
SELECT day, dayofyear(day)::INTEGER AS day_of_year,
       CASE WHEN dayofyear(day) > 79 AND dayofyear(day) < 265 THEN 'summer' ELSE 'winter' END AS season
FROM d"""

DAILY_METER_USAGE_SQL = with_ctes(SCAN_CTE, PARAMS_CTE, METER_CTE) + """
SELECT building_id, CAST(ts AS DATE) AS day,
       max(biomass_meter) - min(biomass_meter) AS biomass_kwh,
       max(gas_meter) - min(gas_meter) AS gas_kwh
FROM meter GROUP BY ALL"""

MONTHLY_METER_USAGE_SQL = with_ctes(SCAN_CTE, PARAMS_CTE, METER_CTE) + """
SELECT building_id, strftime(ts, '%Y-%m') AS month,
       max(biomass_meter) - min(biomass_meter) AS biomass_kwh,
       max(gas_meter) - min(gas_meter) AS gas_kwh
FROM meter
WHERE ts >= TIMESTAMP '2023-01-31 00:00:00' AND ts <= TIMESTAMP '2024-01-31 00:00:00'
GROUP BY ALL"""

HOURLY_CLIMATE_SQL = with_ctes(SCAN_CTE, PARAMS_CTE, SENSOR_CTE) + """
SELECT building_id, entity_id, dwelling_id, date_trunc('hour', ts) AS hour_start,
       avg(temperature) AS temperature, avg(humidity) AS humidity, avg(co2) AS co2
FROM sensor GROUP BY ALL"""
