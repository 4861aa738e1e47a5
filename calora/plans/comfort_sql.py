"""Reference SQL (DuckDB dialect) for the comfort indicators."""

from calora.sources.reference_sql import PARAMS_CTE, SCAN_CTE, SENSOR_CTE, with_ctes


def _flags_cte(where: str, local: str = "h.hour_start") -> str:
    return f"""hourly AS (
    SELECT building_id, entity_id, dwelling_id, date_trunc('hour', ts) AS hour_start,
           avg(temperature) AS temperature, avg(humidity) AS humidity, avg(co2) AS co2
    FROM sensor {where}
    GROUP BY ALL
), seasoned AS (
    SELECT h.*, p.*  EXCLUDE (building_id),
           CASE WHEN dayofyear({local}) > p.summer_after_doy AND dayofyear({local}) < p.summer_before_doy
                THEN 'summer' ELSE 'winter' END AS season,
           CAST({local} AS DATE) AS day
    FROM hourly h JOIN params p USING (building_id)
), flags AS (
    SELECT building_id, entity_id, dwelling_id, hour_start, temperature, humidity, co2, season, day,
           CASE WHEN temperature < CASE WHEN season = 'summer' THEN temp_min_summer ELSE temp_min_winter END
                  OR temperature > CASE WHEN season = 'summer' THEN temp_max_summer ELSE temp_max_winter END
                THEN 1 ELSE 0 END AS t_flag,
           CASE WHEN humidity < CASE WHEN season = 'summer' THEN humidity_min_summer ELSE humidity_min_winter END
                  OR humidity > CASE WHEN season = 'summer' THEN humidity_max_summer ELSE humidity_max_winter END
                THEN 1 ELSE 0 END AS h_flag,
           CASE WHEN co2 > co2_max THEN 1 ELSE 0 END AS c_flag
    FROM seasoned
), flagged AS (
    SELECT *, greatest(t_flag, h_flag, c_flag)::INTEGER AS discomfort FROM flags
)"""


_RANGE = "WHERE ts >= TIMESTAMP '2024-12-10 00:00:00' AND ts <= TIMESTAMP '2024-12-17 00:00:00'"
_ALARM = "WHERE ts >= TIMESTAMP '2024-12-13 00:00:00' AND ts < TIMESTAMP '2024-12-20 00:00:00'"


def _base(where: str, local: str = "h.hour_start") -> str:
    return with_ctes(SCAN_CTE, PARAMS_CTE, SENSOR_CTE, _flags_cte(where, local))


DISCOMFORT_FLAG_SQL = _base(_RANGE) + """
SELECT building_id, entity_id, dwelling_id, hour_start, temperature, humidity, co2, season, discomfort
FROM flagged"""

DAILY_DISCOMFORT_SQL = _base(_RANGE) + """
SELECT building_id, dwelling_id, day, sum(discomfort)::BIGINT AS discomfort_hours
FROM flagged GROUP BY ALL"""

DAILY_DISCOMFORT_LOCAL_DAY_SQL = _base(
    _RANGE, "((h.hour_start AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/Madrid')"
) + """
SELECT building_id, dwelling_id, day, sum(discomfort)::BIGINT AS discomfort_hours
FROM flagged GROUP BY ALL"""

DISCOMFORT_BY_MEASURE_SQL = _base(_RANGE) + """
SELECT building_id, dwelling_id, day,
       sum(t_flag)::BIGINT AS temperature_hours, sum(h_flag)::BIGINT AS humidity_hours,
       sum(c_flag)::BIGINT AS co2_hours, sum(discomfort)::BIGINT AS discomfort_hours
FROM flagged GROUP BY ALL"""

DISCOMFORT_ALARM_SQL = _base(_ALARM) + """
SELECT building_id, dwelling_id, count(*)::BIGINT AS observed_hours,
       sum(discomfort)::BIGINT AS discomfort_hours,
       sum(discomfort)::DOUBLE / count(*) * 100 AS discomfort_pct,
       sum(discomfort)::DOUBLE / count(*) * 100 > 50 AS alarm
FROM flagged GROUP BY ALL"""

ROLLING_DISCOMFORT_ALARM_SQL = _base("") + """
, days AS (SELECT DISTINCT building_id, dwelling_id, day FROM flagged)
SELECT d.building_id, d.dwelling_id, d.day, count(*)::BIGINT AS observed_hours,
       sum(f.discomfort)::BIGINT AS discomfort_hours,
       sum(f.discomfort)::DOUBLE / count(*) * 100 AS discomfort_pct,
       sum(f.discomfort)::DOUBLE / count(*) * 100 > 50 AS alarm
FROM days d JOIN flagged f
  ON f.building_id = d.building_id AND f.dwelling_id = d.dwelling_id
 AND f.hour_start >= CAST(d.day - INTERVAL 6 DAY AS TIMESTAMP)
 AND f.hour_start < CAST(d.day + INTERVAL 1 DAY AS TIMESTAMP)
GROUP BY ALL"""

DWELLING_SENSORS_SQL = with_ctes(SCAN_CTE, PARAMS_CTE, SENSOR_CTE) + """
, e AS (
    SELECT building_id, entity_id, dwelling_id, min(ts) AS first_ts, max(ts) AS last_ts,
           count(*)::BIGINT AS readings
    FROM sensor GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY building_id, dwelling_id)::BIGINT AS sensors_in_dwelling FROM e"""

# Daily discomfort over the whole table, with no date range.
DAILY_DISCOMFORT_ALL_DAYS_SQL = _base("") + """
SELECT building_id, dwelling_id, day, sum(discomfort)::BIGINT AS discomfort_hours
FROM flagged GROUP BY ALL"""

MONTHLY_COMFORT_SUMMARY_SQL = _base("") + """
SELECT building_id, dwelling_id, strftime(hour_start, '%Y-%m') AS month,
       count(*)::BIGINT AS observed_hours, sum(discomfort)::BIGINT AS discomfort_hours,
       sum(discomfort)::DOUBLE / count(*)::DOUBLE * 100 AS discomfort_pct,
       sum(t_flag)::BIGINT AS temperature_hours, sum(h_flag)::BIGINT AS humidity_hours,
       sum(c_flag)::BIGINT AS co2_hours
FROM flagged GROUP BY ALL"""

_ZONE = "coalesce((SELECT time_zone FROM zones z WHERE z.building_id = h.building_id), 'Europe/Madrid')"
_ZONES_CTE = """zones AS (
    SELECT building_id, time_zone FROM building_sites WHERE time_zone IN (SELECT name FROM pg_timezone_names())
)"""

DISCOMFORT_BY_LOCAL_HOUR_SQL = with_ctes(
    SCAN_CTE, PARAMS_CTE, SENSOR_CTE, _ZONES_CTE, _flags_cte("", f"((h.hour_start AT TIME ZONE 'UTC') AT TIME ZONE {_ZONE})")
) + f"""
SELECT building_id, season, hour((hour_start AT TIME ZONE 'UTC') AT TIME ZONE {_ZONE})::INTEGER AS local_hour,
       count(*)::BIGINT AS observed_hours, sum(t_flag)::BIGINT AS temperature_hours,
       sum(h_flag)::BIGINT AS humidity_hours, sum(c_flag)::BIGINT AS co2_hours,
       sum(discomfort)::BIGINT AS discomfort_hours, sum(discomfort)::DOUBLE / count(*) * 100 AS discomfort_pct
FROM flagged h GROUP BY ALL"""
