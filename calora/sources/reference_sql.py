"""Reference SQL (DuckDB dialect) for the sources, and shared CTEs.

These statements restate what the readers return in plain SQL over views named
after the tables. They are used by the tests as an independent check of the
Spark plans. Instants are converted to naive UTC timestamps first, so results
do not depend on the SQL session's time zone.
"""

# Telemetry in the indicator schema: channels renamed, NaN as NULL.
SCAN_CTE = """scan AS (
    SELECT building_id, entity_id, ts AT TIME ZONE 'UTC' AS ts,
           CASE WHEN isnan(thermal_1) THEN NULL ELSE thermal_1 END AS biomass_meter,
           CASE WHEN isnan(thermal_2) THEN NULL ELSE thermal_2 END AS gas_meter,
           CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
           CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
           CASE WHEN isnan(co2) THEN NULL ELSE co2 END AS co2
    FROM telemetry
)"""

# Settings with the shipped defaults and the energy of a full silo.
PARAMS_CTE = """params AS (
    SELECT building_id,
           coalesce(energy_entity, 'urn:ngsd-ld:prod:energia') AS energy_entity,
           coalesce(floor_area_m2, 2920.4::DOUBLE) AS floor_area_m2,
           coalesce(baseline_kwh_m2, 84.0::DOUBLE) AS baseline_kwh_m2,
           coalesce(refill_date, DATE '2022-04-06') AS refill_date,
           coalesce(silo_capacity_kg, 9760.0::DOUBLE) AS silo_capacity_kg,
           coalesce(calorific_kwh_kg, 4.196::DOUBLE) AS calorific_kwh_kg,
           coalesce(temp_min_summer, 17.0::DOUBLE) AS temp_min_summer,
           coalesce(temp_max_summer, 26.0::DOUBLE) AS temp_max_summer,
           coalesce(temp_min_winter, 17.0::DOUBLE) AS temp_min_winter,
           coalesce(temp_max_winter, 26.0::DOUBLE) AS temp_max_winter,
           coalesce(humidity_min_summer, 30.0::DOUBLE) AS humidity_min_summer,
           coalesce(humidity_max_summer, 62.5::DOUBLE) AS humidity_max_summer,
           coalesce(humidity_min_winter, 30.0::DOUBLE) AS humidity_min_winter,
           coalesce(humidity_max_winter, 55.0::DOUBLE) AS humidity_max_winter,
           coalesce(co2_max, 1200.0::DOUBLE) AS co2_max,
           coalesce(summer_after_doy, 79)::INTEGER AS summer_after_doy,
           coalesce(summer_before_doy, 265)::INTEGER AS summer_before_doy,
           coalesce(vent_pattern, '.*:vent') AS vent_pattern,
           coalesce(energy_price_eur_kwh, 0.08::DOUBLE) AS energy_price_eur_kwh,
           coalesce(gas_scale, 0.67::DOUBLE) AS gas_scale,
           coalesce(gas_factor, 0.182::DOUBLE) AS gas_factor,
           coalesce(baseline_factor, 0.202::DOUBLE) AS baseline_factor,
           trunc(coalesce(silo_capacity_kg, 9760.0::DOUBLE)
                 * coalesce(calorific_kwh_kg, 4.196::DOUBLE))::BIGINT AS initial_kwh
    FROM building_params
)"""

# Readings of each building's own energy entity.
METER_CTE = """meter AS (
    SELECT s.building_id, s.entity_id, s.ts, s.biomass_meter, s.gas_meter
    FROM scan s JOIN params p ON s.building_id = p.building_id AND s.entity_id = p.energy_entity
)"""

# Room-sensor readings: whole-id match of the building's pattern.
SENSOR_CTE = """sensor AS (
    SELECT s.building_id, substr(s.entity_id, 13, 5) AS dwelling_id, s.entity_id, s.ts,
           s.temperature, s.humidity, s.co2
    FROM scan s JOIN params p ON s.building_id = p.building_id
    WHERE regexp_full_match(s.entity_id, p.vent_pattern)
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


TELEMETRY_SCAN_SQL = with_ctes(SCAN_CTE) + "SELECT * FROM scan"

TELEMETRY_INGEST_SQL = """
SELECT building_id, entity_id, ts AT TIME ZONE 'UTC' AS ts,
       CASE WHEN isnan(thermal_1) THEN NULL ELSE thermal_1 END AS biomass_meter,
       CASE WHEN isnan(thermal_2) THEN NULL ELSE thermal_2 END AS gas_meter,
       CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
       CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
       CASE WHEN isnan(co2) THEN NULL ELSE co2 END AS co2,
       received_at AT TIME ZONE 'UTC' AS received_at,
       CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day
FROM telemetry"""

BUILDING_PARAMS_SQL = with_ctes(PARAMS_CTE) + "SELECT * FROM params"

METER_READINGS_SQL = with_ctes(SCAN_CTE, PARAMS_CTE, METER_CTE) + """
SELECT m.* FROM meter m JOIN params p USING (building_id)
WHERE m.ts >= p.refill_date::TIMESTAMP"""

DWELLING_READINGS_SQL = with_ctes(SCAN_CTE, PARAMS_CTE, SENSOR_CTE) + """
SELECT * FROM sensor
WHERE ts >= TIMESTAMP '2024-12-10 00:00:00' AND ts <= TIMESTAMP '2024-12-17 00:00:00'"""

TELEMETRY_QUALITY_SQL = """
WITH d AS (
    SELECT building_id, entity_id, ts, thermal_1, thermal_2, temperature, humidity, co2, received_at,
           count(*) AS copies
    FROM telemetry
    GROUP BY ALL
)
SELECT building_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
       sum(copies)::BIGINT AS row_count,
       count(*)::BIGINT AS distinct_rows,
       sum(CASE WHEN coalesce(isnan(thermal_1), false) OR coalesce(isnan(thermal_2), false)
                  OR coalesce(isnan(temperature), false) OR coalesce(isnan(humidity), false)
                  OR coalesce(isnan(co2), false) THEN copies ELSE 0 END)::BIGINT AS nan_rows,
       sum(CASE WHEN coalesce(isnan(thermal_1), true) AND coalesce(isnan(thermal_2), true)
                  AND coalesce(isnan(temperature), true) AND coalesce(isnan(humidity), true)
                  AND coalesce(isnan(co2), true) THEN copies ELSE 0 END)::BIGINT AS empty_rows,
       sum(CASE WHEN received_at < ts THEN copies ELSE 0 END)::BIGINT AS early_rows,
       max(trunc((epoch_us(received_at) - epoch_us(ts)) / 1000000.0))::BIGINT AS max_delay_s
FROM d
GROUP BY ALL"""
