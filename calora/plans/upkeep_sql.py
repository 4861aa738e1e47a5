"""Reference SQL (DuckDB dialect) for silent devices and months corrected by late readings."""

from calora.plans.savings_sql import REPORT_CTE
from calora.sources.reference_sql import PARAMS_CTE, SCAN_CTE, with_ctes

SILENT_DEVICES_SQL = with_ctes(SCAN_CTE) + """
SELECT building_id, entity_id, ts AS silent_from, following AS silent_until,
       epoch_us(coalesce(following, TIMESTAMP '2025-01-01') - ts) / 3.6e9 AS silent_hours
FROM (
    SELECT *, lead(ts) OVER (PARTITION BY building_id, entity_id ORDER BY ts) AS following
    FROM scan
    WHERE ts < TIMESTAMP '2025-01-01' AND coalesce(biomass_meter, gas_meter, temperature, humidity, co2) IS NOT NULL
)
WHERE coalesce(following, TIMESTAMP '2025-01-01') - ts > INTERVAL 168 HOUR"""

_LATE_CTE = """late AS (
    SELECT t.building_id, strftime(t.ts AT TIME ZONE 'UTC', '%Y-%m') AS month,
           t.received_at AT TIME ZONE 'UTC' >= TIMESTAMP '2024-12-01' AS new,
           CASE WHEN isnan(thermal_1) THEN NULL ELSE thermal_1 END AS biomass,
           CASE WHEN isnan(thermal_2) THEN NULL ELSE thermal_2 END AS gas
    FROM telemetry t JOIN params p ON t.building_id = p.building_id AND t.entity_id = p.energy_entity
    WHERE t.received_at AT TIME ZONE 'UTC' < TIMESTAMP '2025-01-01'
), usage AS (
    SELECT building_id, month, count(*) FILTER (new) AS new_readings,
           max(biomass) - min(biomass) AS biomass_kwh, max(gas) - min(gas) AS gas_kwh,
           max(biomass) FILTER (NOT new) - min(biomass) FILTER (NOT new)
             + max(gas) FILTER (NOT new) - min(gas) FILTER (NOT new) AS previous_kwh
    FROM late GROUP BY ALL HAVING count(*) FILTER (new) > 0
)"""

LATE_READINGS_SQL = with_ctes(PARAMS_CTE, _LATE_CTE, REPORT_CTE) + """
SELECT building_id, month, new_readings, actual_kwh,
       (baseline_kwh - actual_kwh) / nullif(baseline_kwh, 0) * 100 AS energy_saving_pct,
       (baseline_kwh - actual_kwh) * price AS saving_eur, actual_kg,
       (baseline_kg - actual_kg) / nullif(baseline_kg, 0) * 100 AS co2_saving_pct,
       (baseline_kg - actual_kg) / 1000 AS saving_tonnes, previous_kwh
FROM report JOIN usage USING (building_id, month)"""
