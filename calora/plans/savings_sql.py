"""Reference SQL (DuckDB dialect) for the monthly savings indicators."""

from calora.sources.reference_sql import METER_CTE, PARAMS_CTE, SCAN_CTE, with_ctes

# Monthly profiles as SQL lists, January to December (same values as the plans).
ENERGY_WEIGHTS = "[0.16, 0.12, 0.115, 0.09, 0.075, 0.04, 0.04, 0.04, 0.04, 0.055, 0.09, 0.135]"
CO2_WEIGHTS = "[0.185, 0.14, 0.091, 0.062, 0.04, 0.04, 0.04, 0.04, 0.04, 0.04, 0.108, 0.172]"


def _usage_cte(lo: str, hi: str, hi_inclusive: bool) -> str:
    op = "<=" if hi_inclusive else "<"
    return f"""usage AS (
    SELECT building_id, strftime(ts, '%Y-%m') AS month,
           max(biomass_meter) - min(biomass_meter) AS biomass_kwh,
           max(gas_meter) - min(gas_meter) AS gas_kwh
    FROM meter
    WHERE ts >= TIMESTAMP '{lo} 00:00:00' AND ts {op} TIMESTAMP '{hi} 00:00:00'
    GROUP BY ALL
)"""


REPORT_CTE = f"""report AS (
    SELECT u.building_id, u.month,
           u.biomass_kwh + u.gas_kwh AS actual_kwh,
           p.floor_area_m2 * p.baseline_kwh_m2
             * CAST({ENERGY_WEIGHTS}[month(strptime(u.month, '%Y-%m'))] AS DOUBLE) AS baseline_kwh,
           p.energy_price_eur_kwh AS price,
           u.gas_kwh * p.gas_scale * p.gas_factor AS actual_kg,
           p.floor_area_m2 * p.baseline_kwh_m2
             * CAST({CO2_WEIGHTS}[month(strptime(u.month, '%Y-%m'))] AS DOUBLE)
             * p.baseline_factor AS baseline_kg
    FROM usage u JOIN params p USING (building_id)
)"""

ENERGY_SELECT = """
SELECT building_id, month, actual_kwh, baseline_kwh,
       (baseline_kwh - actual_kwh) / nullif(baseline_kwh, 0) * 100 AS saving_pct,
       (baseline_kwh - actual_kwh) * price AS saving_eur
FROM report"""

CO2_SELECT = """
SELECT building_id, month, actual_kg, baseline_kg,
       (baseline_kg - actual_kg) / nullif(baseline_kg, 0) * 100 AS saving_pct,
       (baseline_kg - actual_kg) / 1000 AS saving_tonnes
FROM report"""


def _report(lo: str, hi: str, hi_inclusive: bool) -> str:
    return with_ctes(SCAN_CTE, PARAMS_CTE, METER_CTE, _usage_cte(lo, hi, hi_inclusive), REPORT_CTE)


# Reporting year of a run on 2024-02-10 and the whole months before 2025-01-10.
_REPORTING = ("2023-01-31", "2024-01-31", True)
_WHOLE = ("2024-01-01", "2025-01-01", False)

ENERGY_SAVING_SQL = _report(*_REPORTING) + ENERGY_SELECT
CO2_SAVING_SQL = _report(*_REPORTING) + CO2_SELECT
ENERGY_SAVING_WHOLE_MONTHS_SQL = _report(*_WHOLE) + ENERGY_SELECT
CO2_SAVING_WHOLE_MONTHS_SQL = _report(*_WHOLE) + CO2_SELECT

MONTHLY_SAVINGS_REPORT_SQL = _report(*_REPORTING) + """
SELECT building_id, month, actual_kwh, baseline_kwh,
       (baseline_kwh - actual_kwh) / nullif(baseline_kwh, 0) * 100 AS energy_saving_pct,
       (baseline_kwh - actual_kwh) * price AS saving_eur,
       actual_kg, baseline_kg,
       (baseline_kg - actual_kg) / nullif(baseline_kg, 0) * 100 AS co2_saving_pct,
       (baseline_kg - actual_kg) / 1000 AS saving_tonnes
FROM report"""

ANNUAL_ENERGY_SAVING_SQL = _report(*_WHOLE) + """
SELECT building_id, count(*)::BIGINT AS months, sum(actual_kwh) AS actual_kwh, sum(baseline_kwh) AS baseline_kwh,
       (sum(baseline_kwh) - sum(actual_kwh)) / nullif(sum(baseline_kwh), 0) * 100 AS saving_pct
FROM report WHERE actual_kwh IS NOT NULL GROUP BY building_id"""

ANNUAL_CO2_SAVING_SQL = _report(*_WHOLE) + """
SELECT building_id, count(*)::BIGINT AS months, sum(actual_kg) AS actual_kg, sum(baseline_kg) AS baseline_kg,
       (sum(baseline_kg) - sum(actual_kg)) / nullif(sum(baseline_kg), 0) * 100 AS saving_pct,
       (sum(baseline_kg) - sum(actual_kg)) / 1000 AS saving_tonnes
FROM report WHERE actual_kg IS NOT NULL GROUP BY building_id"""

PORTFOLIO_MONTHLY_SAVING_SQL = _report(*_WHOLE) + """
, agg AS (
    SELECT month,
           count(actual_kwh)::BIGINT AS energy_buildings,
           sum(actual_kwh) AS actual_kwh,
           sum(CASE WHEN actual_kwh IS NOT NULL THEN baseline_kwh END) AS baseline_kwh,
           count(actual_kg)::BIGINT AS co2_buildings,
           sum(actual_kg) AS actual_kg,
           sum(CASE WHEN actual_kg IS NOT NULL THEN baseline_kg END) AS baseline_kg
    FROM report GROUP BY month
)
SELECT month, energy_buildings, actual_kwh, baseline_kwh,
       (baseline_kwh - actual_kwh) / nullif(baseline_kwh, 0) * 100 AS energy_saving_pct,
       co2_buildings, actual_kg, baseline_kg,
       (baseline_kg - actual_kg) / nullif(baseline_kg, 0) * 100 AS co2_saving_pct
FROM agg"""

MONTHLY_BASELINE_SQL = with_ctes(PARAMS_CTE) + f"""
SELECT building_id, profile, m::INTEGER AS month, w AS weight,
       floor_area_m2 * baseline_kwh_m2 * w AS baseline_kwh
FROM params,
     (SELECT 'energy' AS profile, unnest(range(1, 13)) AS m,
             unnest(CAST({ENERGY_WEIGHTS} AS DOUBLE[])) AS w
      UNION ALL
      SELECT 'co2', unnest(range(1, 13)), unnest(CAST({CO2_WEIGHTS} AS DOUBLE[])))"""

# History: 24 monthly runs, each with its own reporting window (brute force).
_HISTORY_REP = with_ctes(SCAN_CTE, PARAMS_CTE, METER_CTE) + f"""
, runs AS (
    SELECT CAST(r AS DATE) AS as_of,
           CAST(r - INTERVAL 366 DAY AS TIMESTAMP) AS lo,
           CAST(r - INTERVAL 1 DAY AS TIMESTAMP) AS hi
    FROM range(TIMESTAMP '2023-02-01', TIMESTAMP '2025-01-02', INTERVAL 1 MONTH) t(r)
), usage AS (
    SELECT r.as_of, m.building_id, strftime(m.ts, '%Y-%m') AS month,
           max(m.biomass_meter) - min(m.biomass_meter) AS biomass_kwh,
           max(m.gas_meter) - min(m.gas_meter) AS gas_kwh
    FROM meter m JOIN runs r ON m.ts >= r.lo AND m.ts <= r.hi
    GROUP BY ALL
), rep AS (
    SELECT u.as_of, u.building_id, u.month,
           u.biomass_kwh + u.gas_kwh AS actual_kwh,
           p.floor_area_m2 * p.baseline_kwh_m2
             * CAST({ENERGY_WEIGHTS}[month(strptime(u.month, '%Y-%m'))] AS DOUBLE) AS baseline_kwh,
           p.energy_price_eur_kwh AS price,
           u.gas_kwh * p.gas_scale * p.gas_factor AS actual_kg,
           p.floor_area_m2 * p.baseline_kwh_m2
             * CAST({CO2_WEIGHTS}[month(strptime(u.month, '%Y-%m'))] AS DOUBLE)
             * p.baseline_factor AS baseline_kg
    FROM usage u JOIN params p USING (building_id)
)"""

ENERGY_SAVING_HISTORY_SQL = _HISTORY_REP + """
SELECT as_of, building_id, month, actual_kwh, baseline_kwh,
       (baseline_kwh - actual_kwh) / nullif(baseline_kwh, 0) * 100 AS saving_pct,
       (baseline_kwh - actual_kwh) * price AS saving_eur
FROM rep"""

CO2_SAVING_HISTORY_SQL = _HISTORY_REP + """
SELECT as_of, building_id, month, actual_kg, baseline_kg,
       (baseline_kg - actual_kg) / nullif(baseline_kg, 0) * 100 AS saving_pct,
       (baseline_kg - actual_kg) / 1000 AS saving_tonnes
FROM rep"""
