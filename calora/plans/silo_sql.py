"""Reference SQL (DuckDB dialect) for the silo indicators."""

from calora.sources.reference_sql import METER_CTE, PARAMS_CTE, SCAN_CTE, with_ctes

DAILY_CTE = """daily AS (
    SELECT m.building_id, CAST(m.ts AS DATE) AS day,
           max(m.biomass_meter) - min(m.biomass_meter) AS usage_kwh
    FROM meter m JOIN params p USING (building_id)
    WHERE m.ts >= p.refill_date::TIMESTAMP
    GROUP BY ALL
), cum AS (
    SELECT building_id, day, usage_kwh,
           CASE WHEN usage_kwh IS NOT NULL THEN
               sum(usage_kwh) OVER (PARTITION BY building_id ORDER BY day
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS consumed_kwh
    FROM daily
), autonomy AS (
    SELECT c.building_id, c.day, c.usage_kwh, c.consumed_kwh, p.initial_kwh,
           p.initial_kwh::DOUBLE - c.consumed_kwh AS remaining_kwh,
           (p.initial_kwh::DOUBLE - c.consumed_kwh) / nullif(p.initial_kwh::DOUBLE, 0) * 100 AS remaining_pct,
           p.refill_date
    FROM cum c JOIN params p USING (building_id)
)"""

_BASE = with_ctes(SCAN_CTE, PARAMS_CTE, METER_CTE, DAILY_CTE)

CUMULATIVE_USAGE_SQL = _BASE + "SELECT building_id, day, usage_kwh, consumed_kwh FROM cum"

SILO_AUTONOMY_SQL = _BASE + (
    "SELECT building_id, day, usage_kwh, consumed_kwh, initial_kwh, remaining_kwh FROM autonomy"
)

SILO_AUTONOMY_PCT_SQL = _BASE + "SELECT building_id, day, remaining_kwh, remaining_pct FROM autonomy"

SILO_LATEST_LEVEL_SQL = _BASE + """
SELECT building_id, day, remaining_kwh, remaining_pct, (day - refill_date)::INTEGER AS days_since_refill
FROM autonomy
QUALIFY row_number() OVER (PARTITION BY building_id ORDER BY day DESC) = 1"""
