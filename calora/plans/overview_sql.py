"""Reference SQL (DuckDB dialect) for the portfolio overview (run on 2024-12-20)."""

from calora.plans.comfort_sql import _ALARM, _flags_cte
from calora.plans.savings_sql import REPORT_CTE, _usage_cte
from calora.plans.silo_sql import DAILY_CTE
from calora.sources.reference_sql import METER_CTE, PARAMS_CTE, SCAN_CTE, SENSOR_CTE, with_ctes

BUILDING_OVERVIEW_SQL = with_ctes(
    SCAN_CTE,
    PARAMS_CTE,
    METER_CTE,
    SENSOR_CTE,
    DAILY_CTE,
    _usage_cte("2023-12-01", "2024-12-01", False),
    REPORT_CTE,
    _flags_cte(_ALARM),
) + """
, level AS (
    SELECT building_id, day AS silo_day, remaining_pct FROM autonomy
    QUALIFY row_number() OVER (PARTITION BY building_id ORDER BY day DESC) = 1
), last AS (
    SELECT building_id, month AS last_month,
           (baseline_kwh - actual_kwh) / nullif(baseline_kwh, 0) * 100 AS energy_saving_pct
    FROM report
    QUALIFY row_number() OVER (PARTITION BY building_id ORDER BY month DESC) = 1
), alarm AS (
    SELECT building_id, dwelling_id, sum(discomfort)::DOUBLE / count(*) * 100 > 50 AS alarm
    FROM flagged GROUP BY ALL
), alarms AS (
    SELECT building_id, count(*) AS observed, count(*) FILTER (WHERE alarm) AS in_alarm
    FROM alarm GROUP BY building_id
)
SELECT p.building_id, l.silo_day, l.remaining_pct, m.last_month, m.energy_saving_pct,
       coalesce(a.observed, 0)::BIGINT AS dwellings_observed,
       coalesce(a.in_alarm, 0)::BIGINT AS dwellings_in_alarm
FROM params p
LEFT JOIN level l USING (building_id)
LEFT JOIN last m USING (building_id)
LEFT JOIN alarms a USING (building_id)"""
