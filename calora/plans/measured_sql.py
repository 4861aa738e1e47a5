"""Reference SQL (DuckDB dialect) for measured savings."""

from calora.sources.reference_sql import PARAMS_CTE

MEASURED_SAVING_SQL = f"""
WITH {PARAMS_CTE},
readings AS (
    SELECT t.building_id, t.entity_id, t.ts, t.thermal_1, t.thermal_2
    FROM telemetry t
    JOIN params p ON p.building_id = t.building_id AND p.energy_entity = t.entity_id
    UNION ALL
    SELECT building_id, entity_id, ts, thermal_1, thermal_2 FROM meter_archive
),
counters AS (
    SELECT building_id, entity_id, ts, 1 AS counter, thermal_1 AS kwh FROM readings
    UNION ALL
    SELECT building_id, entity_id, ts, 2, thermal_2 FROM readings
),
instants AS (
    SELECT building_id, entity_id, counter, ts, max(kwh) AS kwh
    FROM counters WHERE kwh IS NOT NULL AND NOT isnan(kwh) AND kwh <> 0
    GROUP BY ALL
),
steps AS (
    SELECT building_id, entity_id, ts AS until, lag(ts) OVER w AS since, greatest(kwh - lag(kwh) OVER w, 0) AS kwh
    FROM instants WINDOW w AS (PARTITION BY building_id, entity_id, counter ORDER BY ts)
),
spans AS (
    SELECT building_id, entity_id, min(ts) AS first_ts, max(ts) AS last_ts FROM instants GROUP BY ALL
),
covered AS (
    SELECT building_id, entity_id, month, month + INTERVAL 1 MONTH AS next_month
    FROM (
        SELECT *, unnest(generate_series(date_trunc('month', first_ts), date_trunc('month', last_ts), INTERVAL 1 MONTH)) AS month
        FROM spans
    )
    WHERE first_ts < month + INTERVAL 1 DAY AND last_ts >= month + INTERVAL 1 MONTH - INTERVAL 1 DAY
),
used AS (
    SELECT c.building_id, c.month, coalesce(sum(
        s.kwh * (epoch(least(s.until, c.next_month)) - epoch(greatest(s.since, c.month))) / (epoch(s.until) - epoch(s.since))
    ), 0) AS used_kwh
    FROM covered c
    LEFT JOIN steps s
      ON s.building_id = c.building_id AND s.entity_id = c.entity_id AND s.since < c.next_month AND s.until > c.month
    GROUP BY ALL
)
SELECT u.building_id, strftime(u.month, '%Y-%m') AS month, u.used_kwh, p.used_kwh AS previous_kwh,
       (p.used_kwh - u.used_kwh) / nullif(p.used_kwh, 0) * 100 AS saving_pct
FROM used u
LEFT JOIN used p ON p.building_id = u.building_id AND p.month = u.month - INTERVAL 12 MONTH
"""
