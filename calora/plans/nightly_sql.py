"""Reference SQL (DuckDB dialect) for the changes of one night: every result before and after it, compared."""

from calora.plans import comfort_sql, silo_sql


def _known(sql: str, until: str) -> str:
    """``sql`` over the readings received before ``until``."""
    return sql.replace("FROM telemetry", f"FROM (SELECT * FROM telemetry WHERE received_at < TIMESTAMPTZ '{until} 00:00:00+00')")


def _differing(kpi_id: str, dwelling: str, value: str, sql: str, keys: str) -> str:
    return f"""
SELECT a.building_id, '{kpi_id}' AS kpi_id, {dwelling} AS dwelling_id, a.day, a.{value}::DOUBLE AS value, b.{value}::DOUBLE AS previous_value
FROM ({_known(sql, '2025-01-01')}) a LEFT JOIN ({_known(sql, '2024-12-31')}) b USING ({keys})
WHERE b.building_id IS NULL OR (a.{value} IS NULL) <> (b.{value} IS NULL) OR abs(a.{value} - b.{value}) >= 0.001"""


NIGHTLY_CHANGES_SQL = (
    _differing("KPI_03", "''", "remaining_kwh", silo_sql.SILO_AUTONOMY_SQL, "building_id, day")
    + "\nUNION ALL"
    + _differing("KPI_06", "a.dwelling_id", "discomfort_hours", comfort_sql.DAILY_DISCOMFORT_ALL_DAYS_SQL, "building_id, dwelling_id, day")
)
