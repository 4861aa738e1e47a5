"""What the relational sink hands to Spark's writer (no database is opened)."""

from unittest.mock import MagicMock

from calora import schemas
from calora.sinks.jdbc import append_building_kpi


def test_strings_are_not_limited_in_length():
    rows = MagicMock()
    append_building_kpi(rows, "jdbc:x:y", "kpi")
    rows.select.assert_called_once_with(*schemas.BUILDING_STORE.fieldNames())
    writer = rows.select.return_value.write.format.return_value.mode.return_value
    writer.options.assert_called_once_with(url="jdbc:x:y", dbtable="kpi")
