"""Required columns and types are checked before any row is read."""

import tempfile

import pytest

from calora import schemas
from calora.sources.telemetry import read_landing, scan_telemetry


def _write(spark, ddl, rows):
    path = tempfile.mkdtemp(prefix="calora-schema-") + "/t"
    spark.createDataFrame(rows, ddl).write.parquet(path)
    return path


def test_missing_channel_is_reported(spark):
    path = _write(
        spark,
        "building_id string, entity_id string, ts timestamp, thermal_1 double, temperature double, "
        "humidity double, co2 double, received_at timestamp",
        [],
    )
    with pytest.raises(schemas.SchemaMismatch, match="missing column thermal_2"):
        scan_telemetry(spark, path)


def test_mistyped_measure_is_reported(spark):
    path = _write(
        spark,
        "building_id string, entity_id string, ts timestamp, thermal_1 double, thermal_2 double, "
        "temperature string, humidity double, co2 double, received_at timestamp",
        [],
    )
    with pytest.raises(schemas.SchemaMismatch, match="temperature is string, expected double"):
        read_landing(spark, path)


def test_channel_mapping_is_a_parameter(spark):
    import datetime as dt

    path = _write(
        spark,
        "building_id string, entity_id string, ts timestamp, ch_a double, ch_b double, "
        "temperature double, humidity double, co2 double",
        [("000007", "urn:bems-io:prod:energy", dt.datetime(2024, 1, 1), 1.0, float("nan"), None, None, None)],
    )
    df = scan_telemetry(spark, path, channels={"biomass_meter": "ch_b", "gas_meter": "ch_a"})
    r = df.first()
    assert df.columns == schemas.TELEMETRY.fieldNames()
    assert r["biomass_meter"] is None and r["gas_meter"] == 1.0 and r["building_id"] == "000007"
