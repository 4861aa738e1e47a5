"""Store slice replacement, JSON export documents and the ingest table."""

import contextlib
import datetime as dt
import io
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from calora import schemas
from calora.sinks import export, store
from calora.sinks.telemetry import ingest_telemetry, read_ingested
from tests.builders import METER, raw_telemetry


def _store_rows(spark, rows):
    return spark.createDataFrame(rows, schemas.BUILDING_STORE)


def _month(y, m):
    return dt.datetime(y, m, 1)


@pytest.fixture()
def seeded(spark):
    path = tempfile.mkdtemp(prefix="calora-store-") + "/store"
    seed = _store_rows(
        spark,
        [
            ("007", "KPI_19", "2021-01", 1.0, 2.0, None, _month(2021, 1)),
            ("007", "KPI_19", "2021-01", 1.0, 2.0, None, _month(2021, 1)),
            ("007", "KPI_20", "2021-01", 3.0, 4.0, None, _month(2021, 1)),
            ("008", "KPI_19", "2021-02", 5.0, None, None, None),
            ("009", "KPI_11", "2021-02", 6.0, None, 0.5, _month(2021, 2)),
        ],
    )
    store.write_store(seed, path, schemas.BUILDING_STORE)
    return path


def _read(spark, path):
    return sorted(tuple(r) for r in store.read_store(spark, path, schemas.BUILDING_STORE).collect())


def test_refresh_replaces_requested_slices_only(spark, seeded):
    buildings = spark.createDataFrame([("007",), ("008",)], "building_id string")
    fresh = _store_rows(
        spark,
        [
            ("007", "KPI_19", "2022-05", 7.0, 8.0, None, _month(2022, 5)),
            ("007", "KPI_19", "2022-06", None, None, None, _month(2022, 6)),
        ],
    )
    store.replace_slices(spark, seeded, schemas.BUILDING_STORE, "KPI_19", buildings, fresh)
    once = _read(spark, seeded)
    store.replace_slices(spark, seeded, schemas.BUILDING_STORE, "KPI_19", buildings, fresh)
    twice = _read(spark, seeded)
    assert once == twice
    assert once == sorted(
        [
            ("007", "KPI_19", "2022-05", 7.0, 8.0, None, _month(2022, 5)),
            ("007", "KPI_19", "2022-06", None, None, None, _month(2022, 6)),
            ("007", "KPI_20", "2021-01", 3.0, 4.0, None, _month(2021, 1)),
            ("009", "KPI_11", "2021-02", 6.0, None, 0.5, _month(2021, 2)),
        ]
    )
    assert all(isinstance(r[0], str) for r in once)


def test_refresh_keeps_slices_of_buildings_not_requested(spark, seeded):
    buildings = spark.createDataFrame([("007",)], "building_id string")
    empty = _store_rows(spark, [])
    store.replace_slices(spark, seeded, schemas.BUILDING_STORE, "KPI_19", buildings, empty)
    rows = _read(spark, seeded)
    assert ("008", "KPI_19", "2021-02", 5.0, None, None, None) in rows
    assert not [r for r in rows if r[0] == "007" and r[1] == "KPI_19"]


def test_dedup_keeps_rows_that_differ(spark, seeded):
    store.deduplicate_store(spark, seeded, schemas.BUILDING_STORE)
    rows = _read(spark, seeded)
    assert len(rows) == 4
    assert rows.count(("007", "KPI_19", "2021-01", 1.0, 2.0, None, _month(2021, 1))) == 1


def test_documents_are_ordered_and_null_safe(spark):
    rows = _store_rows(
        spark,
        [
            ("007", "KPI_20", "2022-02", float("nan"), 1.5, None, _month(2022, 2)),
            ("007", "KPI_20", "2021-12", 10.0, None, None, _month(2021, 12)),
            ("007", "KPI_20", "2022-01", 12.25, 3.0, None, _month(2022, 1)),
        ],
    )
    path = tempfile.mkdtemp(prefix="calora-export-") + "/docs"
    asked = spark.createDataFrame([("007",), ("008",)], "building_id string")
    export.write_documents(export.documents(rows, export.CO2_COLUMNS, "KPI_20", asked), path)
    export.write_documents(export.documents(rows, export.CO2_COLUMNS, "KPI_20", asked), path)
    back = export.read_documents(spark, path).collect()
    assert len(back) == 1 and back[0]["building_id"] == "007"
    doc = json.loads(back[0]["doc"])
    assert doc["columns"] == ["building_id", "kpi_id", "period", "v_01", "v_02"]
    assert doc["data"] == [
        ["007", "KPI_20", "2021-12", 10.0, None],
        ["007", "KPI_20", "2022-01", 12.25, 3.0],
        ["007", "KPI_20", "2022-02", None, 1.5],
    ]


def test_a_run_without_rows_leaves_no_old_document(spark):
    path = tempfile.mkdtemp(prefix="calora-export-") + "/docs"
    asked = spark.createDataFrame([("007",)], "building_id string")
    rows = _store_rows(spark, [("007", "KPI_20", "2022-02", 1.0, 1.5, None, _month(2022, 2))])
    export.write_documents(export.documents(rows, export.CO2_COLUMNS, "KPI_20", asked), path)
    assert export.read_documents(spark, path).count() == 1
    export.write_documents(export.documents(rows.limit(0), export.CO2_COLUMNS, "KPI_20", asked), path)
    assert export.read_documents(spark, path).count() == 0


@pytest.mark.parametrize("job", ["refresh", "dedup"])
def test_a_failed_write_keeps_every_stored_row(spark, seeded, job):
    buildings = spark.createDataFrame([("007",)], "building_id string")
    fresh = _store_rows(spark, [("007", "KPI_19", "2022-05", 7.0, 8.0, None, _month(2022, 5))])

    def run():
        if job == "refresh":
            store.replace_slices(spark, seeded, schemas.BUILDING_STORE, "KPI_19", buildings, fresh)
        else:
            store.deduplicate_store(spark, seeded, schemas.BUILDING_STORE)

    before = _read(spark, seeded)
    codec = spark.conf.get("spark.sql.parquet.compression.codec")
    spark.conf.set("spark.sql.parquet.compression.codec", "lzo")  # this codec is missing, so the write tasks fail
    try:
        with pytest.raises(Exception):
            run()
    finally:
        spark.conf.set("spark.sql.parquet.compression.codec", codec)
    assert _read(spark, seeded) == before
    run()
    assert len(_read(spark, seeded)) == 4


def test_a_later_landing_adds_to_a_day(spark):
    table = tempfile.mkdtemp(prefix="calora-ingest-") + "/t"
    for hour in ("01", "02"):
        landing = tempfile.mkdtemp(prefix="calora-landing-") + "/raw"
        raw_telemetry(spark, [("1", METER, f"2024-01-01 {hour}:00:00", 1.0, None, None, None, None)]).write.parquet(landing)
        ingest_telemetry(spark, landing, table)
    assert read_ingested(spark, table).count() == 2


def test_one_bad_landing_file_stops_the_load(spark):
    landing = tempfile.mkdtemp(prefix="calora-landing-") + "/raw"
    raw = raw_telemetry(spark, [("1", METER, "2024-01-01 01:00:00", 1.0, 2.0, None, None, None)])
    raw.write.parquet(landing)
    raw.drop("thermal_2").write.mode("append").parquet(landing)
    with pytest.raises(schemas.SchemaMismatch, match="thermal_2"):
        ingest_telemetry(spark, landing, tempfile.mkdtemp() + "/t")


def test_ingest_replaces_on_rerun(spark):
    raw = raw_telemetry(
        spark,
        [
            ("000007", METER, "2024-01-01 00:00:00", 1.0, float("nan"), None, None, None),
            ("000007", METER, "2024-01-01 00:00:00", 1.0, float("nan"), None, None, None),
            ("000007", "urn:bems-io:D0001:vent ", "2024-01-02 23:59:59", None, None, 21.0, 40.0, 500.0),
        ],
    )
    landing = tempfile.mkdtemp(prefix="calora-landing-") + "/raw"
    raw.write.parquet(landing)
    table = tempfile.mkdtemp(prefix="calora-ingest-") + "/t"
    ingest_telemetry(spark, landing, table)
    ingest_telemetry(spark, landing, table)
    back = read_ingested(spark, table).orderBy("ts").collect()
    assert len(back) == 3
    assert back[0]["building_id"] == "000007" and back[0]["gas_meter"] is None
    assert back[2]["entity_id"].endswith("vent ") and back[2]["day"] == dt.date(2024, 1, 2)


def test_ingest_rejects_a_mistyped_landing_table(spark):
    bad = spark.createDataFrame([("1", "e", "2024-01-01")], "building_id string, entity_id string, ts string")
    landing = tempfile.mkdtemp(prefix="calora-bad-") + "/raw"
    bad.write.parquet(landing)
    with pytest.raises(schemas.SchemaMismatch, match="ts"):
        ingest_telemetry(spark, landing, tempfile.mkdtemp() + "/t")


def test_refresh_rejects_unsafe_indicator_ids(spark, seeded):
    buildings = spark.createDataFrame([("007",)], "building_id string")
    with pytest.raises(ValueError):
        store.replace_slices(
            spark, seeded, schemas.BUILDING_STORE, "../x", buildings, _store_rows(spark, []).where(F.lit(False))
        )


def test_ingested_table_prunes_day_folders(spark):
    from calora.operators.selection import sensor_rows
    from calora.sinks.telemetry import scan_ingested
    from tests.builders import params

    raw = raw_telemetry(
        spark,
        [
            ("B0", "urn:bems-io:D0001:vent", "2024-01-01 10:00:00", None, None, 21.0, 40.0, 500.0),
            ("B0", "urn:bems-io:D0001:vent", "2024-01-05 10:00:00", None, None, 22.0, 40.0, 500.0),
        ],
    )
    landing = tempfile.mkdtemp(prefix="calora-landing-") + "/raw"
    raw.write.parquet(landing)
    table = tempfile.mkdtemp(prefix="calora-ingest-") + "/t"
    ingest_telemetry(spark, landing, table)
    rows = sensor_rows(scan_ingested(spark, table), params(spark, [{"building_id": "B0"}]), "2024-01-04", "2024-01-06")
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        rows.explain()
    assert "PartitionFilters: [isnotnull(day" in plan.getvalue()
    assert [r["temperature"] for r in rows.collect()] == [22.0]


def test_refresh_creates_a_missing_store(spark):
    path = tempfile.mkdtemp(prefix="calora-new-store-") + "/store"
    buildings = spark.createDataFrame([("007",)], "building_id string")
    fresh = _store_rows(spark, [("007", "KPI_03", "01-02", 10.0, None, None, dt.datetime(2024, 1, 2))])
    store.replace_slices(spark, path, schemas.BUILDING_STORE, "KPI_03", buildings, fresh)
    assert _read(spark, path) == [("007", "KPI_03", "01-02", 10.0, None, None, dt.datetime(2024, 1, 2))]


def test_each_document_is_one_file_in_its_folder(spark):
    import os

    rows = _store_rows(
        spark,
        [
            ("007", "KPI_19", "2022-01", 1.0, None, None, _month(2022, 1)),
            ("007", "KPI_19", "2022-02", 2.0, None, None, _month(2022, 2)),
            ("008", "KPI_19", "2022-01", 3.0, None, None, _month(2022, 1)),
        ],
    ).repartition(3)
    path = tempfile.mkdtemp(prefix="calora-export-") + "/docs"
    asked = rows.select("building_id")
    export.write_documents(export.documents(rows, export.ENERGY_COLUMNS, "KPI_19", asked), path)
    folders = {}
    for root, _, files in os.walk(path):
        parts = [f for f in files if f.startswith("part-")]
        if parts:
            folders[os.path.relpath(root, path)] = len(parts)
    assert folders == {"building_id=007/kpi_id=KPI_19": 1, "building_id=008/kpi_id=KPI_19": 1}
