"""The nightly run against full recomputation, and landing files that are checked once."""

import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from calora import jobs, schemas
from calora.plans import nightly_sql
from calora.sinks import arrivals, store
from calora.sources.store import read_flat_store
from calora.sources.telemetry import read_landing
from tests.builders import METER, raw_telemetry
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck, rows_of_spark


def seeded(spark, tables):
    folder = tempfile.mkdtemp(prefix="calora-night-")
    paths = []
    for name, schema in (("building_kpi", schemas.BUILDING_STORE), ("dwelling_kpi", schemas.DWELLING_STORE)):
        paths.append(f"{folder}/{name}")
        store.write_store(read_flat_store(spark, jobs.table_path(tables, name), schema), paths[-1], schema)
    return f"{folder}/kept", *paths


def contents(spark, building, dwelling):
    stores = (building, schemas.BUILDING_STORE), (dwelling, schemas.DWELLING_STORE)
    return [sorted(rows_of_spark(store.read_store(spark, *s)), key=str) for s in stores]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_a_night_changes_what_recomputation_would(spark, folder):
    tables = data_dir(folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    kept, building, dwelling = seeded(spark, tables)
    before = contents(spark, building, dwelling)
    changes = jobs.nightly_refresh(spark, tables, kept, building, dwelling)
    assert_same_rows(changes, duck(tables), nightly_sql.NIGHTLY_CHANGES_SQL)

    after = contents(spark, building, dwelling)
    days = {(r["building_id"], r["kpi_id"], r["dwelling_id"], str(r["day"])) for r in changes.collect()}
    for old, new, dwellings in zip(before, after, (False, True)):
        def changed(row):
            day, short = str(row[-1])[:10], row[2] if not dwellings else row[3]
            key = (row[0], row[1], row[2] if dwellings else "")
            return (*key, day) in days or row[-1] is None and any((*key, d) in days for d in (f"2024-{short}", f"2023-{short}", short))

        assert [r for r in old if not changed(r)] == [r for r in new if not changed(r)]
        assert sum(map(changed, new)) == sum(1 for d in days if (d[1] == "KPI_06") == dwellings)

    again = jobs.nightly_refresh(spark, tables, kept, building, dwelling)
    assert sorted(rows_of_spark(again), key=str) == sorted(rows_of_spark(changes), key=str)
    assert contents(spark, building, dwelling) == after


def test_several_nights_equal_one_run(spark, sf0001):
    results = []
    for nights in (["2024-12-20", "2024-12-28", "2025-01-01"], ["2024-12-20", "2025-01-01"]):
        kept, building, dwelling = seeded(spark, sf0001)
        for since, until in zip(nights, nights[1:]):
            jobs.nightly_refresh(spark, sf0001, kept, building, dwelling, since, until)
        results.append(contents(spark, building, dwelling))
    assert results[0] == results[1]


def test_overlapping_spans_are_refused(spark):
    path = tempfile.mkdtemp(prefix="calora-night-") + "/kept"
    rows = raw_telemetry(spark, [("1", METER, "2024-01-01 10:00:00", 1.0, None, None, None, None)])
    rows = rows.withColumnsRenamed({"thermal_1": "biomass_meter", "thermal_2": "gas_meter"})
    arrivals.keep_span(rows, path, None, "2024-01-02")
    arrivals.keep_span(rows, path, "2024-01-02", "2024-01-03")
    with pytest.raises(ValueError, match="already kept"):
        arrivals.keep_span(rows, path, "2024-01-01", "2024-01-03")
    kept = arrivals.read_kept(spark, path, "meter_days", arrivals.METER_DAYS, "2024-01-02", "2024-01-03").collect()
    assert [(r["biomass_low"], r["biomass_high"], r["is_new"]) for r in kept] == [(1.0, 1.0, False)]


def jobs_started(spark, action):
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "counted by a test")
    try:
        result = action()
        return result, len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_known_landing_files_are_opened_without_a_job(spark):
    landing = tempfile.mkdtemp(prefix="calora-landing-") + "/raw"
    raw = raw_telemetry(spark, [("1", METER, f"2024-01-{d:02d} 10:00:00", 1.0, None, None, None, None) for d in range(1, 25)])
    raw.repartition(24).write.parquet(landing)
    _, first = jobs_started(spark, lambda: read_landing(spark, landing))
    assert 0 < first <= 5
    rows, later = jobs_started(spark, lambda: read_landing(spark, landing))
    assert later == 0 and rows.count() == 24
    raw.drop("humidity").write.mode("append").parquet(landing)
    for _ in range(2):
        with pytest.raises(schemas.SchemaMismatch, match="missing column humidity"):
            read_landing(spark, landing)


def test_day_files_are_sorted_by_entity(spark):
    landing = tempfile.mkdtemp(prefix="calora-landing-") + "/raw"
    rows = [(str(b), e, f"2024-01-01 {h}:00:00", 1.0, None, None, None, None) for h in (10, 11) for b in range(9) for e in (METER, f"{METER}:vent")]
    raw_telemetry(spark, rows).write.parquet(landing)
    table = tempfile.mkdtemp(prefix="calora-landing-") + "/table"
    jobs.telemetry_table.ingest_telemetry(spark, landing, table)
    stored = spark.read.parquet(table).select("entity_id", F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("at"))
    ids = [r["entity_id"] for r in stored.orderBy("file", "at").collect()]
    assert len(ids) == len(rows) and ids == sorted(ids)


def test_old_runs_are_listed_and_not_opened(spark):
    path = tempfile.mkdtemp(prefix="calora-store-") + "/kpi"
    rows = spark.range(3).selectExpr(
        "cast(id AS string) building_id", "'KPI_19' kpi_id", "'2024-01' period", "0D v_01", "0D v_02", "0D v_03", "TIMESTAMP '2024-01-01' period_start"
    )
    store.write_store(rows, path, schemas.BUILDING_STORE)
    for value in (1.0, 2.0, 3.0):
        store.replace_slices(spark, path, schemas.BUILDING_STORE, "KPI_19", rows.where("building_id < 2"), rows.where("building_id < 2").withColumn("v_01", F.lit(value)))
    current = store.read_store(spark, path, schemas.BUILDING_STORE)
    assert {r["building_id"]: r["v_01"] for r in current.collect()} == {"0": 3.0, "1": 3.0, "2": 0.0}
    replaced = {r["folder"] for r in store.replaced_runs(spark, path).collect()}
    assert len(replaced) == 2 and not any(folder in file for folder in replaced for file in current.inputFiles())
    store.replace_slices(spark, path, schemas.BUILDING_STORE, "KPI_19", rows, rows.limit(0))
    assert store.read_store(spark, path, schemas.BUILDING_STORE).isEmpty()
    assert store.replaced_runs(spark, path).count() == 4
