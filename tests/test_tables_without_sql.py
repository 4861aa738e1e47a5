"""Queries without reference SQL, checked on the sf0.01 tables by brute force."""

import json
import math

import pytest

from calora import jobs
from calora.operators.reference_sql import HOURLY_CLIMATE_SQL
from calora.sinks import layout
from calora.sources.reference_sql import PARAMS_CTE, SCAN_CTE, SENSOR_CTE, with_ctes
from tests.oracle import duck


def test_json_documents_hold_the_refresh_rows_in_order(spark, sf001):
    docs = {(r["building_id"], r["kpi_id"]): json.loads(r["doc"]) for r in jobs.json_export(spark, sf001).collect()}
    energy = layout.energy_rows(jobs.energy_saving(spark, sf001)).collect()
    co2 = layout.co2_rows(jobs.co2_saving(spark, sf001)).collect()
    want = {}
    for r in energy:
        want.setdefault((r["building_id"], "KPI_19"), []).append([r["building_id"], "KPI_19", r["period"], r["v_01"]])
    for r in co2:
        want.setdefault((r["building_id"], "KPI_20"), []).append(
            [r["building_id"], "KPI_20", r["period"], r["v_01"], r["v_02"]]
        )
    assert set(docs) == set(want)
    for key, rows in want.items():
        rows.sort(key=lambda x: x[2])
        doc = docs[key]
        assert doc["columns"] == (["building_id", "kpi_id", "period", "v_01"] + (["v_02"] if key[1] == "KPI_20" else []))
        assert len(doc["data"]) == len(rows)
        for got, exp in zip(doc["data"], rows):
            assert got[:3] == exp[:3]
            for a, b in zip(got[3:], exp[3:]):
                assert (a is None and (b is None or math.isnan(b))) or a == pytest.approx(b)


def test_temperature_quantiles_on_the_tables(spark, sf001):
    con = duck(sf001)
    groups = {}
    for b, month, t in con.sql(
        f"SELECT building_id, strftime(hour_start, '%Y-%m'), temperature FROM ({HOURLY_CLIMATE_SQL}) "
        "WHERE temperature IS NOT NULL"
    ).fetchall():
        groups.setdefault((b, month), []).append(t)
    got = {(r["building_id"], r["month"]): r for r in jobs.hourly_temperature_quantiles(spark, sf001).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        r = got[key]
        assert r["n"] == n
        for name, p in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            v = r[name]
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n <= math.ceil(p * n) <= hi + 0.01 * n


def test_active_sensor_counts_on_the_tables(spark, sf001):
    con = duck(sf001)
    exact = {
        (b, d): (s, n)
        for b, d, s, n in con.sql(
            with_ctes(SCAN_CTE, PARAMS_CTE, SENSOR_CTE)
            + "SELECT building_id, CAST(ts AS DATE), count(DISTINCT entity_id), count(*) FROM sensor GROUP BY ALL"
        ).fetchall()
    }
    got = {(r["building_id"], r["day"]): r for r in jobs.active_sensors_approx(spark, sf001).collect()}
    assert set(got) == set(exact)
    for key, (sensors, readings) in exact.items():
        assert abs(got[key]["sensors"] - sensors) <= 0.05 * sensors
        assert got[key]["readings"] == readings
