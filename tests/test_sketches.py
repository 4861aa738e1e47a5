"""Approximate aggregates checked against exact answers computed by brute force."""

import datetime as dt
import math
import random

from calora.operators.sketches import active_sensors, temperature_quantiles


def test_quantiles_are_group_values_within_rank_tolerance(spark):
    rng = random.Random(7)
    rows = []
    for b in ("000001", "000002"):
        for i in range(3000):
            hour = dt.datetime(2024, 1, 1) + dt.timedelta(hours=i % 1400)
            value = None if i % 97 == 0 else round(rng.gauss(21, 2) * 4) / 4
            rows.append((b, f"e{i % 5}", "D0001", hour, value, 40.0, 600.0))
    hourly = spark.createDataFrame(
        rows,
        "building_id string, entity_id string, dwelling_id string, hour_start timestamp, "
        "temperature double, humidity double, co2 double",
    )
    got = {(r["building_id"], r["month"]): r for r in temperature_quantiles(hourly).collect()}
    groups = {}
    for b, _, _, hour, value, _, _ in rows:
        if value is not None:
            groups.setdefault((b, hour.strftime("%Y-%m")), []).append(value)
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        r = got[key]
        assert r["n"] == n
        for name, p in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            v = r[name]
            assert v in values
            exact_rank = math.ceil(p * n)
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n <= exact_rank <= hi + 0.01 * n


def test_active_sensor_counts_are_close_to_exact(spark):
    rows = []
    for day in range(3):
        for s in range(40 + 30 * day):
            for k in range(3):
                rows.append(("000001", f"urn:bems-io:D{s:04d}:vent", dt.datetime(2024, 2, 1 + day, k), 20.0, 40.0, 500.0))
    df = spark.createDataFrame(
        rows, "building_id string, entity_id string, ts timestamp, temperature double, humidity double, co2 double"
    )
    got = {r["day"]: r for r in active_sensors(df).collect()}
    for day in range(3):
        r = got[dt.date(2024, 2, 1 + day)]
        exact = 40 + 30 * day
        assert abs(r["sensors"] - exact) <= 0.05 * exact
        assert r["readings"] == 3 * exact


def test_distinct_counts_take_little_memory_per_building_and_day(spark):
    rows = [(f"{b:06d}", e, dt.datetime(2024, 2, 1, 5)) for b in range(20) for e in ("", "a", "b", "b")]
    counts = active_sensors(spark.createDataFrame(rows, "building_id string, entity_id string, ts timestamp"))
    assert {(r["sensors"], r["readings"]) for r in counts.collect()} == {(3, 4)}
    # Registers of a fixed size would take kilobytes for every building and day.
    assert "approx_count_distinct" not in counts._jdf.queryExecution().toString()
