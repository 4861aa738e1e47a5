"""Hand-worked cases for the four indicators, aimed at their edge cases."""

import datetime as dt
import math

import pytest

from calora.plans import comfort, savings, silo
from tests.builders import METER, by_key, params, telemetry

D = dt.date


@pytest.fixture(scope="module")
def b0_params(spark):
    return params(spark, [{"building_id": "B0", "energy_entity": METER}])


def test_silo_balance_keeps_gaps_resets_and_negatives(spark, b0_params):
    rows = [
        ("B0", METER, "2022-04-05 23:00:00", 900.0, None, None, None, None),  # before the refill
        ("B0", METER, "2022-04-06 00:00:00", 1000.0, None, None, None, None),  # lower bound included
        ("B0", METER, "2022-04-06 23:00:00", 1300.0, None, None, None, None),
        ("B0", METER, "2022-04-07 01:00:00", 1350.0, None, None, None, None),  # overnight use is lost
        ("B0", METER, "2022-04-07 22:00:00", 1600.0, None, None, None, None),
        ("B0", METER, "2022-04-08 12:00:00", 1700.0, None, None, None, None),  # single reading
        ("B0", METER, "2022-04-08 12:00:00", 1700.0, None, None, None, None),  # exact repeat
        ("B0", METER, "2022-04-09 12:00:00", float("nan"), None, None, None, None),  # NaN day
        ("B0", METER, "2022-04-11 00:00:00", 2000.0, None, None, None, None),
        ("B0", METER, "2022-04-11 12:00:00", 2100.0, None, None, None, None),
        ("B0", METER, "2022-04-12 01:00:00", 45000.0, None, None, None, None),
        ("B0", METER, "2022-04-12 02:00:00", 10.0, None, None, None, None),  # meter reset
        ("B0", "urn:bems-io:prod:dhw", "2022-04-06 05:00:00", 99999.0, None, None, None, None),  # other meter
        ("B1", METER, "2022-04-06 05:00:00", 5.0, None, None, None, None),  # building without settings
    ]
    t = telemetry(spark, rows)
    got = by_key(silo.silo_autonomy_pct(t, b0_params), "day")
    assert set(got) == {(D(2022, 4, d),) for d in (6, 7, 8, 9, 11, 12)}
    expect = {
        6: (40652.0, 99.2674),
        7: (40402.0, 98.6570),
        8: (40402.0, 98.6570),
        9: (None, None),
        11: (40302.0, 98.4128),
        12: (-4688.0, -11.4475),
    }
    for day, (kwh, pct) in expect.items():
        r = got[(D(2022, 4, day),)]
        if kwh is None:
            assert r["remaining_kwh"] is None and r["remaining_pct"] is None
        else:
            assert r["remaining_kwh"] == pytest.approx(kwh)
            assert r["remaining_pct"] == pytest.approx(pct, abs=1e-4)


def test_initial_energy_is_truncated(spark, b0_params):
    assert b0_params.first()["initial_kwh"] == 40952


def _sensor(suffix):
    return "urn:bems-io:" + suffix


def test_comfort_limits_seasons_and_sensors(spark, b0_params):
    rows = [
        ("B0", _sensor("V0001:vent"), "2022-03-20 10:00:00", None, None, 21.0, 60.0, 800.0),  # winter, humid
        ("B0", _sensor("V0001:vent"), "2022-03-20 23:30:00", None, None, 21.0, 60.0, 800.0),  # still the 20th
        ("B0", _sensor("V0001:vent"), "2022-03-21 10:00:00", None, None, 21.0, 60.0, 800.0),  # summer: fine
        ("B0", _sensor("V0001:vent"), "2022-03-21 11:00:00", None, None, 26.0, 62.5, 1200.0),  # on the limits
        ("B0", _sensor("V0001:vent"), "2022-03-21 12:00:00", None, None, 17.0, 30.0, 800.0),
        ("B0", _sensor("V0001:vent"), "2022-03-21 13:10:00", None, None, 30.0, 45.0, 800.0),
        ("B0", _sensor("V0001:vent"), "2022-03-21 13:40:00", None, None, 20.0, 45.0, 800.0),  # mean 25
        ("B0", _sensor("V0001:vent"), "2022-03-22 10:00:00", None, None, None, None, None),  # all missing
        ("B0", _sensor("V0001:vent"), "2022-03-22 11:00:00", None, None, float("nan"), 45.0, 1300.0),
        ("B0", _sensor("V0001:vent"), "2022-03-22 12:00:00", None, None, 10.0, 90.0, 2000.0),
        ("B0", _sensor("V0001:vent:filter"), "2022-03-22 13:00:00", None, None, 10.0, 45.0, 800.0),
        ("B0", _sensor("V0001:VENT"), "2022-03-22 13:00:00", None, None, 10.0, 45.0, 800.0),
        ("B0", _sensor("V0001:vent "), "2022-03-22 13:00:00", None, None, 10.0, 45.0, 800.0),
        ("B0", _sensor("V0001:vent"), "2022-03-24 00:00:00", None, None, 10.0, 45.0, 800.0),  # closing midnight
        ("B0", _sensor("V0001:vent"), "2022-03-24 00:01:00", None, None, 40.0, 45.0, 800.0),  # past the end
        ("B0", _sensor("V0002:a:vent"), "2022-03-21 10:00:00", None, None, 10.0, 45.0, 800.0),
        ("B0", _sensor("V0002:b:vent"), "2022-03-21 10:00:00", None, None, 10.0, 45.0, 800.0),
    ]
    t = telemetry(spark, rows)
    got = by_key(comfort.daily_discomfort(t, b0_params, "2022-03-17", "2022-03-24"), "dwelling_id", "day")
    assert {k: r["discomfort_hours"] for k, r in got.items()} == {
        ("V0001", D(2022, 3, 20)): 2,
        ("V0001", D(2022, 3, 21)): 0,
        ("V0001", D(2022, 3, 22)): 2,
        ("V0001", D(2022, 3, 24)): 1,
        ("V0002", D(2022, 3, 21)): 2,
    }
    alarm = by_key(comfort.discomfort_alarm(t, b0_params, "2022-03-24", 50), "dwelling_id")
    assert alarm[("V0001",)]["observed_hours"] == 9 and alarm[("V0001",)]["discomfort_hours"] == 4
    assert alarm[("V0001",)]["discomfort_pct"] == pytest.approx(44.4444, abs=1e-4)
    assert alarm[("V0001",)]["alarm"] is False
    assert alarm[("V0002",)]["alarm"] is True
    by_measure = by_key(comfort.discomfort_by_measure(t, b0_params, "2022-03-17", "2022-03-24"), "dwelling_id", "day")
    r = by_measure[("V0001", D(2022, 3, 22))]
    assert (r["temperature_hours"], r["humidity_hours"], r["co2_hours"]) == (1, 1, 2)


def _savings_rows():
    return [
        ("B0", METER, "2021-08-30 12:00:00", 0.0, 0.0, None, None, None),  # before the window
        ("B0", METER, "2021-08-31 00:00:00", 1000.0, 500.0, None, None, None),  # one-day leading month
        ("B0", METER, "2021-08-31 23:00:00", 1200.0, 550.0, None, None, None),
        ("B0", METER, "2022-01-01 00:00:00", 50000.0, 10000.0, None, None, None),
        ("B0", METER, "2022-01-31 23:00:00", 70000.0, 15000.0, None, None, None),
        ("B0", METER, "2022-02-01 00:00:00", 70000.0, None, None, None, None),  # gas missing all month
        ("B0", METER, "2022-02-28 12:00:00", 85000.0, float("nan"), None, None, None),
        ("B0", METER, "2022-08-01 00:00:00", 100000.0, 20000.0, None, None, None),
        ("B0", METER, "2022-08-31 00:00:00", 109000.0, 23000.0, None, None, None),  # closing midnight
        ("B0", METER, "2022-08-31 12:00:00", 109500.0, 23100.0, None, None, None),  # past the end
    ]


def test_energy_saving_edge_months(spark, b0_params):
    t = telemetry(spark, _savings_rows())
    got = by_key(savings.energy_saving(t, b0_params, "2022-09-15"), "month")
    want = {
        "2021-08": (250.0, 9812.5440, 97.4522, 765.0035),
        "2022-01": (25000.0, 39250.1760, 36.3060, 1140.0141),
        "2022-02": (None, 29437.6320, None, None),
        "2022-08": (12000.0, 9812.5440, -22.2924, -174.9965),
    }
    assert set(got) == {(m,) for m in want}
    for m, (actual, base, pct, eur) in want.items():
        r = got[(m,)]
        assert r["baseline_kwh"] == pytest.approx(base, abs=1e-4)
        for name, value in (("actual_kwh", actual), ("saving_pct", pct), ("saving_eur", eur)):
            assert (r[name] is None) if value is None else r[name] == pytest.approx(value, abs=1e-4)


def test_co2_saving_uses_gas_only(spark, b0_params):
    t = telemetry(spark, _savings_rows())
    got = by_key(savings.co2_saving(t, b0_params, "2022-09-15"), "month")
    want = {
        "2021-08": (6.0970, 1982.1339, 99.6924, 1.9760),
        "2022-01": (609.7000, 9167.3692, 93.3492, 8.5577),
        "2022-02": (None, 6937.4686, None, None),
        "2022-08": (365.8200, 1982.1339, 81.5441, 1.6163),
    }
    for m, (actual, base, pct, tonnes) in want.items():
        r = got[(m,)]
        assert r["baseline_kg"] == pytest.approx(base, abs=1e-4)
        for name, value in (("actual_kg", actual), ("saving_pct", pct), ("saving_tonnes", tonnes)):
            assert (r[name] is None) if value is None else r[name] == pytest.approx(value, abs=1e-4)


def test_whole_months_and_annual(spark, b0_params):
    t = telemetry(spark, _savings_rows())
    energy = savings.energy_saving(t, b0_params, "2022-09-15", whole_months=True)
    got = by_key(energy, "month")
    assert set(got) == {("2022-01",), ("2022-02",), ("2022-08",)}
    assert got[("2022-08",)]["saving_pct"] == pytest.approx(-28.4071, abs=1e-4)
    annual = savings.annual_saving(energy, "actual_kwh", "baseline_kwh").first()
    assert annual["months"] == 2
    assert annual["saving_pct"] == pytest.approx(23.3634, abs=1e-4)
    co2 = savings.co2_saving(t, b0_params, "2022-09-15", whole_months=True)
    annual_co2 = savings.annual_saving(co2, "actual_kg", "baseline_kg", with_tonnes=True).first()
    assert annual_co2["saving_pct"] == pytest.approx(91.1412, abs=1e-4)


def test_zero_baseline_gives_null_saving(spark):
    p = params(spark, [{"building_id": "B0", "energy_entity": METER, "floor_area_m2": 0.0}])
    t = telemetry(spark, _savings_rows())
    rows = savings.energy_saving(t, p, "2022-09-15").collect()
    assert rows and all(r["saving_pct"] is None for r in rows)
    assert all(not (isinstance(r["saving_eur"], float) and math.isnan(r["saving_eur"])) for r in rows)


def test_history_matches_independent_runs(spark, b0_params):
    t = telemetry(spark, _savings_rows())
    runs = [D(2022, 3, 1), D(2022, 9, 1), D(2022, 9, 15)]
    hist = savings.energy_saving_history(spark, t, b0_params, runs)
    for run in runs:
        one = savings.energy_saving(t, b0_params, run)
        got = sorted(tuple(r)[1:] for r in hist.where(hist.as_of == run).collect())
        want = sorted(tuple(r) for r in one.collect())
        assert len(got) == len(want)
        for g, w in zip(got, want):
            assert g[:2] == w[:2]
            for a, b in zip(g[2:], w[2:]):
                assert (a is None and b is None) or a == pytest.approx(b)
