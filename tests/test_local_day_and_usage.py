"""Local-day discomfort around a clock change, and daily usage against brute force."""

import datetime as dt
import random

from calora.operators.selection import energy_meter_rows
from calora.operators.usage import daily_usage
from calora.plans import comfort
from tests.builders import METER, params, telemetry

SENSOR = "urn:bems-io:D0001:vent"


def test_clock_change_keeps_both_utc_hours(spark):
    p = params(spark, [{"building_id": "B0"}])
    rows = [
        # 00:30 and 01:30 UTC on 27 October 2024 are both 02:30 local time in Madrid.
        ("B0", SENSOR, "2024-10-27 00:30:00", None, None, 30.0, 40.0, 600.0),
        ("B0", SENSOR, "2024-10-27 01:30:00", None, None, 30.0, 40.0, 600.0),
        # 23:30 UTC on 10 December is already 11 December in Madrid.
        ("B0", SENSOR, "2024-12-10 23:30:00", None, None, 30.0, 40.0, 600.0),
    ]
    t = telemetry(spark, rows)
    local = {
        r["day"]: r["discomfort_hours"]
        for r in comfort.daily_discomfort(t, p, "2024-10-01", "2024-12-31", day_tz="Europe/Madrid").collect()
    }
    assert local == {dt.date(2024, 10, 27): 2, dt.date(2024, 12, 11): 1}
    utc = {r["day"]: r["discomfort_hours"] for r in comfort.daily_discomfort(t, p, "2024-10-01", "2024-12-31").collect()}
    assert utc == {dt.date(2024, 10, 27): 2, dt.date(2024, 12, 10): 1}


def test_daily_usage_matches_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for i in range(400):
        b = rng.choice(["B0", "B1"])
        entity = METER if rng.random() < 0.9 else "urn:bems-io:prod:dhw"
        moment = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 6))
        bio = None if rng.random() < 0.1 else (float("nan") if rng.random() < 0.05 else float(rng.randrange(0, 10_000)))
        gas = None if rng.random() < 0.3 else float(rng.randrange(0, 5_000))
        rows.append((b, entity, moment.isoformat(sep=" "), bio, gas, None, None, None))
        if rng.random() < 0.1:
            rows.append(rows[-1])  # exact repeat
    p = params(spark, [{"building_id": "B0", "energy_entity": METER}, {"building_id": "B1", "energy_entity": METER}])
    got = {(r["building_id"], r["day"]): (r["biomass_kwh"], r["gas_kwh"]) for r in daily_usage(
        energy_meter_rows(telemetry(spark, rows), p)).collect()}
    want = {}
    for b, entity, moment, bio, gas, *_ in rows:
        if entity != METER:
            continue
        key = (b, dt.datetime.fromisoformat(moment).date())
        vals = want.setdefault(key, ([], []))
        if bio is not None and bio == bio:
            vals[0].append(bio)
        if gas is not None:
            vals[1].append(gas)

    def rng_of(v):
        return (max(v) - min(v)) if v else None

    assert got == {k: (rng_of(v[0]), rng_of(v[1])) for k, v in want.items()}
