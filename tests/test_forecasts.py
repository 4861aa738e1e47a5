"""Forecasts, checked by brute force and on held-out days."""

import datetime as dt

import pytest

from calora.functions.savings import ENERGY_PROFILE
from calora.plans import forecast
from tests.builders import METER, params, telemetry


def _meter_day(b, day, start, step, n=4):
    return [
        (b, METER, f"{day} {h:02d}:00:00", start + step * k, 0.0, None, None, None)
        for k, h in enumerate(range(1, 1 + 5 * n, 5))
    ]


def test_depletion_date_matches_a_day_by_day_projection(spark):
    p = params(spark, [{"building_id": "B0", "energy_entity": METER, "refill_date": dt.date(2024, 10, 1)}])
    rows, counter = [], 0.0
    day = dt.date(2024, 10, 1)
    for _ in range(40):
        rows += _meter_day("B0", day.isoformat(), counter, 100.0)  # 300 kWh a day
        counter += 1000.0
        day += dt.timedelta(days=1)
    got = forecast.silo_depletion_forecast(telemetry(spark, rows), p).first()
    initial = int(9760 * 4.196)
    remaining = initial - 300.0 * 40
    last = dt.date(2024, 11, 9)
    assert got["last_day"] == last and got["remaining_kwh"] == pytest.approx(remaining)
    scale = (300.0 + 300.0) / (ENERGY_PROFILE[9] + ENERGY_PROFILE[10])
    assert got["depletion_date"] == _empty_on(last, remaining, scale) and got["status"] == "forecast"


def _empty_on(last, remaining, scale):
    burned, d = 0.0, last
    while burned < remaining:
        d += dt.timedelta(days=1)
        burned += scale * ENERGY_PROFILE[d.month - 1]
    return d


@pytest.mark.parametrize("capacity", [3_000.0, 200_000.0])
def test_a_silo_idle_in_july_gets_a_date_however_far(spark, capacity):
    p = params(spark, [{"building_id": "B0", "energy_entity": METER, "refill_date": dt.date(2024, 1, 1),
                        "silo_capacity_kg": capacity, "calorific_kwh_kg": 4.0}])
    rows, counter = [], 0.0
    for k in range(200):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=k)
        step = 10.0 if day.month < 5 else 0.0
        rows += _meter_day("B0", day.isoformat(), counter, step)
        counter += 4 * step
    got = forecast.silo_depletion_forecast(telemetry(spark, rows), p).first()
    scale = 4 * 30.0 / sum(ENERGY_PROFILE[:7])
    assert got["status"] == "forecast"
    assert got["depletion_date"] == _empty_on(got["last_day"], got["remaining_kwh"], scale)


def test_discomfort_forecast_beats_a_flat_guess_on_held_out_days(spark):
    p = params(spark, [{"building_id": "B0"}])
    rows = []
    for d in range(40):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=d)
        hot = (d // 10) % 2 == 1  # ten-day spells of overheating
        for h in range(24):
            temp = 29.0 if hot and h < 12 else 21.0
            rows.append(("B0", "urn:bems-io:D0001:vent", f"{day} {h:02d}:10:00", None, None, temp, 40.0, 600.0))
    f = forecast.discomfort_forecast(telemetry(spark, rows), p).where("actual_hours IS NOT NULL").collect()
    held_out = [r for r in f if r["day"] >= dt.date(2024, 1, 21)]
    mean = sum(r["actual_hours"] for r in held_out) / len(held_out)
    mae = sum(abs(r["predicted_hours"] - r["actual_hours"]) for r in held_out) / len(held_out)
    flat = sum(abs(mean - r["actual_hours"]) for r in held_out) / len(held_out)
    assert mae < flat
