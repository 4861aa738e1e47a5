"""Meter faults and measured savings, on readings made up for the tests."""

import datetime as dt

import pytest

from calora.plans import anomaly, measured
from tests.builders import METER, by_key, nan, telemetry

OLD_METER = "urn:bems-io:old:energy"


def reading(at, biomass, gas=None, meter=METER):
    return ("B0", meter, at, biomass, gas, None, None, None)


def meter_day(b, day, start, step, n=4):
    return [(b, METER, f"{day} {h:02d}:00:00", start + step * k, 0.0, None, None, None) for k, h in enumerate(range(1, 1 + 5 * n, 5))]


def test_anomaly_flags(spark):
    rows = []
    for i in range(20):
        day = (dt.date(2024, 1, 1) + dt.timedelta(days=i)).isoformat()
        rows += meter_day("B0", day, 1000.0 * i, 10.0)
    rows += [("B0", METER, "2024-01-05 23:00:00", 5.0, 0.0, None, None, None)]  # reset
    rows += [("B0", METER, "2024-01-07 23:00:00", 0.0, 0.0, None, None, None)]  # reboot
    rows += [("B0", METER, "2024-01-09 23:00:00", 99999.0, 0.0, None, None, None)]  # outlier
    stuck_day = "2024-01-21"
    rows += [("B0", METER, f"{stuck_day} {h:02d}:00:00", 50000.0, 0.0, None, None, None) for h in (1, 2, 3)]
    got = by_key(anomaly.meter_anomaly_days(telemetry(spark, rows)).where("counter = 'biomass'"), "day")
    assert got[(dt.date(2024, 1, 5),)]["reset"]
    assert got[(dt.date(2024, 1, 7),)]["reboot"]
    assert got[(dt.date(2024, 1, 9),)]["outlier"]
    assert got[(dt.date(2024, 1, 21),)]["stuck"]
    assert (dt.date(2024, 1, 2),) not in got


def spring(spark, use, stuck=()):
    """Flags of days from 1 April 2024 that use so many kWh; on ``stuck`` days the counter shows its old value."""
    rows, counter, shown = [], 1000.0, 1000.0
    for number, kwh in enumerate(use):
        for hour in (0, 6, 12, 18):
            counter += kwh / 4
            shown = shown if number in stuck else counter
            rows.append(reading(f"{dt.date(2024, 4, 1) + dt.timedelta(days=number)} {hour:02d}:30:00", shown))
    return by_key(anomaly.meter_anomaly_days(telemetry(spark, rows)), "day")


def test_ordinary_heating_days_among_idle_ones_are_not_flagged(spark):
    assert spring(spark, [120.0 if day % 4 == 0 else 0.0 for day in range(60)]) == {}


def test_a_day_of_several_times_the_usual_use_is_flagged_among_idle_ones(spark):
    use = [120.0 if day % 4 == 0 else 0.0 for day in range(60)]
    use[20] = 700.0
    found = spring(spark, use)
    assert list(found) == [(dt.date(2024, 4, 21),)] and found[(dt.date(2024, 4, 21),)]["outlier"]


def test_a_counter_that_catches_up_was_stuck_even_in_a_mild_month(spark):
    use = [100.0 if day % 2 else 0.0 for day in range(60)]
    use[20:24] = [100.0] * 4
    found = spring(spark, use, stuck=(20, 21, 22))
    assert {day for (day,), row in found.items() if row["stuck"]} >= {dt.date(2024, 4, day) for day in (21, 22, 23)}
    assert not any(row["reset"] or row["reboot"] for row in found.values())


def test_no_readings_give_no_rows(spark):
    none = telemetry(spark, [])
    assert anomaly.meter_anomaly_days(none).count() == 0 and measured.measured_saving(none).count() == 0


def savings(spark, rows):
    return {row["month"]: row for row in measured.measured_saving(telemetry(spark, rows)).collect()}


def test_saving_compares_a_new_meter_with_the_one_it_replaced(spark):
    old = [reading("2023-01-01 00:00:00", 500.0, meter=OLD_METER), reading("2023-01-31 00:00:00", 800.0, meter=OLD_METER)]
    new = [reading("2024-01-01 06:00:00", 10.0), reading("2024-01-31 12:00:00", 160.0, nan())]
    found = savings(spark, old + new + new)
    assert set(found) == {"2023-01", "2024-01"}
    assert found["2023-01"]["used_kwh"] == 300.0 and found["2023-01"]["saving_pct"] is None
    assert found["2024-01"]["previous_kwh"] == 300.0 and found["2024-01"]["saving_pct"] == pytest.approx(50.0)


def test_use_between_readings_is_spread_over_months_and_unread_months_count(spark):
    found = savings(spark, [reading("2024-01-01 00:00:00", 100.0), reading("2024-03-31 00:00:00", 190.0)])
    assert {month: row["used_kwh"] for month, row in found.items()} == pytest.approx({"2024-01": 31.0, "2024-02": 29.0, "2024-03": 30.0})


def test_reboots_and_replaced_counters_add_no_use(spark):
    rows = [("01-01", 100.0), ("01-05", 0.0), ("01-06", 130.0), ("01-10", 5.0), ("01-31", 25.0)]
    found = savings(spark, [reading(f"2024-{day} 08:00:00", kwh) for day, kwh in rows])
    assert found["2024-01"]["used_kwh"] == pytest.approx(30.0 + 20.0)


def test_a_month_that_no_meter_covers_has_no_row(spark):
    rows = [reading("2024-01-02 00:00:00", 1.0), reading("2024-02-28 23:00:00", 9.0)]
    assert savings(spark, rows) == {}


def test_the_largest_of_several_readings_at_one_instant_counts(spark):
    rows = [reading("2024-01-01 00:00:00", 10.0), reading("2024-01-15 00:00:00", 5.0), reading("2024-01-15 00:00:00", 20.0)]
    assert savings(spark, rows + [reading("2024-01-31 00:00:00", 30.0)])["2024-01"]["used_kwh"] == pytest.approx(20.0)
