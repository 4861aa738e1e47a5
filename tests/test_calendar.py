"""Reporting windows and season edges, including leap years."""

import datetime as dt

import pytest

from calora.functions import periods
from calora.operators.calendar import reporting_window, season_label
from tests.builders import telemetry

D = dt.date

WINDOWS = [
    (D(2022, 9, 15), D(2021, 8, 31), D(2022, 8, 31)),
    (D(2023, 1, 1), D(2021, 12, 31), D(2022, 12, 31)),
    (D(2024, 2, 10), D(2023, 1, 31), D(2024, 1, 31)),
    (D(2024, 3, 10), D(2023, 3, 1), D(2024, 2, 29)),
    (D(2025, 2, 10), D(2024, 2, 1), D(2025, 1, 31)),
    (D(2025, 3, 10), D(2024, 2, 29), D(2025, 2, 28)),
]


def _readings(spark, days):
    return telemetry(spark, [("B0", "urn:bems-io:prod:energy", f"{d} 12:00:00", 1.0, None, None, None, None) for d in days])


@pytest.mark.parametrize("as_of,start,end", WINDOWS)
def test_python_bounds(as_of, start, end):
    assert periods.reporting_dates(as_of) == (start, end)


def test_column_bounds_match(spark):
    got = {r["as_of"]: r for r in reporting_window(_readings(spark, [w[0] for w in WINDOWS])).collect()}
    for as_of, start, end in WINDOWS:
        r = got[as_of]
        assert (r["start_date"], r["end_date"]) == (start, end)
        first = as_of.replace(day=1)
        assert r["whole_end"] == first and r["whole_start"] == first.replace(year=first.year - 1)


def test_season_edges(spark):
    days = [D(2022, 3, 20), D(2022, 3, 21), D(2022, 9, 21), D(2022, 9, 22),
            D(2024, 3, 19), D(2024, 3, 20), D(2024, 9, 20), D(2024, 9, 21)]
    got = {r["day"]: r["season"] for r in season_label(_readings(spark, days)).collect()}
    assert [got[d] for d in days] == ["winter", "summer", "summer", "winter"] * 2
