"""Savings against the building-code baseline.

The baseline spreads a building's annual demand (floor area times demand per
m²) over the months with a fixed profile. Energy and CO2 use two different
profiles, and the CO2 one is deliberately left unnormalised.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Monthly share of annual demand, January to December (sums to 1.000).
ENERGY_PROFILE = (0.16, 0.12, 0.115, 0.09, 0.075, 0.04, 0.04, 0.04, 0.04, 0.055, 0.09, 0.135)
# Monthly share used for CO2, January to December (sums to 0.998).
CO2_PROFILE = (0.185, 0.14, 0.091, 0.062, 0.04, 0.04, 0.04, 0.04, 0.04, 0.04, 0.108, 0.172)

PROFILES = {"energy": ENERGY_PROFILE, "co2": CO2_PROFILE}


def profile_weight(profile: str, month: Column) -> Column:
    """The profile's weight for a month number 1 to 12 (NULL outside)."""
    weights = F.array(*[F.lit(w).cast("double") for w in PROFILES[profile]])
    return F.try_element_at(weights, month)


def baseline_kwh(weight: Column) -> Column:
    return F.col("floor_area_m2") * F.col("baseline_kwh_m2") * weight


def saving_pct(baseline: Column, actual: Column) -> Column:
    """Saving as a percentage of baseline; NULL when the baseline is 0."""
    return F.try_divide(baseline - actual, baseline) * F.lit(100.0)


def actual_co2_kg(gas_kwh: Column) -> Column:
    """Actual emissions, from gas alone."""
    return gas_kwh * F.col("gas_scale") * F.col("gas_factor")


def baseline_co2_kg(baseline: Column) -> Column:
    return baseline * F.col("baseline_factor")
