"""Monthly energy, cost and CO2 savings against the building-code baseline.

One pass over each building's energy meter yields monthly usage of both
counters; the energy and CO2 indicators are projections of that one result.

Reporting window of a run on ``as_of``: from the first of its month minus 366
days to the last day of the previous month, both at 00:00 and inclusive. The
leading edge month is usually one day long and the last month loses all but the
midnight readings of its final day; both are compared with a whole month's
baseline on purpose. ``whole_months=True`` uses exactly the twelve whole months
before the run month instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from calora.functions import periods, savings
from calora.operators import usage
from calora.operators.selection import energy_meter_rows

SAVING_SETTINGS = (
    "building_id",
    "floor_area_m2",
    "baseline_kwh_m2",
    "energy_price_eur_kwh",
    "gas_scale",
    "gas_factor",
    "baseline_factor",
)


def monthly_meter_usage(telemetry: DataFrame, params: DataFrame, as_of, whole_months: bool = False) -> DataFrame:
    """Monthly usage of both counters of each building's energy meter in the window."""
    if whole_months:
        start, end = periods.whole_month_dates(as_of)
        rows = energy_meter_rows(telemetry, params, start, end, end_inclusive=False)
    else:
        start, end = periods.reporting_dates(as_of)
        rows = energy_meter_rows(telemetry, params, start, end, end_inclusive=True)
    return usage.monthly_usage(rows)


def _month_number(month_label: Column) -> Column:
    return F.month(periods.parse_month_label(month_label))


def with_settings(monthly: DataFrame, params: DataFrame) -> DataFrame:
    return monthly.join(params.select(*SAVING_SETTINGS), "building_id", "inner")


def energy_columns(pct_name: str = "saving_pct") -> list[Column]:
    actual = F.col("biomass_kwh") + F.col("gas_kwh")
    baseline = savings.baseline_kwh(savings.profile_weight("energy", _month_number(F.col("month"))))
    return [
        actual.alias("actual_kwh"),
        baseline.alias("baseline_kwh"),
        savings.saving_pct(baseline, actual).alias(pct_name),
        ((baseline - actual) * F.col("energy_price_eur_kwh")).alias("saving_eur"),
    ]


def co2_columns(pct_name: str = "saving_pct") -> list[Column]:
    actual = savings.actual_co2_kg(F.col("gas_kwh"))
    baseline = savings.baseline_co2_kg(
        savings.baseline_kwh(savings.profile_weight("co2", _month_number(F.col("month"))))
    )
    return [
        actual.alias("actual_kg"),
        baseline.alias("baseline_kg"),
        savings.saving_pct(baseline, actual).alias(pct_name),
        ((baseline - actual) / F.lit(1000.0)).alias("saving_tonnes"),
    ]


def energy_saving_from_usage(monthly: DataFrame, params: DataFrame) -> DataFrame:
    return with_settings(monthly, params).select("building_id", "month", *energy_columns())


def co2_saving_from_usage(monthly: DataFrame, params: DataFrame) -> DataFrame:
    return with_settings(monthly, params).select("building_id", "month", *co2_columns())


def energy_saving(telemetry: DataFrame, params: DataFrame, as_of, whole_months: bool = False) -> DataFrame:
    """Monthly energy and cost saving per building."""
    return energy_saving_from_usage(monthly_meter_usage(telemetry, params, as_of, whole_months), params)


def co2_saving(telemetry: DataFrame, params: DataFrame, as_of, whole_months: bool = False) -> DataFrame:
    """Monthly CO2 saving per building; biomass adds nothing to actual emissions."""
    return co2_saving_from_usage(monthly_meter_usage(telemetry, params, as_of, whole_months), params)


def monthly_savings_report(telemetry: DataFrame, params: DataFrame, as_of, whole_months: bool = False) -> DataFrame:
    """Energy, cost and CO2 savings side by side, from one reading of the meters."""
    monthly = monthly_meter_usage(telemetry, params, as_of, whole_months)
    return with_settings(monthly, params).select(
        "building_id",
        "month",
        *energy_columns("energy_saving_pct"),
        *co2_columns("co2_saving_pct"),
    )


def monthly_baseline(params: DataFrame) -> DataFrame:
    """Baseline kWh per building, profile and calendar month."""
    entries = [
        F.struct(F.lit(name).alias("profile"), F.lit(m + 1).alias("month"), F.lit(w).cast("double").alias("weight"))
        for name, weights in savings.PROFILES.items()
        for m, w in enumerate(weights)
    ]
    exploded = params.select(
        "building_id", "floor_area_m2", "baseline_kwh_m2", F.explode(F.array(*entries)).alias("e")
    )
    return exploded.select(
        "building_id",
        F.col("e.profile").alias("profile"),
        F.col("e.month").alias("month"),
        F.col("e.weight").alias("weight"),
        savings.baseline_kwh(F.col("e.weight")).alias("baseline_kwh"),
    )


def annual_saving(monthly: DataFrame, actual: str, baseline: str, with_tonnes: bool = False) -> DataFrame:
    """Ratio of sums over the months whose actual value is known.

    A month with a NULL actual leaves both sums, so a gap does not read as a
    saving.
    """
    known = monthly.where(F.col(actual).isNotNull())
    agg = known.groupBy("building_id").agg(
        F.count(F.lit(1)).alias("months"),
        F.sum(actual).alias(actual),
        F.sum(baseline).alias(baseline),
    )
    cols = [
        "building_id",
        "months",
        actual,
        baseline,
        savings.saving_pct(F.col(baseline), F.col(actual)).alias("saving_pct"),
    ]
    if with_tonnes:
        cols.append(((F.col(baseline) - F.col(actual)) / F.lit(1000.0)).alias("saving_tonnes"))
    return agg.select(*cols)


def portfolio_monthly_saving(report: DataFrame) -> DataFrame:
    """Portfolio totals per month; each indicator sums only buildings with a known actual."""

    def known_sum(value: str, actual: str) -> Column:
        return F.sum(F.when(F.col(actual).isNotNull(), F.col(value)))

    agg = report.groupBy("month").agg(
        F.count("actual_kwh").alias("energy_buildings"),
        known_sum("actual_kwh", "actual_kwh").alias("actual_kwh"),
        known_sum("baseline_kwh", "actual_kwh").alias("baseline_kwh"),
        F.count("actual_kg").alias("co2_buildings"),
        known_sum("actual_kg", "actual_kg").alias("actual_kg"),
        known_sum("baseline_kg", "actual_kg").alias("baseline_kg"),
    )
    return agg.select(
        "month",
        "energy_buildings",
        "actual_kwh",
        "baseline_kwh",
        savings.saving_pct(F.col("baseline_kwh"), F.col("actual_kwh")).alias("energy_saving_pct"),
        "co2_buildings",
        "actual_kg",
        "baseline_kg",
        savings.saving_pct(F.col("baseline_kg"), F.col("actual_kg")).alias("co2_saving_pct"),
    )


def monthly_runs(first_run: dt.date, last_run: dt.date) -> list[dt.date]:
    """Run dates on the first of each month from ``first_run`` to ``last_run``."""
    runs, d = [], first_run.replace(day=1)
    while d <= last_run:
        runs.append(d)
        d = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return runs


def runs_table(spark: SparkSession, run_dates: list[dt.date]) -> DataFrame:
    """One row per run with its inclusive reporting window."""
    rows = [(d, *periods.reporting_dates(d)) for d in run_dates]
    schema = T.StructType(
        [
            T.StructField("as_of", T.DateType()),
            T.StructField("start_date", T.DateType()),
            T.StructField("end_date", T.DateType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def _history_usage(spark: SparkSession, telemetry: DataFrame, params: DataFrame, run_dates) -> DataFrame:
    """Monthly usage as each run on ``run_dates`` saw it, from one scan of the meters.

    Readings are reduced once to per-day counter extremes (plus the extremes of
    the readings at exactly 00:00); each run's months are then combined from
    the days inside its window. The telemetry is scanned once, not once per run.
    """
    run_dates = sorted(periods.as_date(d) for d in run_dates)
    runs = runs_table(spark, run_dates)
    lo = min(periods.reporting_dates(d)[0] for d in run_dates)
    hi = max(periods.reporting_dates(d)[1] for d in run_dates)
    rows = energy_meter_rows(telemetry, params, lo, hi, end_inclusive=True)
    return usage.windowed_monthly_usage(usage.day_extremes(rows), runs)


def energy_saving_history(spark: SparkSession, telemetry: DataFrame, params: DataFrame, run_dates) -> DataFrame:
    """What the monthly energy job would have produced on each run date."""
    monthly = _history_usage(spark, telemetry, params, run_dates)
    return with_settings(monthly, params).select("as_of", "building_id", "month", *energy_columns())


def co2_saving_history(spark: SparkSession, telemetry: DataFrame, params: DataFrame, run_dates) -> DataFrame:
    """What the monthly CO2 job would have produced on each run date."""
    monthly = _history_usage(spark, telemetry, params, run_dates)
    return with_settings(monthly, params).select("as_of", "building_id", "month", *co2_columns())
