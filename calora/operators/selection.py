"""Row selections: each building's energy meter and its room sensors.

Per-building settings arrive through a join, so they cannot be pushed into the
scan. Literal time bounds and the list of meter ids are therefore applied before
the join, where they reach Parquet as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calora.functions import periods

# Room-sensor ids start with a 12-character URN prefix; the next five
# characters are the dwelling code.
DWELLING_CODE_START = 13
DWELLING_CODE_LENGTH = 5
# Longest list of ids that is also pushed into the telemetry scan; a longer one only joins.
PUSHED_IDS = 1_000


def dwelling_code(entity_id: Column) -> Column:
    return F.substring(entity_id, DWELLING_CODE_START, DWELLING_CODE_LENGTH)


def full_match_pattern(pattern: Column) -> Column:
    r"""Anchor a pattern so ``rlike`` (a search) accepts only whole-string matches.

    ``\A`` and ``\z`` are used rather than ``^`` and ``$`` because ``$`` would
    also match before a trailing line break.
    """
    return F.concat(F.lit("\\A(?:"), pattern, F.lit(")\\z"))


def in_range(ts: Column, start=None, end=None, end_inclusive: bool = True) -> Column:
    """``start 00:00 <= ts`` and ``ts <= end 00:00`` (or ``<`` when exclusive)."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (ts >= periods.midnight(start))
    if end is not None:
        cond = cond & ((ts <= periods.midnight(end)) if end_inclusive else (ts < periods.midnight(end)))
    return cond


def day_range(day: Column, start=None, end=None) -> Column:
    """The same bounds on a ``day`` partition column, so whole day folders are pruned."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (day >= F.lit(periods.as_date(start)))
    if end is not None:
        cond = cond & (day <= F.lit(periods.as_date(end)))
    return cond


def restrict(telemetry: DataFrame, start=None, end=None, end_inclusive: bool = True) -> DataFrame:
    """Apply literal time bounds; on a day-partitioned table also bound ``day``."""
    if start is None and end is None:
        return telemetry
    out = telemetry.where(in_range(F.col("ts"), start, end, end_inclusive))
    if "day" in telemetry.columns:
        out = out.where(day_range(F.col("day"), start, end))
    return out


def with_ids(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """Keep rows whose ``column`` occurs in the same column of ``wanted``, if that has few distinct values; else all rows."""
    ids = [row[0] for row in wanted.select(column).distinct().limit(PUSHED_IDS + 1).collect()]
    return rows if len(ids) > PUSHED_IDS else rows.where(F.col(column).isin(ids))


def energy_meter_rows(
    telemetry: DataFrame,
    params: DataFrame,
    start=None,
    end=None,
    end_inclusive: bool = True,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Readings of each building's own energy entity (exact string match).

    ``params`` must be resolved (see :func:`calora.sources.params.resolve_params`).
    The join is on both the building and the entity, so another building's meter
    never qualifies, and buildings without settings drop out.
    """
    t = restrict(telemetry, start, end, end_inclusive).select(
        "building_id", "entity_id", "ts", "biomass_meter", "gas_meter"
    )
    keys = params.select(
        "building_id", F.col("energy_entity").alias("entity_id"), *extra
    )
    t = with_ids(t, "entity_id", keys)
    return t.join(keys, ["building_id", "entity_id"], "inner")


def meter_readings(telemetry: DataFrame, params: DataFrame) -> DataFrame:
    """Each building's energy-meter readings at or after its silo refill date.

    The earliest refill date of all buildings is looked up first (one small job
    over the settings), so that it bounds the telemetry scan.
    """
    earliest = params.agg(F.min("refill_date")).first()[0]
    rows = energy_meter_rows(telemetry, params, start=earliest, extra=("refill_date",))
    return rows.where(F.col("ts") >= F.col("refill_date").cast("timestamp")).select(
        "building_id", "entity_id", "ts", "biomass_meter", "gas_meter"
    )


def of_room_sensors(rows: DataFrame, params: DataFrame) -> DataFrame:
    """Keep rows whose whole ``entity_id`` matches the building's pattern, and add ``dwelling_id``.

    Matching is case-sensitive and white space counts. The fewer rows an
    entity has here, the fewer times its id is matched.
    """
    patterns = params.select("building_id", full_match_pattern(F.col("vent_pattern")).alias("_vent_regex"))
    matched = rows.join(patterns, "building_id").where(F.expr("entity_id RLIKE _vent_regex")).drop("_vent_regex")
    return matched.withColumn("dwelling_id", dwelling_code(F.col("entity_id")))


def sensor_rows(
    telemetry: DataFrame,
    params: DataFrame,
    start=None,
    end=None,
    end_inclusive: bool = True,
) -> DataFrame:
    """Room-sensor readings, with ``dwelling_id``. Each entity's id is matched once."""
    t = restrict(telemetry, start, end, end_inclusive).select(
        "building_id", "entity_id", "ts", "temperature", "humidity", "co2"
    )
    sensors = of_room_sensors(t.select("building_id", "entity_id").distinct(), params)
    return t.join(sensors, ["building_id", "entity_id"]).select(
        "building_id", "dwelling_id", "entity_id", "ts", "temperature", "humidity", "co2"
    )


def dwelling_readings(telemetry: DataFrame, params: DataFrame, start, end) -> DataFrame:
    """Room-sensor readings from ``start`` 00:00 to ``end`` 00:00, both included."""
    return sensor_rows(telemetry, params, start, end)
