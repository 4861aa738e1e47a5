"""Small tables built by the tests: telemetry and settings rows with odd cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from calora import schemas
from calora.sources.params import resolve_params
from calora.sources.telemetry import to_indicator_schema

METER = "urn:bems-io:prod:energy"


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def raw_telemetry(spark, rows):
    """Landing rows: (building, entity, ts, thermal_1, thermal_2, temperature, humidity, co2)."""
    full = []
    for r in rows:
        b, e, t, t1, t2, temp, hum, co2 = r
        moment = ts(t)
        full.append((b, e, moment, t1, t2, temp, hum, co2, moment + dt.timedelta(seconds=30)))
    return spark.createDataFrame(full, schemas.RAW_TELEMETRY)


def telemetry(spark, rows):
    return to_indicator_schema(raw_telemetry(spark, rows))


def params(spark, rows):
    """Settings rows as dicts; missing settings are NULL (so they take defaults)."""
    full = [tuple(r.get(f) for f in schemas.BUILDING_PARAMS.fieldNames()) for r in rows]
    return resolve_params(spark.createDataFrame(full, schemas.BUILDING_PARAMS))


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def nan():
    return float("nan")


def col_list(df, name):
    return [r[name] for r in df.orderBy(F.col(name)).collect()]
