"""Invariants of the indicators on the smallest tables."""

from pyspark.sql import functions as F

from calora import schemas
from calora.jobs import table_path
from calora.plans import comfort, savings, silo
from calora.sources.params import load_params
from calora.sources.telemetry import read_landing, to_indicator_schema


def _inputs(spark, sf0001):
    raw = read_landing(spark, table_path(sf0001, "telemetry"))
    params = load_params(spark, table_path(sf0001, "building_params"))
    return raw, params


def _rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


def test_input_order_and_partitioning_do_not_matter(spark, sf0001):
    raw, params = _inputs(spark, sf0001)
    t = to_indicator_schema(raw)
    shuffled = to_indicator_schema(raw.repartition(7).orderBy(F.rand(3)))
    assert _rows(savings.energy_saving(t, params, "2024-02-10")) == _rows(
        savings.energy_saving(shuffled, params, "2024-02-10")
    )
    assert _rows(silo.silo_autonomy(t, params)) == _rows(silo.silo_autonomy(shuffled, params))


def test_a_counter_offset_changes_no_usage(spark, sf0001):
    raw, params = _inputs(spark, sf0001)
    shifted = raw.withColumn("thermal_1", F.col("thermal_1") + F.lit(1000.0)).withColumn(
        "thermal_2", F.col("thermal_2") + F.lit(500.0)
    )
    a = savings.monthly_meter_usage(to_indicator_schema(raw), params, "2024-02-10")
    b = savings.monthly_meter_usage(to_indicator_schema(shifted), params, "2024-02-10")
    assert _rows(a) == _rows(b)


def test_remaining_energy_never_rises(spark, sf0001):
    raw, params = _inputs(spark, sf0001)
    series = silo.silo_autonomy(to_indicator_schema(raw), params).where(F.col("remaining_kwh").isNotNull())
    by_building = {}
    for r in series.orderBy("building_id", "day").collect():
        by_building.setdefault(r["building_id"], []).append(r["remaining_kwh"])
    assert by_building
    for values in by_building.values():
        assert all(b <= a + 1e-9 for a, b in zip(values, values[1:]))


def test_adding_a_building_changes_no_other(spark, sf0001):
    raw, params = _inputs(spark, sf0001)
    copy = raw.where(F.col("building_id") == "000001").withColumn("building_id", F.lit("777777"))
    more_params = params.unionByName(
        params.where(F.col("building_id") == "000001").withColumn("building_id", F.lit("777777"))
    )
    t1 = to_indicator_schema(raw)
    t2 = to_indicator_schema(raw.unionByName(copy))
    base = comfort.daily_discomfort(t1, params, "2024-12-10", "2024-12-17")
    grown = comfort.daily_discomfort(t2, more_params, "2024-12-10", "2024-12-17")
    assert _rows(base) == _rows(grown.where(F.col("building_id") != "777777"))
    again = grown.where(F.col("building_id") == "777777").withColumn("building_id", F.lit("000001"))
    assert _rows(again) == _rows(base.where(F.col("building_id") == "000001"))


def test_declared_schema_matches_the_tables(spark, sf0001):
    raw, params = _inputs(spark, sf0001)
    schemas.check_columns(raw.schema, schemas.RAW_TELEMETRY, "telemetry")
    assert params.columns[-1] == "initial_kwh"
