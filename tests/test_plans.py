"""Plan checks: bounds reach the scan, only needed columns are read, no Python UDFs."""

import contextlib
import io

from calora import jobs


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_monthly_window_is_pushed_to_the_scan(spark, sf0001):
    plan = _plan(jobs.energy_saving(spark, sf0001))
    assert "GreaterThanOrEqual(ts,2023-01-31 00:00:00.0)" in plan
    assert "LessThanOrEqual(ts,2024-01-31 00:00:00.0)" in plan
    assert "ReadSchema: struct<building_id:string,entity_id:string,ts:timestamp,thermal_1:double,thermal_2:double>" in plan


def test_comfort_reads_only_gauges(spark, sf0001):
    plan = _plan(jobs.daily_discomfort(spark, sf0001))
    assert "thermal_1" not in plan and "received_at" not in plan
    assert "GreaterThanOrEqual(ts,2024-12-10 00:00:00.0)" in plan


def test_refill_date_is_pushed_to_the_scan(spark, sf0001):
    earliest = jobs.building_params(spark, sf0001).agg({"refill_date": "min"}).first()[0]
    assert f"GreaterThanOrEqual(ts,{earliest} 00:00:00.0)" in _plan(jobs.silo_autonomy(spark, sf0001))


def test_jobs_prune_days_of_the_ingested_table(spark, sf0001, tmp_path):
    (tmp_path / "building_params.parquet").symlink_to(f"{sf0001}/building_params.parquet")
    jobs.telemetry_ingest(spark, sf0001, str(tmp_path / "telemetry"))
    for job in (jobs.energy_saving, jobs.daily_discomfort):
        ingested = job(spark, str(tmp_path))
        assert "PartitionFilters: [isnotnull(day" in _plan(ingested)
        assert sorted(map(str, ingested.collect())) == sorted(map(str, job(spark, sf0001).collect()))


def test_no_python_udfs_in_indicator_plans(spark, sf0001):
    for name in ("energy_saving", "co2_saving", "silo_autonomy", "daily_discomfort", "telemetry_quality_report",
                 "rolling_discomfort_alarm", "energy_saving_history", "hourly_temperature_quantiles"):
        plan = _plan(getattr(jobs, name)(spark, sf0001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_settings_join_is_broadcast(spark, sf0001):
    plan = _plan(jobs.silo_autonomy(spark, sf0001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_silo_window_is_partitioned_by_building(spark, sf0001):
    plan = _plan(jobs.silo_autonomy(spark, sf0001))
    assert "Window" in plan and "SinglePartition" not in plan


def test_checked_dimension_is_broadcast_only_within_its_bound(spark):
    from pyspark.sql import functions as F

    from calora.operators.broadcast import checked_dimension

    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumn("building_id", (F.col("id") % 4).cast("string"))
        dim = spark.createDataFrame([(str(i), float(i)) for i in range(4)], "building_id string, v double")
        within = big.join(checked_dimension(dim, max_rows=10).select("building_id", "v"), "building_id")
        beyond = big.join(checked_dimension(dim, max_rows=2).select("building_id", "v"), "building_id")
        assert "BroadcastHashJoin" in _plan(within)
        assert "BroadcastHashJoin" not in _plan(beyond)
        assert within.count() == beyond.count() == 1000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
