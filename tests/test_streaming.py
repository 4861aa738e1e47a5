"""A stream stopped and restarted keeps exact hourly means, late rows included."""

import datetime as dt
import tempfile

from calora import schemas
from calora.streaming import jobs as streaming
from calora.streaming import tables
from tests.builders import params


def _land(spark, folder, rows):
    spark.createDataFrame(rows, schemas.RAW_TELEMETRY).write.parquet(folder)


def _row(hour, minute, temperature, received):
    moment = dt.datetime(2024, 3, 1, hour, minute)
    return ("B0", "urn:bems-io:D0001:vent", moment, None, None, temperature, 40.0, 600.0, received)


def test_restart_resumes_and_late_rows_update_their_hour(spark):
    run = tempfile.mkdtemp(prefix="calora-stream-")
    p = params(spark, [{"building_id": "B0"}])
    first = dt.datetime(2024, 3, 1, 12)
    _land(spark, f"{run}/landing/a", [_row(10, 5, 20.0, first), _row(10, 35, 22.0, first), _row(11, 0, 25.0, first)])
    query = streaming.start_hourly_climate(
        spark, streaming.read_landing_stream(spark, f"{run}/landing/*"), p, f"{run}/hourly", f"{run}/ckpt"
    )
    query.awaitTermination()
    query.stop()
    # A late reading for 10:00, a repeat of an earlier reading, and a new hour arrive after the restart.
    later = dt.datetime(2024, 3, 9)
    _land(spark, f"{run}/landing/b", [_row(10, 50, 27.0, later), _row(11, 0, 25.0, later), _row(12, 0, 19.0, later)])
    query = streaming.start_hourly_climate(
        spark, streaming.read_landing_stream(spark, f"{run}/landing/*"), p, f"{run}/hourly", f"{run}/ckpt"
    )
    query.awaitTermination()
    query.stop()
    got = {r["hour_start"].hour: r["temperature"] for r in streaming.current_hourly_climate(spark, f"{run}/hourly").collect()}
    assert got == {10: 23.0, 11: 25.0, 12: 19.0}


def test_hourly_stream_keeps_no_state_and_replays_count_once(spark):
    run = tempfile.mkdtemp(prefix="calora-stream-")
    p = params(spark, [{"building_id": "B0"}])
    first = dt.datetime(2024, 3, 1, 12)
    _land(spark, f"{run}/landing/a", [_row(10, 5, 20.0, first), _row(10, 35, 22.0, first), _row(10, 50, None, first)])
    query = streaming.start_hourly_climate(
        spark, streaming.read_landing_stream(spark, f"{run}/landing/*"), p, f"{run}/hourly", f"{run}/ckpt"
    )
    query.awaitTermination()
    assert not query.lastProgress["stateOperators"]
    # A replayed micro-batch appends its rows again.
    log = tables.read_table(spark, f"{run}/hourly", tables.log_schema(streaming.HOURLY_SCHEMA))
    again = spark.createDataFrame(log.collect(), log.schema)
    tables.append_parts(again, 0, f"{run}/hourly", streaming.HOURLY_SCHEMA, ["day"])
    (row,) = streaming.current_hourly_climate(spark, f"{run}/hourly").collect()
    assert (row["temperature"], row["humidity"], row["co2"]) == (21.0, 40.0, 600.0)


def test_more_logged_hours_are_added_up_by_more_tasks(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="calora-stream-") + "/hourly"
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    start, day = dt.datetime(2024, 3, 1), dt.date(2024, 3, 1)
    values = (20.0, 40.0, 600.0, 1, 1, 1)
    log = [("B0", f"s{k}", "D0001", start, *values, 0, day) for k in range(3 * tasks)]
    tables.append_parts(spark.createDataFrame(log, streaming.HOURLY_SCHEMA), 0, path, streaming.HOURLY_SCHEMA, ["day"])
    monkeypatch.setattr(streaming, "ROWS_PER_TASK", 1)
    means = streaming.current_hourly_climate(spark, path)
    assert means.rdd.getNumPartitions() == 3 * tasks
    assert means.distinct().count() == 3 * tasks


def test_ingest_stream_writes_one_file_for_a_small_day(spark):
    run = tempfile.mkdtemp(prefix="calora-stream-")
    received = dt.datetime(2024, 3, 1, 12)
    for hour in range(4):
        _land(spark, f"{run}/landing/{hour}", [_row(hour, 0, 20.0, received), _row(hour, 30, 21.0, received)])
    landing = streaming.read_landing_stream(spark, f"{run}/landing/*")
    streaming.start_ingest(spark, landing, f"{run}/telemetry", f"{run}/ckpt").awaitTermination()
    table = spark.read.parquet(f"{run}/telemetry")
    assert table.count() == 8
    assert len(table.inputFiles()) == 1
