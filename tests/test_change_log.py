"""Change-log tables behind the streaming sinks: replays and compaction."""

import datetime as dt
import tempfile

from pyspark.sql import types as T

from calora.streaming import tables

SCHEMA = T.StructType(
    [
        T.StructField("k", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("v", T.DoubleType()),
    ]
)


def _df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_latest_version_wins_and_replays_change_nothing(spark):
    path = tempfile.mkdtemp(prefix="calora-log-") + "/log"
    tables.ensure_table(spark, path, tables.log_schema(SCHEMA), ["day"])
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    tables.append_versions(_df(spark, [("a", d1, 1.0), ("b", d2, 2.0)]), 0, path, SCHEMA, ["day"])
    tables.append_versions(_df(spark, [("a", d1, 5.0), ("c", d2, None)]), 1, path, SCHEMA, ["day"])
    tables.append_versions(_df(spark, [("a", d1, 5.0), ("c", d2, None)]), 1, path, SCHEMA, ["day"])  # replay
    want = [("a", d1, 5.0), ("b", d2, 2.0), ("c", d2, None)]
    got = sorted(tuple(r) for r in tables.current(spark, path, SCHEMA, ("k", "day")).collect())
    assert got == want
    tables.compact(spark, path, SCHEMA, ("k", "day"), ["day"])
    log = tables.read_table(spark, path, tables.log_schema(SCHEMA)).collect()
    assert len(log) == 3
    assert sorted(tuple(r) for r in tables.current(spark, path, SCHEMA, ("k", "day")).collect()) == want
