"""Time bounds are UTC whatever the machine's own time zone is."""

import os
import subprocess
import sys
from zoneinfo import available_timezones

from pyspark.sql import functions as F

from calora import schemas
from calora.sources.sites import with_time_zone

CODE = """
import sys
from pyspark.sql import SparkSession
from calora import jobs
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
print("rows", jobs.dwelling_readings(spark, sys.argv[1]).count())
"""


def test_range_does_not_move_with_the_machine(sf0001):
    found = set()
    for zone in ("UTC", "Europe/Madrid"):
        env = {**os.environ, "TZ": zone}
        ran = subprocess.run([sys.executable, "-c", CODE, sf0001], env=env, capture_output=True, text=True, timeout=300)
        found.add([line for line in ran.stdout.splitlines() if line.startswith("rows")][0])
    assert len(found) == 1


def test_every_zone_name_gives_a_local_time(spark):
    names = [*sorted(available_timezones()), "localtime", "europe/madrid", "", None]
    sites = spark.createDataFrame([(str(k), name, None, None) for k, name in enumerate(names)], schemas.BUILDING_SITES)
    zoned = with_time_zone(sites.select("building_id"), sites)
    local = zoned.select("building_id", F.from_utc_timestamp(F.lit("2024-01-01 00:00:00").cast("timestamp"), F.col("time_zone")).alias("local"))
    hours = {names[int(r["building_id"])]: r["local"].hour for r in local.collect()}
    assert hours["ROC"] == 8 and hours["Factory"] == 0 and hours["europe/madrid"] == hours[None] == hours[""] == 1
