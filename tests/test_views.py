"""Indicators queried through Spark SQL views."""

from calora import jobs
from calora.views import register_views


def test_views_answer_sql(spark, sf0001):
    names = register_views(spark, sf0001)
    assert "energy_saving" in names
    via_sql = spark.sql("SELECT building_id, count(*) AS n FROM energy_saving GROUP BY building_id").collect()
    direct = jobs.energy_saving(spark, sf0001).groupBy("building_id").count().collect()
    assert sorted((r["building_id"], r["n"]) for r in via_sql) == sorted((r["building_id"], r["count"]) for r in direct)
    assert spark.sql("SELECT count(*) FROM daily_discomfort WHERE discomfort_hours > 24").first()[0] >= 0
