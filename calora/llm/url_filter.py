"""Judge web captures by the URL lists that were in force when they were fetched.

Lists change over time: an entry is added on one date and removed on another.
The dated changes become validity intervals. Every capture meets only the
intervals of its own host names that touch the month it was fetched in, so a
host with many captures and a long history stays cheap, and Spark can split
its rows over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Turn dated list changes into intervals ``[valid_from, valid_to)``; an open end is NULL.

    ``changes`` has ``list_name``, ``host``, ``changed_at`` and ``listed``
    (true: added, false: removed). Repeated changes count once; of an addition
    and a removal at the same instant, the removal holds. Rows with a NULL in
    any of these columns say nothing and are left out.
    """
    known = changes.select(
        "list_name", F.lower("host").alias("host"), "changed_at", F.col("listed").cast("boolean").alias("listed")
    ).dropna()
    known = known.groupBy("list_name", "host", "changed_at").agg(F.min("listed").alias("listed"))
    history = Window.partitionBy("list_name", "host").orderBy("changed_at")
    return (
        known.withColumn("valid_to", F.lead("changed_at").over(history))
        .where("listed")
        .select("list_name", "host", F.col("changed_at").alias("valid_from"), "valid_to")
    )


def host_of(url: Column) -> Column:
    """Lower-case host of a URL, without user and port; empty if there is none."""
    return F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:\s]*)", 1))


def host_and_parents(host: Column) -> Column:
    """The host and every domain above it, such as a.b.c, b.c and c."""
    labels = F.split(host, r"\.")
    return F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), ".")
    )


def judge_captures(captures: DataFrame, changes: DataFrame, id_column: str) -> DataFrame:
    """Add to every capture whether a list named its host, or a domain above it, when it was fetched.

    ``captures`` has the id, ``url`` and ``fetched_at``. Returns these with
    ``host``, ``blocked`` and ``entries`` (list, host and start of every entry
    in force, sorted). A capture without a host or a fetch time is not
    blocked. Rows that agree in id, URL and time are one capture.
    """
    wanted = captures.select(id_column, "url", "fetched_at", host_of(F.col("url")).alias("host")).distinct()
    last = F.broadcast(wanted.agg(F.max("fetched_at").alias("last")))
    months = F.sequence(
        F.trunc("valid_from", "month"), F.trunc(F.coalesce("valid_to", "last"), "month"), F.expr("interval 1 month")
    )
    intervals = (
        validity_intervals(changes)
        .join(last, F.col("valid_from") <= F.col("last"))
        .withColumn("month", F.explode(months))
        .drop("last")
        .withColumnRenamed("host", "entry_host")
    )
    met = (
        wanted.where("host <> '' AND fetched_at IS NOT NULL")
        .select(id_column, "url", "fetched_at", F.explode(host_and_parents(F.col("host"))).alias("entry_host"))
        .withColumn("month", F.trunc("fetched_at", "month"))
        .join(intervals, ["entry_host", "month"])
        .where("fetched_at >= valid_from AND (valid_to IS NULL OR fetched_at < valid_to)")
        .groupBy(F.col(id_column).alias("met_id"), F.col("url").alias("met_url"), F.col("fetched_at").alias("met_at"))
        .agg(F.sort_array(F.collect_list(F.struct("list_name", F.col("entry_host").alias("host"), "valid_from"))).alias("entries"))
    )
    same = (F.col(id_column).eqNullSafe(F.col("met_id"))) & (F.col("url") == F.col("met_url")) & (F.col("fetched_at") == F.col("met_at"))
    return wanted.join(met, same, "left").select(
        id_column,
        "url",
        "fetched_at",
        F.coalesce("host", F.lit("")).alias("host"),
        F.col("entries").isNotNull().alias("blocked"),
        F.coalesce("entries", F.array().cast(met.schema["entries"].dataType)).alias("entries"),
    )
