"""Size-checked broadcast of dimension tables.

A settings table has one row per building, so it is tiny next to telemetry,
but it still grows with the portfolio. It is broadcast only after its row count
has been checked against a bound; past the bound the join is left to Spark,
which then shuffles both sides on the key (and AQE can split skewed keys).

:func:`checked_dimension` checks a dimension once and marks the whole table for
broadcast; Spark carries the mark through projections to every join that uses
the table, so the operators join plain projections of it. A dimension that was
not checked is joined under Spark's own size-estimate rule
(``spark.sql.autoBroadcastJoinThreshold``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a broadcast dimension may hold. A resolved settings row is a few hundred
# bytes, so this keeps the broadcast well under a few hundred megabytes.
MAX_BROADCAST_ROWS = 500_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` if it has at most ``max_rows`` rows, else ``df`` unchanged."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def checked_dimension(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count ``df`` once; mark it for broadcast if it has at most ``max_rows`` rows."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return df.hint("broadcast")
    return df
