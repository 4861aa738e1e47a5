"""Intermediate tables in the shared folder, and Arrow helpers for per-batch code."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calora import settings


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks that it ran,
    because every executor can read the files.
    """
    spark = df.sparkSession
    path = settings.run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame) -> DataFrame:
    """``df`` written with a unique number per row (``row``) beside its columns (struct ``given``)."""
    return written(df.select(F.monotonically_increasing_id().alias("row"), F.struct(*df.columns).alias("given")), "rows")


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and each row's offsets into them; NULL counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data, offsets.astype(np.int64)


def batch(**columns) -> pa.RecordBatch:
    """A record batch from named arrays."""
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], names=list(columns)
    )


def in_blocks(rows: DataFrame, id_column: str, size: int) -> DataFrame:
    """Deal the rows of a group of ``n`` rows over pairs of blocks of about ``size`` rows.

    Any two rows of a group meet in the pair ``first``, ``second`` of their
    own ``block``s, so a large group is compared by many tasks, each of
    bounded size.
    """
    rows = rows.withColumn("blocks", F.ceil(F.col("n") / size).cast("int"))
    rows = rows.withColumn("block", F.pmod(F.xxhash64(id_column), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return rows.withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")}).drop("other", "blocks")


def complete_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Split sorted rows into runs of equal keys, also where a run crosses batches."""
    waiting = None
    for rows in batches:
        table = pa.Table.from_batches([rows])
        if waiting is not None:
            table = pa.concat_tables([waiting, table])
        if not len(table):
            continue
        values = np.stack([table[k].to_numpy() for k in keys])
        cuts = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1
        table = table.combine_chunks()
        for start, end in zip([0, *cuts.tolist()], cuts.tolist()):
            yield table.slice(start, end - start)
        waiting = table.slice(int(cuts[-1]) if len(cuts) else 0)
    if waiting is not None and len(waiting):
        yield waiting
