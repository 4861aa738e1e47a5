"""Landing files are checked once, however often they are read.

Files never change after they have landed. The names of those that carry all
required columns are kept in a table under the shared folder, so opening data
that is known starts no job. New files are checked together, and only their
footers are read: their types are compared in one distributed job, and a second
one looks for files without a required column. There, Spark fills the column
with a value that no real row holds; a filter on this value skips every row
group of a complete file.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from calora import schemas, settings

CHECKED = "file string, columns string"
#: What a column holds in files that lack it.
_ABSENT = {
    T.StringType(): "'!absent'",
    T.DoubleType(): "-1.7976931348623157E308D",
    T.TimestampType(): "TIMESTAMP '0001-01-02 00:00:00'",
}
_known: dict[tuple[str, str], set[str]] = {}


def _checked_files(spark: SparkSession, path: str, columns: str) -> set[str]:
    """Files known to carry ``columns``; read from the table once per Python process."""
    if (path, columns) not in _known:
        try:
            rows = spark.read.schema(CHECKED).parquet(path).where(F.col("columns") == columns).select("file").distinct().collect()
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            rows = []
        _known[path, columns] = {row["file"] for row in rows}
    return _known[path, columns]


def _check_new(spark: SparkSession, files: list[str], required: T.StructType, source: str) -> None:
    try:
        found = spark.read.option("mergeSchema", "true").parquet(*files).schema
    except PySparkException as err:
        if "MERGE" not in (err.getCondition() or ""):
            raise
        raise schemas.SchemaMismatch(f"{source}: files have different types for a column: {err}") from err
    schemas.check_columns(found, required, source)
    marked = T.StructType([T.StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": _ABSENT[f.dataType]}) for f in required])
    absent = {f.name: F.col(f.name) == F.expr(_ABSENT[f.dataType]) for f in required}
    rows = spark.read.schema(marked).parquet(*files).where(reduce(or_, absent.values()))
    flags = (F.coalesce(c, F.lit(False)).alias(name) for name, c in absent.items())
    bad = rows.select(F.struct(F.col("_metadata.file_path").alias("file"), *flags).alias("bad")).agg(F.min("bad")).first()[0]
    if bad:
        names = ", ".join(name for name in absent if bad[name])
        raise schemas.SchemaMismatch(f"{bad['file']}: missing column {names}")


def read_checked(spark: SparkSession, path: str, required: T.StructType) -> DataFrame:
    """Open Parquet files with the schema ``required``, after checking those not seen before.

    One file without a required column, or with another type for it, raises
    :class:`calora.schemas.SchemaMismatch`, and no new file counts as checked.
    """
    rows = spark.read.schema(required).parquet(path)
    table, columns = f"{settings.shared_folder(spark)}/calora-checked-files", required.simpleString()
    known = _checked_files(spark, table, columns)
    new = sorted(set(rows.inputFiles()) - known)
    if new:
        _check_new(spark, new, required, path)
        spark.createDataFrame([(file, columns) for file in new], CHECKED).coalesce(1).write.mode("append").parquet(table)
        known.update(new)
    return rows
