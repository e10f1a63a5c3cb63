"""Helpers for streams whose exactly-once state lives in their target tables:
each micro-batch anti-joins against the keys already written, so a replayed
batch or a restart after a failure adds nothing twice, and no state store grows
with the number of keys."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at `path`, or an empty frame with `schema` when no file of it was written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)


def append_new(rows: DataFrame, path: str, key: str, schema: str) -> None:
    """Append the rows of `rows` whose `key` is not yet in the table at `path`."""
    spark = rows.sparkSession
    existing = read_or_empty(spark, path, schema).select(key)
    rows.join(existing, key, "left_anti").write.mode("append").parquet(path)


def parquet_stream(spark: SparkSession, table: str, schema, pattern: str = "*") -> DataFrame:
    """A stream over the Parquet table at `table`, one file or a folder of files whose names fit `pattern`.

    All files that wait are read as one batch, because their times and names need not follow
    the order of the rows in them."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    reader = spark.readStream.schema(schema)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return reader.option("pathGlobFilter", pattern).parquet(table)
    return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
