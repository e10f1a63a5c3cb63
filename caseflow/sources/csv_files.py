"""Tolerant scan of ticket CSV files with every field as text: short records
get NULLs for their missing trailing fields, over-long records are returned
aside, and a missing or empty input is an error."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.rules import TICKET_FIELDS

SPARE = "_spare"

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "unescapedQuoteHandling": "STOP_AT_CLOSING_QUOTE",
    "encoding": "UTF-8",
}


@dataclass
class CsvScan:
    records: DataFrame
    overlong: DataFrame


def scan_ticket_csv(spark: SparkSession, path: str, fields=TICKET_FIELDS, multiline: bool = False) -> CsvScan:
    """Read CSV files under `path` (header line first) as text fields. A spare
    trailing column catches records with more fields than the header; those are
    kept aside with their file path."""
    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields]
                          + [T.StructField(SPARE, T.StringType())])
    df = (spark.read.options(**READ_OPTIONS).option("multiLine", str(multiline).lower())
          .schema(schema).csv(path).withColumn("_file", F.col("_metadata.file_path")))
    if df.limit(1).count() == 0:
        raise ValueError(f"no CSV records under {path}")
    overlong = df.filter(F.col(SPARE).isNotNull())
    return CsvScan(df.filter(F.col(SPARE).isNull()).drop(SPARE, "_file"), overlong.drop(SPARE))
