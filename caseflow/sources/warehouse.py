"""Sinks for cleaned tickets: CSV export that reads back unchanged, and the
typed warehouse table (Parquet by default, or a JDBC database)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.rules import DATE_FIELDS, FLAG_FIELDS, TICKET_FIELDS

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> str:
    """Replace `path` with CSV files of `df`, each with a header line. Fields with
    a delimiter, quote or line break are quoted, inner quotes doubled; NULL is an
    empty field."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


INT_FIELDS = ("customer_age", "customer_tenure_months", "previous_tickets", "customer_satisfaction_score",
              "issue_complexity_score")
DECIMAL_FIELDS = ("first_response_time_hours", "resolution_time_hours")


def warehouse_types(cleaned: DataFrame) -> DataFrame:
    """Cast cleaned tickets to warehouse types: five ints and two decimal(10,2)
    rounded half away from zero, two dates, Yes/No flags as booleans."""
    exprs = {}
    for f in TICKET_FIELDS:
        c = F.col(f)
        if f in INT_FIELDS:
            exprs[f] = F.round(c, 0).cast("int")
        elif f in DECIMAL_FIELDS:
            exprs[f] = F.round(c, 2).cast("decimal(10,2)")
        elif f in DATE_FIELDS:
            exprs[f] = F.to_date(c)
        elif f in FLAG_FIELDS:
            exprs[f] = F.when(c == "Yes", F.lit(True)).when(c == "No", F.lit(False))
        else:
            exprs[f] = c
    return cleaned.select(*[exprs[f].alias(f) for f in TICKET_FIELDS])


class KeyViolation(ValueError):
    pass


def check_primary_key(df: DataFrame, key: str = "ticket_id") -> int:
    """Row count, after failing when the key is NULL or repeated anywhere. One
    aggregate: rows, non-null keys and distinct keys."""
    row = df.agg(F.count(F.lit(1)).alias("rows"), F.count(key).alias("keys"),
                 F.count_distinct(key).alias("distinct")).first()
    if row["keys"] != row["rows"]:
        raise KeyViolation(f"{row['rows'] - row['keys']} row(s) with a NULL {key}")
    if row["distinct"] != row["keys"]:
        raise KeyViolation(f"{row['keys'] - row['distinct']} repeated {key} value(s)")
    return row["rows"]


def _loads(spark: SparkSession, path: str):
    """The file system of the table at `path`, and the names of its finished loads in order."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [entry.getPath().getName() for entry in files.listStatus(folder)] if files.exists(folder) else []
    return files, sorted(name for name in names if name.startswith("load-"))


def load_parquet_table(df: DataFrame, path: str, key: str = "ticket_id") -> int:
    """Check the key and replace the table at `path` as one unit. Returns the source row count.

    The rows are written beside the table's earlier loads and become the current one by a
    rename, once their count is that of the source. So a failed load leaves the table as it
    was, and earlier loads stay for those who read them. The key is recorded in the Parquet
    metadata of the table's schema."""
    n = check_primary_key(df, key)
    spark = df.sparkSession
    staged = f"{path}/staged-{uuid.uuid4().hex}"
    df.withColumn(key, F.col(key).alias(key, metadata={"primary_key": key})).write.parquet(staged)
    written = spark.read.parquet(staged).count()
    if written != n:
        raise RuntimeError(f"{written} rows were written of {n}")
    files, loads = _loads(spark, path)
    number = int(loads[-1].removeprefix("load-")) + 1 if loads else 1
    as_path = spark._jvm.org.apache.hadoop.fs.Path
    if not files.rename(as_path(staged), as_path(f"{path}/load-{number:09d}")):
        raise RuntimeError(f"load {number} of {path} could not be made the current one")
    return n


def read_parquet_table(spark: SparkSession, path: str) -> DataFrame:
    """The current load of the table at `path`."""
    _, loads = _loads(spark, path)
    if not loads:
        raise FileNotFoundError(f"no finished load under {path}")
    return spark.read.parquet(f"{path}/{loads[-1]}")


def load_jdbc_table(df: DataFrame, url: str, table: str, properties: dict, key: str = "ticket_id",
                    batch_size: int = 1000) -> int:
    """Check the key, replace the database table (multi-row inserts of
    `batch_size`), then declare the primary key through the JDBC driver."""
    n = check_primary_key(df, key)
    (df.write.mode("overwrite").option("batchsize", batch_size).option("truncate", "false")
     .jdbc(url, table, properties=properties))
    jvm = df.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.createStatement().execute(f"ALTER TABLE {table} ADD PRIMARY KEY ({key})")
    finally:
        conn.close()
    return n
