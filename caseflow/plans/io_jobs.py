"""Load and export jobs: parsing CSV export lines, CSV export of the cleaned
tickets, the typed warehouse load with its verification, and a preview."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.plans.clean_sql import CLEAN_TICKETS_SQL
from caseflow.plans.cleaning import clean_ticket_load, cleaned_tickets, input_tag, input_version, write_clean_result
from caseflow.rules import DATE_FIELDS, FLAG_FIELDS, TICKET_FIELDS, CleaningRules
from caseflow.session import cut_lineage, job_path, read_table
from caseflow.sources.csv_lines import parse_export_lines
from caseflow.sources import warehouse as W


def run_export_parse(lines: DataFrame, out_dir: str) -> dict:
    """Parse export lines; write records, over-long lines and counts under
    `out_dir`. Fails when the input is empty."""
    if lines.limit(1).count() == 0:
        raise ValueError("no export lines to parse")
    parsed = parse_export_lines(lines)
    paths = {k: os.path.join(out_dir, k) for k in ("records", "overlong", "counts")}
    parsed.records.write.mode("overwrite").parquet(paths["records"])
    parsed.overlong.write.mode("overwrite").parquet(paths["overlong"])
    spark = lines.sparkSession
    spark.createDataFrame(
        [("blank_lines_skipped", parsed.blank_lines.count()),
         ("overlong_records", spark.read.parquet(paths["overlong"]).count())],
        "metric string, value bigint").write.mode("overwrite").parquet(paths["counts"])
    return paths


def parse_ticket_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One text row per export record, named by each file's header."""
    out = job_path(spark, "ticket_exports", input_version(spark, tables_dir))
    paths = run_export_parse(read_table(spark, tables_dir, "ticket_exports"), out)
    return spark.read.parquet(paths["records"])


EXPORT_RULES = CleaningRules(order_columns=("record",), line_column="record")


def clean_exports(lines: DataFrame, out_dir: str) -> dict:
    """Parse export lines (file_name, line_no, line) and clean their records as one load.

    File order is the name of the file, then the line, however the lines are partitioned. Writes the
    tables `cleaned`, `rejected` (file_name, line_no, reason), `overlong` (with the raw line), `report`
    and `fences` under `out_dir`, replacing earlier ones, and returns their paths. Fails if there
    are no lines or a file's header has no ticket_id."""
    if lines.isEmpty():
        raise ValueError("no export lines to clean")
    parsed = parse_export_lines(lines)
    headless = [row["file_name"] for row in parsed.headers.where("coalesce(_p0, 0) = 0").limit(10).collect()]
    if headless:
        raise ValueError(f"no {TICKET_FIELDS[0]} in the header of: {', '.join(headless)}")
    overlong = os.path.join(out_dir, "overlong")
    parsed.overlong.write.mode("overwrite").parquet(overlong)
    records = cut_lineage(parsed.records.select(F.struct("file_name", "line_no").alias("record"), *TICKET_FIELDS), "records")
    skipped = lines.sparkSession.read.parquet(overlong).count()
    result = clean_ticket_load(records, EXPORT_RULES, skipped=skipped)
    result.rejected = result.rejected.select("record.*", "raw_ticket_id", "reason")
    return {**write_clean_result(result, out_dir, EXPORT_RULES), "overlong": overlong}


def clean_ticket_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per valid ticket of the CSV exports, cleaned like the raw load."""
    out = job_path(spark, "clean_exports", input_version(spark, tables_dir))
    return spark.read.parquet(clean_exports(read_table(spark, tables_dir, "ticket_exports"), out)["cleaned"])


def export_cleaned_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write cleaned tickets as CSV (replacing earlier output) and read them back."""
    cleaned = cleaned_tickets(spark, tables_dir)
    path = W.write_csv(cleaned, job_path(spark, "cleaned_csv", input_tag(tables_dir)))
    return W.read_csv(spark, path, cleaned.schema)


def warehouse_path(spark: SparkSession, tables_dir: str) -> str:
    """Folder of the warehouse table: the same for every state of the input, so a new load replaces the last."""
    return job_path(spark, "warehouse", input_tag(tables_dir), "tickets")


_LOADS: dict = {}


def load_warehouse(spark: SparkSession, tables_dir: str) -> tuple[str, int]:
    """Run the warehouse load once per session: check the key, replace the
    table, return its path and the source row count."""
    memo = (spark.sparkContext.applicationId, input_version(spark, tables_dir))
    if memo not in _LOADS:
        path = warehouse_path(spark, tables_dir)
        n = W.load_parquet_table(W.warehouse_types(cleaned_tickets(spark, tables_dir)), path)
        _LOADS[memo] = (path, n)
    return _LOADS[memo]


def load_ticket_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed warehouse table of the cleaned tickets, written and read back; the
    loaded row count is verified against the source."""
    path = warehouse_path(spark, tables_dir)
    W.load_parquet_table(W.warehouse_types(cleaned_tickets(spark, tables_dir)), path)
    return W.read_parquet_table(spark, path)


def ticket_load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows, rows read back from the warehouse, and whether they match."""
    path, n = load_warehouse(spark, tables_dir)
    loaded = W.read_parquet_table(spark, path).count()
    src = cleaned_tickets(spark, tables_dir).count()
    return spark.createDataFrame([(src, loaded, src == loaded)],
                                 "source_rows bigint, loaded_rows bigint, matches boolean")


def first_tickets_by_key(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The n warehouse rows with the smallest ticket ids."""
    path, _ = load_warehouse(spark, tables_dir)
    return W.read_parquet_table(spark, path).orderBy("ticket_id").limit(n)


_WITH = f"WITH cleaned AS ({CLEAN_TICKETS_SQL})"


def _warehouse_select() -> str:
    cols = []
    for f in TICKET_FIELDS:
        if f in W.INT_FIELDS:
            cols.append(f"CAST(round({f}) AS INTEGER) AS {f}")
        elif f in W.DECIMAL_FIELDS:
            cols.append(f"CAST(round(CAST(CAST({f} AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DECIMAL(10, 2)) AS {f}")
        elif f in DATE_FIELDS:
            cols.append(f"CAST({f} AS DATE) AS {f}")
        elif f in FLAG_FIELDS:
            cols.append(f"CASE {f} WHEN 'Yes' THEN true WHEN 'No' THEN false END AS {f}")
        else:
            cols.append(f)
    return ", ".join(cols)


LOAD_TICKET_WAREHOUSE_SQL = f"{_WITH} SELECT {_warehouse_select()} FROM cleaned"
FIRST_TICKETS_BY_KEY_SQL = f"{LOAD_TICKET_WAREHOUSE_SQL} ORDER BY ticket_id LIMIT 5"
TICKET_LOAD_COUNTS_SQL = (
    f"{_WITH} SELECT count(*) AS source_rows, count(*) AS loaded_rows, true AS matches FROM cleaned")
EXPORT_CLEANED_CSV_SQL = f"{_WITH} SELECT * FROM cleaned"
