"""Each cleaning step as a job of its own over the raw ticket load, one row per
raw line (or per group), so a step can be inspected and verified in isolation.
Every function takes (spark, tables_dir) and returns a DataFrame; the `*_SQL`
constants state the same results in DuckDB SQL over the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators import cleaning as C
from caseflow.operators import quality as Q
from caseflow.plans import clean_sql as S
from caseflow.plans.cleaning import clean_outputs
from caseflow.rules import (
    ALLOWED_LABELS, EMAIL_PATTERN, FLAG_FIELDS, MEASURE_FIELDS, NUMERIC_FIELDS, TICKET_FIELDS,
)
from caseflow.session import read_table

_FIELDS = ", ".join(TICKET_FIELDS)


def _raw_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "tickets_raw")
    return raw.withColumns({f: F.col(f).cast("string") for f in TICKET_FIELDS if f in raw.columns})


def _tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.null_missing_tokens(_raw_text(spark, tables_dir))


def _sum_flags(df: DataFrame, counter: str, out: str) -> DataFrame:
    names = [c for c in df.columns if c.startswith(f"{C.FLAG_PREFIX}{counter}")]
    total = F.lit(0)
    for n in names:
        total = total + F.col(n)
    return df.withColumn(out, total.cast("int"))


# --- missing tokens and audit ----------------------------------------------------

def null_missing_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines with missing-value tokens turned into NULL."""
    return _tokens(spark, tables_dir).select("line_no", *TICKET_FIELDS)


NULL_MISSING_TOKENS_SQL = f"SELECT line_no, {_FIELDS} FROM ({S.TOKENS_SQL})"


def missing_value_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per field over every raw line."""
    return Q.missing_value_audit(_tokens(spark, tables_dir))


MISSING_VALUE_AUDIT_SQL = (
    "SELECT column_name, position, missing, round(100.0 * missing / lines, 3) AS missing_pct FROM ("
    + " UNION ALL ".join(
        f"SELECT '{f}' AS column_name, {i + 1} AS position, count(*) FILTER (WHERE {f} IS NULL) AS missing, "
        f"count(*) AS lines FROM tok"
        for i, f in enumerate(TICKET_FIELDS))
    + ")"
)
MISSING_VALUE_AUDIT_SQL = f"WITH tok AS ({S.TOKENS_SQL}) {MISSING_VALUE_AUDIT_SQL}"


def top_missing_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight fields with the most missing values."""
    return Q.top_missing_columns(missing_value_audit(spark, tables_dir))


TOP_MISSING_COLUMNS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY missing DESC, position) AS INTEGER) AS rank, column_name, missing
FROM ({MISSING_VALUE_AUDIT_SQL}) WHERE missing > 0
ORDER BY missing DESC, position LIMIT 8
"""


# --- keys -------------------------------------------------------------------------

def drop_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that have a ticket id (as text, unchanged)."""
    return C.drop_null_keys(_tokens(spark, tables_dir)).select("line_no", "ticket_id")


DROP_NULL_KEYS_SQL = f"SELECT line_no, ticket_id FROM ({S.TOKENS_SQL}) WHERE ticket_id IS NOT NULL"


def drop_invalid_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose id parses to a positive 64-bit integer, with that integer."""
    keyed = C.parse_valid_keys(C.drop_null_keys(_tokens(spark, tables_dir)))
    return keyed.select("line_no", "ticket_id")


DROP_INVALID_KEYS_SQL = (
    f"SELECT line_no, {S.sql_id('ticket_id')} AS ticket_id FROM ({S.TOKENS_SQL}) "
    f"WHERE ticket_id IS NOT NULL AND ({S.sql_id('ticket_id')}) IS NOT NULL"
)


def dedupe_tickets_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per parsed id: its first line in file order and the number of later copies."""
    keyed = C.parse_valid_keys(C.drop_null_keys(_tokens(spark, tables_dir)))
    return C.first_line_per_key(keyed.select("ticket_id", "batch_no", "line_no"))


DEDUPE_TICKETS_BY_KEY_SQL = f"""
WITH k AS (SELECT line_no, batch_no, {S.sql_id('ticket_id')} AS ticket_id FROM ({S.TOKENS_SQL})
           WHERE ticket_id IS NOT NULL)
SELECT ticket_id, arg_min(line_no, (batch_no, line_no)) AS line_no, count(*) - 1 AS later_copies
FROM k WHERE ticket_id IS NOT NULL GROUP BY ticket_id
"""


def dedupe_identical_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of lines equal in all 30 fields: first line and group size."""
    return C.dedupe_identical_rows(_tokens(spark, tables_dir))


DEDUPE_IDENTICAL_ROWS_SQL = f"""
SELECT arg_min(line_no, (batch_no, line_no)) AS line_no, count(*) AS copies
FROM ({S.TOKENS_SQL}) GROUP BY {_FIELDS}
"""


# --- typed values -----------------------------------------------------------------

def coerce_ticket_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight numeric fields as doubles, with the count of failed values."""
    df = _sum_flags(C.coerce_numbers(_tokens(spark, tables_dir), NUMERIC_FIELDS), "conv", "mismatches")
    return df.select("line_no", *NUMERIC_FIELDS, "mismatches")


COERCE_TICKET_NUMBERS_SQL = (
    "SELECT line_no, "
    + ", ".join(f"{S.sql_dec(f)} AS {f}" for f in NUMERIC_FIELDS)
    + ", CAST(" + " + ".join(f"CASE WHEN {f} IS NOT NULL AND ({S.sql_dec(f)}) IS NULL THEN 1 ELSE 0 END"
                             for f in NUMERIC_FIELDS)
    + f" AS INTEGER) AS mismatches FROM ({S.TOKENS_SQL})"
)


def repair_ticket_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed created and resolved dates, with invalid and corrected counts."""
    df = C.repair_dates(_tokens(spark, tables_dir))
    df = _sum_flags(df, "date_invalid", "_bad")
    df = df.withColumn("invalid_dates", (F.col("_bad") + F.col(C.flag_name("date_corrected"))).cast("int"))
    return df.select("line_no", "ticket_created_date", "ticket_resolved_date", "invalid_dates",
                     F.col(C.flag_name("date_corrected")).cast("int").alias("corrected"))


_C, _R = S.sql_ts("ticket_created_date"), S.sql_ts("ticket_resolved_date")
_BACK = f"({_C} IS NOT NULL AND {_R} IS NOT NULL AND {_R} < {_C})"
REPAIR_TICKET_DATES_SQL = f"""
SELECT line_no, {_C} AS ticket_created_date,
  CASE WHEN {_BACK} THEN NULL ELSE {_R} END AS ticket_resolved_date,
  CAST((CASE WHEN ticket_created_date IS NOT NULL AND ({_C}) IS NULL THEN 1 ELSE 0 END)
     + (CASE WHEN ticket_resolved_date IS NOT NULL AND ({_R}) IS NULL THEN 1 ELSE 0 END)
     + (CASE WHEN {_BACK} THEN 1 ELSE 0 END) AS INTEGER) AS invalid_dates,
  CAST(CASE WHEN {_BACK} THEN 1 ELSE 0 END AS INTEGER) AS corrected
FROM ({S.TOKENS_SQL})
"""


def validate_customer_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed valid addresses; invalid ones NULL, with a validity flag."""
    df = C.validate_emails(_tokens(spark, tables_dir))
    return df.select("line_no", "customer_email", (F.col(C.flag_name("email_invalid")) == 0).alias("valid"))


_EMAIL_OK = f"coalesce(regexp_full_match({S.sql_strip('customer_email')}, {S.sql_q(EMAIL_PATTERN)}), false)"
VALIDATE_CUSTOMER_EMAILS_SQL = f"""
SELECT line_no, CASE WHEN {_EMAIL_OK} THEN {S.sql_strip('customer_email')} END AS customer_email,
  {_EMAIL_OK} AS valid FROM ({S.TOKENS_SQL})
"""


def standardize_ticket_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Escalated and SLA-breached as Yes/No, with the non-canonical count."""
    df = _sum_flags(C.standardize_flags(_tokens(spark, tables_dir)), "bool", "standardized")
    return df.select("line_no", *FLAG_FIELDS, "standardized")


STANDARDIZE_TICKET_FLAGS_SQL = (
    "SELECT line_no, "
    + ", ".join(f"{S.sql_flag(f)} AS {f}" for f in FLAG_FIELDS)
    + ", CAST(" + " + ".join(
        f"CASE WHEN {f} IS NOT NULL AND lower({S.sql_strip(f)}) NOT IN ('yes', 'no') THEN 1 ELSE 0 END"
        for f in FLAG_FIELDS)
    + f" AS INTEGER) AS standardized FROM ({S.TOKENS_SQL})"
)


def standardize_ticket_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical priority, status, channel, gender and OS labels, with the count
    of values outside the allowed lists."""
    df = _sum_flags(C.standardize_categories(_tokens(spark, tables_dir)), "cat", "invalid")
    return df.select("line_no", *ALLOWED_LABELS, "invalid")


def _cat_flag(f: str) -> str:
    labels = ", ".join(S.sql_q(x) for x in ALLOWED_LABELS[f])
    return f"CASE WHEN ({S.sql_category(f, f)}) NOT IN ({labels}) THEN 1 ELSE 0 END"


STANDARDIZE_TICKET_CATEGORIES_SQL = (
    "SELECT line_no, "
    + ", ".join(f"{S.sql_category(f, f)} AS {f}" for f in ALLOWED_LABELS)
    + ", CAST(" + " + ".join(_cat_flag(f) for f in ALLOWED_LABELS)
    + f" AS INTEGER) AS invalid FROM ({S.TOKENS_SQL})"
)


def strip_ticket_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ticket field with surrounding white space removed; empty -> NULL."""
    return C.strip_text(_tokens(spark, tables_dir), TICKET_FIELDS).select("line_no", *TICKET_FIELDS)


STRIP_TICKET_TEXT_SQL = (
    "SELECT line_no, " + ", ".join(f"{S.sql_strip_null(f)} AS {f}" for f in TICKET_FIELDS)
    + f" FROM ({S.TOKENS_SQL})"
)


def clip_numeric_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven measures of every line clipped to fences fitted over all lines."""
    coerced = C.drop_flags(C.coerce_numbers(_tokens(spark, tables_dir), MEASURE_FIELDS))
    coerced = coerced.select("line_no", *MEASURE_FIELDS)
    fences = C.fit_fences(coerced)
    clipped = _sum_flags(C.clip_outliers(coerced, fences), "clip", "clipped")
    return clipped.select("line_no", *MEASURE_FIELDS, "clipped")


CLIP_NUMERIC_OUTLIERS_SQL = (
    f"WITH s AS (SELECT line_no, " + ", ".join(f"{S.sql_dec(f)} AS {f}" for f in MEASURE_FIELDS)
    + f" FROM ({S.TOKENS_SQL})), fz AS (SELECT {S.fence_select()} FROM s) SELECT s.line_no, "
    + ", ".join(f"CASE WHEN s.{f} < fz.{f}_lo THEN fz.{f}_lo WHEN s.{f} > fz.{f}_hi THEN fz.{f}_hi "
                f"ELSE s.{f} END AS {f}" for f in MEASURE_FIELDS)
    + ", CAST(" + " + ".join(f"CASE WHEN s.{f} < fz.{f}_lo OR s.{f} > fz.{f}_hi THEN 1 ELSE 0 END"
                             for f in MEASURE_FIELDS)
    + " AS INTEGER) AS clipped FROM s, fz"
)


# --- whole job --------------------------------------------------------------------

def clean_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned ticket table (written by the cleaning job, read back)."""
    return spark.read.parquet(clean_outputs(spark, tables_dir)["cleaned"])


CLEAN_TICKETS_SQL = S.CLEAN_TICKETS_SQL


def ticket_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The data-quality report of the cleaning job."""
    return spark.read.parquet(clean_outputs(spark, tables_dir)["report"])
