"""Data-quality counters: the missing-value audit and the long-form report of a
cleaning run. Every counter comes from one aggregate pass over a frame; only
the finished one-row results (a few dozen numbers) reach the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from caseflow.operators.cleaning import FLAG_PREFIX, flag_name
from caseflow.rules import DEFAULT_RULES, CleaningRules

REPORT_SCHEMA = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("value", T.DoubleType()),
])


def missing_value_audit(df: DataFrame, fields=DEFAULT_RULES.fields) -> DataFrame:
    """One row per field: column_name, position (1-based), missing (NULL count)
    and missing_pct (100 * missing / rows, 3 places). One aggregate, then an
    unpivot of its single row."""
    fields = [f for f in fields if f in df.columns]
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f).isNull()).alias(f"m{i}") for i, f in enumerate(fields)],
    )
    stacked = counts.select(
        F.col("_rows"),
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("column_name"), F.lit(i + 1).alias("position"),
                     F.col(f"m{i}").alias("missing"))
            for i, f in enumerate(fields)
        ])).alias("s"),
    )
    return stacked.select(
        F.col("s.column_name").alias("column_name"),
        F.col("s.position").cast("int").alias("position"),
        F.col("s.missing").cast("long").alias("missing"),
        F.round(F.try_divide(F.col("s.missing") * 100.0, F.col("_rows")), 3).alias("missing_pct"),
    )


def top_missing_columns(audit: DataFrame, n: int = 8) -> DataFrame:
    """The n fields with the most missing values (zeros left out), ties by
    position; rank 1..n. Input is tiny (one row per field)."""
    ranked = audit.filter(F.col("missing") > 0).orderBy(F.desc("missing"), F.asc("position")).limit(n)
    return ranked.select(
        F.row_number().over(Window.orderBy(F.desc("missing"), F.asc("position")))
        .cast("int").alias("rank"),
        "column_name",
        "missing",
    )


def raw_load_counts(tokens: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """One-row aggregate over the raw load after missing tokens: lines, missing
    count per field, null keys and invalid ids (needs `_reason`)."""
    fields = [f for f in rules.fields if f in tokens.columns]
    return tokens.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_reason") == "null key").alias("null_keys"),
        F.count_if(F.col("_reason") == "invalid id").alias("invalid_ids"),
        *[F.count_if(F.col(f).isNull()).alias(f"missing__{f}") for f in fields],
    )


def build_quality_report(counts: DataFrame, flagged: DataFrame,
                         rules: CleaningRules = DEFAULT_RULES, skipped: int = 0) -> DataFrame:
    """Long-form report (metric, column_name, value) of one cleaning run; `skipped`
    is the number of records that couldn't be read. The
    duplicates are the valid lines that were not retained, so no extra pass
    over the keys is needed."""
    spark = flagged.sparkSession
    flags = [c for c in flagged.columns if c.startswith(FLAG_PREFIX)]
    raw = counts.first().asDict()
    sums = flagged.agg(F.count(F.lit(1)).alias("_retained"),
                       *[F.sum(F.col(c)).alias(c) for c in flags]).first().asDict()
    retained = sums.pop("_retained")
    sums = {k: (v or 0) for k, v in sums.items()}

    def per_field(counter: str) -> list:
        prefix = f"{FLAG_PREFIX}{counter}__"
        return [(k[len(prefix):], v) for k, v in sums.items() if k.startswith(prefix)]

    lines = raw["lines"]
    dup = lines - raw["null_keys"] - raw["invalid_ids"] - retained
    n_fields = len(rules.fields)
    missing = [(f, raw[f"missing__{f}"]) for f in rules.fields if f"missing__{f}" in raw]
    total_missing = sum(v for _, v in missing)
    removed = raw["null_keys"] + raw["invalid_ids"] + dup
    conv, cats, clips = per_field("conv"), per_field("cat"), per_field("clip")
    invalid_dates = sum(v for _, v in per_field("date_invalid")) + sums.get(flag_name("date_corrected"), 0)
    rows = [
        ("total_records_raw", None, lines),
        ("total_columns", None, n_fields),
        *[("missing_values_by_column", f, v) for f, v in missing if v],
        ("missing_value_percentage", None,
         round(100.0 * total_missing / (lines * n_fields), 3) if lines else 0.0),
        ("null_primary_keys_removed", None, raw["null_keys"]),
        ("invalid_ids_removed", None, raw["invalid_ids"]),
        ("duplicate_records_removed", None, dup),
        ("emails_validated", None, retained),
        ("invalid_emails_detected", None, sums.get(flag_name("email_invalid"), 0)),
        ("invalid_dates_detected", None, invalid_dates),
        ("dates_corrected", None, sums.get(flag_name("date_corrected"), 0)),
        ("inconsistent_booleans_standardized", None, sum(v for _, v in per_field("bool"))),
        ("invalid_categorical_detected", None, sum(v for _, v in cats)),
        *[("invalid_categorical_by_column", f, v) for f, v in cats if v],
        ("dtype_mismatch_errors", None, sum(v for _, v in conv)),
        *[("dtype_conversions", f, v) for f, v in conv if v],
        ("outliers_clipped", None, sum(v for _, v in clips)),
        *[("outliers_clipped_by_column", f, v) for f, v in clips if v],
        ("rows_removed_total", None, removed),
        ("rows_retained_total", None, retained),
        ("retention_percentage", None, round(100.0 * retained / lines, 2) if lines else 0.0),
        ("corrupt_rows_skipped", None, skipped),
    ]
    return spark.createDataFrame([(m, c, float(v)) for m, c, v in rows], REPORT_SCHEMA)
