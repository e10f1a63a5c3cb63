"""The ticket cleaning job: raw load -> cleaned table, rejected lines and a
data-quality report.

Plan shape (one shuffle of full rows, none keyed by a possibly hot value):
  1. scan; missing tokens -> NULL; classify keys (null / invalid / valid)
  2. aggregate (key -> first line, copies) over key columns only
  3. semi-join valid rows to first lines on the unique line number
  4. narrow projections: numbers, dates, emails, flags, categories, stripping
  5. checkpoint; fit fences in one aggregate; clip; one aggregate for counters
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.values import parse_positive_id
from caseflow.operators import cleaning as C
from caseflow.operators.quality import build_quality_report, raw_load_counts
from caseflow.rules import DEFAULT_RULES, CleaningRules
from caseflow.session import cut_lineage, job_path, read_table, spread


@dataclass
class CleanResult:
    cleaned: DataFrame
    rejected: DataFrame
    report: DataFrame
    fences: dict


def classify_keys(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Adds `_reason` (`null key`, `invalid id` or NULL) and `_key` (parsed id)."""
    C.require_columns(df, [rules.key])
    parsed = parse_positive_id(rules.key)
    return df.withColumns({
        "_key": parsed,
        "_reason": F.when(F.col(rules.key).isNull(), F.lit("null key"))
                    .when(parsed.isNull(), F.lit("invalid id")),
    })


def standardize_retained(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Steps applied to retained rows, in order: numbers, dates, emails, flags,
    categories, white-space stripping of the text fields."""
    df = C.coerce_numbers(df, [f for f in rules.numeric_fields if f != rules.key])
    df = C.repair_dates(df, *rules.date_fields)
    df = C.validate_emails(df, rules.email_field)
    df = C.standardize_flags(df, rules.flag_fields)
    df = C.standardize_categories(df, rules.allowed_labels, rules.synonyms)
    return C.strip_text(df, [f for f in rules.text_fields if f != rules.key])


def clean_ticket_load(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES,
                      fences: dict | None = None, skipped: int = 0) -> CleanResult:
    """Clean a raw ticket load (every ticket field as text, plus the columns of
    `rules` that give file order). `skipped` records go into the report only. Fences are fitted on the retained rows unless
    given. The cleaned frame keeps the flag columns until `finish` drops them."""
    C.require_columns(raw, [rules.key, *rules.order_columns])
    line = rules.line_column
    tokens = C.null_missing_tokens(spread(raw), rules.fields)
    keyed = classify_keys(tokens, rules)
    valid = keyed.filter(F.col("_reason").isNull()).withColumn(rules.key, F.col("_key"))
    firsts = C.first_line_per_key(valid.select(rules.key, *rules.order_columns),
                                  rules.key, rules.order_columns, line)
    first_lines = firsts.select(line)
    retained = valid.join(first_lines, on=line, how="left_semi")
    duplicates = valid.join(first_lines, on=line, how="left_anti")
    rejected = (
        keyed.filter(F.col("_reason").isNotNull())
        .select(F.col(line), F.col(rules.key).alias("raw_ticket_id"), F.col("_reason").alias("reason"))
        .unionByName(duplicates.select(
            F.col(line), F.col(rules.key).cast("string").alias("raw_ticket_id"),
            F.lit("duplicate").alias("reason")))
    )
    keep = [c for c in raw.columns if c in rules.fields] + [line]
    staged = cut_lineage(standardize_retained(retained.select(*keep), rules))
    if fences is None:
        fences = C.fit_fences(staged, rules.measure_ranges)
    clipped = C.clip_outliers(staged, fences)
    counts = raw_load_counts(keyed, rules)
    report = build_quality_report(counts, clipped, rules, skipped)
    return CleanResult(cleaned=clipped, rejected=rejected, report=report, fences=fences)


def output_frame(cleaned: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    return cleaned.select(*[f for f in rules.fields if f in cleaned.columns])


def run_clean_job(raw: DataFrame, out_dir: str, rules: CleaningRules = DEFAULT_RULES,
                  fences: dict | None = None) -> dict:
    """Clean `raw` and write `cleaned`, `rejected` and `report` Parquet tables
    under `out_dir`, replacing earlier output. Returns the three paths."""
    return write_clean_result(clean_ticket_load(raw, rules, fences), out_dir, rules)


def write_clean_result(result: CleanResult, out_dir: str, rules: CleaningRules = DEFAULT_RULES) -> dict:
    """Write a cleaning run's tables under `out_dir`, replacing earlier output; returns their paths."""
    paths = {name: os.path.join(out_dir, name) for name in ("cleaned", "rejected", "report", "fences")}
    output_frame(result.cleaned, rules).write.mode("overwrite").parquet(paths["cleaned"])
    result.rejected.write.mode("overwrite").parquet(paths["rejected"])
    result.report.write.mode("overwrite").parquet(paths["report"])
    save_fences(result.cleaned.sparkSession, result.fences, paths["fences"])
    return paths


def save_fences(spark: SparkSession, fences: dict, path: str) -> None:
    spark.createDataFrame([(f, float(lo), float(hi)) for f, (lo, hi) in fences.items()],
                          "field string, lo double, hi double").write.mode("overwrite").parquet(path)


def load_fences(spark: SparkSession, path: str) -> dict:
    return {r["field"]: (r["lo"], r["hi"]) for r in spark.read.parquet(path).collect()}


_RUNS: dict = {}


def input_tag(tables_dir: str) -> str:
    """Short stable name for an input folder, used to place job outputs."""
    return hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:12]


def input_version(spark: SparkSession, tables_dir: str) -> str:
    """Short name for an input folder and the present state of its tables: it changes when
    a table's files do, so results kept under it are never those of older rows."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(tables_dir)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    state = []
    for entry in files.listStatus(folder):
        if entry.getPath().getName().endswith(".parquet"):
            size = files.getContentSummary(entry.getPath())
            state.append((entry.getPath().getName(), entry.getModificationTime(), size.getLength(), size.getFileCount()))
    return f"{input_tag(tables_dir)}-{hashlib.sha1(repr(sorted(state)).encode()).hexdigest()[:12]}"


def clean_outputs(spark: SparkSession, tables_dir: str) -> dict:
    """Paths of the cleaning job's outputs for the raw load in `tables_dir`,
    running the job once per session and state of the tables."""
    tag = input_version(spark, tables_dir)
    memo = (spark.sparkContext.applicationId, tag)
    if memo not in _RUNS:
        out_dir = job_path(spark, "clean_tickets", tag)
        _RUNS[memo] = run_clean_job(read_table(spark, tables_dir, "tickets_raw"), out_dir)
    return _RUNS[memo]


def cleaned_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned ticket table for the raw load in `tables_dir`."""
    return spark.read.parquet(clean_outputs(spark, tables_dir)["cleaned"])
