"""Ticket load streams: incremental cleaning that appends only never-seen
ticket ids, and per-batch arrival monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.strings import null_if_missing
from caseflow.functions.values import parse_timestamp
from caseflow.operators import cleaning as C
from caseflow.plans.cleaning import classify_keys, standardize_retained
from caseflow.rules import DEFAULT_RULES, CleaningRules
from caseflow.streaming.tables import read_or_empty

_TARGET_EXTRA = "line_no bigint"


def _target_schema(rules: CleaningRules) -> str:
    types = {f: "string" for f in rules.fields}
    types.update({f: "double" for f in rules.numeric_fields})
    types[rules.key] = "bigint"
    types.update({f: "timestamp_ntz" for f in rules.date_fields})
    return ", ".join(f"{f} {types[f]}" for f in rules.fields) + f", {_TARGET_EXTRA}"


def clean_batch(batch: DataFrame, target: str, rejected: str, fences: dict,
                rules: CleaningRules = DEFAULT_RULES) -> None:
    """Clean one micro-batch and append its new tickets to `target`.

    A line is skipped when its line number is already recorded (a replay); it
    is a duplicate when its id is already in the target or appears earlier in
    file order within the batch. Retained rows keep their line number so a
    replay can recognise them; removed lines go to `rejected` with a reason."""
    spark = batch.sparkSession
    line, key = rules.line_column, rules.key
    done = read_or_empty(spark, target, _target_schema(rules)).select(key, line)
    done_rej = read_or_empty(spark, rejected, "line_no bigint, raw_ticket_id string, reason string").select(line)
    keyed = classify_keys(C.null_missing_tokens(batch, rules.fields), rules)
    keyed = keyed.join(done.select(line), line, "left_anti").join(done_rej, line, "left_anti")
    valid = keyed.filter(F.col("_reason").isNull()).withColumn(key, F.col("_key"))
    fresh = valid.join(done.select(key), key, "left_anti")
    firsts = C.first_line_per_key(fresh.select(key, *rules.order_columns), key, rules.order_columns, line)
    retained = fresh.join(firsts.select(line), line, "left_semi")
    keep = [c for c in batch.columns if c in rules.fields] + [line]
    cleaned = C.clip_outliers(standardize_retained(retained.select(*keep), rules), fences)
    cleaned = cleaned.select(*rules.fields, line)
    removed = (
        keyed.filter(F.col("_reason").isNotNull())
        .select(F.col(line), F.col(key).alias("raw_ticket_id"), F.col("_reason").alias("reason"))
        .unionByName(valid.join(firsts.select(line), line, "left_anti").select(
            F.col(line), F.col(key).cast("string").alias("raw_ticket_id"), F.lit("duplicate").alias("reason")))
    )
    cleaned.write.mode("append").parquet(target)
    removed.write.mode("append").parquet(rejected)


def start_incremental_clean(stream: DataFrame, target: str, rejected: str, checkpoint: str, fences: dict,
                            rules: CleaningRules = DEFAULT_RULES, available_now: bool = True):
    """Start the incremental cleaning stream (foreachBatch into `target`)."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, _batch_id: clean_batch(df, target, rejected, fences, rules))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def cleaned_from_target(spark: SparkSession, target: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    return spark.read.parquet(target).select(*rules.fields)


def daily_arrivals(stream: DataFrame) -> DataFrame:
    """Streaming aggregate per batch_no: lines, missing keys, late lines (created
    date parses and arrival is more than 30 days later) and arrival range."""
    created = parse_timestamp(null_if_missing("ticket_created_date"))
    received = F.col("received_at").cast("timestamp_ntz")
    late = created.isNotNull() & (F.timestamp_diff("MICROSECOND", created, received) > F.lit(30 * 86_400_000_000))
    return stream.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(null_if_missing("ticket_id").isNull()).alias("null_keys"),
        F.count_if(late).alias("late_lines"),
        F.min(received).alias("first_received"),
        F.max(received).alias("last_received"),
    )


def start_daily_arrivals(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Run the monitor in complete mode; each trigger replaces `out_path` with
    the full per-batch table (one row per day, so the state stays small)."""
    writer = daily_arrivals(stream).writeStream.outputMode("complete").option(
        "checkpointLocation", checkpoint).foreachBatch(
        lambda df, _id: df.write.mode("overwrite").parquet(out_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
