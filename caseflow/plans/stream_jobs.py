"""Streaming jobs over the ticket load and the help-request feed. Each runs its
stream to the end of the available input (availableNow) and returns the table
the stream maintains; running it again resumes from its checkpoint."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from caseflow.plans.clean_sql import CLEAN_TICKETS_SQL, sql_strip, sql_tok, sql_ts
from caseflow.plans.cleaning import clean_outputs, input_tag, load_fences
from caseflow.plans.retrieval_jobs import JUNK_TEXT_GATE_SQL
from caseflow.session import job_path, read_table
from caseflow.streaming import request_stream as RS
from caseflow.streaming import ticket_stream as TS
from caseflow.streaming.tables import parquet_stream


def _base(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Folder of a stream's table and checkpoint, the same in every application, so a new one resumes."""
    return job_path(spark, "streams", input_tag(tables_dir), name)


def _stream(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    schema = read_table(spark, tables_dir, table).schema
    return parquet_stream(spark, os.path.join(tables_dir, f"{table}.parquet"), schema)


def incremental_clean_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the raw load through cleaning, appending never-seen ticket ids;
    outlier fences come from the batch cleaning job, fitted beforehand."""
    base = _base(spark, tables_dir, "incremental_clean")
    fences = load_fences(spark, clean_outputs(spark, tables_dir)["fences"])
    q = TS.start_incremental_clean(_stream(spark, tables_dir, "tickets_raw"), os.path.join(base, "cleaned"),
                                   os.path.join(base, "rejected"), os.path.join(base, "_checkpoint"), fences)
    q.awaitTermination()
    return TS.cleaned_from_target(spark, os.path.join(base, "cleaned"))


def stream_daily_ticket_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival batch: lines, missing keys, late lines and arrival range."""
    base = _base(spark, tables_dir, "daily_arrivals")
    out = os.path.join(base, "arrivals")
    q = TS.start_daily_arrivals(_stream(spark, tables_dir, "tickets_raw"), out, os.path.join(base, "_checkpoint"))
    q.awaitTermination()
    return spark.read.parquet(out)


def ingest_help_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the help-request feed once per request id."""
    base = _base(spark, tables_dir, "requests")
    target = os.path.join(base, "requests")
    q = RS.start_ingest(_stream(spark, tables_dir, "help_requests"), target, os.path.join(base, "_checkpoint"))
    q.awaitTermination()
    return spark.read.parquet(target)


def stream_junk_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict per request as the feed arrives; accepted ones go to a queue."""
    base = _base(spark, tables_dir, "junk_screen")
    verdicts = os.path.join(base, "verdicts")
    q = RS.start_screen(_stream(spark, tables_dir, "help_requests"), read_table(spark, tables_dir, "lexicon"),
                        verdicts, os.path.join(base, "triage_queue"), os.path.join(base, "_checkpoint"))
    q.awaitTermination()
    return spark.read.parquet(verdicts)


INCREMENTAL_CLEAN_TICKETS_SQL = CLEAN_TICKETS_SQL

INGEST_HELP_REQUESTS_SQL = "SELECT DISTINCT request_id, submitted_at, customer_email, channel, text FROM help_requests"

STREAM_JUNK_SCREEN_SQL = f"""
WITH g AS ({JUNK_TEXT_GATE_SQL}),
r AS (SELECT DISTINCT request_id, submitted_at, text FROM help_requests)
SELECT r.request_id, r.submitted_at,
  CASE WHEN r.text IS NULL OR {sql_strip('r.text')} = '' THEN 'empty' WHEN g.junk THEN 'junk' ELSE 'accepted' END
    AS verdict
FROM r JOIN g USING (request_id)
"""

_CREATED = sql_ts(sql_tok("ticket_created_date"))
STREAM_DAILY_TICKET_ARRIVALS_SQL = f"""
SELECT batch_no, count(*) AS lines,
  count(*) FILTER (WHERE ({sql_tok('ticket_id')}) IS NULL) AS null_keys,
  count(*) FILTER (WHERE ({_CREATED}) IS NOT NULL
                   AND epoch_us(received_at) - epoch_us({_CREATED}) > 30 * 86400000000) AS late_lines,
  min(received_at) AS first_received, max(received_at) AS last_received
FROM tickets_raw GROUP BY batch_no
"""
