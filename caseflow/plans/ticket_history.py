"""How tickets change over time: their versions with the period each was valid, and the daily backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.operators import cleaning as C
from caseflow.plans.clean_sql import CLEAN_TICKETS_SQL
from caseflow.plans.cleaning import classify_keys, cleaned_tickets, output_frame, standardize_retained
from caseflow.rules import DEFAULT_RULES, CleaningRules
from caseflow.session import cut_lineage, read_table, spread

#: Batches (days) whose lines are compared in one task; a ticket with very many lines is split by them.
BATCHES_AT_ONCE = 30


def ticket_versions(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """ticket_id, version, valid_from, valid_to and the cleaned fields of each version of each ticket.

    A line starts a version if any of its cleaned fields differs from the ticket's line before it in
    file order; a line that only resends the same values adds nothing. `valid_to` is NULL for the last
    version. Lines without a valid id are left out. An empty load gives no rows.

    Only a digest of each line is sorted, in periods of BATCHES_AT_ONCE batches, so the lines of one
    busy ticket are spread over tasks. One small row for each ticket and period links them."""
    lines = classify_keys(C.null_missing_tokens(spread(raw), rules.fields), rules).where("_reason IS NULL")
    lines = lines.withColumn(rules.key, F.col("_key")).select("line_no", "batch_no", "received_at", *rules.fields)
    cleaned = cut_lineage(standardize_retained(lines, rules).select("line_no", "batch_no", "received_at", *rules.fields), "lines")

    values = [name for name in rules.fields if name != rules.key]
    digest = F.sha2(F.to_json(F.struct(*values)), 256)
    period = F.floor(F.col("batch_no") / BATCHES_AT_ONCE).alias("period")
    place = F.struct("batch_no", "line_no")
    narrow = cleaned.select(rules.key, period, place.alias("place"), "received_at", digest.alias("digest"))
    within = Window.partitionBy(rules.key, "period").orderBy("place")
    across = Window.partitionBy(rules.key).orderBy("period")

    ends = narrow.groupBy(rules.key, "period").agg(F.max_by("digest", "place").alias("last"))
    ends = ends.select(rules.key, "period", F.lag("last").over(across).alias("carried"))
    before = F.coalesce(F.lag("digest").over(within), F.col("carried"))
    starts = narrow.join(ends, [rules.key, "period"]).withColumn("before", before)
    starts = cut_lineage(starts.where("before IS NULL OR before <> digest").select(rules.key, "period", "place", "received_at"), "starts")

    counts = starts.groupBy(rules.key, "period").agg(F.count(F.lit(1)).alias("n"), F.min_by("received_at", "place").alias("first"))
    earlier = F.sum("n").over(across.rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select(rules.key, "period", F.coalesce(earlier, F.lit(0)).alias("earlier"), F.lead("first").over(across).alias("next"))
    numbered = starts.join(counts, [rules.key, "period"]).select(
        F.col("place.line_no").alias("line_no"), (F.col("earlier") + F.row_number().over(within)).cast("int").alias("version"),
        F.col("received_at").alias("valid_from"), F.coalesce(F.lead("received_at").over(within), F.col("next")).alias("valid_to"))
    return cleaned.join(numbered, "line_no").select(rules.key, "version", "valid_from", "valid_to", *values)


def ticket_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every ticket in the raw load, the one with a NULL `valid_to` being its present state."""
    return ticket_versions(read_table(spark, tables_dir, "tickets_raw"))


def daily_backlog(tickets: DataFrame) -> DataFrame:
    """day, opened, closed and open_at_end for each day on which a ticket opened or closed.

    Tickets without a creation date, or closed on an unknown day, don't count. Tickets are added up by
    day first, so only one row a day is sorted."""
    closed = F.col("status").isin("Closed", "Resolved")
    known = tickets.where(F.col("ticket_created_date").isNotNull() & ~(
        F.coalesce(closed, F.lit(False)) & F.col("ticket_resolved_date").isNull()))
    events = known.select(F.explode(F.array(
        F.struct(F.to_date("ticket_created_date").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.to_date("ticket_resolved_date").alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))).alias("e"))
    days = events.where("e.day IS NOT NULL").groupBy("e.day").agg(F.sum("e.opened").alias("opened"), F.sum("e.closed").alias("closed"))
    return days.withColumn("open_at_end", F.sum(F.col("opened") - F.col("closed")).over(Window.orderBy("day")))


def daily_ticket_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets opened, closed and still open at the end of each day."""
    return daily_backlog(cleaned_tickets(spark, tables_dir))


DAILY_TICKET_BACKLOG_SQL = f"""
WITH t AS (SELECT * FROM ({CLEAN_TICKETS_SQL}) WHERE ticket_created_date IS NOT NULL
           AND NOT (coalesce(status IN ('Closed', 'Resolved'), false) AND ticket_resolved_date IS NULL)),
e AS (SELECT CAST(ticket_created_date AS DATE) AS day, 1 AS o, 0 AS c FROM t
      UNION ALL SELECT CAST(ticket_resolved_date AS DATE), 0, 1 FROM t WHERE ticket_resolved_date IS NOT NULL),
d AS (SELECT day, CAST(sum(o) AS BIGINT) AS opened, CAST(sum(c) AS BIGINT) AS closed FROM e GROUP BY day)
SELECT day, opened, closed, CAST(sum(opened - closed) OVER (ORDER BY day) AS BIGINT) AS open_at_end FROM d
"""
